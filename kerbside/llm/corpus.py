"""Helpers for reading the corpus tables and processing their text on executors."""

import math
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.llm.texts import ROW_BYTES, map_chunks
from kerbside.session import register_pickle_by_value
from kerbside.sources.inputs import InputReader


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from an input directory."""
    return spark.read.parquet(InputReader(spark, input_dir).path(table_name))


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(text: ColumnLike = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, so other columns are pruned and cannot clash with temporary ones."""
    register_pickle_by_value()
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def aggregate_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring labels other than 0 or 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("label").cast("double").alias("label"),
    )
    return (
        typed_labels.dropna()
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of ``partition_bytes`` the text needs (at least one). Triggers a full text scan."""
    total_bytes = docs.agg(F.sum(F.octet_length(sanitize_text()) + ROW_BYTES)).first()[
        0
    ]
    return math.ceil((total_bytes or 1) / partition_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnLike
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded chunks of sanitized texts, without splitting any text."""
    register_pickle_by_value()

    def process_batch(texts: pa.Array) -> pa.Array:
        return map_chunks(func, texts)

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))


def bind_group_function(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind leading arguments like ``partial``, but with the type hints that ``applyInArrow`` requires."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(*args, group)

    return process_group


def broadcast_with_worker_cache[Built](
    spark: SparkSession, path: str | Path, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a getter that builds an object from it once per Python worker.

    The file does not need to exist on the executors. The broadcast size is independent of the data volume.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return get_or_build

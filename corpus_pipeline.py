"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last returns the ``documents`` schema.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.bpe import ByteBpe
from kerbside.llm.corpus import read_table, resolve_vocabulary_path
from kerbside.llm.folds import QUALITY_FOLDS
from kerbside.llm.mixing import mix_sources
from kerbside.llm.near_dedup import drop_near_duplicates
from kerbside.llm.pii.redaction import redact_personal_data
from kerbside.llm.quality import keep_good_documents
from kerbside.llm.queries import RANK_FILE
from kerbside.llm.stages import run_stages
from kerbside.session import (
    build_session,
    local_session,
    stage_table,
    use_small_arrow_batches,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    use_small_arrow_batches(spark)
    return keep_good_documents(
        docs, QUALITY_FOLDS.training_labels(read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Documents sampled more than once keep their ID."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    use_small_arrow_batches(spark)
    encoded_df = ByteBpe(spark, resolve_vocabulary_path(RANK_FILE)).encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run all stages and save their outputs. Rerun with the same output directory to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    parser.add_argument(
        "inputs", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    run_stages(
        local_session(args.local) if args.local else build_session(),
        STAGES,
        args.inputs,
        args.output,
    )


if __name__ == "__main__":
    main()

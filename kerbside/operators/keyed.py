"""Skew-tolerant deduplication, ranking, joins and aggregations."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.session import materialize, register_pickle_by_value, task_count

BROADCAST_LIMIT_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 48
WINDOW_ROWS = 200_000
BLOOM_FILTER_WORDS = 2**22


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per key.
    """
    # Keys are listed from coarse to fine. Reverse them, as sorting is fastest with a high-cardinality first column.
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(keys)).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_col: str,
    total: str | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, like ``row_number``, without shuffling a whole key to one task.

    Rows are range-partitioned and sorted. A row's number is its position within its partition plus the key's
    row count in earlier partitions, so only those counts go through a window. ``order_by`` must have no ties.
    If ``total`` is given, a column of that name holds the key's row count. ``largest`` is the maximum row count
    of any key, if known; when it is small, a plain window gives the same result in fewer jobs.
    """
    key_window = Window.partitionBy(*keys)
    if largest is not None and largest <= WINDOW_ROWS:
        numbered = df.withColumn(
            output_col,
            F.row_number().over(key_window.orderBy(*order_by)).cast("bigint"),
        )
        return (
            numbered.withColumn(total, F.count("*").over(key_window))
            if total
            else numbered
        )
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_rows = F.sum("_size").over(key_window.orderBy("_slice")) - F.col("_size")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
        .withColumns(
            {
                "_shift": preceding_rows - F.col("_first") + 1,
                "_total": F.sum("_size").over(key_window),
            }
        )
    )
    new_cols = [
        (F.col("_serial") + F.col("_shift")).alias(output_col),
        *([F.col("_total").alias(total)] if total else []),
    ]
    offsets = broadcast_if_small(materialize(offsets))
    return skew_safe_join(partitioned, offsets, [*keys, "_slice"], "inner").select(
        *df.columns, *new_cols
    )


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a lookup table, using null-safe key equality.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle. A table that was
    just grouped by the same keys would not be shuffled again, so the keys are wrapped in a single struct.
    """
    join_key = F.struct(*keys)
    return (
        facts.withColumn("_key", join_key)
        .join(lookup.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Filter ``df``, without shuffling it, to the rows that may match on the columns of ``keys_df``.

    ``keys_df`` is reduced to a blocked Bloom filter of at most ``num_words`` words, which is broadcast. At the default
    size, the false positive rate is 1% at 20 million keys and rises beyond that. There are no false negatives.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(key_hash, F.lit(num_words))
    one, bitmask = F.lit(1).cast("bigint"), F.lit(0)
    for shift in (40, 46, 52, 58):
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", one, F.shiftright(key_hash, shift).cast("int"))
        )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = F.col("_bits").bitwiseAND(bitmask) == bitmask
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & might_contain,
        "left_semi",
    )


def broadcast_if_small(
    df: DataFrame, extra_bytes: ColumnLike = 0, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``df`` is at most ``limit`` bytes, and a sort-merge join otherwise.

    Estimating the size scans ``df``, so it should be materialized. The estimate covers numeric, date and string
    columns; ``extra_bytes`` is the additional size per row of any nested columns.
    """
    string_bytes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    row_bytes = sum(
        string_bytes, as_column(extra_bytes) + 8 * len(df.columns) + ROW_OVERHEAD_BYTES
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= limit else disable_broadcast(df)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that a table that grows with the input is not broadcast.

    Spark would otherwise rely on a size estimate from compressed files, which is far too low after an ``explode``.
    """
    return df.hint("merge")


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition across all tasks and group by ``keys`` for a CPU-heavy UDF. The caller must bound group sizes."""
    register_pickle_by_value()
    # Re-alias the columns so that two DataFrames with shared lineage can be cogrouped.
    aliased = df.select([F.col(name).alias(name) for name in df.columns])
    return aliased.repartition(task_count(df.sparkSession), *keys).groupBy(*keys)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.Table]], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Like :func:`repartition_and_group`, but stream each partition's groups to ``func`` so it can batch them."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_by_key(batch, keys))
        groups = (
            pa.Table.from_batches(rows for _, rows in group)
            for _, group in groupby(chunks, itemgetter(0))
        )
        for result in func(groups):
            yield from result.combine_chunks().to_batches()

    register_pickle_by_value()
    return (
        df.repartition(task_count(df.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each run of consecutive rows with the same key."""
    ends = sorted(
        {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
    )
    for start, end in zip([0, *ends], ends):
        yield [batch[key][start].as_py() for key in keys], batch.slice(
            start, end - start
        )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column of the DataFrames per key, defaulting to 0 where a DataFrame lacks the key.

    This replaces a chain of outer joins between aggregates with a single shuffle of partial sums.
    """
    combined = union_all(*dfs)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*totals)


def count_by_day(*date_spines: DataFrame, **named_dfs: DataFrame) -> DataFrame:
    """Return one row per ``run_date`` in any input, with a row count column named after each keyword argument."""
    return sum_by_key(
        ["run_date"],
        *(date_spine.select("run_date") for date_spine in date_spines),
        *(
            df.select("run_date", F.lit(1).alias(name))
            for name, df in named_dfs.items()
        ),
    )

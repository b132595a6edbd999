"""Exact deduplication and distinct counts for streams, where Spark does not support ``count_distinct``."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of a partition.

    Streaming ``dropDuplicates`` shuffles every row to its state partition, so a row sent millions of times would
    skew one task. This map-side step serves the same purpose as partial aggregation in a batch query.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def running_distinct_counts(
    stream: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Count the distinct non-null values of each named expression per key.

    Each value has its own state entry, and only its first occurrence is emitted. This spreads a hot key
    across all tasks, whereas a per-key set would grow in a single task.
    """
    values = F.array(*(value.cast("string") for value in measures.values()))
    exploded_df = stream.select(
        *keys, F.posexplode(values).alias("measure", "value")
    ).dropna(subset="value")
    return (
        deduplicate_within_partitions(exploded_df)
        .dropDuplicates()
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(F.col("measure") == index).alias(name)
                for index, name in enumerate(measures)
            )
        )
    )

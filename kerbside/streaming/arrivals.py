"""Parquet streaming sources for ingesting new files and replaying stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import create_scratch_dir

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table's exact rows over several micro-batches to backfill a live table.

    The table is read in place unless it has too few files, in which case it is first copied into smaller files.
    """
    df = spark.read.schema(schema).parquet(str(path))
    if len(df.inputFiles()) < num_batches:
        path = f"{create_scratch_dir(spark)}/arrivals"
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, max(1, round(len(df.inputFiles()) / num_batches))
    )

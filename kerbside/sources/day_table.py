"""Tables partitioned by ``run_date`` and append-only logs of daily metrics."""

import logging
import uuid
from collections.abc import Container
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from kerbside.days import Days, as_days, run_date_filter
from kerbside.operators.keyed import top_n_per_key
from kerbside.schemas import column_names, empty_frame, parse_schema
from kerbside.sources.folders import Folder

log = logging.getLogger(__name__)


def rebalance_by_day(df: DataFrame, days: Days) -> DataFrame:
    """Rebalance shuffled rows by ``run_date`` to avoid writing one small file per task per day.

    Small partitions are coalesced and large ones are split. A single day needs no rebalancing.
    """
    return df.hint("rebalance", "run_date") if len(as_days(days)) > 1 else df


def list_day_partitions(folder: Folder) -> dict[date, str]:
    """Return the partition directory names in ``folder``, keyed by date."""
    return {
        date.fromisoformat(name.split("=")[1]): name
        for name in folder.find("run_date=*")
    }


def warn_on_missing_days(
    table: str, requested_days: list[date], existing_days: Container[date]
) -> None:
    """Log a single warning listing any requested days that are missing from the table."""
    if missing_days := [str(day) for day in requested_days if day not in existing_days]:
        log.warning("%s has nothing for %s", table, ", ".join(missing_days))


@dataclass(frozen=True)
class DayPartitionedTable:
    """A Parquet or JSON Lines table whose daily partitions are read and overwritten independently."""

    folder: Folder
    schema: str
    format: str = "parquet"

    def days(self) -> list[date]:
        """Return the dates of the existing partitions, in order."""
        return sorted(list_day_partitions(self.folder))

    def read(self, days: Days | None = None, schema: str | None = None) -> DataFrame:
        """Read the given days, or all days by default. Missing partitions are skipped with a warning.

        Pass a narrower ``schema`` to avoid parsing unneeded nested JSON fields.
        """
        spark = self.folder.spark
        schema = schema or self.schema
        partitions = list_day_partitions(self.folder)
        requested_days = sorted(partitions) if days is None else as_days(days)
        warn_on_missing_days(self.folder.uri, requested_days, partitions)
        paths = [
            (self.folder / partitions[day]).uri
            for day in requested_days
            if day in partitions
        ]
        if not paths:
            return empty_frame(spark, schema)
        if len(paths) == len(partitions):
            paths = [self.folder.uri]
        parsed_schema = parse_schema(schema)
        reader = spark.read.format(self.format).option("basePath", self.folder.uri)
        if self.format == "json":
            df = reader.schema(_numeric_fields_to_string(parsed_schema)).load(paths)
            return df.select(
                [F.col(field.name).try_cast(field.dataType) for field in parsed_schema]
            )
        return reader.schema(parsed_schema).load(paths).select(parsed_schema.names)

    def replace(self, df: DataFrame, days: Days, rebalance: bool = True) -> None:
        """Overwrite the partitions for the given days with ``df``, leaving other partitions untouched.

        Disable ``rebalance`` if the rows were read from daily partitions and have not been shuffled since.
        """
        days = as_days(days)
        partitions = list_day_partitions(self.folder)
        df = df.filter(run_date_filter(days)).select(column_names(self.schema))
        df = rebalance_by_day(df, days) if rebalance else df
        observation = Observation()
        if replaced_days := partitions.keys() & days:
            df = df.observe(
                observation,
                F.collect_set("run_date").cast("array<string>").alias("days"),
            )
        writer = df.write.partitionBy("run_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.folder.uri, self.format, "overwrite")
        # Dynamic partition overwrite skips partitions that receive no rows, so clear those individually.
        for day in sorted(
            replaced_days and replaced_days - set(as_days(observation.get["days"]))
        ):
            empty_df = empty_frame(self.folder.spark, self.schema).drop("run_date")
            empty_df.write.save(
                (self.folder / partitions[day]).uri, self.format, "overwrite"
            )


@dataclass(frozen=True)
class DailyMetricsLog:
    """An append-only log of daily metrics. Each job adds one small file; the latest row per day is current."""

    folder: Folder
    schema: str

    def append(self, df: DataFrame) -> None:
        """Append daily metrics to the log with the current timestamp."""
        entry_df = df.select(
            *column_names(self.schema), F.current_timestamp().alias("recorded_at")
        )
        entry_df.coalesce(1).write.parquet(
            (self.folder / f"entry={uuid.uuid4().hex}").uri
        )

    def history(self) -> DataFrame:
        """Return all appended rows with their ``recorded_at`` timestamps."""
        spark = self.folder.spark
        schema = f"{self.schema}, recorded_at timestamp"
        if not self.folder.find("entry=*"):
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(
            self.folder.uri, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        """Return the latest row for each day."""
        return top_n_per_key(
            self.history(), ["run_date"], [F.desc("recorded_at")]
        ).drop("recorded_at")


def _numeric_fields_to_string(schema: StructType) -> StructType:
    """Change top-level numeric fields to strings for later casting, as Spark reads quoted JSON numbers as null."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, NumericType)
                else field
            )
            for field in schema
        ]
    )

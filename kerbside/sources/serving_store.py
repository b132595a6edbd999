"""Serving tables with atomic multi-table loads.

A load writes new Parquet directories, then publishes a small release manifest listing the directories for each
table and day. Readers use the latest release, so they never see an in-progress or failed load.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from kerbside import schemas
from kerbside.days import Days, as_day, as_days, run_date_filter
from kerbside.schemas import column_names, empty_frame
from kerbside.sources.day_table import (
    list_day_partitions,
    rebalance_by_day,
    warn_on_missing_days,
)
from kerbside.sources.folders import Folder

TABLE_SCHEMAS = {
    "drivers": schemas.SERVING_DRIVERS,
    "orders": schemas.SERVING_ORDERS,
    "routes": schemas.SERVING_ROUTES,
    "daily_kpis": schemas.DAILY_KPIS,
}

# Placeholder partition key for unpartitioned tables.
UNPARTITIONED_KEY = "all"


@dataclass
class Release:
    """A consistent snapshot of the serving tables. ``parts`` maps each table and day to its directories."""

    root: Folder
    number: int
    parts: dict[str, dict[str, list[str]]]

    def has(self, table: str) -> bool:
        """Return whether this release lists any partitions for the table."""
        return bool(self.parts[table])

    def days(self, table: str) -> list[date]:
        """Return the days that have rows in a date-partitioned table."""
        return as_days(self.parts[table])

    def read(self, table: str, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given days. A missing day yields no rows and logs a warning."""
        partitions = self.parts[table]
        if days is None:
            return self._read_parts(table, partitions)
        if UNPARTITIONED_KEY in partitions:
            return self._read_parts(table, partitions).filter(run_date_filter(days))
        warn_on_missing_days(
            f"The serving table {table}", as_days(days), as_days(partitions)
        )
        return self._read_parts(
            table,
            {
                day: partitions[day]
                for day in map(str, as_days(days))
                if day in partitions
            },
        )

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite an unpartitioned table."""
        load_dir = _generate_load_dir_name()
        df.select(column_names(TABLE_SCHEMAS[table])).write.parquet(
            (self.root / table / load_dir).uri
        )
        self.parts[table] = {UNPARTITIONED_KEY: [load_dir]}

    def replace_days(
        self, table: str, df: DataFrame, days: Days, even_if_empty: Days = ()
    ) -> DataFrame:
        """Overwrite each given day that has rows in ``df`` or is in ``even_if_empty``, and read back the new rows."""
        new_partitions = self._write_days(table, df, days)
        self.clear_days(table, set(as_days(even_if_empty)) & set(as_days(days)))
        self.parts[table] |= new_partitions
        return self._read_parts(table, new_partitions)

    def clear_days(self, table: str, days: Days) -> None:
        """Remove the given days from the manifest. Their files are retained for readers of earlier releases."""
        cleared = set(as_days(days))
        self.parts[table] = {
            day: dirs
            for day, dirs in self.parts[table].items()
            if as_day(day) not in cleared
        }

    def add_to_days(self, table: str, df: DataFrame, days: Days) -> DataFrame:
        """Append rows to the given days without rewriting existing data, and read back the new rows."""
        new_partitions = self._write_days(table, df, days)
        self.parts[table] |= {
            day: self.parts[table].get(day, []) + dirs
            for day, dirs in new_partitions.items()
        }
        return self._read_parts(table, new_partitions)

    def _write_days(
        self, table: str, df: DataFrame, days: Days
    ) -> dict[str, list[str]]:
        load_dir = _generate_load_dir_name()
        folder = self.root / table / load_dir
        df = df.filter(run_date_filter(days)).select(column_names(TABLE_SCHEMAS[table]))
        rebalance_by_day(df, days).write.partitionBy("run_date").parquet(folder.uri)
        return {
            str(day): [f"{load_dir}/{name}"]
            for day, name in list_day_partitions(folder).items()
        }

    def _read_parts(self, table: str, partitions: dict[str, list[str]]) -> DataFrame:
        if not partitions:
            return empty_frame(self.root.spark, TABLE_SCHEMAS[table])
        folder = self.root / table
        paths = [(folder / name).uri for names in partitions.values() for name in names]
        reader = self.root.spark.read.schema(
            f"{TABLE_SCHEMAS[table]}, load string"
        ).option("basePath", folder.uri)
        return reader.parquet(*paths).select(column_names(TABLE_SCHEMAS[table]))


@dataclass(frozen=True)
class ServingStore:
    """The ``drivers``, ``orders``, ``routes`` and ``daily_kpis`` tables under one root directory."""

    root: Folder

    def current(self) -> Release:
        """Return the latest published release. All tables are empty before the first load."""
        manifests = (self.root / "releases").find("*.json")
        if not manifests:
            return Release(self.root, 0, {table: {} for table in TABLE_SCHEMAS})
        latest = manifests[-1]
        return Release(
            self.root,
            int(latest.split(".")[0]),
            (self.root / "releases").read_json(latest),
        )

    def read(self, table: str, days: Days | None = None) -> DataFrame:
        """Read a table from the latest release, optionally filtered to the given days."""
        return self.current().read(table, days)

    @contextmanager
    def loading(self) -> Iterator[Release]:
        """Yield the current release for modification, and publish it as a new release if the block succeeds."""
        release = self.current()
        yield release
        (self.root / "releases").publish_json(
            f"{release.number + 1:010d}.json", release.parts
        )


def _generate_load_dir_name() -> str:
    return f"load={uuid.uuid4().hex}"

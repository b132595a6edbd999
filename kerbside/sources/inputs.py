"""Input tables, each stored as a ``<table>.parquet`` file or directory under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas

TABLE_SCHEMAS = {
    "bronze_orders": schemas.RAW_ORDERS,
    "bronze_drivers": schemas.RAW_DRIVERS,
    "bronze_roads": schemas.RAW_ROADS,
    "order_manifests": schemas.MANIFESTS,
    "raw_uploads": schemas.UPLOADS,
    "stored_drivers": schemas.STORED_DRIVERS,
    "route_plans": schemas.ROUTE_PLANS,
    "delivery_scans": schemas.SCANS,
    "driver_pings": schemas.PINGS,
    "service_zones": schemas.ZONES,
    "depots": schemas.DEPOTS,
}


@dataclass(frozen=True)
class InputReader:
    """Reads the input tables with their declared schemas. Timestamps without a time zone are treated as UTC."""

    spark: SparkSession
    folder: str

    @property
    def orders(self) -> DataFrame:
        return self._read("bronze_orders")

    @property
    def drivers(self) -> DataFrame:
        return self._read("bronze_drivers")

    @property
    def roads(self) -> DataFrame:
        return self._read("bronze_roads")

    @property
    def feeds(self) -> dict[str, DataFrame]:
        """The three datasets ingested daily, keyed by name."""
        return {"orders": self.orders, "drivers": self.drivers, "roads": self.roads}

    @property
    def manifests(self) -> DataFrame:
        return self._read("order_manifests")

    @property
    def uploads(self) -> DataFrame:
        return self._read("raw_uploads")

    @property
    def stored_drivers(self) -> DataFrame:
        return self._read("stored_drivers")

    @property
    def plans(self) -> DataFrame:
        return self._read("route_plans")

    @property
    def scans(self) -> DataFrame:
        return self._read("delivery_scans")

    @property
    def pings(self) -> DataFrame:
        return self._read("driver_pings")

    @property
    def zones(self) -> DataFrame:
        return self._read("service_zones")

    @property
    def depots(self) -> DataFrame:
        return self._read("depots")

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

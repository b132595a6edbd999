"""Data lake layout: all job output tables under a single root."""

from pyspark.sql import SparkSession

from kerbside import schemas
from kerbside.session import create_scratch_dir
from kerbside.sources.day_table import DailyMetricsLog, DayPartitionedTable
from kerbside.sources.folders import Folder
from kerbside.sources.serving_store import ServingStore

BRONZE_SCHEMAS = {
    "orders": schemas.RAW_ORDERS,
    "drivers": schemas.RAW_DRIVERS,
    "roads": schemas.RAW_ROADS,
}
QUARANTINE_SCHEMAS = {
    "orders": schemas.QUARANTINED_ORDERS,
    "drivers": schemas.QUARANTINED_DRIVERS,
}


class Lake:
    """Bronze, silver, gold and serving tables under ``root``, a local path or any Hadoop URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self.violation_counts = DailyMetricsLog(
            self.root / "quality/violation_counts", schemas.VIOLATION_COUNTS
        )
        self.uploaded_routes = DayPartitionedTable(
            self.root / "uploads/routes", schemas.UPLOADED_ROUTES, "json"
        )
        self.silver_orders = DayPartitionedTable(
            self.root / "silver/orders", schemas.SILVER_ORDERS
        )
        self.silver_roads = DayPartitionedTable(
            self.root / "silver/roads", schemas.SILVER_ROADS
        )
        self.pseudonymized_orders = DayPartitionedTable(
            self.root / "analysts/orders", schemas.PSEUDONYMIZED_ORDERS
        )
        self.gold_orders = DayPartitionedTable(
            self.root / "gold/orders", schemas.GOLD_ORDERS
        )
        self.hotspots = DayPartitionedTable(
            self.root / "gold/hotspots", schemas.HOTSPOTS
        )
        self.assignments = DayPartitionedTable(
            self.root / "gold/assignments", schemas.ASSIGNMENTS
        )
        self.routes = DayPartitionedTable(
            self.root / "gold/routes", schemas.ROUTES, "json"
        )
        self.route_lines = DayPartitionedTable(
            self.root / "exports/route_lines", schemas.ROUTE_LINES
        )
        self.rejected_loads = DayPartitionedTable(
            self.root / "quarantine/database", schemas.REJECTED_LOADS
        )
        self.serving = ServingStore(self.root / "serving")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def bronze(self, dataset: str) -> DayPartitionedTable:
        """Return the table of raw ``orders``, ``drivers`` or ``roads``, exactly as ingested."""
        return DayPartitionedTable(
            self.root / "bronze" / dataset, BRONZE_SCHEMAS[dataset], "json"
        )

    def landings(self, dataset: str) -> DailyMetricsLog:
        """Return the ingestion log, which tracks each day's source and record count."""
        return DailyMetricsLog(self.root / "landings" / dataset, schemas.LANDINGS)

    def validated(self, dataset: str) -> DayPartitionedTable:
        """Return the table of raw ``orders`` or ``drivers`` that satisfy their data contract."""
        return DayPartitionedTable(
            self.root / "validated" / dataset, BRONZE_SCHEMAS[dataset]
        )

    def quarantine(self, dataset: str) -> DayPartitionedTable:
        """Return the table of raw ``orders`` or ``drivers`` that violate their contract, with failing column names."""
        return DayPartitionedTable(
            self.root / "quarantine" / dataset, QUARANTINE_SCHEMAS[dataset]
        )

    def rejected_uploads(self, dataset: str) -> DayPartitionedTable:
        """Return the table of rejected uploads and their rejection reasons."""
        return DayPartitionedTable(
            self.root / "rejected_uploads" / dataset, schemas.REJECTED_UPLOADS
        )

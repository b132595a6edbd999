"""Relational database access over JDBC."""

import logging
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import is_single_process, stage_with_metrics

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.kerbside.database.url"
INSERT_BATCH_ROWS = 500
WRITE_ATTEMPTS = 3

# The embedded database inserts one batch at a time, so more connections would only add contention.
EMBEDDED_CONNECTIONS = 3

# Every table stores a hash bucket of its key, used as the partition column for parallel JDBC reads.
BUCKET_COLUMN = "key_slice"
NUM_BUCKETS = 1024


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are passed to Spark's JDBC source; ``connections`` limits concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the Spark session.

        If none is configured, local mode falls back to a new embedded in-memory database. It opens no port,
        so executors in other processes cannot connect to it.
        """
        if url := spark.conf.get(DATABASE_URL_SETTING, None):
            return cls(spark, url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {DATABASE_URL_SETTING} to a database that every executor can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:kerbside_{uuid.uuid4().hex};create=true"
        return cls(spark, url, connections=EMBEDDED_CONNECTIONS)

    @classmethod
    @contextmanager
    def opened(
        cls, spark: SparkSession, url: str | None = None
    ) -> Iterator["Database"]:
        """Yield the database at ``url`` or from :meth:`from_session`. If created here, it is dropped on exit."""
        configured_url = url or spark.conf.get(DATABASE_URL_SETTING, None)
        database = cls(spark, url) if url else cls.from_session(spark)
        try:
            yield database
        finally:
            if not configured_url:
                # Derby raises an exception even when the drop succeeds.
                with suppress(Py4JJavaError):
                    cls(
                        spark, database.url.replace(";create=true", ";drop=true")
                    )._connect()

    @property
    def text_type(self) -> str:
        """The SQL column type for text of any length."""
        return (
            "CLOB"
            if self.url.startswith(("jdbc:derby", "jdbc:db2", "jdbc:h2"))
            else "TEXT"
        )

    def replace_table(
        self, table: str, df: DataFrame, key: str, **options: str
    ) -> None:
        """Overwrite a table, truncating it where supported to preserve its indexes and grants.

        NaN and infinity become null because most databases do not support them. A warning logs how many.

        Each task inserts in one transaction. If an executor is lost after committing but before reporting
        success, the retry inserts duplicates, so the row count is verified and the table rewritten on a mismatch.
        """
        finite_cols = {
            name: F.when(F.abs(name) < math.inf, F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        non_finite_count = sum(
            (F.count(name) - F.count(col) for name, col in finite_cols.items()),
            F.count_if(F.lit(False)),
        )
        df, metrics = stage_with_metrics(df, rows=F.count("*"), lost=non_finite_count)
        if metrics["lost"]:
            log.warning(
                "%d numbers for the table %s are not finite and become null",
                metrics["lost"],
                table,
            )
        df = df.withColumns(
            finite_cols | {BUCKET_COLUMN: F.pmod(F.hash(key), F.lit(NUM_BUCKETS))}
        ).coalesce(self.connections)
        properties = (
            {"batchsize": str(INSERT_BATCH_ROWS), "truncate": "true"}
            | options
            | self.options
        )
        for _ in range(WRITE_ATTEMPTS):
            df.write.jdbc(self.url, table, "overwrite", properties)
            if (
                self.query(f"SELECT COUNT(*) AS stored FROM {table}").first()[0]
                == metrics["rows"]
            ):
                return
        raise RuntimeError(
            f"The table {table} does not hold the rows that were written to it"
        )

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Yield the name of a temporary staging table for ``df``. The first column must be a VARCHAR(64) key."""
        table = f"staged_{uuid.uuid4().hex}"
        key = df.columns[0]
        try:
            self.replace_table(
                table, df, key, createTableColumnTypes=f"{key} VARCHAR(64)"
            )
            yield table
        finally:
            try:
                self.transact([f"DROP TABLE {table}"])
            except Py4JJavaError:
                log.warning("The staging table %s could not be dropped", table)

    def transact(self, statements: Iterable[str]) -> None:
        """Execute the statements atomically in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def has_schema(self, name: str) -> bool:
        with closing(self._connect()) as connection, closing(
            connection.getMetaData().getSchemas()
        ) as result_set:
            return any(
                result_set.getString(1).lower() == name
                for _ in iter(result_set.next, False)
            )

    def read_table(self, table: str) -> DataFrame:
        """Read a table written by :meth:`replace_table`, using a partitioned JDBC read."""
        properties = {"fetchsize": str(INSERT_BATCH_ROWS)} | self.options
        return self.spark.read.jdbc(
            self.url,
            table,
            BUCKET_COLUMN,
            0,
            NUM_BUCKETS,
            self.connections,
            properties=properties,
        )

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.load(
            format="jdbc", url=self.url, query=statement, **self.options
        )

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        properties.update(self.options)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )

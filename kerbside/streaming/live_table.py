"""A keyed, merge-on-read Parquet table that a stream updates by writing only changed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.keyed import bloom_prefilter
from kerbside.schemas import column_names, empty_frame
from kerbside.sources.folders import Folder

BATCHES_PER_SNAPSHOT = 100

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LiveTable:
    """A table that stores each batch's changes in a separate directory and reads the latest rows per key.

    Every ``batches_per_snapshot`` batches, a new generation starts with a snapshot of recent changes. Snapshots are
    compacted on a binary-counter schedule, so over n generations a row is rewritten O(log n) times and a read
    scans O(log n) snapshots.

    A table without keys is fully rewritten by every batch. A batch is visible only once committed, and retries
    never overwrite a committed batch, which gives exactly-once results across restarts.
    """

    folder: Folder
    schema: str
    keys: tuple[str, ...] = ()
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def read(
        self,
        before_batch: int | None = None,
        keys_df: DataFrame | None = None,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before the given batch.

        Rows are optionally semi-joined to ``keys_df`` and filtered by ``predicate``. Both apply before the
        latest rows are selected, so they may reference only columns that never change for a key.
        """
        batch_ids = self._needed_batches(before_batch)
        df = self._read_batches(batch_ids)
        if predicate is not None:
            df = df.filter(predicate)
        if keys_df is not None:
            df = bloom_prefilter(df, keys_df).join(
                keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return (self._newest(df) if len(batch_ids) > 1 else df).select(
            column_names(self.schema)
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows changed by the given batch."""
        return (
            self._read_batches([batch_id])
            .filter(F.col("changed_in") == batch_id)
            .select(column_names(self.schema))
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, superseding all earlier rows with the same keys."""
        changes_df = df.select(
            *column_names(self.schema),
            F.lit(batch_id).cast("bigint").alias("changed_in"),
        )
        if batch_id in self._complete_batches():
            # A replayed batch must still be evaluated so that stateful operators commit their state.
            changes_df.write.save(format="noop", mode="append")
            return
        if self.keys and self._is_snapshot(batch_id):
            batches_to_compact = sorted(
                set(self._needed_batches(batch_id))
                - set(self._snapshots_under(batch_id))
            )
            changes_df = self._newest(
                changes_df.unionByName(self._read_batches(batches_to_compact))
            )
        changes_df.write.parquet(self._batch_folder(batch_id), mode="overwrite")

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*reversed(self.keys)).orderBy(F.desc("changed_in"))
        )
        return df.withColumn("age", version_rank).filter(F.col("age") == 1).drop("age")

    def _read_batches(self, batch_ids: list[int]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, changed_in bigint"
        if not batch_ids:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(*map(self._batch_folder, batch_ids))

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self.batches_per_snapshot == 0

    def _snapshots_under(self, snapshot_id: int) -> list[int]:
        """Return the batch IDs of a snapshot's base snapshots, e.g. those of generations 6 and 4 for generation 7."""
        generation = snapshot_id // self.batches_per_snapshot
        base_snapshot_ids = []
        while generation := generation & (generation - 1):
            base_snapshot_ids.append(generation * self.batches_per_snapshot)
        return base_snapshot_ids

    def _needed_batches(self, before_batch: int | None) -> list[int]:
        batch_ids = sorted(
            batch
            for batch in self._complete_batches()
            if before_batch is None or batch < before_batch
        )
        if not self.keys:
            return batch_ids[-1:]
        snapshot_id = max(filter(self._is_snapshot, batch_ids), default=0)
        return self._snapshots_under(snapshot_id) + [
            batch for batch in batch_ids if batch >= snapshot_id
        ]

    def _complete_batches(self) -> list[int]:
        """List committed batches from the last two generations, since the latest snapshot may be incomplete."""
        generations = self.folder.find("generation=*")[-2:]
        success_markers = [
            marker
            for name in generations
            for marker in (self.folder / name).find("batch=*/_SUCCESS")
        ]
        return [
            int(marker.split("/")[0].removeprefix("batch="))
            for marker in success_markers
        ]

    def _batch_folder(self, batch_id: int) -> str:
        return (
            self.folder
            / f"generation={batch_id // self.batches_per_snapshot:08d}/batch={batch_id}"
        ).uri


@dataclass(frozen=True)
class LiveJob:
    """A streaming job with a micro-batch handler, a target table and an optional read-time transform."""

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    table: LiveTable
    checkpoint: Folder
    present: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def upserting(
        cls, updates_df: DataFrame, root: str, keys: tuple[str, ...]
    ) -> "LiveJob":
        """Create a job that upserts the changed rows of a streaming aggregation into a table under ``root``."""
        folder = Folder(updates_df.sparkSession, str(root))
        table = LiveTable(
            folder / "table", updates_df.schema.toNullable().toDDL(), keys
        )
        return cls(updates_df, table.upsert, table, folder / "checkpoint")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Trigger at ``interval`` (e.g. ``"1 minute"``), or stop once caught up if unset.

        State never expires because late rows must not be dropped. It is stored on disk in RocksDB unless the
        session configures a state store provider.
        """
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.on_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.option("checkpointLocation", self.checkpoint.uri)
        conf = self.stream.sparkSession.conf
        if conf.get(STATE_STORE_SETTING, None):
            return writer.start()
        conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(STATE_STORE_SETTING)

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job is running."""
        return self.present(self.table.read()) if self.present else self.table.read()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftworks.functions.rows import union_all
from liftworks.session import scoped_settings
from liftworks.sources.tables import StoredTable
from liftworks.sources.workspace import cached

# Default to the RocksDB state store, since per-user state outgrows the heap. Session settings take precedence.
# Row count tracking is disabled because it costs an extra lookup on every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each task partially aggregates all its input rows, and that state is many times their size on disk.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one folder.

    Restarting a job on the same folder resumes from its checkpoint. Spark replays an interrupted batch,
    and `store` uses the batch ID as the table version, so no data is lost or double-counted.
    """

    output_mode = "update"
    # A task holds its partition's keys for one batch in memory: a few hundred megabytes at this row count.
    rows_per_partition = 2_000_000

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables: list[StoredTable] = []

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Register and return a table managed by this job."""
        self._tables.append(
            StoredTable(self._spark, f"{self._folder}/{name}", partition_by)
        )
        return self._tables[-1]

    def with_static_rows(self, stream_df: DataFrame, static_df: DataFrame) -> DataFrame:
        """Union `static_df` into the first batch so that keyed state can hold it, avoiding a join per batch.

        The rows are snapshotted when the job first starts. Later changes to their source are ignored.
        """
        table = StoredTable(self._spark, f"{self._folder}/static_rows")
        if not table.exists():
            table.replace(static_df)
        return union_all(
            [
                stream_df,
                self._spark.readStream.schema(static_df.schema).parquet(
                    *table.current_folders()
                ),
            ]
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of `transform` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def partitions_for(self, row_count: int) -> int:
        """Return the partition count for about `row_count` input rows, rounded up to a multiple of the core count."""
        cores = self._spark.sparkContext.defaultParallelism
        return cores * max(-(-row_count // (cores * self.rows_per_partition)), 1)

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
        tidy: bool = False,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or with `availableNow` if omitted.

        `partitions` overrides the session's shuffle partitions. The state partition count is fixed on
        the first run, so size it with `partitions_for`.
        With `tidy`, table versions written by this run are deleted one batch after they are
        superseded, so readers must finish within that time.
        """
        settings = {
            key: self._spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with scoped_settings(self._spark, _SMALL_PARTITION_CONF):
            transformed_df = self.transform(stream_df)
        writer = (
            transformed_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(partial(self._on_batch, tidy=tidy))
        )
        with scoped_settings(self._spark, settings | _SMALL_PARTITION_CONF):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream_df, partitions=partitions).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int, tidy: bool) -> None:
        # Evaluating the batch commits its state, so force one full evaluation, even when
        # `store` reads it twice or skips a replayed batch that is already committed.
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            self.store(batch_df, batch_id)
        for table in self._tables if tidy else ():
            table.release_unused()

"""Base class for streaming jobs: table storage, checkpointing and exactly-once writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtrace.schemas import CASE_TABLES
from threadtrace.session import overridden, get_unset_settings
from threadtrace.sources.batch_store import BatchStore, StoredTable
from threadtrace.sources.folders import child, exists
from threadtrace.sources.tables import write_table
from threadtrace.sources.workspace import scratch

MAX_BATCH_BYTES = 64 << 30

# State is never evicted, so it must be stored on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """Streams rows of the case table ``reads`` into the output ``table``, stored under one folder.

    Exports arrive out of order and months after the chats, so no job sets a watermark and no row is
    dropped as late. The checkpoint is stored in the same folder. Spark may replay a batch after a
    restart, but each batch is committed only once, under its batch ID.
    """

    reads: str
    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = BatchStore(spark, str(folder))

    def watch(
        self, landing_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Read the Parquet files in ``landing_dir`` as a stream."""
        reader = self.spark.readStream.schema(CASE_TABLES[self.reads])
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
            str(landing_dir)
        )

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops. The number of state
        ``partitions`` is fixed on the first start and defaults to the session's shuffle partitions.
        """
        checkpoint_dir = child(self.store.folder, "_progress")
        if self.store.next_batch() and not exists(self.spark, checkpoint_dir):
            raise ValueError(
                f"{self.store.folder} holds tables, but not the progress behind them"
            )
        settings = get_unset_settings(self.spark, _ROCKSDB_STATE_CONF)
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # The query copies the session settings when it starts.
        with overridden(self.spark, settings):
            return (
                self.transform(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(self._write_once)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, landing_dir: str, partitions: int | None = None) -> None:
        """Process the files added since the last run, then stop."""
        self.start(self.watch(landing_dir), partitions=partitions).awaitTermination()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit the tables for the rows that ``transform`` added or updated."""
        self.store.write(batch_id, {self.table.name: self.table.laid_out(batch_df)})

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.store.read(self.table)

    def publish(self, output_dir: str) -> DataFrame:
        """Write ``result`` as plain Parquet under the job's table name for downstream consumers."""
        return write_table(self.result(), child(output_dir, self.table.name))

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.store.next_batch():
            # Already written; only Spark's commit was lost. Evaluate the batch to advance state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch(self.spark):
                self.write_batch(batch_df, batch_id)
            self.store.snapshot_if_due(self.table)

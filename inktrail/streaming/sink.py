"""Exactly-once delivery of a stream into a store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inktrail.schemas import STORED_TABLES
from inktrail.session import shuffle_partitions, temporary_settings
from inktrail.sources.store import Store, Transaction

BATCHES_PER_COMPACTION = 100

# Without a watermark, state never expires, so it must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatchError(RuntimeError):
    """The stream's checkpoint does not match the progress recorded in the store."""


@dataclass(frozen=True)
class StoreSink:
    """A streaming sink, defined by a target store and a checkpoint location.

    With a trigger `interval` such as "1 minute", the stream runs until it is stopped. Without one,
    it processes the available data and then stops. `partitions` is the number of state partitions,
    which is fixed for the life of the checkpoint; it defaults to the session's shuffle partitions.
    """

    store: Store
    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        job_name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a stream that calls `process_batch` in one transaction per micro-batch.

        The batch id is committed atomically with the data, which makes the write idempotent if
        Spark replays a batch after a failure.
        """
        spark = stream_df.sparkSession

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.store.transaction() as transaction:
                if not self._claim(transaction, job_name, batch_id):
                    # An already committed batch must still run to update Spark's state store.
                    batch_df.write.format("noop").mode("append").save()
                    return
                process_batch(transaction, batch_df)
                if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                    for table in STORED_TABLES:
                        transaction.compact(table)

        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            self.partitions or shuffle_partitions(spark)
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with temporary_settings(spark, settings):
            return (
                stream_df.writeStream.outputMode(output_mode)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .foreachBatch(commit_batch)
                .start()
            )

    def _claim(self, transaction: Transaction, job_name: str, batch_id: int) -> bool:
        """Record the batch id in the transaction, or return False if it was already committed."""
        query_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        metadata_key = f"stream {job_name}"
        last_committed = transaction.marks.get(
            metadata_key, {"stream": query_id, "batch": -1}
        )
        if (
            last_committed["stream"] != query_id
            or batch_id > last_committed["batch"] + 1
        ):
            raise CheckpointMismatchError(
                f"{self.checkpoint} is not the checkpoint of {job_name} in {self.store.root}"
            )
        if batch_id <= last_committed["batch"]:
            return False
        transaction.marks[metadata_key] = {"stream": query_id, "batch": batch_id}
        return True

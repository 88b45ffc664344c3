"""Write a stream to a store with exactly-once semantics.

No job in this package uses a watermark: billing rows can arrive weeks late and must still count.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.files import Folder
from tillwatch.sources.store import Transaction, Store

# Without a watermark, state grows with the number of keys, so keep it on disk instead of the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A job that calls ``apply`` in one transaction per micro-batch of new or updated rows.

    Each commit records the batch ID, which makes writes idempotent. If the job stops between the
    commit and Spark's own checkpoint, the replayed batch is detected and skipped.
    """

    stream: DataFrame
    store: Store
    name: str
    apply: Callable[[Transaction, DataFrame], object]

    def writing_to(self, table: str) -> "StreamJob":
        """Return this job bound to the current generation of a table that other jobs may replace.

        Replacing the table discards this job's output, so the next run reprocesses the stream under
        a new checkpoint. If the job is running at the time, it fails and must be restarted.
        """
        self.store.refresh()
        generation = self.store.generation(table)

        def apply_with_generation_check(txn: Transaction, batch_df: DataFrame) -> None:
            if txn.generation(table) != generation:
                raise RuntimeError(
                    f"{table} was replaced while {self.name} was writing to it"
                )
            self.apply(txn, batch_df)

        return replace(
            self, name=f"{self.name}_{generation}", apply=apply_with_generation_check
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``.

        Uses the RocksDB state store unless the session configures another provider.
        """
        checkpoints = Folder(self.store.spark, f"{self.store.path}/_checkpoints")
        if self.last_batch() >= 0 and not checkpoints.has(self.name):
            # Spark would restart batch IDs from zero, and new rows would be skipped as replays.
            raise FileNotFoundError(
                f"{checkpoints.path} has lost the checkpoint of {self.name}"
            )
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoints.path}/{self.name}")
            .foreachBatch(self._write)
            .trigger(**trigger)
        )
        conf = self.stream.sparkSession.conf
        unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_STORE_CONF[key])
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop.

        If no data has ever arrived, the job's tables are created empty.
        """
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.last_batch() < 0:
            with self.store.commit() as txn:
                self.apply(
                    txn, self.store.spark.createDataFrame([], self.stream.schema)
                )

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        self.store.refresh()
        return self.store.marks.get(self._mark, -1)

    @property
    def _mark(self) -> str:
        return f"{self.name}.last_batch"

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Spark saves state as a batch is consumed, so even a skipped batch must be evaluated.
            batch_df.count()
            if batch_id > self.last_batch():
                with self.store.commit() as txn:
                    self.apply(txn, batch_df)
                    txn.marks[self._mark] = batch_id
        finally:
            batch_df.unpersist()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines
    duplicates before the shuffle. It tracks each row's earliest and latest batch timestamps, and
    the row is new only while the two are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

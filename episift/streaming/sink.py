"""Exactly-once sink that merges a stream into an output folder.

Each micro-batch is written in one commit, which also records the batch ID. On restart, Spark replays
at most the last batch, and the recorded ID shows whether it has already been merged.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from episift.sources.folders import SharedPath
from episift.sources.output import OutputFolder, Tables, Transaction

_PROGRESS_KEY = "micro_batch"
_STARTED_EMPTY = "started_empty"
_STREAM_START_LOCK = Lock()

# Late records are never dropped, so state grows with the input. Store it on disk, not in executor memory.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``merge`` function that writes each micro-batch to the output tables."""

    rows: DataFrame
    merge: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"

    def start(
        self, output_dir: str, every: str | None = None, vacuum: bool = False
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If unset, process all available data and stop.

        With ``vacuum``, the stream deletes folders that it wrote and later replaced. Readers
        of the tables must then finish before the end of the next batch.
        """
        spark = self.rows.sparkSession
        output = OutputFolder(spark, output_dir)
        checkpoint = SharedPath(spark, output_dir) / "_stream"
        if _PROGRESS_KEY in output.tables().progress and not checkpoint.names():
            raise FileNotFoundError(
                f"{checkpoint.location} is gone, so there is no telling what has been merged."
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= output.tables().progress.get(_PROGRESS_KEY, -1):
                # Already merged, but Spark only saves a batch's state if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with output.update() as update:
                self.merge(update, batch_df)
                update.progress[_PROGRESS_KEY] = batch_id
                if vacuum:
                    output.remove_own_unused_runs()

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            commit_batch
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _STREAM_START_LOCK, _use_rocksdb_state_store(spark):
            return writer.start(checkpointLocation=checkpoint.location)

    def catch_up(self, output_dir: str) -> Tables:
        """Merge all new data since the last run and return the tables, which are empty if no data has ever arrived."""
        self.start(output_dir).awaitTermination()
        output = OutputFolder(self.rows.sparkSession, output_dir)
        if output.tables().progress.keys().isdisjoint([_PROGRESS_KEY, _STARTED_EMPTY]):
            with output.update() as update:
                self.merge(
                    update, self.rows.sparkSession.createDataFrame([], self.rows.schema)
                )
                update.progress[_STARTED_EMPTY] = update.commit_number
        return output.tables()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB settings the user has not set. A stream copies the session config at startup."""
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)

"""Base class for streaming jobs: checkpointing, on-disk state and idempotent micro-batches."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmill.workspace import temporary_table

# Data can arrive arbitrarily late, so no watermark may evict state. RocksDB keeps the state off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start streams one at a time, since each temporarily changes the shared session config.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that writes its output tables and its checkpoint to one destination.

    On restart, Spark replays the last unfinished micro-batch with the same batch id. Every table write is
    tagged with that id and is idempotent, so no row is lost or duplicated.
    """

    name: str

    def __init__(self, changes: DataFrame, destination: str):
        self.spark = changes.sparkSession
        self.changes = changes
        self.destination = destination

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `changes`. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def select(self, changes: DataFrame) -> DataFrame:
        """Select the rows to apply from one micro-batch of `changes`. Defaults to all rows."""
        return changes

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at `interval`, such as `1 minute`; if omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self.handle)
            .trigger(**trigger)
        )
        with _START_LOCK, _temporary_defaults(self.spark, STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.destination}/checkpoints/{self.name}"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the stateful plan exactly once, then continue in the caller's session, where skew is handled."""
        with temporary_table(self.spark, batch_df) as materialized:
            self.apply(self.select(materialized), batch_id)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the session leaves unset, so that a starting stream can copy them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""The base class for starting and resuming streaming jobs, and their micro-batch context."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import is_local_mode, preferring
from tillbook.sources.feeds import Events, Feed
from tillbook.sources.workspace import ScratchDir

# State is kept for every purchase, so use RocksDB to store it on disk, off the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark replays it with the same `id` and `rows`.

    Evaluating `rows` updates the state store, so a job must consume them exactly once, in full.
    Data needed more than once should be materialized in `scratch`, which is scoped to the batch.
    """

    id: int
    rows: DataFrame
    scratch: ScratchDir


class StreamJob(ABC):
    """A streaming query with its checkpoint and its output tables under one `root`."""

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self, streams: Events, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a `trigger_interval`, it stops once it has caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session configuration when it starts.
        with preferring(self.spark, self._settings()):
            return writer.start()

    def catch_up(self, streams: Events) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(streams).awaitTermination()

    @abstractmethod
    def prepare(self, streams: Events) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows make up each micro-batch."""

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Apply a micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its latest batch."""

    def _settings(self) -> dict[str, str]:
        """Return the Spark config for the query, with one shuffle partition per core in local mode.

        Each partition opens a state store, and the default of 200 is too many for one machine.
        """
        if not is_local_mode(self.spark):
            return STATE_STORE_DEFAULTS
        num_cores = self.spark.sparkContext.defaultParallelism
        return {**STATE_STORE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_cores)}

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            self.apply(Batch(batch_id, batch_df, scratch))

"""Streaming ingestion of the purchase feed into a deduplicated event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.feeds import (
    PURCHASE,
    Events,
    filter_rejected_events,
    filter_usable_events,
)
from tillbook.sources.tables import Table
from tillbook.streaming.job import Batch, StreamJob
from tillbook.streaming.repeats import deduplicate_stream

# Together, these columns form the deduplication key for an event.
CLEAN_EVENT = {
    name: dtype
    for name, dtype in PURCHASE.usable_schema.items()
    if name != "landing_date"
}
_QUARANTINE_SCHEMA = {"sent_date": "string", "landing_date": "date", "reason": "string"}
_PARTITION_SCHEMA = {"outcome": "string", "batch_id": "bigint"}


class CleanIngest(StreamJob):
    """Appends deduplicated events to the clean table and quarantines invalid ones.

    Events can be redelivered at any time, so the state store retains all of them. The two tables
    are the directories `events/outcome=clean` and `events/outcome=quarantine`, written in a single
    pass over each batch. Each batch has its own partition in both, which a replay overwrites.
    """

    feeds = (PURCHASE,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = {**CLEAN_EVENT, **_QUARANTINE_SCHEMA, **_PARTITION_SCHEMA}
        self.events = Table(spark, f"{root}/events", schema, list(_PARTITION_SCHEMA))

    def prepare(self, streams: Events) -> DataFrame:
        clean_df = deduplicate_stream(
            filter_usable_events(streams[PURCHASE]).select(*CLEAN_EVENT)
        )
        rejected_df = filter_rejected_events(streams[PURCHASE]).withColumnRenamed(
            "transaction_date", "sent_date"
        )
        outcome = F.when(F.isnull("reason"), "clean").otherwise("quarantine")
        return clean_df.unionByName(rejected_df, allowMissingColumns=True).withColumn(
            "outcome", outcome
        )

    def apply(self, batch: Batch) -> None:
        self.events.replace(batch.rows.withColumn("batch_id", F.lit(batch.id)))

    def result(self) -> DataFrame:
        return self.events.read().filter("outcome = 'clean'").select(*CLEAN_EVENT)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their original values and rejection `reason`."""
        quarantined_df = self.events.read().filter("outcome = 'quarantine'")
        raw_df = quarantined_df.withColumn("transaction_date", F.col("sent_date"))
        return raw_df.select(*PURCHASE.schema, "reason")

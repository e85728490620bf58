"""Streaming jobs that measure activity on the purchase feed in event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import interval, time_bucket
from tillbook.operators.sizing import repartition_by_purchase
from tillbook.sources.feeds import PURCHASE, Events, timed
from tillbook.streaming.job import Batch, StreamJob
from tillbook.streaming.repeats import deduplicate_stream
from tillbook.streaming.upserts import UpsertTable

_STATUS_WINDOW = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "purchase_status": "string",
}
_PRESENCE = {"purchase_id": "bigint", **_STATUS_WINDOW}
_BURST = {
    "purchase_id": "bigint",
    "first_event": "timestamp_ntz",
    "last_event": "timestamp_ntz",
    "changes": "bigint",
}


class StatusWindows(StreamJob):
    """Counts distinct events and distinct purchases per status in sliding windows.

    Both counts are exact. Each event, and each purchase's presence in a window, is stored as its
    own row and increments the count in the batch where it first appears, so no window needs a set
    of purchase IDs. Events are tracked in the state store. Presence rows are several times more
    numerous, so they are upserted into a table in bulk rather than looked up individually.
    """

    feeds = (PURCHASE,)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, root)
        self.length = length
        self.slide = slide
        counts_schema = {**_STATUS_WINDOW, "events": "bigint", "purchases": "bigint"}
        self.counts = UpsertTable(
            spark, f"{root}/counts", counts_schema, list(_STATUS_WINDOW)
        )
        presence_schema = {**_PRESENCE, "first_batch": "bigint"}
        self.presences = UpsertTable(
            spark, f"{root}/presences", presence_schema, list(_PRESENCE)
        )

    def prepare(self, streams: Events) -> DataFrame:
        events_df = timed(streams[PURCHASE]).selectExpr(
            "purchase_id", "purchase_status", "transaction_datetime AS instant"
        )
        return deduplicate_stream(events_df)

    def apply(self, batch: Batch) -> None:
        def keep_first_seen(df: DataFrame) -> DataFrame:
            return df.groupBy(*_PRESENCE).agg(F.min("first_batch").alias("first_batch"))

        events_df = self._in_windows(batch.scratch.keep(batch.rows))
        presence_df = self.presences.merge(
            batch,
            events_df.withColumn("first_batch", F.lit(batch.id)),
            lambda df: keep_first_seen(repartition_by_purchase(df, keep_first_seen)),
        )
        new_presence_df = presence_df.filter(F.col("first_batch") == batch.id)
        increments_df = events_df.selectExpr(
            *_STATUS_WINDOW, "1 AS events", "0 AS purchases"
        ).unionByName(
            new_presence_df.selectExpr(*_STATUS_WINDOW, "0 AS events", "1 AS purchases")
        )
        self.counts.add(batch, increments_df)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _in_windows(self, df: DataFrame) -> DataFrame:
        windowed_df = df.withColumn(
            "window", F.window("instant", self.length, self.slide)
        )
        return windowed_df.selectExpr(
            "*", "window.start AS window_start", "window.end AS window_end"
        )


class ChangeBursts(StreamJob):
    """Sessionizes each purchase's events by inactivity `gap` to detect bursts of changes.

    A burst is a session with at least `min_changes` distinct timestamps. Shorter sessions are
    stored too, since a late event can extend or merge them. Without a watermark, Spark's built-in
    session windows can only emit their entire state.
    """

    feeds = (PURCHASE,)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        min_changes: int = 3,
    ) -> None:
        super().__init__(spark, root)
        self.gap = gap
        self.min_changes = min_changes
        self.bursts = UpsertTable(spark, f"{root}/bursts", _BURST)

    def prepare(self, streams: Events) -> DataFrame:
        event_times_df = timed(streams[PURCHASE]).select(
            "purchase_id", "transaction_datetime"
        )
        return deduplicate_stream(event_times_df).selectExpr(
            "purchase_id",
            "transaction_datetime AS first_event",
            "transaction_datetime AS last_event",
            "1 AS changes",
        )

    def apply(self, batch: Batch) -> None:
        self.bursts.merge(batch, batch.rows, self._joined)

    def result(self) -> DataFrame:
        return self.bursts.read().filter(F.col("changes") >= self.min_changes)

    def _joined(self, sessions_df: DataFrame) -> DataFrame:
        """Merge a purchase's sessions that overlap or are less than `gap` apart.

        Sessions that start in the same `gap`-wide time bucket are pre-aggregated, so a retry storm
        of any size reaches the per-purchase window as one row per bucket.
        """
        agg_exprs = [
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("changes").alias("changes"),
        ]
        purchase_window = Window.partitionBy("purchase_id").orderBy("first_event")
        max_prior_end = F.max("last_event").over(
            purchase_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.groupBy(
                "purchase_id", time_bucket(F.col("first_event"), self.gap).alias("slot")
            )
            .agg(*agg_exprs)
            .withColumn(
                "breaks", F.col("first_event") >= max_prior_end + interval(self.gap)
            )
            .withColumn("burst", F.count_if("breaks").over(purchase_window))
            .groupBy("purchase_id", "burst")
            .agg(*agg_exprs)
        )

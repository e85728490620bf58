"""Jobs that prepare raw feeds for loading. They fail rather than overwrite existing data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.session import run_concurrently
from tillbook.sources.feeds import (
    Events,
    Feed,
    filter_rejected_events,
    union_feeds,
    filter_usable_events,
)
from tillbook.sources.tables import Table


class Quarantine:
    """Splits each feed into accepted events and those without a valid key, timestamp or date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def accepted(self, feed: Feed) -> Table:
        """Return the table of the feed's valid events, with `transaction_date` as a date."""
        return Table(
            self.spark, f"{self.root}/accepted/{feed.name}", feed.usable_schema
        )

    def set_aside(self, feed: Feed) -> Table:
        """Return the table of the feed's rejected events, unmodified except for a `reason`."""
        schema = {**feed.schema, "reason": "string"}
        return Table(self.spark, f"{self.root}/quarantine/{feed.name}", schema)

    def screen(self, events: Events) -> DataFrame:
        """Write each feed's accepted and rejected events; count them by landing date and outcome."""
        writes = []
        for feed, df in events.items():
            writes.append(partial(self.accepted(feed).create, filter_usable_events(df)))
            writes.append(
                partial(self.set_aside(feed).create, filter_rejected_events(df))
            )
        run_concurrently(self.spark, writes)
        outcomes = union_feeds(events, lambda feed, _: self._outcomes(feed))
        return outcomes.groupBy("feed", "landing_date", "outcome").agg(
            F.count("*").alias("events")
        )

    def _outcomes(self, feed: Feed) -> DataFrame:
        accepted = (
            self.accepted(feed)
            .read()
            .selectExpr("landing_date", "'accepted' AS outcome")
        )
        return accepted.union(
            self.set_aside(feed).read().select("landing_date", "reason")
        )


def select_effective_events(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the events used by at least one daily snapshot.

    Keeps the latest event per purchase and business day, unless it is superseded by a more recent
    event from an earlier business day. `day_events` is the event count before deduplication.
    """
    daily_latest = (
        filter_usable_events(df)
        .groupBy("purchase_id", F.col("transaction_date").alias("day"))
        .agg(
            F.max(F.struct(*feed.precedence)).alias("event"),
            F.count("*").alias("day_events"),
        )
    )
    effective_event = F.max("event").over(
        Window.partitionBy("purchase_id").orderBy("day")
    )
    return (
        daily_latest.withColumn("in_force", effective_event)
        .filter("event = in_force")
        .select("purchase_id", "event.*", "day_events")
    )


def compact_feeds(spark: SparkSession, events: Events, output_dir: str) -> Events:
    """Write only the effective events to `output_dir`. Replaying them yields the same snapshots."""
    tables = {
        feed: Table(
            spark,
            f"{output_dir}/{feed.table}.parquet",
            {**feed.schema, "day_events": "bigint"},
        )
        for feed in events
    }
    run_concurrently(
        spark,
        (
            partial(tables[feed].create, select_effective_events(feed, events[feed]))
            for feed in events
        ),
    )
    return {feed: table.read() for feed, table in tables.items()}

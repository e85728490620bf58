"""Streaming jobs that detect late or missing events in feeds related to the purchase feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import interval, time_bucket
from tillbook.functions.money import PRICE_TYPE
from tillbook.operators.joins import join_aggregate
from tillbook.sources.feeds import EXTRA, ITEM, PURCHASE, Events, is_approved, timed
from tillbook.streaming.job import Batch, StreamJob
from tillbook.streaming.upserts import UpsertTable

_SLOT_SCHEMA = {"purchase_id": "bigint", "slot": "bigint"}
_ITEM_EVENT_SCHEMA = {
    "item_at": "timestamp_ntz",
    "item_quantity": "int",
    "unit_price": PRICE_TYPE,
}
_MATCH_SCHEMA = {**_SLOT_SCHEMA, "approved_at": "timestamp_ntz", **_ITEM_EVENT_SCHEMA}


class ApprovalItemMatch(StreamJob):
    """Left-joins each approval to the same purchase's item events within `tolerance`.

    A stream-stream outer join requires a watermark and cannot retract an unmatched approval when
    its item event arrives late. Instead, approvals are stored by purchase and time bucket (`slot`)
    along with their candidate item events, and each batch recomputes the buckets it affects.
    Bucketing also spreads a hot key across tasks and limits the join to events close in time.
    """

    feeds = (PURCHASE, ITEM)

    def __init__(
        self, spark: SparkSession, root: str, tolerance: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(spark, root)
        self.reach = tolerance
        self.events = UpsertTable(
            spark, f"{root}/events", _MATCH_SCHEMA, list(_SLOT_SCHEMA)
        )
        self.matches = UpsertTable(
            spark, f"{root}/matches", _MATCH_SCHEMA, list(_SLOT_SCHEMA)
        )

    def prepare(self, streams: Events) -> DataFrame:
        ts = F.col("transaction_datetime")
        tolerance = interval(self.reach)
        width = 2 * self.reach
        approvals = timed(streams[PURCHASE].filter(is_approved())).select(
            "purchase_id", time_bucket(ts, width).alias("slot"), ts.alias("approved_at")
        )
        buckets = F.array(
            time_bucket(ts - tolerance, width), time_bucket(ts + tolerance, width)
        )
        item_events = timed(streams[ITEM]).select(
            "purchase_id",
            F.explode(buckets).alias("slot"),
            ts.alias("item_at"),
            "item_quantity",
            F.col("purchase_value").alias("unit_price"),
        )
        return approvals.unionByName(item_events, allowMissingColumns=True)

    def apply(self, batch: Batch) -> None:
        events = self.events.merge(batch, batch.rows, lambda df: df.distinct())
        approvals = events.filter("approved_at IS NOT NULL").select(
            *_SLOT_SCHEMA, "approved_at"
        )
        item_events = events.filter("item_at IS NOT NULL").selectExpr(
            "purchase_id AS item_of", "slot AS item_slot", *_ITEM_EVENT_SCHEMA
        )
        # AQE can split skewed partitions on both sides of an inner join, but one of a left join.
        keys_match = F.expr("purchase_id = item_of AND slot = item_slot")
        matched = approvals.join(
            item_events, keys_match & self._is_near(F.col("item_at"))
        )
        unmatched = self._unmatched(approvals, events.filter("item_at IS NOT NULL"))
        self.matches.upsert(
            batch, matched.unionByName(unmatched, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("slot")

    def _is_near(self, item_at: Column) -> Column:
        return F.abs(item_at - F.col("approved_at")) <= interval(self.reach)

    def _unmatched(self, approvals: DataFrame, item_events: DataFrame) -> DataFrame:
        """Return the approvals that have no item event within the tolerance (`self.reach`).

        Only the earliest and latest item events in each window of that length need checking: if
        any event in the window matches, one of those two does as well.
        """
        window_bounds = (
            item_events.groupBy(
                *_SLOT_SCHEMA, time_bucket(F.col("item_at"), self.reach)
            )
            .agg(F.array(F.min("item_at"), F.max("item_at")).alias("times"))
            .groupBy(*_SLOT_SCHEMA)
            .agg(F.flatten(F.collect_list("times")).alias("times"))
        )
        matched = F.exists("times", self._is_near).eqNullSafe(True)
        return join_aggregate(
            approvals, window_bounds, list(_SLOT_SCHEMA), "left"
        ).filter(~matched)


class MissingSubsidiaryAlerts(StreamJob):
    """Alerts on purchases with no subsidiary within `grace_period` of their first purchase event.

    The table stores every purchase that has not been resolved on time. A row becomes an alert once
    the maximum purchase event time passes its deadline. This is evaluated on read, so raising an
    alert does not rewrite any rows. A late event that invalidates an alert retracts it.
    """

    feeds = (PURCHASE, EXTRA)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_period: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, root)
        self.grace = grace_period
        fields = dict.fromkeys(
            ("started_at", "due_at", "resolved_at", "newest"), "timestamp_ntz"
        )
        self.alerts = UpsertTable(
            spark, f"{root}/alerts", {"purchase_id": "bigint", **fields}
        )
        clock_schema = {"feed": "string", "newest": "timestamp_ntz"}
        self.clock = UpsertTable(spark, f"{root}/clock", clock_schema, ["feed"])

    def prepare(self, streams: Events) -> DataFrame:
        changes = timed(streams[PURCHASE]).selectExpr(
            "purchase_id", "transaction_datetime changed"
        )
        subsidiary_events = timed(streams[EXTRA]).filter(F.col("subsidiary") != "")
        return (
            subsidiary_events.selectExpr("purchase_id", "transaction_datetime booked")
            .unionByName(changes, allowMissingColumns=True)
            .groupBy("purchase_id")
            .agg(
                F.min("changed").alias("started_at"),
                F.max("changed").alias("newest"),
                F.min("booked").alias("resolved_at"),
            )
            .withColumn("due_at", F.col("started_at") + interval(self.grace))
        )

    def apply(self, batch: Batch) -> None:
        started = batch.rows.filter("started_at IS NOT NULL")
        resolved_on_time = F.col("resolved_at") <= F.col("due_at")
        changes = self.alerts.upsert(batch, started, removed=resolved_on_time)

        def max_ts(df: DataFrame) -> DataFrame:
            return df.groupBy("feed").agg(F.max("newest").alias("newest"))

        self.clock.merge(
            batch, max_ts(changes.withColumn("feed", F.lit(PURCHASE.name))), max_ts
        )

    def result(self) -> DataFrame:
        max_event_time = self.clock.read().select(F.max("newest")).scalar()
        return (
            self.alerts.read().drop("newest").filter(F.col("due_at") < max_event_time)
        )

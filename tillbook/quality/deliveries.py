"""Feed delivery checks: duplicates, late arrivals, conflicting events and missing data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import gmv
from tillbook.operators.joins import join_aggregate
from tillbook.operators.state import StateView
from tillbook.sources.feeds import Events, Feed, business_day, timed


def delivery_profile(feed: Feed, rows: DataFrame) -> DataFrame:
    """Profile row counts, duplicates, redeliveries and first-delivery lag per landing date.

    Rows that match on every column except landing date are the same event. The lag indicates the
    lookback window needed for reprocessing.
    """
    dedup_keys = [name for name in feed.schema if name != "landing_date"]
    # The set of distinct dates stays small regardless of how many duplicates an event has.
    landing_dates = F.sort_array(F.collect_set("landing_date")).alias("landings")
    deliveries = (
        rows.groupBy(*dedup_keys)
        .agg(landing_dates)
        .select(
            business_day().alias("day"),
            F.posexplode("landings").alias("nth", "landing_date"),
        )
    )
    is_first = F.col("nth") == 0
    lag = F.when(is_first, F.datediff("landing_date", "day"))
    delivered_count = F.count_if(F.isnull("nth"))
    return (
        deliveries.unionByName(rows.select("landing_date"), allowMissingColumns=True)
        .groupBy("landing_date")
        .agg(
            delivered_count.alias("delivered"),
            (delivered_count - F.count("nth")).alias("repeated"),
            F.count_if(~is_first).alias("redelivered"),
            F.count_if(lag > 0).alias("late"),
            F.count_if(lag < 0).alias("early"),
            F.count_if(is_first & F.isnull("day")).alias("undated"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def conflicts(feed: Feed, rows: DataFrame) -> DataFrame:
    """Find timestamps at which the feed has conflicting attribute values for a purchase.

    When `is_latest` is true, the purchase's current state depends on the tie-breaker.
    """
    events = timed(rows)
    conflicting = (
        events.groupBy("purchase_id", "transaction_datetime", *feed.attributes)
        .count()
        .groupBy("purchase_id", "transaction_datetime")
        .agg(F.count("*").alias("variants"), F.sum("count").alias("events"))
        .filter("variants > 1")
    )
    latest_times = events.groupBy("purchase_id").agg(
        F.max("transaction_datetime").alias("newest")
    )
    return (
        join_aggregate(conflicting, latest_times, ["purchase_id"])
        .withColumn("is_latest", F.col("transaction_datetime") == F.col("newest"))
        .drop("newest")
    )


def find_incomplete_purchases(events: Events, day: date) -> DataFrame:
    """Find purchases missing from at least one feed as of `day`, with their age and GMV."""
    view = StateView(
        "purchase_event_at",
        "item_event_at",
        "extra_event_at",
        "item_quantity",
        "unit_price",
        any_feed=True,
    )
    latest_events = (
        view.stack(events, day)
        .groupBy("purchase_id")
        .agg(*view.newest(), F.min("transaction_date").alias("first_date"))
    )
    return (
        view.unpack(latest_events, "first_date")
        .select(
            "purchase_id",
            F.isnotnull("purchase_event_at").alias("has_purchase"),
            F.isnotnull("item_event_at").alias("has_item"),
            F.isnotnull("extra_event_at").alias("has_extra"),
            "first_date",
            F.datediff(F.lit(day), "first_date").alias("days_waiting"),
            gmv().alias("item_gmv"),
        )
        .filter("NOT (has_purchase AND has_item AND has_extra)")
    )

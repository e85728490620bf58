"""Checks for missing, stale, repeated and out-of-order runs in the scheduler log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.operators.joins import broadcast_if_small
from tillbook.plans.schedule import (
    INCREMENTAL_JOB,
    REPLAY_JOB,
    last_loads,
    requested_loads,
)
from tillbook.sources.feeds import Events, union_feeds, filter_usable_events

# Loads per window partition, so that blocks of the log can be processed in parallel.
_BLOCK_LOADS = 100_000


def days_to_rerun(events: Events, requests_df: DataFrame, days: DayRange) -> DataFrame:
    """Return the `days` that were never replayed or whose last replay missed late-arriving events.

    `missed_events` counts the usable events dated that day that had not landed when its last run
    was submitted. `missed_purchases` counts the distinct purchases in those events.
    """
    last_runs_df = last_loads(requested_loads(requests_df, REPLAY_JOB))
    last_runs_df = last_runs_df.withColumnRenamed("run_day", "day")
    calendar_df = days.calendar(requests_df.sparkSession, "day").join(
        last_runs_df, "day", "left"
    )
    landed_df = union_feeds(
        events,
        lambda _, df: filter_usable_events(df).selectExpr(
            "purchase_id", "transaction_date AS day", "landing_date"
        ),
    )
    missed_df = landed_df.join(
        broadcast_if_small(calendar_df, len(days)), "day"
    ).filter("known_through IS NULL OR landing_date > known_through")
    return (
        missed_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy(F.col("day").alias("transaction_date"), "request_id")
        .agg(
            F.count("purchase_id").alias("missed_events"),
            F.count_distinct("purchase_id").alias("missed_purchases"),
            F.max("landing_date").alias("last_landing"),
        )
        .filter("request_id IS NULL OR missed_events > 0")
    )


def irregular_loads(events: Events, requests_df: DataFrame) -> DataFrame:
    """Return landing dates whose incremental load was not requested exactly once and in order.

    Each load reads only its own day's partition, so the `events` of a day with zero `loads` are
    missing from the history. A load is `out_of_order` if a later day was loaded before it. Requests
    submitted before the requested day ended are ignored.
    """
    loads_df = requested_loads(requests_df, INCREMENTAL_JOB).filter(
        "run_day <= known_through"
    )
    loads_df = loads_df.withColumn("block", F.floor(F.col("turn") / _BLOCK_LOADS))
    prior_blocks_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_day = F.max(F.max("run_day")).over(prior_blocks_window)
    prior_max_df = loads_df.groupBy("block").agg(prior_max_day.alias("before"))
    block_running_max = F.max("run_day").over(
        Window.partitionBy("block").orderBy("turn")
    )
    load_counts_df = (
        loads_df.join(prior_max_df, "block")
        .withColumn(
            "is_behind", F.col("run_day") < F.greatest("before", block_running_max)
        )
        .groupBy(F.col("run_day").alias("landing_date"))
        .agg(F.count("*").alias("loads"), F.count_if("is_behind").alias("out_of_order"))
    )
    return (
        union_feeds(events, lambda _, df: df.select("landing_date"))
        .groupBy("landing_date")
        .agg(F.count("*").alias("events"))
        .join(load_counts_df, "landing_date", "left")
        .fillna(0)
        .filter("loads <> 1 OR out_of_order > 0")
    )

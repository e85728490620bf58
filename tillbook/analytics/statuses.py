"""Payment status analytics: transitions, daily balances and reversal vintages.

A *status interval* (see `stays`) is a run of a purchase's consecutive events with the same status.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.days import ONE_DAY, DayRange
from tillbook.functions.dates import interval, month_start, seconds_between
from tillbook.functions.money import gmv, gmv_or_zero, total
from tillbook.operators.running import exact_quantiles
from tillbook.operators.sequences import with_previous
from tillbook.operators.spans import DAYS, aggregate_active_spans
from tillbook.operators.state import StateView
from tillbook.operators.timeline import daily_timeline
from tillbook.sources.feeds import REVERSED_STATUSES, Events, is_approved, timed
from tillbook.sources.workspace import materialize

DURATION_QUANTILES = {
    "median_seconds": Fraction(1, 2),
    "p95_seconds": Fraction(95, 100),
    "max_seconds": Fraction(1),
}


def filter_valid_status_events(purchase_events: DataFrame) -> DataFrame:
    """Keep events that have a purchase id, a timestamp and a non-empty status."""
    return timed(purchase_events).filter(F.col("purchase_status") != "")


def stays(purchase_events: DataFrame) -> DataFrame:
    """Return the `status` and start time of each status interval.

    `from_status` and `seconds` are the status and duration of the previous interval. When a
    purchase has several statuses at the same timestamp, the lexicographically greatest is used.
    """
    deduplicated = (
        filter_valid_status_events(purchase_events)
        .groupBy("purchase_id", F.col("transaction_datetime").alias("started_at"))
        .agg(F.max("purchase_status").alias("status"))
    )
    changes = with_previous(
        deduplicated, ["purchase_id"], "started_at", "status", changes_only=True
    )
    return changes.select(
        *deduplicated.columns,
        F.col("previous_value").alias("from_status"),
        seconds_between(F.col("previous_at"), F.col("started_at")).alias("seconds"),
    )


def transitions(purchase_events: DataFrame) -> DataFrame:
    """Compute transition counts, purchase counts and exact duration quantiles per status pair."""
    group_keys = ["from_status", "to_status"]
    changes = materialize(
        stays(purchase_events)
        .filter("from_status IS NOT NULL")
        .selectExpr("purchase_id", "from_status", "status AS to_status", "seconds")
    )
    counts = changes.groupBy(*group_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("purchase_id").alias("purchases"),
    )
    return counts.join(
        exact_quantiles(changes, group_keys, "seconds", DURATION_QUANTILES), group_keys
    ).drop("size")


def compute_daily_balance(events: Events, days: DayRange) -> DataFrame:
    """Compute the purchase count, GMV, entries and exits per day and status."""
    view = StateView("purchase_status", "item_quantity", "unit_price")
    status = F.struct("purchase_status")
    previous_status = F.lag(status).over(
        Window.partitionBy("purchase_id").orderBy(DAYS.step)
    )
    spans = daily_timeline(events, view, days.start - ONE_DAY, days.end).withColumn(
        "enters", (~status.eqNullSafe(previous_status)).cast("int")
    )
    balances = aggregate_active_spans(
        spans,
        DAYS,
        F.lit(days.end),
        ["purchase_status"],
        sums={"gmv": gmv_or_zero()},
        counters={"entries": F.col("enters")},
    )
    status_window = Window.partitionBy("purchase_status").orderBy(DAYS.step)
    entered = F.col("entries") - F.lag("entries", default=0).over(status_window)
    exited = (
        F.lag("members", default=0).over(status_window) + entered - F.col("members")
    )
    return balances.select(
        F.col(DAYS.step).alias("balance_date"),
        "purchase_status",
        F.col("members").alias("purchases"),
        "gmv",
        entered.alias("entered"),
        exited.alias("exited"),
    ).filter(days.covers("balance_date") & F.expr("purchases > 0 OR exited > 0"))


def compute_reversal_vintages(events: Events, horizons: Sequence[int]) -> DataFrame:
    """Compute approved and reversed GMV by month of first approval and subsidiary.

    A purchase is reversed if its latest status is refunded or disputed. Time to reversal is
    measured from its first approval to its first event with either status. The output has one
    `reversed_gmv_<n>d` column for each of the `horizons`.
    """
    view = StateView("purchase_status", "subsidiary", "item_quantity", "unit_price")
    is_reversed = F.col("purchase_status").isin(*REVERSED_STATUSES)

    def get_first_event_time(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("transaction_datetime")))

    def sum_reversed_gmv_within(days: int) -> Column:
        within_horizon = F.col("reversed_at") <= F.col("approved_at") + interval(
            timedelta(days)
        )
        return total(F.when(is_reversed & within_horizon, gmv())).alias(
            f"reversed_gmv_{days}d"
        )

    latest_states = (
        view.stack(events)
        .select("*", *view.values())
        .groupBy("purchase_id")
        .agg(
            *view.newest(),
            get_first_event_time(is_approved()).alias("approved_at"),
            get_first_event_time(is_reversed).alias("reversed_at"),
        )
    )
    return (
        view.unpack(
            latest_states.filter("approved_at IS NOT NULL"),
            "approved_at",
            "reversed_at",
        )
        .groupBy(month_start("approved_at").alias("approval_month"), "subsidiary")
        .agg(
            F.count("*").alias("approvals"),
            F.count_if(is_reversed).alias("reversals"),
            total(gmv()).alias("approved_gmv"),
            *map(sum_reversed_gmv_within, horizons),
            total(F.when(is_reversed, gmv())).alias("reversed_gmv"),
        )
        .withColumn("net_gmv", F.col("approved_gmv") - F.col("reversed_gmv"))
    )

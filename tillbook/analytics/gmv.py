"""GMV analytics on the change feeds: bridges, as-of snapshots, running totals and cubes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.functions.dates import month_start
from tillbook.functions.money import gmv, gmv_or_zero, zero_if_null, total
from tillbook.operators.cuts import POSITIONS, Cut, CutChains
from tillbook.operators.sizing import repartition_by_purchase, estimate_num_partitions
from tillbook.operators.spans import DAYS, aggregate_active_spans, explode_spans
from tillbook.operators.state import StateView
from tillbook.sources.feeds import PURCHASE, Events, is_approved, filter_usable_events

VALUATION_COLUMNS = ("subsidiary", "item_quantity", "unit_price")


def get_approved_orders(events: Events) -> DataFrame:
    """Return the subsidiary, order_day and gmv of purchases whose latest status is approved."""
    latest_states = StateView(
        "order_date", "purchase_status", *VALUATION_COLUMNS
    ).latest(events)
    return latest_states.filter(is_approved() & F.isnotnull("order_date")).select(
        "subsidiary",
        F.col("order_date").cast("date").alias("order_day"),
        gmv().alias("gmv"),
    )


def compute_gmv_bridge(
    events: Events, opening_day: date, closing_day: date
) -> DataFrame:
    """Break down each subsidiary's GMV change between two days.

    opening + new + moved in - moved out + quantity effect + price effect = closing. A move between
    subsidiaries is valued at the purchase's opening GMV; quantity and price effects are attributed
    to its closing subsidiary.
    """
    old_quantity, new_quantity = (
        zero_if_null(f"{side}.item_quantity").cast("long") for side in ("old", "new")
    )
    old_price, new_price = (
        zero_if_null(f"{side}.unit_price") for side in ("old", "new")
    )
    old_gmv = old_quantity * old_price
    new_gmv = new_quantity * new_price
    existed = F.isnotnull("old")
    changed_subsidiary = existed & ~F.col("old.subsidiary").eqNullSafe(
        F.col("new.subsidiary")
    )
    is_opening = F.col("side") == 0
    is_closing = F.col("side") == 1
    components = {
        "opening_gmv": F.when(is_opening, old_gmv),
        "new_gmv": F.when(is_closing & ~existed, new_gmv),
        "moved_in": F.when(is_closing & changed_subsidiary, old_gmv),
        "moved_out": F.when(is_opening & changed_subsidiary, old_gmv),
        "quantity_effect": F.when(
            is_closing & existed, (new_quantity - old_quantity) * old_price
        ),
        "price_effect": F.when(
            is_closing & existed, (new_price - old_price) * new_quantity
        ),
        "closing_gmv": F.when(is_closing, new_gmv),
    }
    return (
        StateView(*VALUATION_COLUMNS)
        .compare(events, opening_day, closing_day)
        .select(
            "old", "new", F.posexplode(F.array("old", "new")).alias("side", "booked")
        )
        .filter("booked IS NOT NULL")
        .groupBy("booked.subsidiary")
        .agg(*(total(amount).alias(name) for name, amount in components.items()))
    )


def compute_gmv_as_known(
    events: Events, days: Sequence[date], waits: Sequence[int]
) -> DataFrame:
    """Compute snapshot totals for each of `days`, as known at several ingestion cutoffs.

    Each value in `waits` is the number of days allowed for late-arriving events.
    """
    cutoffs = CutChains.of(
        events[PURCHASE].sparkSession,
        (
            Cut(day, day + timedelta(days=wait_days))
            for day in days
            for wait_days in waits
        ),
    )
    spans = cutoffs.timeline(events, StateView(*VALUATION_COLUMNS))
    totals = aggregate_active_spans(
        spans,
        POSITIONS,
        cutoffs.last_position,
        ["chain", "subsidiary"],
        {"gmv": gmv_or_zero()},
    )
    return cutoffs.with_dates(totals.filter("members > 0")).select(
        F.col("day").alias("snapshot_date"),
        F.datediff("known_through", "day").alias("wait_days"),
        "subsidiary",
        F.col("members").alias("purchases"),
        "gmv",
    )


def compute_gmv_at_approval(events: Events) -> DataFrame:
    """Compute each purchase's GMV as of its first approval, along with its current GMV."""
    approvals = filter_usable_events(events[PURCHASE].filter(is_approved())).selectExpr(
        "purchase_id", "transaction_datetime AS approved_at"
    )
    view = StateView(*VALUATION_COLUMNS, any_feed=True)
    first_approved_at = F.min("approved_at")
    as_of_approval = F.col("transaction_datetime") <= F.col("approved_at")

    def preaggregate_hot_keys(hot_key_events: DataFrame) -> DataFrame:
        """Keep each purchase's latest row images as of its first approval and after it."""
        first_approvals = hot_key_events.groupBy("purchase_id").agg(
            first_approved_at.alias("approved_at")
        )
        return (
            hot_key_events.drop("approved_at")
            .join(F.broadcast(first_approvals), "purchase_id")
            .groupBy("purchase_id", "approved_at", as_of_approval)
            .agg(
                F.max("transaction_datetime").alias("transaction_datetime"),
                *view.newest(),
            )
        )

    row_images = view.stack(events).select(
        "purchase_id", "transaction_datetime", *view.images
    )
    return (
        repartition_by_purchase(
            row_images.unionByName(approvals, allowMissingColumns=True),
            preaggregate_hot_keys,
        )
        .withColumn(
            "approved_at", first_approved_at.over(Window.partitionBy("purchase_id"))
        )
        .filter("approved_at IS NOT NULL")
        .groupBy("purchase_id")
        .agg(
            first_approved_at.alias("approved_at"),
            view.state_where(as_of_approval).alias("old"),
            view.state_where(F.lit(True)).alias("new"),
        )
        .select(
            "purchase_id",
            "approved_at",
            "old.*",
            gmv("old.item_quantity", "old.unit_price").alias("approval_gmv"),
            gmv("new.item_quantity", "new.unit_price").alias("current_gmv"),
        )
    )


def compute_running_totals(orders: DataFrame, days: DayRange) -> DataFrame:
    """Compute daily, month-to-date and trailing seven-day GMV for every day in `days`.

    `orders` is the output of `get_approved_orders`.
    """
    daily_totals = (
        orders.filter(days.covers("order_day"))
        .groupBy("subsidiary", "order_day")
        .agg(total("gmv").alias("gmv"))
    )
    subsidiary_window = Window.partitionBy("subsidiary").orderBy("order_day")
    is_first = F.row_number().over(subsidiary_window) == 1
    spans = daily_totals.withColumns(
        {
            DAYS.step: F.when(is_first, days.start).otherwise(F.col("order_day")),
            DAYS.until: F.lead("order_day").over(subsidiary_window),
        }
    )
    gap_filled = explode_spans(spans, DAYS, F.lit(days.end)).select(
        F.col(DAYS.step).alias("order_day"),
        "subsidiary",
        zero_if_null(
            F.when(F.col(DAYS.step) == F.col("order_day"), F.col("gmv"))
        ).alias("daily_gmv"),
    )
    month_window = Window.partitionBy("subsidiary", month_start("order_day")).orderBy(
        "order_day"
    )
    return gap_filled.withColumns(
        {
            "month_to_date_gmv": F.sum("daily_gmv").over(month_window),
            "trailing_7d_gmv": F.sum("daily_gmv").over(
                subsidiary_window.rowsBetween(-6, 0)
            ),
        }
    )


def build_gmv_cube(events: Events) -> DataFrame:
    """Build a cube of purchases, distinct buyers and GMV by order month, subsidiary and status.

    `level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for subsidiary, 1 for status.

    Totals are pre-aggregated and partitioned by buyer before being exploded into grouping levels.
    The exploded rows are never shuffled, and each task deduplicates a bounded subset of buyers.
    """
    dimensions = ["order_month", "subsidiary", "purchase_status"]
    levels = list(range(2 ** len(dimensions)))
    masked_dimensions = {
        name: F.when(F.getbit("level", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    sum_exprs = [F.sum("purchases").alias("purchases"), total("gmv").alias("gmv")]
    feed = events[PURCHASE]
    return (
        StateView("buyer_id", "order_date", "purchase_status", *VALUATION_COLUMNS)
        .latest(events)
        .withColumns({"order_month": month_start("order_date"), "gmv": gmv()})
        .groupBy("buyer_id", *dimensions)
        .agg(F.count("*").alias("purchases"), total("gmv").alias("gmv"))
        .repartition(
            estimate_num_partitions(feed.sparkSession, feed.count() * len(levels)),
            "buyer_id",
        )
        .withColumn("level", F.explode(F.lit(levels)))
        .withColumns(masked_dimensions)
        .groupBy("buyer_id", "level", *dimensions)
        .agg(*sum_exprs)
        .groupBy("level", *dimensions)
        .agg(F.count("buyer_id").alias("buyers"), *sum_exprs)
        .select("level", *dimensions, "purchases", "buyers", "gmv")
    )

"""Audits of history tables, the two load modes, and the join used for revenue rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.functions.money import gmv, gmv_or_zero, zero_if_null, total
from tillbook.operators.joins import join_aggregate
from tillbook.operators.pairing import HAS_ITEM_KEY, ITEM_KEY
from tillbook.operators.sequences import with_previous
from tillbook.operators.spans import Axis, aggregate_active_spans
from tillbook.operators.state import StateView
from tillbook.plans.incremental import IncrementalJob
from tillbook.sources.exports import Sales
from tillbook.sources.feeds import (
    EXTRA,
    ITEM,
    PURCHASE,
    Events,
    Feed,
    filter_usable_events,
)

WATCHED_COLUMNS = {
    PURCHASE: ("buyer_id", "producer_id", "purchase_status"),
    ITEM: ("product_id", "item_quantity", "purchase_value"),
    EXTRA: ("subsidiary",),
}


def change_log(feed: Feed, rows: DataFrame) -> DataFrame:
    """Return a row for each audited column that changed since the purchase's previous event.

    Events with the same timestamp are deduplicated using the tie-breaker. Null and the empty
    string are distinct here, because an audit trail should show exactly what was sent.
    """
    audited_cols = WATCHED_COLUMNS[feed]
    selected_event = F.max(F.struct(*feed.attributes))
    deduplicated = (
        filter_usable_events(rows)
        .groupBy("purchase_id", F.col("transaction_datetime").alias("changed_at"))
        .agg(
            F.struct(
                *(selected_event[name].alias(name) for name in audited_cols)
            ).alias("value")
        )
    )
    stack_args = ", ".join(
        f"'{name}', string(previous_value.{name}), string(value.{name})"
        for name in audited_cols
    )
    unpivot_expr = (
        f"stack({len(audited_cols)}, {stack_args}) AS (attribute, old_value, new_value)"
    )
    return (
        with_previous(deduplicated, ["purchase_id"], "changed_at", "value")
        .filter("previous_value <> value")
        .selectExpr("purchase_id", "changed_at", "previous_at", unpivot_expr)
        .filter("NOT old_value <=> new_value")
        .select(
            "purchase_id",
            "attribute",
            "changed_at",
            "previous_at",
            "old_value",
            "new_value",
        )
    )


def find_invalid_intervals(versions: DataFrame) -> DataFrame:
    """Find purchases with inverted or overlapping validity intervals, or no current version."""
    start = F.col("valid_from")
    end = F.coalesce("valid_to", F.lit(date.max))
    is_nonempty = start < end
    preceding_window = (
        Window.partitionBy("purchase_id")
        .orderBy("valid_from", "valid_to")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = is_nonempty & (
        start < F.max(F.when(is_nonempty, end)).over(preceding_window)
    )
    return (
        versions.withColumn("overlapping", overlaps)
        .groupBy("purchase_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(end < start).alias("inverted"),
            (F.count_if("overlapping") > 0).alias("has_overlap"),
            (F.count_if("is_current") == 0).alias("lacks_current"),
        )
        .filter("inverted > 0 OR has_overlap OR lacks_current")
    )


def reconcile_closings(job: IncrementalJob, days: DayRange) -> DataFrame:
    """Reconcile each stored closing in `days` with the versions current after that day's load.

    The tables are written separately, so a nonzero `difference` indicates an interrupted run or
    missing files. Versions do not distinguish empty strings from null, so an empty subsidiary is
    normalized to null.
    """
    subsidiary = F.nullif("subsidiary", F.lit(""))
    load_axis = Axis("as_of_date", "closed_on")
    versions = job.history.read().withColumns(
        {"as_of_date": F.col("processing_date"), "subsidiary": subsidiary}
    )
    totals = aggregate_active_spans(
        versions,
        load_axis,
        F.lit(days.end),
        ["subsidiary"],
        {"held": F.col("item_gmv")},
    )
    closings = job.closings.read_days(days)
    return (
        totals.unionByName(
            closings.withColumn("subsidiary", subsidiary), allowMissingColumns=True
        )
        .filter(days.covers("as_of_date") & F.expr("NOT members <=> 0"))
        .groupBy("as_of_date", "subsidiary")
        .agg(
            zero_if_null(F.sum("members")).alias("purchases"),
            total("held").alias("history_gmv"),
            total("monthly_gmv").alias("closing_gmv"),
        )
        .withColumn("difference", F.col("closing_gmv") - F.col("history_gmv"))
    )


def load_mode_differences(events: Events) -> DataFrame:
    """Find purchases whose subsidiary, quantity or price differs between the two load modes.

    Replay uses the latest event, including nulls, and requires a purchase event. Incremental
    loading uses the latest non-null value by landing date, from any feed.
    """
    compared_cols = ("subsidiary", "item_quantity", "unit_price")
    view = StateView(*compared_cols)

    def get_last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col("landing_date"))).alias(
            name
        )

    states_by_mode = (
        view.fold(view.stack(events), "landing_date")
        .select("*", *view.values())
        .groupBy("purchase_id")
        .agg(
            view.state_where(F.lit(True)).alias("replay"),
            F.struct(*map(get_last_non_null, compared_cols)).alias("incremental"),
        )
    )
    return states_by_mode.filter("NOT replay <=> incremental").select(
        "purchase_id",
        F.when(F.isnull("replay"), "no_purchase_event")
        .otherwise("values_differ")
        .alias("reason"),
        F.col("replay.subsidiary").alias("replay_subsidiary"),
        F.col("incremental.subsidiary").alias("incremental_subsidiary"),
        gmv("replay.item_quantity", "replay.unit_price").alias("replay_gmv"),
        gmv_or_zero("incremental.item_quantity", "incremental.unit_price").alias(
            "incremental_gmv"
        ),
    )


def item_key_outcomes(sales: Sales) -> DataFrame:
    """Count purchases per order year that match one item, multiple items, or none (by reason)."""
    purchases = sales.purchases.groupBy(
        *ITEM_KEY, F.year("order_date").alias("order_year")
    ).agg(F.count("*").alias("purchases"), F.count("release_date").alias("released"))
    key_counts = (
        sales.items.filter(HAS_ITEM_KEY)
        .groupBy(*ITEM_KEY)
        .agg(F.count("*").alias("matches"))
    )
    id_counts = sales.items.groupBy("prod_item_id").agg(F.count("*").alias("same_id"))
    joined = join_aggregate(purchases, key_counts, ITEM_KEY, "left")
    joined = join_aggregate(joined, id_counts, ["prod_item_id"], "left")
    outcome = (
        F.when(~F.expr(HAS_ITEM_KEY), "null_key")
        .when(F.isnull("same_id"), "unknown_item")
        .when(F.isnull("matches"), "wrong_partition")
        .when(F.col("matches") == 1, "matched")
        .otherwise("multiple")
    )
    return joined.groupBy("order_year", outcome.alias("outcome")).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("released").alias("released"),
        F.sum(F.col("purchases") * zero_if_null("matches")).alias("pairs"),
    )

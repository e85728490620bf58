"""Checks for values that load without errors but distort the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import gmv, total
from tillbook.operators.state import StateView
from tillbook.sources.feeds import ITEM, Events
from tillbook.sources.schemas import Schema, conversions

LABELS = ["purchase_status", "subsidiary"]
# Columns present in both feeds, mapped to their (purchase feed, item feed) state attributes.
CROSS_FEED_COLUMNS = {
    "product_id": ("checkout_product_id", "product_id"),
    "prod_item_id": ("prod_item_id", "item_prod_item_id"),
}
_CONVERSION_ATTEMPT_TYPE = "struct<column_name: string, text: string, is_null: boolean>"


def conversion_losses(df: DataFrame, schema: Schema) -> DataFrame:
    """Count values that become null when `df` is conformed, per landing month and converted column.

    `blank` counts values that were already null or blank. `lost` counts non-blank values that
    failed to convert, and `example` is the lexicographically smallest of them.
    """
    source_columns = {name.lower() for name in df.columns}

    def build_attempt(name: str, converted: Column) -> Column:
        raw_text = (F.col(name) if name in source_columns else F.lit(None)).cast(
            "string"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.nullif(F.trim(raw_text), F.lit("")).alias("text"),
            converted.isNull().alias("is_null"),
        )

    attempts = [
        build_attempt(*conversion) for conversion in conversions(df, schema).items()
    ]
    attempts_array = F.array(attempts).cast(f"array<{_CONVERSION_ATTEMPT_TYPE}>")
    failed_value = F.when(F.col("is_null"), F.col("text"))
    return (
        df.select(
            month_start("landing_date").alias("landing_month"), F.inline(attempts_array)
        )
        .groupBy("landing_month", "column_name")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.isnull("text")).alias("blank"),
            F.count(failed_value).alias("lost"),
            F.min(failed_value).alias("example"),
        )
    )


def find_spelling_variants(events: Events) -> DataFrame:
    """Find current statuses and subsidiaries that are variants of a more frequent spelling.

    Variants differ only in case, accents or padding. Reports compare strings byte for byte, so
    they exclude these purchases or group them separately.
    """
    label_window = Window.partitionBy(
        "attribute", F.collate(F.trim("spelling"), "UNICODE_CI_AI")
    )
    most_frequent = F.first("spelling").over(
        label_window.orderBy(F.desc("purchases"), "spelling")
    )
    return (
        StateView(*LABELS, "item_quantity", "unit_price")
        .latest(events)
        .withColumn("gmv", gmv())
        .unpivot("gmv", LABELS, "attribute", "spelling")
        .filter(F.trim("spelling") != "")
        .groupBy("attribute", "spelling")
        .agg(F.count("*").alias("purchases"), total("gmv").alias("gmv"))
        .select(
            "attribute",
            "spelling",
            most_frequent.alias("usual_spelling"),
            "purchases",
            "gmv",
        )
        .filter("spelling <> usual_spelling")
    )


def find_feed_mismatches(events: Events) -> DataFrame:
    """Find purchases whose latest purchase and item events have different product or item IDs.

    GMV is based on the item feed, which may be stale when its event is older (`item_is_older`).
    """
    id_cols = [name for pair in CROSS_FEED_COLUMNS.values() for name in pair]
    view = StateView(
        *id_cols, "purchase_event_at", "item_event_at", "item_quantity", "unit_price"
    )
    comparisons = (
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(purchase_col).alias("in_purchase_feed"),
            F.col(item_col).alias("in_item_feed"),
        )
        for attribute, (purchase_col, item_col) in CROSS_FEED_COLUMNS.items()
    )
    return (
        view.latest(events)
        .select(
            "purchase_id",
            F.inline(F.array(*comparisons)),
            (F.col("item_event_at") < F.col("purchase_event_at")).alias(
                "item_is_older"
            ),
            gmv().alias("item_gmv"),
        )
        .filter("in_purchase_feed <> in_item_feed")
    )


def find_multi_item_purchases(events: Events) -> DataFrame:
    """Find purchases with more than one distinct item, and compute their GMV in two ways.

    Loads treat a new item as a replacement and book only the latest (`booked_gmv`). If the items
    were bought together, GMV is the sum of each item's latest value (`all_items_gmv`).
    """
    view = StateView("item_prod_item_id", "item_quantity", "unit_price", any_feed=True)
    item_state_df = view.fold(view.stack(events), F.col(f"{ITEM.name}.prod_item_id"))
    return (
        view.unpack(item_state_df, ITEM.name)
        .groupBy("purchase_id")
        .agg(
            F.count("item_prod_item_id").alias("items"),
            F.max_by(gmv(), ITEM.name).alias("booked_gmv"),
            total(F.when(F.isnotnull("item_prod_item_id"), gmv())).alias(
                "all_items_gmv"
            ),
        )
        .filter("items > 1")
    )

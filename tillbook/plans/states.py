"""Point-in-time views of all purchases, computed directly from the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.changes import ALL_ATTRIBUTES, BOOKING_ATTRIBUTES, change_hash
from tillbook.functions.money import gmv_or_zero
from tillbook.operators.state import ATTRIBUTE_SOURCES, StateView
from tillbook.plans.layouts import WIDE_PURCHASE
from tillbook.sources.feeds import Events
from tillbook.sources.schemas import select_as


def feed_states(events: Events, day: date) -> DataFrame:
    """Return one row per purchase with each feed's latest values and event time as of `day`."""
    return StateView(*ATTRIBUTE_SOURCES, any_feed=True).latest(events, day)


def wide_snapshot(events: Events, day: date) -> DataFrame:
    """Return all attributes and the change hash for each purchase in any feed as of `day`."""
    view = StateView(*ALL_ATTRIBUTES, "item_prod_item_id", any_feed=True)
    states = view.latest(events, day).withColumns(
        {
            "prod_item_id": F.coalesce("prod_item_id", "item_prod_item_id"),
            "item_gmv": gmv_or_zero(),
        }
    )
    return select_as(states, WIDE_PURCHASE).withColumn(
        "hash_diff", change_hash(ALL_ATTRIBUTES)
    )


def change_set(events: Events, old_date: date, new_date: date) -> DataFrame:
    """Return purchases that are new or have changed booking attributes, with their GMV delta."""

    def build_hash(side: str) -> Column:
        return F.when(
            F.isnotnull(side), change_hash([f"{side}.{a}" for a in BOOKING_ATTRIBUTES])
        )

    def compute_gmv(side: str) -> Column:
        return gmv_or_zero(f"{side}.item_quantity", f"{side}.unit_price")

    compared = StateView(*BOOKING_ATTRIBUTES).compare(events, old_date, new_date)
    return (
        # Most purchases are unchanged, so filter them out before hashing.
        compared.filter("NOT old <=> new")
        .select(
            "purchase_id",
            F.when(F.isnull("old"), "new").otherwise("changed").alias("change_type"),
            build_hash("old").alias("old_hash"),
            build_hash("new").alias("new_hash"),
            (compute_gmv("new") - compute_gmv("old")).alias("gmv_change"),
        )
        .filter("NOT old_hash <=> new_hash")
    )

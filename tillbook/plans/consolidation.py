"""Consolidation of purchases from the historical export and the event feeds into one table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import gmv
from tillbook.operators.joins import join_aggregate
from tillbook.operators.pairing import HAS_ITEM_KEY, ITEM_KEY
from tillbook.operators.state import StateView
from tillbook.plans.layouts import CONSOLIDATED_PURCHASE
from tillbook.plans.replay import BOOKED_VIEW
from tillbook.session import run_concurrently
from tillbook.sources.exports import PURCHASE_SCHEMA, Sales
from tillbook.sources.feeds import Events
from tillbook.sources.tables import Table, align_id_types

_VIEW = StateView(*BOOKED_VIEW.attributes, "order_date", "release_date")


class Consolidation:
    """Maintains `purchases` (one row per source and purchase_id) and the `set_aside` quarantine."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.purchases = Table(
            spark, f"{root}/purchases", CONSOLIDATED_PURCHASE, ["source"]
        )
        quarantine_schema = {**PURCHASE_SCHEMA, "source": "string"}
        self.set_aside = Table(
            spark, f"{root}/set_aside", quarantine_schema, ["source"]
        )

    def load(self, sales: Sales, events: Events) -> None:
        """Overwrite each source's partition, quarantining export rows with a null purchase_id."""
        feed_purchases = _VIEW.latest(align_id_types(events, [self.purchases]))
        writes = (
            (
                self.purchases,
                "export",
                _exported_purchases(sales).withColumn("item_gmv", gmv()),
            ),
            (self.purchases, "feed", feed_purchases.withColumn("item_gmv", gmv())),
            (self.set_aside, "export", sales.purchases.filter("purchase_id IS NULL")),
        )
        run_concurrently(
            self.spark,
            (partial(_overwrite_source_partition, *write) for write in writes),
        )


def _overwrite_source_partition(table: Table, source: str, rows: DataFrame) -> None:
    table.replace(rows.withColumn("source", F.lit(source)), [f"source={source}"])


def _exported_purchases(sales: Sales) -> DataFrame:
    purchases = _deduplicate_by_key(
        sales.purchases.filter("purchase_id IS NOT NULL"), ["purchase_id"]
    )
    items = _deduplicate_by_key(sales.items.filter(HAS_ITEM_KEY), ITEM_KEY)
    return join_aggregate(purchases, items, ITEM_KEY, "left").selectExpr(
        "*",
        "puritem_quantity AS item_quantity",
        "purchase_value AS unit_price",
        "NULL subsidiary",
    )


def _deduplicate_by_key(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the row with the greatest non-key values per key, since the export has no timestamps."""
    value_struct = F.struct(*(name for name in rows.columns if name not in key_cols))
    return (
        rows.groupBy(key_cols)
        .agg(F.max(value_struct).alias("row"))
        .select(*key_cols, "row.*")
    )

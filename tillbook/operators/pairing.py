"""Join purchases to their items on the composite item key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import gmv
from tillbook.operators.joins import join_aggregate

ITEM_KEY = ["prod_item_id", "prod_item_partition"]
HAS_ITEM_KEY = "prod_item_id IS NOT NULL AND prod_item_partition IS NOT NULL"


def pair_sales(
    purchases: DataFrame,
    items: DataFrame,
    purchase_group_cols: Sequence[Column | str],
    item_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return additive partial sums of `pairs`, `units`, `revenue` and `absolute_revenue`.

    Each purchase row counts once per item row with the same key. To avoid the fan-out of this
    many-to-many join, items are pre-aggregated by key so that each purchase matches one row.
    With `item_group_cols`, a key can have several aggregate rows, so purchases are first counted
    per key and `purchase_group_cols`, and the sums are multiplied by those counts.
    """
    amount = gmv("puritem_quantity", "purchase_value")
    measures = {
        "pairs": F.count("*"),
        "units": F.sum("puritem_quantity"),
        "revenue": F.sum(amount),
        "absolute_revenue": F.sum(F.abs(amount)),
    }
    keyed_purchases = purchases.filter(HAS_ITEM_KEY).select(
        *ITEM_KEY, *purchase_group_cols
    )
    if item_group_cols:
        keyed_purchases = keyed_purchases.groupBy(keyed_purchases.columns).agg(
            F.count("*").alias("times")
        )
    else:
        keyed_purchases = keyed_purchases.withColumn("times", F.lit(1))
    item_totals = (
        items.filter(HAS_ITEM_KEY)
        .groupBy(*ITEM_KEY, *item_group_cols)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        join_aggregate(keyed_purchases, item_totals, ITEM_KEY)
        .withColumns({name: F.col(name) * F.col("times") for name in measures})
        .drop("times", *ITEM_KEY)
    )

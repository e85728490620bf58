"""Outlier detection for unit prices, based on each product's median price."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT_TYPE
from tillbook.operators.joins import join_aggregate
from tillbook.operators.running import exact_quantiles


def find_price_outliers(
    states: DataFrame, factor: int = 5, min_prices: int = 5
) -> DataFrame:
    """Find prices that are non-positive or over `factor` times above or below the product median.

    Only products with at least `min_prices` positive prices are checked. `excess_gmv` is the
    purchase's GMV minus its GMV at the median price. `states` is scanned twice.
    """
    price = F.col("unit_price")
    median = F.col("median_price")
    priced = states.filter("product_id IS NOT NULL AND unit_price IS NOT NULL")
    median_prices = exact_quantiles(
        priced.filter(price > 0),
        ["product_id"],
        "unit_price",
        {"median_price": Fraction(1, 2)},
    ).filter(F.col("size") >= min_prices)
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price > median * factor, "high")
        .when(price * factor < median, "low")
    )
    return (
        join_aggregate(priced, median_prices, ["product_id"])
        .select(
            "purchase_id",
            "product_id",
            "unit_price",
            "median_price",
            reason.alias("reason"),
            (F.col("item_quantity") * (price - median))
            .cast(AMOUNT_TYPE)
            .alias("excess_gmv"),
        )
        .filter("reason IS NOT NULL")
    )

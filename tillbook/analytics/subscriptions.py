"""Subscription analytics on the relational export. Renewals are identified by a shared item key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.pairing import HAS_ITEM_KEY, ITEM_KEY


def retention(purchases: DataFrame) -> DataFrame:
    """Compute subscription retention by cohort (month of first payment) and payment number.

    An item ordered on two or more days is a subscription, and each order date is one payment.
    Purchases are aggregated by item and date first, so each item's window partition has at most
    one row per calendar day.
    """
    item_window = Window.partitionBy(*ITEM_KEY)
    cohort_window = Window.partitionBy("cohort_month")
    payments = (
        purchases.filter(f"{HAS_ITEM_KEY} AND order_date IS NOT NULL")
        .groupBy(*ITEM_KEY, "order_date")
        .agg(F.bool_or(F.isnotnull("release_date")).alias("is_released"))
        .select(
            "is_released",
            F.trunc(F.min("order_date").over(item_window), "month").alias(
                "cohort_month"
            ),
            F.row_number()
            .over(item_window.orderBy("order_date"))
            .alias("payment_number"),
            F.count("*").over(item_window).alias("payments"),
        )
    )
    cohort_size = F.max("reached").over(cohort_window)
    return (
        payments.filter("payments >= 2")
        .groupBy("cohort_month", "payment_number")
        .agg(F.count("*").alias("reached"), F.count_if("is_released").alias("released"))
        .select(
            "cohort_month",
            "payment_number",
            cohort_size.alias("cohort_subscriptions"),
            "reached",
            "released",
            (F.col("reached") / cohort_size).alias("retention"),
        )
    )

"""Revenue by producer, product and buyer cohort, computed from the relational export.

Revenue is *released* once the purchase has a release_date. Ranking ties are broken by id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import total
from tillbook.operators.joins import join_aggregate
from tillbook.operators.pairing import pair_sales
from tillbook.operators.running import running_totals
from tillbook.sources.exports import Sales
from tillbook.sources.workspace import materialize

# A producer gets the first tier whose threshold exceeds the cumulative revenue percentage of the
# producers ranked above it.
TIER_THRESHOLDS = {"A": 80, "B": 95}
LAST_TIER = "C"


def released(sales: Sales, *required_columns: str) -> DataFrame:
    """Return purchases where release_date and all `required_columns` are non-null."""
    purchases = sales.purchases
    for name in ("release_date", *required_columns):
        purchases = purchases.filter(F.isnotnull(name))
    return purchases


def by_revenue(tiebreaker: str) -> list[Column]:
    """Return sort keys: revenue descending, then `tiebreaker` ascending, both with nulls last."""
    return [F.desc_nulls_last("revenue"), F.asc_nulls_last(tiebreaker)]


def get_top_producers(sales: Sales, year: int, limit: int) -> DataFrame:
    """Return the top producers by released revenue from orders placed in `year`."""
    ordered_in_year = F.col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    return (
        pair_sales(
            released(sales).filter(ordered_in_year), sales.items, ["producer_id"]
        )
        .groupBy("producer_id")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(*by_revenue("producer_id"))
        .limit(limit)
    )


def aggregate_product_revenue(sales: Sales) -> DataFrame:
    """Sum released `pairs`, `units` and `revenue` per producer and product."""
    return (
        pair_sales(released(sales), sales.items, ["producer_id"], ["product_id"])
        .groupBy("producer_id", "product_id")
        .agg(*(F.sum(name).alias(name) for name in ("pairs", "units", "revenue")))
    )


def get_top_products(sales: Sales, limit: int) -> DataFrame:
    """Return each producer's top products by released revenue.

    Spark also applies the limit before the window shuffle, so large catalogues do not cause skew.
    """
    rank_window = Window.partitionBy("producer_id").orderBy(*by_revenue("product_id"))
    return (
        aggregate_product_revenue(sales)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .select("producer_id", "product_id", "revenue")
        .orderBy(F.asc_nulls_last("producer_id"), *by_revenue("product_id"))
    )


def compute_product_shares(sales: Sales) -> DataFrame:
    """Return `aggregate_product_revenue` with each product's share of its producer's revenue.

    The share is null if the producer's revenue sums to 0.
    """
    product_revenue = materialize(aggregate_product_revenue(sales))
    producer_totals = product_revenue.groupBy("producer_id").agg(
        F.sum("revenue").alias("whole")
    )
    share = F.try_divide(F.col("revenue").cast("double"), F.col("whole").cast("double"))
    joined = join_aggregate(product_revenue, producer_totals, ["producer_id"])
    return joined.withColumn("producer_share", share).drop("whole")


def rank_producers_by_month(sales: Sales, limit: int) -> DataFrame:
    """Return each month's top producers with their prior-month rank, even if it exceeds `limit`."""
    revenue = _aggregate_producer_revenue(
        sales, "order_month", month_start("order_date")
    )
    ranked = running_totals(
        revenue, ["order_month"], by_revenue("producer_id"), {"position": F.lit(1)}
    )
    ranking = F.struct(
        "order_month", F.col("position").cast("int").alias("position"), "revenue"
    )
    lagged = F.lag(ranking).over(
        Window.partitionBy("producer_id").orderBy("order_month")
    )
    previous_ranking = F.when(
        lagged["order_month"] == F.add_months("order_month", -1), lagged
    )
    return (
        ranked.withColumn("previous", previous_ranking)
        .filter(F.col("position") <= limit)
        .select(
            "order_month",
            "producer_id",
            F.col("position").cast("int"),
            "revenue",
            F.col("previous.position").alias("previous_position"),
            F.col("previous.revenue").alias("previous_revenue"),
        )
    )


def compute_revenue_concentration(sales: Sales) -> DataFrame:
    """Compute the yearly rank, cumulative share and ABC tier of producers with positive revenue."""
    revenue = _aggregate_producer_revenue(
        sales, "order_year", F.year("order_date")
    ).filter("revenue > 0")
    measures = {"position": F.lit(1), "held": F.col("revenue")}
    ranked = running_totals(
        revenue, ["order_year"], by_revenue("producer_id"), measures
    )
    cumulative_revenue = F.col("held")
    year_total = F.col("held_total")
    tier_exprs = (
        F.when(
            (cumulative_revenue - F.col("revenue")) * 100 < year_total * threshold_pct,
            tier,
        )
        for tier, threshold_pct in TIER_THRESHOLDS.items()
    )
    return ranked.select(
        "order_year",
        "producer_id",
        "position",
        "revenue",
        (cumulative_revenue.cast("double") / year_total.cast("double")).alias(
            "cumulative_share"
        ),
        F.coalesce(*tier_exprs, F.lit(LAST_TIER)).alias("tier"),
    )


def compute_unreleased_aging(sales: Sales, as_of_dates: Sequence[date]) -> DataFrame:
    """Compute each producer's ordered but unreleased revenue as of each date, by age bucket."""
    as_of = F.col("as_of_date")
    is_unreleased = F.isnull("release_date") | (F.col("release_date") > as_of)
    unreleased = sales.purchases.withColumn(
        "as_of_date", F.explode(F.lit(list(as_of_dates)))
    ).filter((F.col("order_date") <= as_of) & is_unreleased)
    age_days = F.datediff(as_of, "order_date")
    amount = F.col("revenue")
    return (
        pair_sales(unreleased, sales.items, ["as_of_date", "producer_id", "order_date"])
        .groupBy("as_of_date", "producer_id")
        .agg(
            F.sum("pairs").alias("open_pairs"),
            total(F.when(age_days <= 7, amount)).alias("amount_0_7"),
            total(F.when(age_days.between(8, 30), amount)).alias("amount_8_30"),
            total(F.when(age_days > 30, amount)).alias("amount_over_30"),
            F.min("order_date").alias("oldest_order"),
        )
    )


def compute_cohort_revenue(sales: Sales) -> DataFrame:
    """Compute active buyers and released revenue by first-purchase month and months elapsed."""
    purchases = released(sales, "buyer_id", "order_date")
    buyer_months = (
        pair_sales(
            purchases,
            sales.items,
            ["buyer_id", month_start("order_date").alias("month")],
        )
        .groupBy("buyer_id", "month")
        .agg(total("revenue").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        buyer_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_buyers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            F.first("active_buyers").over(cohort_window).alias("cohort_buyers"),
            "active_buyers",
            "revenue",
            F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
        )
    )


def _aggregate_producer_revenue(
    sales: Sales, period_name: str, period_expr: Column
) -> DataFrame:
    purchases = released(sales, "producer_id", "order_date")
    return (
        pair_sales(
            purchases, sales.items, [period_expr.alias(period_name), "producer_id"]
        )
        .groupBy(period_name, "producer_id")
        .agg(total("revenue").alias("revenue"))
    )

"""Entry points that run each analytics query against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import buyers, gmv, revenue, sketches, statuses, subscriptions
from tillbook.days import ONE_DAY, DayRange
from tillbook.sources.exports import read_events, read_feed, read_sales
from tillbook.sources.feeds import ITEM, PURCHASE
from tillbook.sources.workspace import new_folder

YEAR_TO_DATE = DayRange(date(2023, 1, 1), date(2023, 7, 31))
BRIDGE_DAYS = DayRange(date(2023, 2, 28), date(2023, 7, 31))
YEAR_ENDS = tuple(date(year, 12, 31) for year in (2020, 2021, 2022))
MONTH_ENDS = tuple(date(2023, month + 1, 1) - ONE_DAY for month in range(1, 7))
WAIT_DAYS = (0, 1, 7, 30)
REVERSAL_DAYS = (7, 30)


def top_producers(
    spark: SparkSession, data_dir: str, year: int = 2021, limit: int = 50
) -> DataFrame:
    """Return the top producers by released revenue for `year`."""
    return revenue.get_top_producers(read_sales(spark, data_dir), year, limit)


def top_products_per_producer(
    spark: SparkSession, data_dir: str, limit: int = 2
) -> DataFrame:
    """Return each producer's top products by released revenue."""
    return revenue.get_top_products(read_sales(spark, data_dir), limit)


def revenue_by_producer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return released revenue per producer and product, with its share of the producer's total."""
    return revenue.compute_product_shares(read_sales(spark, data_dir))


def producer_monthly_ranking(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return each month's top producers, with their rank in the previous month."""
    return revenue.rank_producers_by_month(read_sales(spark, data_dir), limit)


def producer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue concentration across producers, with each producer's ABC tier."""
    return revenue.compute_revenue_concentration(read_sales(spark, data_dir))


def unreleased_revenue_aging(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = YEAR_ENDS
) -> DataFrame:
    """Return each producer's ordered but unreleased revenue as of each date, by age bucket."""
    return revenue.compute_unreleased_aging(read_sales(spark, data_dir), as_of_dates)


def buyer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer retention and revenue by cohort (month of first released purchase)."""
    return revenue.compute_cohort_revenue(read_sales(spark, data_dir))


def subscription_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription retention by monthly cohort and payment number."""
    return subscriptions.retention(read_sales(spark, data_dir).purchases)


def gmv_bridge(
    spark: SparkSession, data_dir: str, days: DayRange = BRIDGE_DAYS
) -> DataFrame:
    """Split each subsidiary's GMV change into new purchases, moves, quantity and price effects."""
    return gmv.compute_gmv_bridge(read_events(spark, data_dir), days.start, days.end)


def gmv_as_known(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = MONTH_ENDS,
    waits: Sequence[int] = WAIT_DAYS,
) -> DataFrame:
    """Return GMV snapshots (month-end by default), restated as late events arrive."""
    return gmv.compute_gmv_as_known(read_events(spark, data_dir), days, waits)


def gmv_at_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's GMV, quantity, price and subsidiary as of its first approval."""
    return gmv.compute_gmv_at_approval(read_events(spark, data_dir))


def gmv_running_totals(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_TO_DATE
) -> DataFrame:
    """Return approved GMV per order day and subsidiary, with month-to-date and seven-day totals."""
    return gmv.compute_running_totals(
        gmv.get_approved_orders(read_events(spark, data_dir)), days
    )


def gmv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of current GMV, purchases and buyers by month, subsidiary and status."""
    return gmv.build_gmv_cube(read_events(spark, data_dir))


def daily_status_balance(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_TO_DATE
) -> DataFrame:
    """Return the purchase count, GMV, entries and exits per day and status."""
    return statuses.compute_daily_balance(
        read_events(spark, data_dir, PURCHASE, ITEM), days
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and duration quantiles for each purchase status transition."""
    return statuses.transitions(read_feed(spark, data_dir, PURCHASE))


def refund_vintages(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = REVERSAL_DAYS
) -> DataFrame:
    """Return refunded or disputed GMV by approval month and time to reversal."""
    return statuses.compute_reversal_vintages(read_events(spark, data_dir), horizons)


def linked_buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of buyer accounts linked by purchases transferred between them."""
    return buyers.find_linked_buyer_groups(read_feed(spark, data_dir, PURCHASE))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct approved buyers per producer from stored sketches."""
    buyer_sketches = sketches.BuyerSketches(spark, new_folder(spark, "buyer-sketches"))
    buyer_sketches.add(read_feed(spark, data_dir, PURCHASE))
    return buyer_sketches.distinct_buyers()


def approx_gmv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of GMV per approved purchase, by order month and subsidiary."""
    return sketches.estimate_gmv_quantiles(
        gmv.get_approved_orders(read_events(spark, data_dir))
    )


def approx_frequent_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent producers in each month's purchase feed."""
    return sketches.estimate_frequent_producers(read_feed(spark, data_dir, PURCHASE))

"""Data quality queries that run against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import DayRange
from tillbook.operators.state import StateView
from tillbook.plans.history import HistoryTable
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.layouts import BOOKED_PURCHASE
from tillbook.plans.load import Output
from tillbook.plans.replay import ReplayJob, history_of_runs
from tillbook.quality import audits, deliveries, intake, prices, schedules, values
from tillbook.sources.exports import (
    read_events,
    read_run_requests,
    read_sales,
    read_table,
)
from tillbook.sources.feeds import ITEM, PURCHASE, union_feeds, filter_usable_events
from tillbook.sources.workspace import materialize, new_folder

CHECK_DAY = date(2023, 7, 31)
CHECKED_DAYS = DayRange(date(2023, 1, 1), CHECK_DAY)
OUT_OF_ORDER_RUNS = (
    date(2023, 7, 15),
    date(2023, 1, 20),
    date(2023, 2, 26),
    date(2023, 5, 31),
    date(2023, 7, 31),
    date(2023, 3, 31),
)


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events missing a key, timestamp or valid date, and count outcomes per day."""
    quarantine = intake.Quarantine(spark, new_folder(spark, "intake"))
    return quarantine.screen(read_events(spark, data_dir))


def feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feeds to the events used by any daily snapshot, and return those events."""
    events = read_events(spark, data_dir)
    compacted = intake.compact_feeds(spark, events, new_folder(spark, "compacted"))
    columns = [
        "purchase_id",
        "transaction_date",
        "transaction_datetime",
        "landing_date",
    ]
    return union_feeds(
        compacted, lambda _, df: filter_usable_events(df).select(*columns, "day_events")
    )


def feed_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate, redelivered, late and early events per feed and day."""
    return union_feeds(read_events(spark, data_dir), deliveries.delivery_profile)


def conflicting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a feed has conflicting events for the same purchase."""
    return union_feeds(read_events(spark, data_dir), deliveries.conflicts)


def incomplete_purchases(
    spark: SparkSession, data_dir: str, day: date = CHECK_DAY
) -> DataFrame:
    """Find purchases that are still missing from at least one feed."""
    return deliveries.find_incomplete_purchases(read_events(spark, data_dir), day)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute change for each purchase, with its old and new value."""
    return union_feeds(read_events(spark, data_dir), audits.change_log).drop("feed")


def history_interval_audit(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = OUT_OF_ORDER_RUNS
) -> DataFrame:
    """Find purchases with invalid history intervals after replaying `run_days` as ordered."""
    history = HistoryTable(
        spark, new_folder(spark, "history"), BOOKED_PURCHASE, ReplayJob.tracked
    )
    history.reset(history_of_runs(read_events(spark, data_dir), run_days))
    return audits.find_invalid_intervals(history.read())


def stale_replay_days(
    spark: SparkSession, data_dir: str, days: DayRange = CHECKED_DAYS
) -> DataFrame:
    """Find days that need a replay: those never requested or with late-arriving events."""
    requests_df = read_run_requests(spark, data_dir)
    return schedules.days_to_rerun(read_events(spark, data_dir), requests_df, days)


def irregular_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily partitions that incremental runs skipped, reloaded or loaded out of order."""
    requests_df = read_run_requests(spark, data_dir)
    return schedules.irregular_loads(read_events(spark, data_dir), requests_df)


def closing_tie_out(
    spark: SparkSession, data_dir: str, days: DayRange = CHECKED_DAYS
) -> DataFrame:
    """Run an incremental load, then reconcile each stored daily closing with the history table."""
    job = IncrementalJob(
        spark, new_folder(spark, "incremental"), [Output.HISTORY, Output.CLOSINGS]
    )
    job.run(read_events(spark, data_dir), days)
    return audits.reconcile_closings(job, days)


def replay_incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that are booked differently by a full replay and by incremental loads."""
    return audits.load_mode_differences(read_events(spark, data_dir))


def item_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases dropped or duplicated by the item join in the revenue rankings."""
    return audits.item_key_outcomes(read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current unit prices that are far from their product's median and distort GMV."""
    view = StateView("product_id", "item_quantity", "unit_price", any_feed=True)
    return prices.find_price_outliers(
        materialize(view.latest(read_events(spark, data_dir, ITEM)))
    )


def conformance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed type conversions in the schema-drifted item events, by month and column."""
    drifted_df = read_table(spark, data_dir, "drifted_item_events")
    return values.conversion_losses(drifted_df, ITEM.schema)


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of statuses and subsidiaries, with the GMV misreported for each."""
    return values.find_spelling_variants(read_events(spark, data_dir))


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose product or item ID differs between the purchase and item feeds."""
    return values.find_feed_mismatches(read_events(spark, data_dir, PURCHASE, ITEM))


def multi_item_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-item purchases and the GMV omitted by booking only the latest item."""
    return values.find_multi_item_purchases(read_events(spark, data_dir, ITEM))

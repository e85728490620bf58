"""Entry points that run the load jobs end to end on a data directory.

Each function takes a Spark session and the data directory, writes its tables to a new directory
under the shared checkpoint directory, and returns a result read from the stored tables.
"""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import ONE_DAY, DayRange
from tillbook.functions.changes import BOOKING_ATTRIBUTES
from tillbook.plans import catalog, reports, states
from tillbook.plans.consolidation import Consolidation
from tillbook.plans.erasure import erase_buyers
from tillbook.plans.event_history import EventHistory
from tillbook.plans.history import HistoryTable
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.layouts import BOOKED_PURCHASE, CLOSING, VALIDITY, WIDE_PURCHASE
from tillbook.plans.load import Output
from tillbook.plans.replay import ReplayJob, daily_snapshots
from tillbook.sources.bronze import DayFolders
from tillbook.sources.exports import (
    read_erasure_requests,
    read_events,
    read_run_requests,
    read_sales,
)
from tillbook.sources.feeds import ITEM, Events, filter_events, landing_span
from tillbook.sources.workspace import materialize, new_folder

LOAD_DAY = date(2023, 7, 15)
BACKFILL_DAYS = DayRange(date(2023, 1, 20), date(2023, 2, 28))
YEAR_TO_DATE = DayRange(date(2023, 1, 1), date(2023, 7, 31))
HALF_YEAR_END = date(2023, 6, 30)
WIDER_TRACKING_START = date(2023, 5, 1)
ITEMLESS_DAY = date(2023, 6, 20)
SKIPPED_DAY = date(2023, 7, 10)


def replay_daily_load(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Run the replay job for one day and return the history that it creates."""
    history = _run_replay_job(spark, data_dir, DayRange.single(day), *Output).history
    return history.read().select(*ReplayJob.snapshot_schema, "hash_diff", *VALIDITY)


def replay_backfill(
    spark: SparkSession, data_dir: str, days: DayRange = BACKFILL_DAYS
) -> DataFrame:
    """Backfill a date range with the replay job and return every day's full snapshot."""
    return _run_replay_job(spark, data_dir, days, *Output).snapshots.read()


def replay_history_close_only(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = YEAR_TO_DATE,
    merged_from: date = LOAD_DAY,
) -> DataFrame:
    """Return the daily replay history: a change closes a version and the next run inserts one.

    A first backfill creates the table, and a second merges in the days from `merged_from` onward.
    """
    job = ReplayJob(spark, new_folder(spark, "replay"), [Output.HISTORY])
    for batch_days in _split(days, merged_from):
        job.run(read_events(spark, data_dir), batch_days)
    return job.history.read().select(*ReplayJob.snapshot_schema, *VALIDITY)


def replay_monthly_gmv(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_TO_DATE
) -> DataFrame:
    """Return the replay closings: GMV per month and subsidiary, summed over daily snapshots."""
    return (
        _run_replay_job(spark, data_dir, days, Output.CLOSINGS)
        .closings.read()
        .select(*CLOSING)
    )


def snapshot_rerun(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY - ONE_DAY
) -> DataFrame:
    """Replay three days with the events landed by each, then rerun `day` with all late events."""
    events = read_events(spark, data_dir)
    root = new_folder(spark, "replay")
    outputs = [Output.SNAPSHOTS, Output.CLOSINGS]
    nightly_job = ReplayJob(spark, root, outputs, as_landed=True)
    nightly_job.run(events, DayRange(day - ONE_DAY, day + ONE_DAY))
    rerun_job = ReplayJob(spark, root, outputs, count_later_days=True)
    rerun_job.run(events, DayRange.single(day))
    return rerun_job.snapshots.read()


def report_history_counts(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_TO_DATE
) -> DataFrame:
    """Count the current and closed versions after daily replays."""
    return reports.history_counts(
        _run_replay_job(spark, data_dir, days, Output.HISTORY).history
    )


def report_gmv_by_subsidiary(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_TO_DATE
) -> DataFrame:
    """Return GMV per subsidiary across all daily replay closings and for the latest one."""
    return reports.gmv_by_subsidiary(
        _run_replay_job(spark, data_dir, days, Output.CLOSINGS).closings
    )


def incremental_load(
    spark: SparkSession, data_dir: str, second_run_from: date = LOAD_DAY
) -> DataFrame:
    """Land the feeds in daily folders, load them in two incremental runs and return the history."""
    bronze = DayFolders(spark, new_folder(spark, "bronze"))
    bronze.land(read_events(spark, data_dir))
    job = IncrementalJob(spark, new_folder(spark, "incremental"))
    for days in _split(bronze.span(), second_run_from):
        job.run_from_folders(bronze.root, days)
    key, *attrs = WIDE_PURCHASE
    return job.history.read().select(
        "processing_date", key, "transaction_date", *attrs, *VALIDITY
    )


def incremental_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's merged state of the purchases with that transaction_date."""
    return (
        _run_incremental_job(spark, data_dir, Output.SNAPSHOTS)
        .snapshots.read()
        .drop("processing_date")
    )


def incremental_monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV per month and subsidiary for every closing date, counting each purchase once."""
    return (
        _run_incremental_job(spark, data_dir, Output.CLOSINGS)
        .closings.read()
        .select(*CLOSING)
    )


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after its history write, restart it, and summarize each day's output."""
    events = read_events(spark, data_dir)
    job = IncrementalJob(spark, new_folder(spark, "incremental"))
    days = landing_span(events)
    if days is None:
        return reports.summarize_daily_loads(job, DayRange.single(LOAD_DAY)).filter(
            F.lit(False)
        )
    with closing(job.steps(events, days)) as steps:
        for output in steps:
            if output is Output.HISTORY:
                break
    job.run(events, days)
    return reports.summarize_daily_loads(job, days)


def incremental_catch_up(
    spark: SparkSession,
    data_dir: str,
    itemless: date = ITEMLESS_DAY,
    skipped: date = SKIPPED_DAY,
) -> DataFrame:
    """Backfill a day with late-arriving items and a skipped day, and return the corrections."""
    events = read_events(spark, data_dir)
    landing_date = F.col("landing_date")
    items = events[ITEM].filter(landing_date != itemless)
    on_time_events = filter_events({**events, ITEM: items}, landing_date != skipped)
    job = IncrementalJob(spark, new_folder(spark, "incremental"))
    job.run(on_time_events, _landing_days(events))
    is_affected = F.col("processing_date") >= min(itemless, skipped)
    before_df = materialize(job.history.read().filter(is_affected).drop("hash_diff"))
    for day in sorted((itemless, skipped)):
        job.catch_up(lambda _: events, DayRange.single(day))
    return reports.corrections(before_df, job.history.read().filter(is_affected))


def buyer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the buyer erasure requests and return the stored history and snapshots."""
    job = _run_incremental_job(spark, data_dir, Output.HISTORY, Output.SNAPSHOTS)
    erase_buyers(job, read_erasure_requests(spark, data_dir))
    key, *attrs = WIDE_PURCHASE
    columns = ["processing_date", key, "transaction_date", *attrs]
    history, snapshots = (
        table.read().select(F.lit(name).alias("stored_in"), *columns)
        for name, table in (("history", job.history), ("snapshot", job.snapshots))
    )
    return history.unionByName(snapshots).drop("item_gmv")


def consolidated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical export and the feeds into one deduplicated purchase table."""
    consolidation = Consolidation(spark, new_folder(spark, "consolidated"))
    consolidation.load(read_sales(spark, data_dir), read_events(spark, data_dir))
    return consolidation.purchases.read()


def published_history_reads(
    spark: SparkSession,
    data_dir: str,
    published_on: date = HALF_YEAR_END,
    rolled_back_to: date = LOAD_DAY,
) -> DataFrame:
    """Publish a view once and query it immediately, after later loads, and after a rollback."""
    events = read_events(spark, data_dir)
    database = _new_database()
    job = IncrementalJob(spark, new_folder(spark, "incremental"), [Output.HISTORY])
    landing_days = _landing_days(events)

    def snapshot_view(stage: str) -> DataFrame:
        monthly_df = catalog.monthly_versions(catalog.analysis_view(spark, database))
        return materialize(monthly_df.select(F.lit(stage).alias("stage"), "*"))

    job.run(events, DayRange(min(landing_days.start, published_on), published_on))
    catalog.publish(job, database)
    published_df = snapshot_view("published")
    if landing_days.end > published_on:
        job.run(events, DayRange(published_on + ONE_DAY, landing_days.end))
    loaded_df = snapshot_view("loaded")
    job.roll_back(rolled_back_to)
    return published_df.unionByName(loaded_df).unionByName(snapshot_view("rolled_back"))


def history_analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the incremental history to the catalog and read it through the analysis view."""
    return _publish_analysis_view(spark, data_dir).drop("created_at")


def daily_gmv_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV of current, approved purchases per day and subsidiary from the published view."""
    return catalog.approved_daily_gmv(_publish_analysis_view(spark, data_dir))


def gold_time_navigation(
    spark: SparkSession, data_dir: str, latest: date = YEAR_TO_DATE.end
) -> DataFrame:
    """Return each month's GMV at month-end close and as of `latest`, with the restatement."""
    events = read_events(spark, data_dir)
    job = IncrementalJob(spark, new_folder(spark, "incremental"), [Output.CLOSINGS])
    landing_days = _landing_days(events)
    job.run(events, DayRange(landing_days.start, max(landing_days.end, latest)))
    return reports.restatements(job.closings, latest)


def latest_feed_states(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Return the latest event per feed and purchase, to trace the lineage of snapshot values."""
    return states.feed_states(read_events(spark, data_dir), day)


def snapshot_full_hashed(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Return the wide state of every purchase in any feed, with its ten-attribute change hash."""
    return states.wide_snapshot(read_events(spark, data_dir), day)


def changed_purchases(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Return purchases that are new on `day` or whose change hash differs from the day before."""
    return states.change_set(read_events(spark, data_dir), day - ONE_DAY, day)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full, gap-free SCD Type 2 history from all events."""
    return (
        _rebuild_history(spark, data_dir)
        .read()
        .select(*BOOKED_PURCHASE, "hash_diff", *VALIDITY)
    )


def history_as_of(
    spark: SparkSession, data_dir: str, day: date = HALF_YEAR_END
) -> DataFrame:
    """Return the version of each purchase valid on `day` from the stored gap-free history."""
    versions = _rebuild_history(spark, data_dir).valid_on(day)
    return versions.select(*BOOKED_PURCHASE, "hash_diff", *VALIDITY)


def scd2_merge(
    spark: SparkSession, data_dir: str, merged_from: date = LOAD_DAY
) -> DataFrame:
    """Write an arrival-dated history, then merge in the landing days from `merged_from` onward."""
    events = read_events(spark, data_dir)
    job = _arrival_dated_job(spark)
    for days in _split(landing_span(events), merged_from):
        job.run(events, days)
    return job.history.read().select(*WIDE_PURCHASE, *VALIDITY)


def history_change_feed(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Return the versions closed and inserted by one day's load, to merge into a warehouse."""
    events = read_events(spark, data_dir)
    job = _arrival_dated_job(spark)
    job.run(events, _landing_days(events))
    changes = job.history.change_feed(DayRange.single(day))
    return changes.select("action", "load_day", *WIDE_PURCHASE, *VALIDITY)


def history_rollback(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Load all days into an arrival-dated history, then roll it back to its state after `day`."""
    events = read_events(spark, data_dir)
    job = _arrival_dated_job(spark)
    job.run(events, _landing_days(events))
    job.roll_back(day)
    return job.history.read().select(*WIDE_PURCHASE, *VALIDITY).drop("item_gmv")


def late_event_history_repair(
    spark: SparkSession, data_dir: str, through: date = HALF_YEAR_END
) -> DataFrame:
    """Build the history as of `through`, apply late-arriving events, and return the changes."""
    events = read_events(spark, data_dir)
    history = EventHistory(spark, new_folder(spark, "history"))
    history.rebuild(filter_events(events, F.col("landing_date") <= through), through)
    return history.repair(events, landed_after=through, through=through)


def history_tracking_migration(
    spark: SparkSession, data_dir: str, since: date = WIDER_TRACKING_START
) -> DataFrame:
    """Return a history migrated to also track buyer, producer and status from `since` onward."""
    events = read_events(spark, data_dir)
    path = new_folder(spark, "history")
    EventHistory(spark, path).rebuild(events, since - ONE_DAY)
    tracked = (*BOOKING_ATTRIBUTES, "buyer_id", "producer_id", "purchase_status")
    migrated = EventHistory(spark, path, tracked)
    migrated.extend(events, since)
    return migrated.table.read().select(
        "purchase_id", *migrated.view.attributes, *VALIDITY
    )


def _run_replay_job(
    spark: SparkSession, data_dir: str, days: DayRange, *outputs: Output
) -> ReplayJob:
    job = ReplayJob(spark, new_folder(spark, "replay"), outputs)
    job.run(read_events(spark, data_dir), days)
    return job


def _run_incremental_job(
    spark: SparkSession, data_dir: str, *outputs: Output
) -> IncrementalJob:
    events = read_events(spark, data_dir)
    job = IncrementalJob(spark, new_folder(spark, "incremental"), outputs)
    job.run(events, _landing_days(events))
    return job


def _rebuild_history(spark: SparkSession, data_dir: str) -> HistoryTable:
    history = EventHistory(spark, new_folder(spark, "history"))
    history.rebuild(read_events(spark, data_dir))
    return history.table


def _new_database() -> str:
    return f"tillbook_{uuid.uuid4().hex}"


def _publish_analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    database = _new_database()
    catalog.publish(_run_incremental_job(spark, data_dir, Output.HISTORY), database)
    return catalog.analysis_view(spark, database)


def _arrival_dated_job(spark: SparkSession) -> IncrementalJob:
    root = new_folder(spark, "incremental")
    return IncrementalJob(spark, root, [Output.HISTORY], dated_by_arrival=True)


def _landing_days(events: Events) -> DayRange:
    """Return the landing date range. Empty feeds get an arbitrary day, producing empty tables."""
    return landing_span(events) or DayRange.single(LOAD_DAY)


def _split(days: DayRange | None, second_start: date) -> list[DayRange]:
    if days is None:
        return []
    if not days.start < second_start <= days.end:
        return [days]
    return [
        DayRange(days.start, second_start - ONE_DAY),
        DayRange(second_start, days.end),
    ]

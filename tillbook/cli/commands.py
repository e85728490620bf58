"""Subcommand handlers. Their docstrings are used as the CLI help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.changes import BOOKING_ATTRIBUTES
from tillbook.plans import catalog, reports
from tillbook.plans.consolidation import Consolidation
from tillbook.plans.erasure import erase_buyers
from tillbook.plans.event_history import EventHistory
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.load import Output
from tillbook.plans.replay import ReplayJob
from tillbook.plans.requests import run_incremental_requests, run_requests
from tillbook.quality.audits import find_invalid_intervals, reconcile_closings
from tillbook.quality.intake import Quarantine, compact_feeds
from tillbook.registry import LOAD_JOBS, QUERIES, STREAM_JOBS, query_options
from tillbook.sources.bronze import DayFolders
from tillbook.sources.exports import (
    register_source_views,
    read_erasure_requests,
    read_events,
    read_run_requests,
    read_sales,
)
from tillbook.sources.feeds import Events
from tillbook.sources.streams import stream_day_folders


def land(spark: SparkSession, args: Namespace) -> None:
    """Write the three feeds to daily bronze partitions."""
    DayFolders(spark, args.bronze).land(read_events(spark, args.data_dir))


def screen(spark: SparkSession, args: Namespace) -> None:
    """Split the feeds into accepted and quarantined events."""
    _save_or_show(Quarantine(spark, args.output).screen(_events(spark, args)), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a smaller data folder that replays to the same snapshots."""
    compact_feeds(spark, _events(spark, args), args.output)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay all events for yesterday, one day or an inclusive range."""
    outputs = [Output.SNAPSHOTS, Output.CLOSINGS] if args.skip_history else Output
    job = ReplayJob(spark, args.output, outputs, args.count_later_days, args.as_landed)
    job.run(_events(spark, args), args.days)
    if args.facts:
        job.load_facts(args.days)
    if args.publish:
        catalog.publish(job, args.publish)


def requests(spark: SparkSession, args: Namespace) -> None:
    """Execute all run requests for a job from the scheduler's log."""
    events = read_events(spark, args.data_dir)
    request_log = read_run_requests(spark, args.data_dir)
    execute_requests = (
        run_requests if args.job == ReplayJob.name else run_incremental_requests
    )
    execute_requests(LOAD_JOBS[args.job](spark, args.output), events, request_log)


def incremental(spark: SparkSession, args: Namespace) -> None:
    """Merge the daily partitions in a date range into the stored history.

    Backfilling a skipped or changed day also updates all later days.
    """
    job = IncrementalJob(spark, args.output, dated_by_arrival=args.dated_by_arrival)
    days = job.with_missed_days(args.days) if args.catch_up else args.days
    job.run_from_folders(args.bronze, days)
    if args.publish:
        catalog.publish(job, args.publish)


def check(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the incremental job's closings for a date range reconcile with its history."""
    mismatches = reconcile_closings(
        IncrementalJob(spark, args.output), args.days
    ).filter("difference <> 0")
    if not mismatches.isEmpty():
        _save_or_show(mismatches, args)
        raise SystemExit("The closings differ from the history.")
    print("The closings agree with the history.")


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back the incremental job's tables to their state after a given day."""
    IncrementalJob(spark, args.output).roll_back(args.day)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Remove the buyers in erasure_requests from a load job's history and snapshots."""
    job = LOAD_JOBS[args.job](spark, args.output)
    if not (job.history.exists() or job.snapshots.exists()):
        raise SystemExit(f"{args.output} holds neither a history nor snapshots.")
    erase_buyers(job, read_erasure_requests(spark, args.data_dir))


def audit(spark: SparkSession, args: Namespace) -> None:
    """List purchases whose history intervals are inverted, overlapping or all closed."""
    if args.job == "gap-free":
        history = EventHistory(spark, f"{args.output}/event_history").table
    else:
        history = LOAD_JOBS[args.job](spark, args.output).history
    if not history.exists():
        raise SystemExit(f"{history.path} does not exist.")
    _save_or_show(find_invalid_intervals(history.read()), args)


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Load the historical sales export and the feeds into a single purchases table."""
    sales = read_sales(spark, args.data_dir)
    events = read_events(spark, args.data_dir)
    Consolidation(spark, args.output).load(sales, events)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gap-free history from all events."""
    _build_event_history(spark, args).rebuild(_events(spark, args), args.through)


def extend(spark: SparkSession, args: Namespace) -> None:
    """Add later days to the gap-free history, tracking the same attributes or a superset."""
    _build_event_history(spark, args).extend(
        _events(spark, args), args.since, args.through
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving events into the gap-free history and list the changed versions."""
    events = _events(spark, args)
    _save_or_show(
        _build_event_history(spark, args).repair(
            events, args.landed_after, args.through
        ),
        args,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the daily bronze partitions."""
    job = STREAM_JOBS[args.job](spark, args.output)
    streams = stream_day_folders(
        spark, args.bronze, *job.feeds, batch_bytes=args.batch_bytes
    )
    job.start(streams, args.every).awaitTermination()
    _save_or_show(job.result(), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the history and the closings of a load job, with their summaries."""
    job = LOAD_JOBS[args.job](spark, args.output)
    for title, table, summarize in (
        ("History", job.history, reports.history_counts),
        ("Monthly GMV", job.closings, reports.gmv_by_subsidiary),
    ):
        if table.exists():
            print(f"{title}:")
            table.read().show(args.rows, truncate=False)
            summarize(table).show(args.rows, truncate=False)
        else:
            print(f"{title}: {table.path} does not exist yet.")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    options = {option: getattr(args, option) for option in query_options(args.name)}
    _save_or_show(QUERIES[args.name](spark, args.data_dir, **options), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the input tables, a load job's tables, or both."""
    if args.data_dir:
        register_source_views(spark, args.data_dir)
    if args.output:
        catalog.register_temp_views(LOAD_JOBS[args.job](spark, args.output))
    _save_or_show(spark.sql(args.statement), args)


def _events(spark: SparkSession, args: Namespace) -> Events:
    folders = DayFolders(spark, args.feeds)
    partition_range = folders.span()
    return (
        read_events(spark, args.feeds)
        if partition_range is None
        else folders.read_events(partition_range)
    )


def _build_event_history(spark: SparkSession, args: Namespace) -> EventHistory:
    tracked_attributes = list(dict.fromkeys([*BOOKING_ATTRIBUTES, *args.also_track]))
    return EventHistory(
        spark,
        f"{args.output}/event_history",
        tracked_attributes if args.also_track else None,
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)

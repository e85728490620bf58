"""Entry points that run a streaming job over all available input in a data directory.

Each function starts its job from a new checkpoint. For a resumable job, instantiate it with your
own root directory or use the `stream` command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.streams import stream_events
from tillbook.sources.workspace import new_folder
from tillbook.streaming.activity import ChangeBursts, StatusWindows
from tillbook.streaming.ingest import CleanIngest
from tillbook.streaming.job import StreamJob
from tillbook.streaming.monitors import ApprovalItemMatch, MissingSubsidiaryAlerts
from tillbook.streaming.purchases import CurrentState, LiveHistory
from tillbook.streaming.totals import ApprovedDailyGmv, TopProducers


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated purchase events."""
    return _run_streaming_job(spark, data_dir, CleanIngest)


def stream_purchase_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each purchase."""
    return _run_streaming_job(spark, data_dir, CurrentState)


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contiguous SCD Type 2 history, corrected for late-arriving events."""
    return _run_streaming_job(spark, data_dir, LiveHistory)


def stream_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved GMV per day and subsidiary, net of refunds, repricings and reassignments."""
    return _run_streaming_job(spark, data_dir, ApprovedDailyGmv)


def stream_top_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 producers by released revenue for the default order year."""
    return _run_streaming_job(spark, data_dir, TopProducers)


def stream_purchase_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals left-joined to their item events within 24 hours."""
    return _run_streaming_job(spark, data_dir, ApprovalItemMatch)


def stream_missing_subsidiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for purchases that were not assigned a subsidiary within 72 hours."""
    return _run_streaming_job(spark, data_dir, MissingSubsidiaryAlerts)


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and purchase counts per status over sliding 24-hour windows."""
    return _run_streaming_job(spark, data_dir, StatusWindows)


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect retry storms: bursts of changes to a single purchase in quick succession."""
    return _run_streaming_job(spark, data_dir, ChangeBursts)


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    job = job_type(spark, new_folder(spark, "stream"))
    job.catch_up(stream_events(spark, data_dir, *job.feeds))
    return job.result()

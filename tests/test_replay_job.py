"""Tests for the replay job across consecutive runs, reruns and interruptions."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import bag, read_job_tables, list_data_files, day, days, feeds
from tillbook.plans import reports
from tillbook.plans.load import Output
from tillbook.plans.replay import ReplayJob
from tillbook.sources.feeds import filter_events

FIRST = days("02-24", "02-26")
SECOND = days("02-27", "03-02")
BOTH = days("02-24", "03-02")


@pytest.fixture(scope="module")
def in_one_run(spark, messy_events, tmp_path_factory):
    job = ReplayJob(spark, str(tmp_path_factory.mktemp("whole")))
    job.run(messy_events, BOTH)
    return read_job_tables(job)


@pytest.fixture(scope="module")
def first_run(spark, messy_events, tmp_path_factory):
    root = tmp_path_factory.mktemp("first")
    ReplayJob(spark, str(root)).run(messy_events, FIRST)
    return root


@pytest.fixture
def job(spark, first_run, tmp_path):
    """Return a job that has already loaded the first date range."""
    shutil.copytree(first_run, tmp_path, dirs_exist_ok=True)
    return ReplayJob(spark, str(tmp_path))


def test_subsequent_run_does_not_rewrite_finalized_data(
    job, messy_events, in_one_run, tmp_path
):
    folders = ("snapshots", "closings", "history/is_current=false")
    finalized_files = [list_data_files(tmp_path / folder) for folder in folders]
    creation_times = bag(job.history.read(), "purchase_id", "valid_from", "created_at")

    job.run(messy_events, SECOND)

    assert read_job_tables(job) == in_one_run
    assert all(
        files and files <= list_data_files(tmp_path) for files in finalized_files
    )
    assert creation_times <= bag(
        job.history.read(), "purchase_id", "valid_from", "created_at"
    )


def test_restart_reprocesses_interrupted_run_with_latest_events(
    job, messy_events, in_one_run
):
    steps = job.steps(
        filter_events(messy_events, F.col("landing_date") <= day("02-27")), SECOND
    )
    assert next(steps) is Output.HISTORY
    steps.close()
    assert not job.runs.is_complete(job.runs.latest())

    job.run(messy_events, SECOND)

    assert read_job_tables(job) == in_one_run
    assert job.runs.is_complete(job.runs.latest())


def test_rerun_with_empty_input_clears_only_target_day(spark, job, tmp_path):
    before = read_job_tables(job)
    ReplayJob(spark, str(tmp_path), [Output.SNAPSHOTS, Output.CLOSINGS]).run(
        feeds(spark), days("02-25")
    )
    after = read_job_tables(job)

    def get_day_rows(date_str, rows):
        return {row[1:] for row in rows if row[0] == day(date_str)}

    for table in ("snapshots", "closings"):
        assert {row[0] for row in before[table]} == set(FIRST)
        for other_day in ("02-24", "02-26"):
            assert get_day_rows(other_day, after[table]) == get_day_rows(
                other_day, before[table]
            )
    assert not get_day_rows("02-25", after["snapshots"])
    # A closing sums the snapshots through its date, and only the previous day's snapshot remains.
    assert get_day_rows("02-25", after["closings"]) == get_day_rows(
        "02-24", before["closings"]
    )


@pytest.mark.parametrize("unwritten", ["store_totals", "store_snapshots"])
def test_closing_sums_snapshots_stored_by_failed_run(
    job, messy_events, monkeypatch, unwritten
):
    def fail_write(*_):
        raise ConnectionError("made-up failure")

    job = ReplayJob(job.spark, job.root, [Output.SNAPSHOTS, Output.CLOSINGS])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(job, unwritten, fail_write)
        job.run(
            filter_events(messy_events, F.expr("purchase_id % 2 = 0")),
            days("02-26", "02-27"),
        )
    job.run(messy_events, days("02-28"))

    totals_df = job.snapshots.read().groupBy("subsidiary").agg(F.sum("item_gmv"))
    assert bag(
        job.closings.read_days([day("02-28")]), "subsidiary", "monthly_gmv"
    ) == bag(totals_df)


def test_reports_are_empty_and_log_when_tables_are_missing(spark, tmp_path, caplog):
    job = ReplayJob(spark, str(tmp_path))
    assert reports.history_counts(job.history).isEmpty()
    assert reports.gmv_by_subsidiary(job.closings).isEmpty()
    assert caplog.text.count("does not exist yet") == 2

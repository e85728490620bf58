"""Tests for the incremental job across runs, reruns, rollbacks and failures."""

from __future__ import annotations

import shutil
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import (
    read_job_tables,
    list_data_files,
    day,
    days,
    event,
    feeds,
    collect_tuples,
)
from tillbook.functions.changes import ALL_ATTRIBUTES
from tillbook.operators.overlay import daily_updates, apply_updates
from tillbook.plans import catalog
from tillbook.plans.history import OutOfOrderLoadError
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.replay import ReplayJob
from tillbook.quality.audits import reconcile_closings
from tillbook.sources import files
from tillbook.sources.feeds import filter_events

FIRST = days("02-22", "02-26")
SECOND = days("02-27", "03-03")
BOTH = days("02-22", "03-03")


@pytest.fixture(scope="module")
def whole(spark, messy_events, tmp_path_factory):
    root = tmp_path_factory.mktemp("whole")
    job = IncrementalJob(spark, str(root))
    job.run(messy_events, BOTH)
    return root, read_job_tables(job)


@pytest.fixture(scope="module")
def first(spark, messy_events, tmp_path_factory):
    root = tmp_path_factory.mktemp("first")
    job = IncrementalJob(spark, str(root))
    job.run(messy_events, FIRST)
    return root, read_job_tables(job)


@pytest.fixture
def resume(spark, tmp_path):
    """Return a factory that creates a job on a copy of a previous run's tables."""

    def make_job(previous_run):
        shutil.copytree(previous_run[0], tmp_path, dirs_exist_ok=True)
        return IncrementalJob(spark, str(tmp_path))

    return make_job


def test_incremental_runs_match_single_run(
    resume, first, whole, messy_events, tmp_path
):
    job = resume(first)
    closed_version_files = list_data_files(tmp_path / "history/is_current=false")
    job.run(messy_events, SECOND)
    assert read_job_tables(job) == whole[1]
    assert closed_version_files and closed_version_files <= list_data_files(tmp_path)


@pytest.mark.parametrize("again", [FIRST, SECOND], ids=["older days", "newest days"])
def test_rerunning_loaded_days_is_idempotent(resume, whole, messy_events, again):
    job = resume(whole)
    job.run(messy_events, again)
    assert read_job_tables(job) == whole[1]


def test_rejects_out_of_order_load_with_changed_events(
    resume, whole, messy_events, tmp_path
):
    job = resume(whole)
    files_before = list_data_files(tmp_path)
    with pytest.raises(OutOfOrderLoadError):
        job.run(filter_events(messy_events, F.col("landing_date") < FIRST.end), FIRST)
    assert list_data_files(tmp_path) == files_before


def test_rolled_back_days_can_be_reloaded(resume, first, whole, messy_events, tmp_path):
    job = resume(whole)
    job.history.roll_back(FIRST.end)
    assert read_job_tables(job)["history"] == first[1]["history"]

    restored_files = list_data_files(tmp_path)
    job.history.roll_back(FIRST.end)
    assert list_data_files(tmp_path) == restored_files

    job.run(messy_events, SECOND)
    assert read_job_tables(job) == whole[1]


def test_restart_completes_partially_committed_merge(
    resume, first, whole, messy_events, monkeypatch
):
    job = resume(first)
    original_move = files.move

    def fail_on_current_partition(spark, path, target):
        if "is_current=true" in target:
            raise ConnectionError("made-up failure")
        original_move(spark, path, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", fail_on_current_partition)
        job.run(messy_events, SECOND)
    assert job.history.current().isEmpty()
    assert not job.runs.is_complete(job.runs.latest())
    assert job.with_missed_days(days("03-03")) == SECOND
    assert not reconcile_closings(job, FIRST).filter("difference <> 0").isEmpty()

    job.run(messy_events, SECOND)
    assert read_job_tables(job) == whole[1]


def test_every_version_is_stored_with_its_hash(resume, first, messy_events):
    job = resume(first)
    job.run(messy_events, SECOND)
    string_cols = (F.col(name).cast("string") for name in ALL_ATTRIBUTES)
    for stored_hash, *values in collect_tuples(
        job.history.read().select("hash_diff", *string_cols)
    ):
        assert (
            stored_hash
            == sha256("||".join(value or "" for value in values).encode()).hexdigest()
        )


def test_publish_is_idempotent(spark, resume, whole):
    job = resume(whole)
    for _ in range(2):
        catalog.publish(job, "published_twice")
    view_df = catalog.analysis_view(spark, "published_twice")
    assert (
        view_df.filter("created_at IS NOT NULL").count() == whole[1]["history"].total()
    )

    with pytest.raises(ValueError, match="is not the table at"):
        catalog.publish(IncrementalJob(spark, str(whole[0])), "published_twice")


def test_unversioned_updates_revert_next_day(spark, tmp_path):
    events = feeds(
        spark,
        purchases=[
            event(1, "2023-01-01", buyer_id=5),
            event(1, "2023-01-03", buyer_id=5),
        ],
        items=[event(1, "2023-01-06", price="9.00")],
        extras=[event(1, "2023-01-03", subsidiary="")],
    )
    spans_df = apply_updates(
        daily_updates(events), IncrementalJob(spark, str(tmp_path)).history.current()
    )
    assert sorted(
        collect_tuples(spans_df, "day", "is_version", "transaction_date", "subsidiary")
    ) == [
        (day("01-01"), True, day("01-01"), None),
        (day("01-03"), False, day("01-03"), ""),
        (day("01-04"), False, day("01-01"), None),
        (day("01-06"), True, day("01-01"), None),
    ]


def test_published_view_reflects_load_and_rollback(
    spark, resume, first, whole, messy_events
):
    job = resume(first)
    catalog.publish(job, "published_once")

    def count_view_rows():
        return catalog.analysis_view(spark, "published_once").count()

    assert count_view_rows() == first[1]["history"].total()
    IncrementalJob(spark, job.root).run(messy_events, SECOND)
    assert count_view_rows() == whole[1]["history"].total()
    IncrementalJob(spark, job.root).roll_back(FIRST.end)
    assert count_view_rows() == first[1]["history"].total()


def test_backfilling_skipped_day_reloads_later_days_even_after_failure(
    spark, resume, first, whole, messy_events, tmp_path, monkeypatch
):
    job, skipped_days = resume(first), days("02-27")
    initial_files = list_data_files(tmp_path / "snapshots") | list_data_files(
        tmp_path / "closings"
    )
    job.run(messy_events, days("02-28", "03-03"))

    def simulate_failure(*_):
        raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(IncrementalJob, "store_closings", simulate_failure)
        job.catch_up(lambda _: messy_events, skipped_days)
    job.catch_up(lambda _: messy_events, skipped_days)
    assert read_job_tables(job) == whole[1]
    assert initial_files <= list_data_files(tmp_path)

    history_files = list_data_files(tmp_path / "history")
    job.catch_up(lambda _: messy_events, skipped_days)
    assert (
        read_job_tables(job) == whole[1]
        and list_data_files(tmp_path / "history") == history_files
    )


def test_rejects_root_loaded_with_different_job_config(spark, first):
    with pytest.raises(ValueError, match="dated_by_arrival=False"):
        IncrementalJob(spark, str(first[0]), dated_by_arrival=True)
    with pytest.raises(ValueError, match="tables of the incremental job"):
        ReplayJob(spark, str(first[0]))

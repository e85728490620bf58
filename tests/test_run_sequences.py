"""Compare random sequences of runs, failures and rollbacks with a day-by-day reference model."""

from __future__ import annotations

import random
from contextlib import suppress
from datetime import time, timedelta
from itertools import count

import pytest

from tests import one_day_at_a_time as literal
from tests.messy_data import generate_messy_tables
from tests.support import bag, day, write_data_folder
from tillbook.days import ONE_DAY, DayRange
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.layouts import CLOSING
from tillbook.plans.replay import ReplayJob
from tillbook.sources import files
from tillbook.sources.exports import read_events
from tillbook.sources.tables import Table

# In the messy dataset, the week after this date has many events and crosses a month boundary.
START = day("06-26")


@pytest.fixture(params=[1, 2, 3])
def rng(request):
    return random.Random(request.param)


@pytest.fixture
def tables(rng):
    return generate_messy_tables(rng.randrange(1000), purchases=120)


@pytest.fixture
def events(spark, tables, tmp_path):
    return read_events(spark, write_data_folder(tmp_path, **tables))


@pytest.fixture
def with_restart(rng, monkeypatch):
    """Return a runner that randomly injects a partial write failure into a call and retries it."""

    def run_with_restart(func, *args):
        writes = count()
        fail_at = rng.randrange(5)
        real_replace = Table.replace
        real_move = files.move

        def flaky_move(spark, path, target):
            real_move(spark, path, target)
            if next(writes) == fail_at:
                raise ConnectionError("made-up failure")

        def flaky_replace(table, rows, partitions=()):
            if next(writes) != fail_at:
                return real_replace(table, rows, partitions)
            real_replace(
                table, rows.filter(f"hash({', '.join(table.partition_by)}) > 0")
            )
            raise ConnectionError("made-up failure")

        if rng.random() < 0.5:
            with monkeypatch.context() as patch, suppress(ConnectionError):
                patch.setattr(Table, "replace", flaky_replace)
                patch.setattr(files, "move", flaky_move)
                func(*args)
        func(*args)

    return run_with_restart


def assert_same_tables(job, model):
    state_cols = [
        name
        for name in job.snapshot_schema
        if name not in ("item_gmv", "processing_date")
    ]
    cols_by_table = {
        "history": [*state_cols, "valid_from", "valid_to"],
        "snapshots": state_cols,
    }
    for name in ("history", "snapshots", "closings"):
        cols = cols_by_table.get(name, CLOSING)
        select_exprs = (
            f"string({col}) AS {col}" if col.endswith("_id") else col for col in cols
        )
        assert bag(getattr(job, name).read().selectExpr(*select_exprs)) == model.rows(
            name, *cols
        )


def test_out_of_order_replays_match_reference(
    spark, rng, tables, events, with_restart, tmp_path
):
    job = ReplayJob(spark, str(tmp_path / "job"))
    model = literal.Replay()
    for offset in rng.sample(range(8), 4):
        start = START + timedelta(offset)
        run_days = DayRange(start, start + timedelta(rng.randrange(4)))
        with_restart(job.run, events, run_days)
        for run_day in run_days:
            model.load(tables, run_day)
    assert_same_tables(job, model)


def test_incremental_runs_with_overlaps_and_rollbacks_match_reference(
    spark, rng, tables, events, with_restart, tmp_path
):
    job = IncrementalJob(spark, str(tmp_path / "job"))
    loaded_through = START + ONE_DAY
    with_restart(job.run, events, DayRange(START, loaded_through))
    for step in ["ahead", *rng.sample(["ahead", "overlap", "back"], 3)]:
        if step == "back":
            loaded_through = max(START, loaded_through - timedelta(rng.randint(1, 3)))
            with_restart(job.roll_back, loaded_through)
        else:
            start = max(
                START,
                loaded_through + timedelta(1 if step == "ahead" else -rng.randrange(3)),
            )
            loaded_through += timedelta(rng.randint(1, 4))
            with_restart(job.run, events, DayRange(start, loaded_through))

    model = literal.Incremental()
    for run_day in DayRange(START, loaded_through):
        model.load(tables, run_day)
    assert_same_tables(job, model)

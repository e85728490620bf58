"""Scalability tests for task size, shuffle count and storage overhead."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from contextlib import closing
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    bag,
    read_job_tables,
    list_data_files,
    day,
    days,
    event,
    feeds,
    make_dataframe,
    settings,
    collect_tuples,
    write_data_folder,
)
from tillbook.analytics import gmv
from tillbook.operators.joins import split_by_possible_match
from tillbook.operators.overlay import daily_updates
from tillbook.operators.sizing import repartition_by_purchase
from tillbook.operators.versions import close_superseded
from tillbook.plans import queries
from tillbook.plans.erasure import erase_buyers
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.load import Output
from tillbook.plans.replay import ReplayJob
from tillbook.sources import files
from tillbook.sources.exports import RUN_REQUEST_SCHEMA
from tillbook.sources.feeds import ITEM
from tillbook.sources.schemas import conform
from tillbook.sources.streams import stream_events
from tillbook.sources.tables import Table
from tillbook.streaming.activity import StatusWindows

# 600 purchases across 7 products, all dated January 1.
PURCHASES = [event(key, "2023-01-01", buyer_id=key % 50) for key in range(600)]
ITEMS = [
    event(key, "2023-01-01", product_id=key % 7, price=f"{key}.00")
    for key in range(600)
]
FOUR_WEEKS = days("01-01", "01-28")
TASK_ROWS = 420


@pytest.fixture
def events(spark):
    return feeds(spark, PURCHASES, [*ITEMS, event(5, "2023-02-01", price="1.50")])


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("tillbook.operators.sizing.MAX_TASK_ROWS", TASK_ROWS)


def make_request_log(spark, job_name, *date_ranges):
    rows = [
        (i, job_name, datetime(2023, 3, 1 + i), *bounds)
        for i, bounds in enumerate(date_ranges)
    ]
    return make_dataframe(spark, RUN_REQUEST_SCHEMA, rows)


def assert_written_by_small_tasks(table_path):
    rows_per_task = Counter()
    for path in list_data_files(table_path):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == len(PURCHASES) * len(FOUR_WEEKS)
    assert max(rows_per_task.values()) <= 1.5 * TASK_ROWS


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame of each write, keyed by table name."""
    writes_by_table = defaultdict(list)
    original_writer = Table._writer

    def recording_writer(table, df):
        writes_by_table[table.path.split("/_staging")[0].rpartition("/")[2]].append(df)
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", recording_writer)
    return writes_by_table


def test_initial_history_load_uses_one_shuffle(spark, events, written, tmp_path):
    IncrementalJob(spark, str(tmp_path), [Output.HISTORY]).run(events, FOUR_WEEKS)
    assert [shuffles(get_executed_plan(df)) for df in written["history"]] == [1]


def generate_per_second_item_events(spark):
    """Generate item events for purchase 1 with quantity set to the seconds elapsed in the year."""
    df = spark.range(200_000).selectExpr(
        "1 AS purchase_id",
        "id AS item_quantity",
        "2 AS purchase_value",
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 0, 0, id) AS transaction_datetime",
        "'2023-01-01' AS transaction_date",
        "DATE '2023-01-03' AS landing_date",
    )
    return conform(df, ITEM.schema)


def test_only_hot_keys_are_reduced_before_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 9, nullif(id % 3, 0), 7) purchase_id", "id"
    )
    result_df = repartition_by_purchase(
        df, lambda hot_df: hot_df.dropDuplicates(["purchase_id"])
    )
    assert dict(collect_tuples(result_df.groupBy("purchase_id").count())) == {
        None: 3,
        1: 3,
        2: 3,
        7: 1,
    }


def test_daily_updates_keep_latest_event_for_hot_key(spark):
    updates_df = daily_updates(
        {**feeds(spark), ITEM: generate_per_second_item_events(spark)}
    )
    assert collect_tuples(updates_df, "day", "item_quantity") == [
        (day("01-03"), 199_999)
    ]


@pytest.mark.parametrize("words", [1, 1000])
def test_split_by_possible_match_preserves_rows_and_matches(spark, monkeypatch, words):
    monkeypatch.setattr("tillbook.operators.joins.MAX_BROADCAST_ROWS", words)
    left_df = spark.range(2000).selectExpr("nullif(id, 0) id")
    right_df = spark.range(1, 2000, 100)
    candidates, unmatched = map(bag, split_by_possible_match(left_df, right_df, "id"))
    assert candidates + unmatched == bag(left_df)
    assert bag(right_df) <= candidates and candidates.total() < 25 + 1000 / words


def test_erasure_does_not_shuffle_stored_rows(spark, written, tmp_path):
    monthly_events = [
        event(i, f"{2022 + i // 12}-{i % 12 + 1:02d}-01", buyer_id=1) for i in range(14)
    ]
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY, Output.SNAPSHOTS])
    job.run(feeds(spark, monthly_events), days("2022-01-01", "02-01"))
    erase_buyers(job, make_dataframe(spark, {"buyer_id": "bigint"}, [(1,)]))
    for name, table in (("history", job.history), ("snapshots", job.snapshots)):
        assert shuffles(get_executed_plan(written[name][-1])) == 0
        assert collect_tuples(table.read(), "buyer_id") == [(None,)] * 14


def test_snapshot_ids_are_cast_to_string_only_on_write(spark, written, tmp_path):
    events = feeds(
        spark, [event(1, "2023-01-02", landed="01-01"), event(2, "2023-01-02")]
    )
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY, Output.SNAPSHOTS])
    for run_date in ("01-01", "01-02"):
        job.run(events, days(run_date))
    assert {dict(df.dtypes)["purchase_id"] for df in written["snapshots"]} == {"bigint"}
    assert sorted(collect_tuples(job.snapshots.read(), "purchase_id")) == [
        ("1",),
        ("2",),
    ]


def test_cube_explodes_totals_after_shuffle_in_small_tasks(events, small_tasks):
    cube_df = gmv.build_gmv_cube(events)
    after_explode, before_explode = get_executed_plan(cube_df).split("Generate")
    assert shuffles(after_explode) == 1 and re.search(
        r"hashpartitioning\(buyer_id#\w+, 12\)", before_explode
    )
    counts = collect_tuples(cube_df, "level", "purchases", "buyers")
    assert sorted(counts) == [(level, 600, 50) for level in range(8)]


def test_snapshot_backfill_limits_rows_per_task(spark, events, small_tasks, tmp_path):
    job = ReplayJob(spark, str(tmp_path), [Output.SNAPSHOTS])
    job.run(events, FOUR_WEEKS)
    assert_written_by_small_tasks(job.snapshots.path)


def test_history_backfill_limits_rows_per_task(
    spark, events, small_tasks, written, tmp_path
):
    job = ReplayJob(spark, str(tmp_path), [Output.HISTORY])
    job.run(events, FOUR_WEEKS)
    row_counts = [
        pq.read_metadata(path).num_rows for path in list_data_files(job.history.path)
    ]
    assert sum(row_counts) == len(PURCHASES) and max(row_counts) <= TASK_ROWS / 2
    assert [shuffles(get_executed_plan(df)) for df in written["history"]] == [1]


def test_gmv_at_approval_uses_one_shuffle_and_no_join(events):
    plan = get_executed_plan(gmv.compute_gmv_at_approval(events))
    assert shuffles(plan) == 1 and "Join" not in plan


def test_gmv_at_approval_uses_first_approval_for_hot_key(spark):
    approvals = [
        event(1, f"2023-01-01 0{hour}:00", purchase_status="APROVADA")
        for hour in (2, 1)
    ]
    gmv_df = gmv.compute_gmv_at_approval(
        {**feeds(spark, approvals), ITEM: generate_per_second_item_events(spark)}
    )
    assert collect_tuples(gmv_df, "item_quantity", "approval_gmv", "current_gmv") == [
        (3600, 7200, 399_998)
    ]


def test_restart_does_not_shuffle_or_rewrite_versions(spark, events, written, tmp_path):
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY, Output.SNAPSHOTS])
    with closing(job.steps(events, FOUR_WEEKS)) as steps:
        assert next(steps) is Output.HISTORY
    job.run(events, FOUR_WEEKS)
    assert [shuffles(get_executed_plan(df)) for df in written["history"]] == [0]
    assert job.history.read().count() == job.snapshots.read().count() == 600


def test_merge_keeps_unaffected_versions_in_source_partitions(spark):
    def make_versions(ids_df, start):
        start_exprs = (
            f"DATE '{start}' AS {name}" for name in ("valid_from", "processing_date")
        )
        end_exprs = (f"date(NULL) AS {name}" for name in ("valid_to", "closed_on"))
        return ids_df.selectExpr("id AS purchase_id", *start_exprs, *end_exprs)

    stored_df = make_versions(spark.range(4000, numPartitions=4), "2023-01-01")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = close_superseded(
            stored_df, make_versions(spark.range(0, 4000, 1000), "2023-01-02")
        )
        rows = collect_tuples(
            merged_df.selectExpr(
                "valid_to", "purchase_id DIV 1000", "spark_partition_id()"
            )
        )
    assert [valid_to for valid_to, *_ in rows if valid_to] == [day("01-02")] * 4
    partition_pairs = {
        (source, target) for valid_to, source, target in rows if not valid_to
    }
    assert len(partition_pairs) == len({target for _, target in partition_pairs}) == 4


def test_overlay_does_not_reshuffle_updates(spark, events, small_tasks, tmp_path):
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY], dated_by_arrival=True)
    job.run(events, FOUR_WEEKS)
    price_updates = [event(key, "2023-02-01", price="1.50") for key in range(500, 2500)]
    spans_df = job.lay_over(
        daily_updates(feeds(spark, items=price_updates)), job.history.current()
    )
    assert shuffles(get_executed_plan(spans_df).partition("Union")[0]) == 0
    assert bag(spans_df, "day") == {(None,): 100, (day("02-01"),): 2000}
    assert spans_df.filter("buyer_id = purchase_id % 50").count() == 200


def test_status_windows_keep_one_state_row_per_event(spark, tmp_path):
    purchase_events = [
        *PURCHASES,
        *(event(key, "2023-01-01 01:00") for key in range(600)),
    ]
    input_dir = write_data_folder(tmp_path, purchase_events=purchase_events)
    job = StatusWindows(spark, str(tmp_path / "job"))
    query = job.start(stream_events(spark, input_dir, *job.feeds))
    query.awaitTermination()
    assert [state.numRowsUpdated for state in query.lastProgress.stateOperators] == [
        1200
    ]
    assert collect_tuples(job.result(), "events", "purchases") == [(1200, 600)] * 4


def test_hashes_stay_compressed_after_merge_and_rollback(spark, events, tmp_path):
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY])
    for date_range in (FOUR_WEEKS, days("02-01")):
        job.run(events, date_range)
    job.roll_back(FOUR_WEEKS.end)
    nonempty_metadata = [
        meta
        for meta in map(pq.read_metadata, list_data_files(job.history.path))
        if meta.num_rows
    ]
    hash_chunks = [
        meta.row_group(0).column(meta.schema.names.index("hash_diff"))
        for meta in nonempty_metadata
    ]
    assert sum(chunk.num_values for chunk in hash_chunks) == 600
    assert sum(chunk.total_compressed_size for chunk in hash_chunks) < 600 * 45


def test_mixed_span_lengths_do_not_skew_tasks(spark, small_tasks, tmp_path):
    purchase_events = [
        event(key, f"2023-01-{n:02d}") for key in range(300) for n in (1, *range(8, 15))
    ]
    job = ReplayJob(spark, str(tmp_path), [Output.SNAPSHOTS])
    job.run(feeds(spark, purchase_events), days("01-01", "01-14"))
    rows_per_task = Counter()
    for path in list_data_files(job.snapshots.path):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == 300 * 14
    assert max(rows_per_task.values()) <= 1.5 * TASK_ROWS


def test_restarted_initial_load_skips_prior_version_lookup(
    spark, events, written, tmp_path
):
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY, Output.SNAPSHOTS])
    date_range = days("01-01", "02-01")
    with closing(job.steps(events, date_range)) as steps:
        assert next(steps) is Output.HISTORY
    spans_df = job.lay_over(
        daily_updates(events), job.history.current_before(date_range.start)
    )
    assert shuffles(get_executed_plan(spans_df)) == 1
    job.run(events, date_range)
    assert "Join" not in get_executed_plan(written["snapshots"][-1])
    assert (job.history.read().count(), job.snapshots.read().count()) == (601, 600)
    assert job.history.current_before(date_range.end).count() == 600


def test_version_ids_are_cast_to_string_only_after_sort(
    spark, events, written, tmp_path
):
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY], dated_by_arrival=True)
    for date_range in (FOUR_WEEKS, days("02-01")):
        job.run(events, date_range)
    assert {dtype for name, dtype in written["history"][0].dtypes if "_id" in name} == {
        "bigint"
    }
    repriced_df = job.history.read().filter("purchase_id = '5'")
    assert bag(repriced_df, "buyer_id", "valid_to") == {
        ("5", day("02-01")): 1,
        ("5", None): 1,
    }


@pytest.mark.parametrize("stopped", [False, True])
def test_rollback_only_appends_to_earlier_months(
    spark, events, tmp_path, monkeypatch, stopped
):
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY])
    job.run(events, days("01-01", "02-01"))
    tables_before = read_job_tables(job)
    later_events = feeds(
        spark, items=[event(key, "2023-02-02", price="0.10") for key in (5, 6, 600)]
    )
    job.run(later_events, days("02-02"))
    january_files = list_data_files(
        tmp_path / "history/is_current=true/period=2023-01-01"
    )
    original_move = files.move

    def fail_after_january_move(spark, path, target):
        original_move(spark, path, target)
        if "period=2023-01-01" in target:
            raise ConnectionError("made-up failure")

    if stopped:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(files, "move", fail_after_january_move)
            job.roll_back(day("02-01"))
    job.roll_back(day("02-01"))
    assert read_job_tables(job) == tables_before
    assert january_files and january_files <= list_data_files(job.history.path)

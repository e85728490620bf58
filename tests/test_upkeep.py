"""Tests for which data merges, buyer erasure and consolidation rewrite or preserve."""

from __future__ import annotations
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    bag,
    list_data_files,
    day,
    days,
    event,
    feeds,
    make_dataframe,
    rows_written,
    collect_tuples,
)
from tillbook.functions.changes import ALL_ATTRIBUTES, change_hash
from tillbook.plans.consolidation import Consolidation
from tillbook.plans.erasure import erase_buyers
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.load import Output
from tillbook.plans.replay import BOOKED_VIEW, ReplayJob
from tillbook.sources import files
from tillbook.sources.exports import PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA, Sales
from tillbook.sources.feeds import PURCHASE
from tillbook.sources.ids import ids_as_text

# 100 purchases per month for three months, each with a distinct buyer.
QUARTER_EVENTS = [
    event(key, f"2023-0{key // 100}-10", buyer_id=key) for key in range(100, 400)
]


@pytest.mark.parametrize(
    ("job_type", "inserted"), [(IncrementalJob, 2), (ReplayJob, 1)]
)
def test_daily_run_writes_only_affected_months_once(
    spark, tmp_path, job_type, inserted
):
    purchases = [
        *QUARTER_EVENTS,
        event(400, "2023-04-01"),
        event(300, "2023-04-01", buyer_id=300),
    ]
    events = feeds(spark, purchases, [event(200, "2023-04-01", price="9.00")])
    job = job_type(spark, str(tmp_path), [Output.HISTORY])
    job.run(events, days("01-01", "03-31"))
    with rows_written() as row_counts:
        job.run(events, days("04-01"))
    assert row_counts == [100 + inserted]
    assert job.history.read().count() == 300 + inserted


def test_interrupted_erasure_resumes_and_preserves_unaffected_files(
    spark, tmp_path, monkeypatch
):
    job = IncrementalJob(spark, str(tmp_path), [Output.HISTORY, Output.SNAPSHOTS])
    job.run(
        feeds(spark, QUARTER_EVENTS, [event(200, "2023-02-11", price="9.00")]),
        days("01-10", "03-10"),
    )
    unaffected_files = {
        path for path in list_data_files(tmp_path) if "2023-02" not in str(path)
    }
    history_before = bag(job.history.read().drop("buyer_id", "hash_diff"))
    requests_df = make_dataframe(
        spark, {"buyer_id": "bigint"}, [(200,), (200,), (None,), (999,)]
    )
    real_move = files.move

    def failing_move(spark, path, target):
        if "is_current=false" in target:
            raise ConnectionError("made-up failure")
        real_move(spark, path, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", failing_move)
        erase_buyers(job, requests_df)
    erase_buyers(job, requests_df)

    files_after = list_data_files(tmp_path)
    buyers = [
        row
        for path in files_after
        for row in collect_tuples(pq.ParquetFile(path).read(), "buyer_id")
    ]
    assert (len(buyers), buyers.count((None,)), buyers.count(("200",))) == (601, 3, 0)
    assert unaffected_files and unaffected_files <= files_after
    assert bag(job.history.read().drop("buyer_id", "hash_diff")) == history_before
    assert (
        job.history.read()
        .filter(F.col("hash_diff") != change_hash(ALL_ATTRIBUTES))
        .isEmpty()
    )
    erase_buyers(job, requests_df)
    assert list_data_files(tmp_path) == files_after


@pytest.mark.parametrize(
    ("job_type", "versions"),
    [
        (
            IncrementalJob,
            [("1", None), ("2", "8"), ("2", None), ("3", "9"), ("4", None)],
        ),
        (ReplayJob, [(1, None), (2, 8), (3, 9), (4, None)]),
    ],
)
def test_later_loads_do_not_restore_erased_buyer(spark, tmp_path, job_type, versions):
    purchases = [event(key, "2023-01-10", buyer_id=6 + key) for key in (1, 2, 3)]
    purchases += [event(key, "2023-01-11", buyer_id=7) for key in (1, 2, 4)]
    events = feeds(spark, purchases, [event(1, "2023-01-10", price="9.00")])
    outputs = [Output.HISTORY, Output.SNAPSHOTS]
    job = job_type(spark, str(tmp_path), outputs)
    job.run(events, days("01-10"))
    erase_buyers(job, make_dataframe(spark, {"buyer_id": "bigint"}, [(7,)]))

    job_type(spark, str(tmp_path), outputs).run(events, days("01-11"))

    assert bag(job.history.read(), "purchase_id", "buyer_id") == dict.fromkeys(
        versions, 1
    )
    latest_df = job.snapshots.read().filter(
        "transaction_date = '2023-01-11' AND purchase_id <> 3"
    )
    assert collect_tuples(latest_df, "buyer_id") == [(None,)] * 3


def test_consolidation_is_idempotent(spark, tmp_path):
    export_rows = [
        (1, 5, None, 9, 0),
        (1, 6, None, 9, 0),
        (2, 7, None, None, 0),
        (None, 8),
    ]
    sales = Sales(
        make_dataframe(spark, PURCHASE_SCHEMA, export_rows),
        make_dataframe(
            spark,
            PRODUCT_ITEM_SCHEMA,
            [(9, 0, 3, 2, Decimal(4)), (None, 0, 3, 1, Decimal(1))],
        ),
    )
    consolidation = Consolidation(spark, str(tmp_path))
    for _ in range(2):
        consolidation.load(sales, feeds(spark, [event(1, "2023-01-01", buyer_id=4)]))
    result = collect_tuples(
        consolidation.purchases.read(), "source", "purchase_id", "buyer_id", "item_gmv"
    )
    assert sorted(result) == [
        ("export", 1, 6, 8),
        ("export", 2, 7, None),
        ("feed", 1, 4, None),
    ]
    assert collect_tuples(consolidation.set_aside.read(), "buyer_id") == [(8,)]


def test_ids_cast_to_string_still_break_ties_numerically(spark):
    events = feeds(spark, [event(1, "2023-01-01", buyer_id=buyer) for buyer in (9, 10)])
    string_id_events = {**events, PURCHASE: ids_as_text(events[PURCHASE], ["buyer_id"])}
    assert collect_tuples(BOOKED_VIEW.latest(string_id_events), "buyer_id") == [("10",)]

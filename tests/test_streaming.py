"""Tests for streaming jobs under out-of-order arrival and failures, and for their upsert sink."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    event,
    make_dataframe,
    settings,
    sql,
    collect_tuples,
)
from tillbook.sources.feeds import PURCHASE
from tillbook.sources.streams import stream_events
from tillbook.sources.workspace import ScratchDir
from tillbook.streaming import expected_sql
from tillbook.streaming.activity import ChangeBursts, StatusWindows
from tillbook.streaming.ingest import CleanIngest
from tillbook.streaming.job import Batch
from tillbook.streaming.monitors import ApprovalItemMatch, MissingSubsidiaryAlerts
from tillbook.streaming.purchases import CurrentState, LiveHistory
from tillbook.streaming.totals import ApprovedDailyGmv, TopProducers
from tillbook.streaming.upserts import PAGE_ROWS, UpsertTable

EXPECTED_SQL = {
    CleanIngest: expected_sql.STREAM_BRONZE_INGEST,
    CurrentState: expected_sql.STREAM_PURCHASE_STATE,
    LiveHistory: expected_sql.STREAM_SCD2_HISTORY,
    ApprovedDailyGmv: expected_sql.STREAM_DAILY_GMV,
    TopProducers: expected_sql.STREAM_TOP_PRODUCERS,
    ApprovalItemMatch: expected_sql.STREAM_PURCHASE_ITEM_MATCH,
    MissingSubsidiaryAlerts: expected_sql.STREAM_MISSING_SUBSIDIARY,
    StatusWindows: expected_sql.STREAM_STATUS_WINDOWS,
    ChangeBursts: expected_sql.STREAM_CHANGE_BURSTS,
}
AMOUNT_SCHEMA = {"purchase_id": "bigint", "amount": "bigint"}


@pytest.mark.parametrize("job_type", EXPECTED_SQL)
def test_result_is_unaffected_by_arrival_order_and_batch_retry(
    spark, messy_events, messy_dir, tmp_path, job_type
):
    class FailBeforeCommitJob(job_type):
        def apply(self, batch):
            super().apply(batch)
            raise ConnectionError("made-up failure")

    def publish_events(condition):
        for feed in job_type.feeds:
            events_df = messy_events[feed].filter(condition)
            events_df.write.parquet(f"{source_dir}/{feed.table}.parquet", mode="append")
        return stream_events(spark, source_dir, *job_type.feeds)

    root = str(tmp_path / "job")
    source_dir = str(tmp_path / "inbox")
    in_first_batch = (
        F.xxhash64("purchase_id", "transaction_datetime", "landing_date") > 0
    )

    job_type(spark, root).catch_up(publish_events(in_first_batch))
    streams = publish_events(~in_first_batch)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        FailBeforeCommitJob(spark, root).catch_up(streams)
    resumed_job = job_type(spark, root)
    resumed_job.catch_up(streams)

    assert_same_rows(resumed_job.result(), sql(messy_dir, EXPECTED_SQL[job_type]))


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    source_dir = tmp_path / "purchase_events.parquet"
    source_dir.mkdir()
    job = CleanIngest(spark, str(tmp_path / "job"))
    for key, mtime in ((1, time.time()), (2, time.time() - 400 * 86_400)):
        rows = [event(key, "2023-01-01"), event(key, "2023-01-01", transaction_date="")]
        pq.write_table(
            make_arrow_table(PURCHASE.schema, rows), source_dir / f"{key}.parquet"
        )
        os.utime(source_dir / f"{key}.parquet", (mtime, mtime))
        job.catch_up(stream_events(spark, str(tmp_path), PURCHASE))
    assert sorted(collect_tuples(job.result(), "purchase_id")) == [(1,), (2,)]
    quarantined = collect_tuples(
        job.quarantined(), "purchase_id", "transaction_date", "reason"
    )
    assert sorted(quarantined) == [(1, "", "no_date"), (2, "", "no_date")]


def test_totals_are_correct_after_compaction_and_batch_retry(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), AMOUNT_SCHEMA, ["purchase_id"], fold_every=2
    )
    batches = [[(1, 5), (2, 7), (2, 1)], [(1, -5), (3, 4)], [(2, 2)], [(1, 9), (3, -4)]]
    with ScratchDir(spark) as scratch:
        for batch_id in (0, 1, 2, 2, 3):
            batch = Batch(
                batch_id,
                make_dataframe(spark, AMOUNT_SCHEMA, batches[batch_id]),
                scratch,
            )
            table.add(batch, batch.rows, removed=F.col("amount") == 0)
    assert sorted(collect_tuples(table.read())) == [(1, 9), (2, 10)]
    input_folders = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_folders == {"000000000002-folded", "000000000003-changes"}


def test_small_batches_do_not_rewrite_large_base(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), AMOUNT_SCHEMA, fold_every=2)
    batches = [
        [(key, 1) for key in range(50_000)],
        [(1, -1)],
        [(2, 5)],
        [(3, -1)],
        [(3, 4)],
    ]
    with ScratchDir(spark) as scratch:
        for batch_id in (0, 1, 2, 3, 3, 4):
            batch = Batch(
                batch_id,
                make_dataframe(spark, AMOUNT_SCHEMA, batches[batch_id]),
                scratch,
            )
            table.add(batch, batch.rows, removed=F.col("amount") == 0)
    assert sorted(collect_tuples(table.read().filter("purchase_id < 4"))) == [
        (0, 1),
        (2, 6),
        (3, 4),
    ]
    input_folders = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_folders == {"000000000000-changes", "000000000004-joined"}


@pytest.mark.parametrize(
    "key", ["id", "'P-' || (1000000 + id)"], ids=["numbers", "text"]
)
def test_old_id_in_each_batch_does_not_widen_lookup_scan(spark, tmp_path, key):
    table = UpsertTable(spark, str(tmp_path), AMOUNT_SCHEMA, fold_every=4)
    base_size = 400_000

    def count_scanned_rows(plan):
        leaves = [
            plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())
        ]
        scans = (
            leaf
            for leaf in leaves
            if tmp_path.name in leaf.verboseStringWithOperatorId()
        )
        return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)

    with ScratchDir(spark) as scratch, settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        for batch_id in range(7):
            recent_df = spark.range(
                base_size + 100 * batch_id - 150 if batch_id else 0,
                base_size + 100 * batch_id,
            )
            ids_df = recent_df.union(
                spark.range(batch_id * 1000, batch_id * 1000 + bool(batch_id))
            )
            batch = Batch(
                batch_id,
                ids_df.selectExpr(f"{key} AS purchase_id", "1L AS amount"),
                scratch,
            )
            if batch_id:
                matched_df = table.lookup(batch, batch.rows)
                assert len(matched_df.collect()) == 51
                assert (
                    0
                    < count_scanned_rows(
                        matched_df._jdf.queryExecution().executedPlan()
                    )
                    < 4 * PAGE_ROWS
                )
            table.upsert(batch, batch.rows)

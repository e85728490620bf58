"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import day, days, settings
from tillbook.analytics import queries as analytics
from tillbook.operators.joins import join_aggregate
from tillbook.operators.state import StateView
from tillbook.operators.timeline import daily_timeline
from tillbook.plans.replay import BOOKED_VIEW, daily_snapshots
from tillbook.registry import QUERIES

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("conform_drifted_items", 0),
        ("snapshot_full_hashed", 1),
        ("changed_purchases", 1),
        ("incomplete_purchases", 1),
        ("gmv_bridge", 2),
        ("replay_incremental_reconciliation", 2),
        ("history_interval_audit", 1),
        ("daily_status_balance", 4),
    ],
)
def test_feeds_are_combined_without_joins_or_python_udfs(
    spark, messy_dir, plan, name, shuffles
):
    plan_text = plan(QUERIES[name](spark, messy_dir))
    assert plan_text.count("Exchange") == shuffles
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan_text)


@pytest.mark.parametrize(
    ("end", "shuffles"), [("01-01", 1), ("01-02", 2), ("12-31", 2)]
)
def test_longer_replay_adds_no_scans_or_shuffles(messy_events, plan, end, shuffles):
    plan_text = plan(daily_timeline(messy_events, BOOKED_VIEW, day("01-01"), day(end)))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (3, shuffles)


@pytest.mark.parametrize(
    ("end", "shuffles"), [("01-02", 2), ("01-31", 3), ("12-31", 3)]
)
def test_snapshot_rows_are_generated_after_last_shuffle(
    messy_events, plan, end, shuffles
):
    plan_text = plan(daily_snapshots(messy_events, days("01-01", end)))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (3, shuffles)
    assert plan_text.index("sequence(day") < plan_text.index("Exchange")


def test_state_view_prunes_unused_columns(messy_events, plan):
    plan_text = plan(StateView("buyer_id").latest(messy_events), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == [
        "purchase_id",
        "buyer_id",
        "transaction_datetime",
        "transaction_date",
    ]
    assert "partial_max" in plan_text


def test_replay_date_filter_is_pushed_down_to_every_feed(messy_events, plan):
    plan_text = plan(daily_snapshots(messy_events, days("02-26")), "formatted")
    pushdown_pattern = (
        r"PushedFilters: .*LessThanOrEqual\(transaction_date,2023-02-26\)"
    )
    assert len(re.findall(pushdown_pattern, plan_text)) == 3


def test_rankings_push_down_filters_and_limits(spark, messy_dir, plan):
    producers_plan = plan(analytics.top_producers(spark, messy_dir), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2021-01-01\)", producers_plan
    )
    assert "TakeOrderedAndProject" in producers_plan
    products_plan = plan(analytics.top_products_per_producer(spark, messy_dir))
    assert re.search(r"WindowGroupLimit .* Partial", products_plan)


def test_producer_ranking_shuffles_purchases_once(spark, messy_dir, plan):
    with settings(spark, NO_BROADCASTS):
        assert plan(analytics.top_producers(spark, messy_dir)).count("Exchange") == 4


def test_join_aggregate_splits_skewed_partition(spark, plan):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("payload"),
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, {**NO_BROADCASTS, **low_skew_thresholds}):
        joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        result_df = (
            joined_df.groupBy("key")
            .agg(F.max("payload"), F.max("count"))
            .filter("key >= 0")
        )
        assert len(result_df.collect()) == 40_001
        assert "skew=true" in plan(result_df)


def get_input_folders(df):
    return {path.split("/")[-2] for path in df.inputFiles()}


def test_single_day_read_scans_one_partition(spark, messy_dir):
    assert get_input_folders(QUERIES["bronze_day_read"](spark, messy_dir)) == {"day=15"}


def test_restatements_scan_only_compared_closing_partitions(spark, messy_dir):
    month_ends = ("01-31", "02-28", "03-31", "04-30", "05-31", "06-30", "07-31")
    input_folders = get_input_folders(QUERIES["gold_time_navigation"](spark, messy_dir))
    assert input_folders == {f"as_of_date={day(month_end)}" for month_end in month_ends}


def test_approved_gmv_reads_current_partition_without_window(spark, messy_dir, plan):
    plan_text = plan(QUERIES["daily_gmv_approved"](spark, messy_dir), "formatted")
    assert re.search(r"PartitionFilters: .*is_current", plan_text)
    assert "Window" not in plan_text

"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import bag, day, make_dataframe, sql, collect_tuples
from tillbook.analytics import queries
from tillbook.analytics.sketches import BuyerSketches, estimate_frequent_producers
from tillbook.sources.feeds import PURCHASE
from tillbook.sources.sql_parts import FINAL_SNAPSHOT

DISTINCT_BUYERS_SQL = """
SELECT producer_id, date_trunc('month', transaction_datetime)::DATE AS month,
       count(DISTINCT buyer_id)
FROM purchase_events
WHERE purchase_status = 'APROVADA' AND producer_id IS NOT NULL AND buyer_id IS NOT NULL
  AND transaction_datetime IS NOT NULL
GROUP BY producer_id, ROLLUP (month)
"""


def test_distinct_buyer_estimates_are_within_five_percent(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    exact = {
        row[:2]: row[2] for row in collect_tuples(sql(data_dir, DISTINCT_BUYERS_SQL))
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_tuples(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_overlapping_batches_count_each_buyer_once(
    spark, messy_events, messy_dir, tmp_path
):
    sketches = BuyerSketches(spark, str(tmp_path / "sketches"))
    sketches.add(messy_events[PURCHASE].filter(F.col("landing_date") <= day("05-01")))
    sketches.add(messy_events[PURCHASE].filter(F.col("landing_date") >= day("02-27")))
    assert bag(sketches.distinct_buyers()) == bag(sql(messy_dir, DISTINCT_BUYERS_SQL))


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, mixed_dir):
    query = f"""
    WITH {FINAL_SNAPSHOT}
    SELECT date_trunc('month', order_date)::DATE, subsidiary, list(item_gmv) FROM snapshots
    WHERE purchase_status = 'APROVADA' AND order_date IS NOT NULL AND item_gmv IS NOT NULL
    GROUP BY ALL"""
    amounts_by_group = {
        row[:2]: row[2] for row in collect_tuples(sql(mixed_dir, query))
    }
    result = collect_tuples(queries.approx_gmv_quantiles(spark, mixed_dir))
    assert {row[:2] for row in result} == amounts_by_group.keys()
    for month, subsidiary, count, *estimates in result:
        amounts = amounts_by_group[month, subsidiary]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * count
            )


def test_finds_frequent_producers_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {
        -1: 10_000,
        -2: 300,
        -3: 149,
        **dict.fromkeys(range(19_551), 1),
        None: 500,
    }
    rows = [
        (producer, day("03-09"))
        for producer, count in counts.items()
        for _ in range(count)
    ]
    events_df = make_dataframe(
        spark, {"producer_id": "bigint", "landing_date": "date"}, rows
    )
    result = collect_tuples(estimate_frequent_producers(events_df))
    assert sorted(producer for _, producer, _, _ in result) == [-2, -1]
    for month, producer, estimate, event_count in result:
        assert (month, event_count) == (day("03-01"), 30_000)
        assert abs(estimate - counts[producer]) <= 150

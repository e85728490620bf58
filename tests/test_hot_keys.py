"""Data skew tests: results stay correct and work stays bounded when one key dominates the rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from itertools import groupby, pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import day, days, feeds, settings, collect_tuples
from tillbook.analytics.buyers import find_linked_buyer_groups
from tillbook.analytics.revenue import aggregate_product_revenue
from tillbook.analytics.statuses import transitions
from tillbook.models.outcomes import approval_odds
from tillbook.operators.timeline import daily_timeline
from tillbook.plans.replay import BOOKED_VIEW
from tillbook.sources.bronze import DayFolders
from tillbook.sources.exports import PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA, Sales
from tillbook.sources.feeds import PURCHASE
from tillbook.sources.schemas import conform

ROWS = 180_000


def generate_rows(spark, schema, **values):
    """Generate ROWS rows from SQL expressions over `id`, leaving unspecified columns null."""
    select_exprs = (f"{expr} AS {name}" for name, expr in values.items())
    return conform(spark.range(ROWS, numPartitions=8).selectExpr(*select_exprs), schema)


@pytest.fixture(scope="module")
def retry_storm(spark):
    """Generate per-second buyer and status changes for one purchase, all with one landing date."""
    timestamp_expr = (
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    return generate_rows(
        spark,
        PURCHASE.schema,
        purchase_id="1",
        buyer_id="id",
        purchase_status="if(id % 2 = 0, 'INICIADA', 'CANCELADA')",
        transaction_datetime=timestamp_expr,
        transaction_date=f"date({timestamp_expr})",
        landing_date="DATE '2023-01-03'",
    )


def test_daily_timeline_keeps_one_row_per_day_for_hot_key(spark, retry_storm):
    spans_df = daily_timeline({**feeds(spark), PURCHASE: retry_storm}, BOOKED_VIEW)
    assert sorted(collect_tuples(spans_df, "day", "buyer_id")) == [
        (day("01-01"), 86_399),
        (day("01-02"), 172_799),
        (day("01-03"), ROWS - 1),
    ]


def test_counts_all_status_transitions_for_hot_key(retry_storm):
    assert set(
        collect_tuples(
            transitions(retry_storm), "from_status", "transitions", "max_seconds"
        )
    ) == {
        ("INICIADA", ROWS // 2, 1),
        ("CANCELADA", ROWS // 2 - 1, 1),
    }


def test_links_buyers_of_hot_key_without_pairwise_join(retry_storm):
    groups = find_linked_buyer_groups(retry_storm).groupBy(
        "group_id", "group_buyers", "group_purchases"
    )
    assert collect_tuples(groups.count()) == [(0, ROWS, 1, ROWS)]


def test_approval_odds_are_exact_with_high_status_cardinality(retry_storm):
    # Use synthetic error messages as status values.
    status_expr = f"""CASE WHEN buyer_id = {ROWS - 1} THEN 'APROVADA'
        WHEN buyer_id % 4 = 1 THEN 'error ' || buyer_id ELSE 'INICIADA' END"""
    events_df = retry_storm.withColumns(
        {"purchase_status": F.expr(status_expr), "producer_id": F.lit(1)}
    )
    summary_df = approval_odds(events_df).agg(F.count("*"), F.min("approval_odds"))
    assert collect_tuples(summary_df) == [(ROWS // 4 + 2, pytest.approx(1))]


def test_approval_odds_are_exact_for_large_transition_graph(spark):
    # Synthetic statuses. Every third purchase uses a separate set that never leads to approval.
    status_expr = "if(id DIV 30 % 3 = 0, 'lost ', 'step ') || pmod(xxhash64(id), 2000)"
    events_df = generate_rows(
        spark,
        PURCHASE.schema,
        purchase_id="id DIV 30",
        producer_id="1",
        purchase_status=f"if(id % 90 = 59, 'APROVADA', {status_expr})",
        transaction_datetime="TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 0, 0, id)",
    )
    odds = dict(
        collect_tuples(approval_odds(events_df), "purchase_status", "approval_odds")
    )

    status_rows = collect_tuples(
        events_df.orderBy("transaction_datetime"), "purchase_id", "purchase_status"
    )
    successor_odds = defaultdict(list)
    for (key, status), (next_key, next_status) in pairwise(
        row for row, _ in groupby([*status_rows, (-1, "")])
    ):
        successor_odds[status].append(
            odds[next_status] if key == next_key else status == "APROVADA"
        )
    assert len(odds) == 4001
    assert odds == pytest.approx(
        {name: fmean(probs) for name, probs in successor_odds.items()}, 1e-9
    )
    assert all((prob == 0) == name.startswith("lost") for name, prob in odds.items())


def test_skewed_landing_partition_is_written_by_multiple_tasks(
    spark, retry_storm, tmp_path
):
    bronze = DayFolders(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        bronze.land({PURCHASE: retry_storm})
    rows_per_file_df = (
        bronze.read(PURCHASE, days("01-03")).groupBy(F.input_file_name()).count()
    )
    row_counts = [count for (count,) in collect_tuples(rows_per_file_df, "count")]
    assert sum(row_counts) == ROWS and max(row_counts) <= ROWS / 4


def test_product_revenue_avoids_join_explosion_on_hot_key(spark):
    join_key = {"prod_item_id": "5", "prod_item_partition": "0"}
    sales = Sales(
        generate_rows(
            spark,
            PURCHASE_SCHEMA,
            **join_key,
            producer_id="1",
            release_date="DATE '2021-01-01'",
        ),
        generate_rows(
            spark,
            PRODUCT_ITEM_SCHEMA,
            **join_key,
            puritem_quantity="2",
            purchase_value="0.01",
        ),
    )
    num_pairs = ROWS * ROWS
    assert collect_tuples(aggregate_product_revenue(sales)) == [
        (1, None, num_pairs, 2 * num_pairs, Decimal("0.02") * num_pairs)
    ]

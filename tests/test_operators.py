"""Tests comparing the generic operators with pure Python reference implementations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import day, make_dataframe, settings, collect_tuples
from tillbook.operators.components import connected_components
from tillbook.operators.running import exact_quantiles, running_totals
from tillbook.operators.sequences import with_previous
from tillbook.operators.spans import Axis, aggregate_active_spans, explode_spans

STEP_AXIS = Axis("step", "until")
SPAN_SCHEMA = {"group": "string", "step": "int", "until": "int", "value": "int"}
# Keeps tiny inputs spread over several partitions, as large ones would be.
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("changes_only", [False, True])
def test_finds_previous_event_across_time_buckets(spark, changes_only):
    rng = random.Random(1)
    rows, expected = [], set()
    for key, count in enumerate([1, 2, 15, 40, 400]):
        previous = None
        for minute in sorted(rng.sample(range(1500), count)):
            timestamp = datetime(1969, 12, 31, 12) + timedelta(minutes=minute)
            value = rng.choice(["a", "a", "a", "a", "b", None])
            rows.append((key, timestamp, value))
            if not (changes_only and previous and previous[1] == value):
                expected.add((key, timestamp, value, *(previous or (None, None))))
                previous = (timestamp, value)
    events_df = make_dataframe(
        spark, {"key": "int", "at": "timestamp_ntz", "value": "string"}, rows
    )
    actual = collect_tuples(
        with_previous(events_df, ["key"], "at", "value", changes_only)
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(2)
    group_sizes = {"hot": 300, "one": 1, None: 20}
    values = {
        name: [rng.randint(-5, 9) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    rows = [
        (name, step, None, v)
        for name in group_sizes
        for step, v in enumerate(values[name])
    ]
    with settings(spark, NO_COALESCING):
        result_df = running_totals(
            make_dataframe(spark, SPAN_SCHEMA, rows),
            ["group"],
            [F.col("step")],
            {"sum": F.col("value")},
        )
    assert set(collect_tuples(result_df, "group", "step", "sum", "sum_total")) == {
        (name, step, running_sum, sum(values[name]))
        for name in group_sizes
        for step, running_sum in enumerate(accumulate(values[name]))
    }


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    values = {
        str(size): sorted(rng.choices(range(60), k=size))
        for size in (1, 2, 20, 21, 500)
    }
    rows = [
        (name, None, None, value) for name in values for value in [*values[name], None]
    ]
    quantiles = {"median": Fraction(1, 2), "p95": Fraction(19, 20), "top": Fraction(1)}
    with settings(spark, NO_COALESCING):
        result_df = exact_quantiles(
            make_dataframe(spark, SPAN_SCHEMA, rows), ["group"], "value", quantiles
        )
    assert set(collect_tuples(result_df)) == {
        (
            name,
            len(group),
            *(group[math.ceil(q * len(group)) - 1] for q in quantiles.values()),
        )
        for name, group in values.items()
    }


def test_active_span_totals_match_sums_over_exploded_spans(spark):
    spans_df = make_dataframe(
        spark,
        SPAN_SCHEMA,
        [
            ("a", 1, 3, 5),
            ("a", 2, 3, -7),
            ("a", 5, 9, 1),
            (None, 4, None, 2),
            ("late", 8, None, 1),
        ],
    )
    totals_df = aggregate_active_spans(
        spans_df, STEP_AXIS, F.lit(6), ["group"], {"value": F.col("value")}
    )
    assert set(collect_tuples(totals_df, "group", "step", "members", "value")) == {
        *[("a", 1, 1, 5), ("a", 2, 2, -2), ("a", 3, 0, 0), ("a", 4, 0, 0)],
        *[
            ("a", 5, 1, 1),
            ("a", 6, 1, 1),
            (None, 4, 1, 2),
            (None, 5, 1, 2),
            (None, 6, 1, 2),
        ],
    }
    assert explode_spans(spans_df, STEP_AXIS, F.lit(6)).count() == 8


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(4).sample(range(-500, 500), 150)
    chain = nodes[:64]
    star = nodes[64:140]
    cycle = nodes[140:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [edges[0], (1000, 1000), (1001, None)]
    components_df = connected_components(
        make_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges), "a", "b"
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        (n, min(g)) for g in (chain, star, cycle) for n in g
    )

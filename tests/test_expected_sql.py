"""Compare each exact query with its reference SQL on sample data mixed with edge-case rows."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support import assert_same_rows, sql
from tillbook.registry import QUERIES

STATEMENTS = {
    name.lower(): statement
    for package in ("sources", "plans", "quality", "analytics", "streaming")
    for name, statement in vars(
        import_module(f"tillbook.{package}.expected_sql")
    ).items()
    if name.lower() in QUERIES
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, mixed_dir, name):
    expected = sql(mixed_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, mixed_dir), expected)


def test_only_approximate_and_model_queries_lack_reference_sql():
    for name in QUERIES.keys() - STATEMENTS.keys():
        assert name.startswith("approx_") or QUERIES[name].__module__.startswith(
            "tillbook.models"
        )

"""Test empty-input handling for jobs that inspect their data before building a query plan."""

from __future__ import annotations

import pytest

from tillbook.registry import QUERIES


@pytest.mark.parametrize(
    "name",
    [
        "bronze_day_folders",
        "incremental_catch_up",
        "published_history_reads",
        "incremental_load",
        "incremental_restart",
        "history_rollback",
        "history_analysis_view",
        "linked_buyer_groups",
        "approval_model",
        "subsidiary_imputation",
        "daily_gmv_forecast",
        "producer_revenue_forecast",
        "producer_segments",
        "gmv_anomalies",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()

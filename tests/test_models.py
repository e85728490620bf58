"""Tests comparing the models with simple baselines on held-out data and with brute-force results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import make_dataframe, sql, collect_tuples
from tillbook.models import queries
from tillbook.models.segments import FEATURES, segment_producers
from tillbook.sources.sql_parts import (
    FINAL_SNAPSHOT,
    SALES_PAIRS,
    STATUS_INTERVALS,
    TIMED_PURCHASE_EVENTS,
)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def join_with_query(result_df, data_dir, query):
    """Join `result_df` to the query output on all shared columns, asserting every row matches."""
    actual_pdf = result_df.toArrow().to_pandas()
    expected_pdf = sql(data_dir, query).to_pandas()
    joined_pdf = actual_pdf.merge(expected_pdf)
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf) > 0
    return joined_pdf


def test_approval_model_is_on_par_with_producer_rate_baseline(spark, data_dir):
    baseline_sql = f"""
    WITH {TIMED_PURCHASE_EVENTS},
    starts AS (
        SELECT purchase_id, started::DATE AS day,
               min(producer_id) FILTER (transaction_datetime = started) AS producer,
               min(transaction_datetime) FILTER (purchase_status = 'APROVADA') AS paid,
               coalesce(paid <= started + INTERVAL 168 HOURS, false) AS approved,
               if(started < DATE '2023-06-01', approved::INTEGER, NULL) AS label
        FROM (SELECT *, min(transaction_datetime) OVER (PARTITION BY purchase_id) AS started
              FROM timed)
        GROUP BY purchase_id, started HAVING paid IS DISTINCT FROM started)
    SELECT purchase_id, approved,
           (coalesce(sum(label) OVER own, 0) + 10 * avg(label) OVER ())
               / (count(label) OVER own + 10) AS baseline
    FROM starts WINDOW own AS (PARTITION BY producer)
    QUALIFY day BETWEEN DATE '2023-06-08' AND DATE '2023-07-24'"""
    pdf = join_with_query(
        queries.approval_model(spark, data_dir), data_dir, baseline_sql
    )
    model_brier, baseline_brier = (
        ((pdf[name] - pdf.approved) ** 2).mean() for name in ("probability", "baseline")
    )
    assert pdf.probability.between(0, 1).all()
    assert model_brier <= 1.03 * baseline_brier


def test_subsidiary_imputation_is_on_par_with_majority_baseline(spark, data_dir):
    baseline_sql = f"""
    WITH {FINAL_SNAPSHOT},
    labelled AS (
        SELECT purchase_id, producer_id, nullif(subsidiary, '') AS label,
               coalesce(label IS NOT NULL AND order_date < DATE '2023-06-01', false) AS trains
        FROM snapshots),
    votes AS (SELECT producer_id, label, count(*) AS n FROM labelled WHERE trains GROUP BY ALL),
    majority AS (
        SELECT producer_id, first(label ORDER BY n DESC, label) AS favourite FROM votes GROUP BY 1)
    SELECT purchase_id, label AS known_subsidiary,
           coalesce(favourite, (SELECT mode(label) FROM labelled WHERE trains)) AS baseline
    FROM labelled LEFT JOIN majority USING (producer_id) WHERE NOT trains"""
    pdf = join_with_query(
        queries.subsidiary_imputation(spark, data_dir), data_dir, baseline_sql
    )
    assert pdf.confidence.between(0, 1).all() and pdf.predicted_subsidiary.notna().all()
    labelled_pdf = pdf.dropna(subset="known_subsidiary")
    accuracy = (
        labelled_pdf.predicted_subsidiary == labelled_pdf.known_subsidiary
    ).mean()
    assert (
        accuracy
        >= (labelled_pdf.baseline == labelled_pdf.known_subsidiary).mean() - 0.02
    )
    assert labelled_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.06)


def test_gmv_forecast_is_on_par_with_weekday_mean_baseline(spark, data_dir):
    baseline_sql = f"""
    WITH {FINAL_SNAPSHOT},
    daily AS (
        SELECT subsidiary, order_date::DATE - DATE '2023-07-04' AS n, sum(item_gmv) AS gmv
        FROM snapshots WHERE purchase_status = 'APROVADA' GROUP BY ALL)
    SELECT subsidiary, DATE '2023-07-04' + ahead::INTEGER AS order_day,
           coalesce(sum(gmv) FILTER (n = ahead), 0) AS actual_gmv,
           coalesce(sum(gmv) FILTER (n BETWEEN -56 AND -1 AND (ahead - n) % 7 = 0), 0)::DOUBLE / 8
               AS baseline
    FROM (SELECT *, unnest(range(28)) AS ahead FROM daily)
    GROUP BY subsidiary, ahead HAVING min(n) < 0"""
    pdf = join_with_query(
        queries.daily_gmv_forecast(spark, data_dir), data_dir, baseline_sql
    )
    actual = pdf.actual_gmv.astype(float)
    assert np.isfinite(pdf.forecast_gmv).all() and (pdf.forecast_gmv >= 0).all()
    assert (pdf.forecast_gmv - actual).abs().sum() <= 1.1 * (
        pdf.baseline - actual
    ).abs().sum()


def test_producer_forecast_is_on_par_with_half_year_mean_baseline(spark, data_dir):
    baseline_sql = f"""
    WITH {SALES_PAIRS},
    weekly AS (
        SELECT producer_id, amount, floor((order_date - DATE '2022-10-03') / 7) AS n,
               unnest(range(8)) AS ahead
        FROM pairs WHERE producer_id IS NOT NULL AND release_date IS NOT NULL)
    SELECT producer_id, DATE '2022-10-03' + 7 * ahead::INTEGER AS week_start,
           count(*) FILTER (n = ahead) AS actual_sales,
           coalesce(sum(amount) FILTER (n = ahead), 0) AS actual_revenue,
           count(*) FILTER (n BETWEEN -26 AND -1) / 26 AS baseline_sales,
           coalesce(sum(amount) FILTER (n BETWEEN -26 AND -1), 0)::DOUBLE / 26 AS baseline_revenue
    FROM weekly GROUP BY producer_id, ahead HAVING min(n) < 0"""
    pdf = join_with_query(
        queries.producer_revenue_forecast(spark, data_dir), data_dir, baseline_sql
    )
    for measure in ("sales", "revenue"):
        actual = pdf[f"actual_{measure}"].astype(float)
        forecast_error = pdf[f"forecast_{measure}"] - actual
        baseline_error = pdf[f"baseline_{measure}"] - actual
        assert (pdf[f"forecast_{measure}"] >= 0).all()
        assert np.linalg.norm(forecast_error) <= 1.1 * np.linalg.norm(baseline_error)
        assert (
            abs(forecast_error.sum()) <= abs(baseline_error.sum()) + 0.2 * actual.sum()
        )


def assert_good_segments(pdf):
    pdf = pdf.sort_values(["log_pairs", "producer_id"], ignore_index=True)
    features_pdf = pdf[[name for name in FEATURES if pdf[name].nunique() > 1]]
    scaled_pdf = features_pdf / features_pdf.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_pdf - scaled_pdf.groupby(labels).transform("mean")) ** 2)
            .sum(axis=1)
            .sum()
        )

    centroids = scaled_pdf.groupby(pdf.segment).mean()
    squared_distances = ((scaled_pdf.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    quintiles = np.repeat(
        range(5), [len(part) for part in np.array_split(pdf.index, 5)]
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert compute_inertia(pdf.segment) <= compute_inertia(pd.Series(quintiles))


def test_segments_have_lower_inertia_than_volume_quintiles(spark, data_dir):
    features_sql = f"""
    WITH {SALES_PAIRS}
    SELECT producer_id, ln(count(*)) AS a, count(release_date) / count(*) AS b,
           ln(1 + avg(abs(coalesce(amount, 0)))) AS c
    FROM pairs WHERE producer_id IS NOT NULL GROUP BY producer_id"""
    pdf = join_with_query(
        queries.producer_segments(spark, data_dir), data_dir, features_sql
    )
    assert np.allclose(pdf[list(FEATURES)], pdf[["a", "b", "c"]])
    assert_good_segments(pdf)


def test_all_segments_are_used_when_most_producers_are_identical(spark):
    schema = {"producer_id": "bigint", **dict.fromkeys(FEATURES, "double")}
    rows = [
        (i, 0.0 if i < 900 else i % 4 + 2 + i / 10_000, 0.1, 3.0) for i in range(1003)
    ]
    assert_good_segments(
        segment_producers(make_dataframe(spark, schema, rows)).toPandas()
    )


def test_approval_odds_match_fixed_point_iteration(spark, mixed_dir):
    transitions_sql = f"""
    WITH {STATUS_INTERVALS},
    owners AS (
        SELECT purchase_id, min(producer_id) AS producer FROM timed
        WHERE purchase_status <> '' GROUP BY purchase_id HAVING producer IS NOT NULL)
    SELECT producer, status, list(next_status) FROM stays JOIN owners USING (purchase_id)
    GROUP BY ALL"""
    successors = {
        row[:2]: row[2] for row in collect_tuples(sql(mixed_dir, transitions_sql))
    }
    odds = dict.fromkeys(successors, 0.0)
    for _ in range(1000):
        for (producer, status), next_statuses in successors.items():
            probs = [
                status == "APROVADA" if target is None else odds[producer, target]
                for target in next_statuses
            ]
            odds[producer, status] = sum(probs) / len(probs)
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.status_outcome_odds(spark, mixed_dir))
    }
    assert actual == {
        key: (len(successors[key]), pytest.approx(odds[key], abs=0, rel=1e-9))
        for key in odds
    }

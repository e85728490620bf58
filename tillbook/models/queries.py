"""Entry points that train and apply the models on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.gmv import get_approved_orders
from tillbook.days import DayRange
from tillbook.models import (
    anomalies,
    approval,
    forecasts,
    imputation,
    outcomes,
    segments,
)
from tillbook.sources.exports import read_events, read_feed, read_sales
from tillbook.sources.feeds import EXTRA, ITEM, PURCHASE, landing_span

TRAINING_END = date(2023, 6, 1)
APPROVAL_SCORING_DAYS = DayRange(date(2023, 6, 8), date(2023, 7, 24))
GMV_FORECAST_DAYS = DayRange(date(2023, 7, 4), date(2023, 7, 31))
FIRST_FORECAST_WEEK = date(2022, 10, 3)


def approval_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAINING_END,
    scored_days: DayRange = APPROVAL_SCORING_DAYS,
) -> DataFrame:
    """Predict the probability of approval within seven days from a purchase's initial state."""
    initial_states = approval.build_labelled_initial_states(
        read_events(spark, data_dir, PURCHASE, ITEM)
    )
    return approval.predict_approval(initial_states, train_before, scored_days)


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a purchase ends up approved, per producer and status."""
    return outcomes.approval_odds(read_feed(spark, data_dir, PURCHASE))


def open_gmv_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's started or in-review GMV, weighted by approval probability."""
    return outcomes.value_open_gmv(read_events(spark, data_dir, PURCHASE, ITEM))


def subsidiary_imputation(
    spark: SparkSession, data_dir: str, train_before: date = TRAINING_END
) -> DataFrame:
    """Predict the subsidiary for purchases that lack one or fall after the training period."""
    events = read_events(spark, data_dir, PURCHASE, EXTRA)
    return imputation.impute_subsidiaries(events, train_before)


def daily_gmv_forecast(
    spark: SparkSession, data_dir: str, days: DayRange = GMV_FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual approved GMV per subsidiary and order date."""
    return forecasts.forecast_daily_gmv(
        get_approved_orders(read_events(spark, data_dir)), days
    )


def producer_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual weekly released sales and revenue per producer."""
    return forecasts.forecast_producer_revenue(
        read_sales(spark, data_dir), first_week, weeks
    )


def producer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster producers into segments by sales volume, release rate and ticket size."""
    profiles = segments.producer_profiles(read_sales(spark, data_dir))
    return segments.segment_producers(profiles, count)


def gmv_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a subsidiary's or producer's GMV suggests a feed or pricing error."""
    events = read_events(spark, data_dir)
    landing_range = landing_span(events)
    return anomalies.detect_anomalous_days(
        events, landing_range.end if landing_range else date.today()
    )

"""Top-down forecasts: forecast the marketplace total, then allocate it by historical share.

A single subsidiary or producer sells too little to show a trend or weekly seasonality, but the
aggregate does. Only that series, one value per calendar day or week, is fitted outside Spark. Every
training order counts at its full amount, with a weight that decays exponentially with age.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.revenue import released
from tillbook.days import DayRange
from tillbook.functions.money import zero_if_null, total
from tillbook.operators.joins import join_aggregate
from tillbook.operators.pairing import pair_sales
from tillbook.sources.exports import Sales
from tillbook.sources.workspace import materialize

# Half-lives in weeks. Sales share drifts faster than average order value.
GMV_HALF_LIFE_WEEKS = 12
SHARE_HALF_LIFE_WEEKS = 17
ORDER_VALUE_HALF_LIFE_WEEKS = 78
# The L1 slope penalty is the trend's change over this many weeks, so short histories get no trend.
SLOPE_PENALTY_WEEKS = 8


def extrapolate_trend(
    weekly_totals: np.ndarray,
    weeks_ahead: np.ndarray,
    half_life: float = GMV_HALF_LIFE_WEEKS,
) -> np.ndarray:
    """Extrapolate weekly totals (oldest first) with a decay-weighted least absolute deviation line.

    The fit is robust to spikes. Weeks with no sales in the entire marketplace are treated as
    missing data rather than observations.
    """
    weeks = np.flatnonzero(weekly_totals) - len(weekly_totals)
    totals = weekly_totals[weekly_totals != 0]
    if not len(weeks):
        return np.zeros(len(weeks_ahead))
    weights = _decay_weights(weeks, half_life)

    def fit_intercept(slope: float) -> float:
        return _weighted_median(totals - slope * weeks, weights)

    def compute_loss(slope: float) -> float:
        abs_errors = np.abs(totals - fit_intercept(slope) - slope * weeks)
        return weights @ abs_errors + SLOPE_PENALTY_WEEKS * abs(slope)

    low, high = -np.ptp(totals), np.ptp(totals)
    while high - low > 1e-13 * np.ptp(totals):
        mid_low = (2 * low + high) / 3
        mid_high = (low + 2 * high) / 3
        low, high = (
            (low, mid_high)
            if compute_loss(mid_low) < compute_loss(mid_high)
            else (mid_low, high)
        )
    return (fit_intercept(low) + low * weeks_ahead).clip(min=0)


def forecast_daily_gmv(orders: DataFrame, days: DayRange) -> DataFrame:
    """Forecast each subsidiary's GMV on `days` from all earlier orders, alongside the actuals.

    Each subsidiary is allocated its decay-weighted average share of daily GMV. A price that is off
    by a factor of 100 can therefore distort only one day's share.
    """
    offset = F.col("offset")
    daily_gmv = materialize(
        orders.groupBy(
            "subsidiary", F.datediff("order_day", F.lit(days.start)).alias("offset")
        )
        .agg(total("gmv").alias("actual"))
        .withColumn("sold", F.greatest(F.col("actual").cast("double"), F.lit(0.0)))
    )
    series = _market_series(daily_gmv, "sold")
    history = np.pad(series, (-len(series) % 7, 0)).reshape(-1, 7)
    days_ahead = np.arange(len(days))
    market_forecast = (
        extrapolate_trend(history.sum(axis=1), days_ahead // 7)
        * _weekday_shares(history)[days_ahead % 7]
    )

    training = daily_gmv.filter(offset < 0)
    daily_totals = training.groupBy("offset").agg(F.sum("sold").alias("whole"))
    active_offsets = np.flatnonzero(series) - len(series)
    decay_exponent = (offset - int(active_offsets.max(initial=-len(series)))) / (
        7 * GMV_HALF_LIFE_WEEKS
    )
    weighted_share_sum = zero_if_null(
        F.sum(F.try_divide("sold", "whole") * F.pow(2.0, decay_exponent))
    ).alias("recent")
    shares = (
        join_aggregate(training, daily_totals, ["offset"])
        .groupBy("subsidiary")
        .agg(weighted_share_sum)
    )
    forecast_grid = _expand_with_factors(
        shares,
        market_forecast
        / (_decay_weights(active_offsets, 7 * GMV_HALF_LIFE_WEEKS).sum() or 1),
    )
    return join_aggregate(
        forecast_grid, daily_gmv, ["subsidiary", "offset"], "left"
    ).select(
        "subsidiary",
        F.date_add(F.lit(days.start), offset).alias("order_day"),
        zero_if_null("actual").alias("actual_gmv"),
        (F.col("recent") * F.col("factor")).alias("forecast_gmv"),
    )


def forecast_producer_revenue(sales: Sales, first_week: date, weeks: int) -> DataFrame:
    """Forecast each producer's weekly released sales and revenue, starting at `first_week`."""
    offset = F.col("offset")
    week_offset = (
        F.floor(F.datediff("order_date", F.lit(first_week)) / 7)
        .cast("int")
        .alias("offset")
    )
    weekly_sales = materialize(
        pair_sales(
            released(sales, "producer_id", "order_date"),
            sales.items,
            ["producer_id", week_offset],
        )
        .groupBy("producer_id", "offset")
        .agg(F.sum("pairs").alias("sales"), total("revenue").alias("revenue"))
    )
    history = _market_series(weekly_sales, "sales")
    market_forecast = extrapolate_trend(
        history, np.arange(weeks), SHARE_HALF_LIFE_WEEKS
    )
    decayed_market_sales = history @ 2.0 ** (
        np.arange(-len(history), 0) / SHARE_HALF_LIFE_WEEKS
    )

    def sum_with_decay(column: str, half_life: int) -> Column:
        return F.sum(F.col(column).cast("double") * F.pow(2.0, offset / half_life))

    avg_order_value = F.try_divide(
        *(
            sum_with_decay(name, ORDER_VALUE_HALF_LIFE_WEEKS)
            for name in ("revenue", "sales")
        )
    )
    producer_stats = (
        weekly_sales.filter(offset < 0)
        .groupBy("producer_id")
        .agg(
            sum_with_decay("sales", SHARE_HALF_LIFE_WEEKS).alias("recent"),
            F.greatest(avg_order_value, F.lit(0.0)).alias("ticket"),
        )
    )
    forecast_sales = F.col("recent") * F.col("factor")
    return (
        _expand_with_factors(
            producer_stats, market_forecast / (decayed_market_sales or 1)
        )
        .join(weekly_sales.filter(offset >= 0), ["producer_id", "offset"], "left")
        .select(
            "producer_id",
            F.date_add(F.lit(first_week), offset * 7).alias("week_start"),
            zero_if_null("sales").alias("actual_sales"),
            zero_if_null("revenue").alias("actual_revenue"),
            forecast_sales.alias("forecast_sales"),
            (forecast_sales * F.col("ticket")).alias("forecast_revenue"),
        )
    )


def _market_series(df: DataFrame, column: str) -> np.ndarray:
    """Collect the totals of `column` per negative offset, oldest first, filling gaps with zeros."""
    totals = dict(
        df.filter("offset < 0").groupBy("offset").agg(F.sum(column)).collect()
    )
    series = np.zeros(-min(totals, default=0))
    series[list(totals)] = list(totals.values())
    return series


def _weekday_shares(history: np.ndarray) -> np.ndarray:
    """Estimate each weekday's share of the weekly total. Medians keep this robust to promotions."""
    weeks = np.flatnonzero(history.sum(axis=1))
    if len(weeks) == 0:
        return np.full(7, 1 / 7)
    shares = history[weeks] / history[weeks].sum(axis=1, keepdims=True)
    weights = _decay_weights(weeks, GMV_HALF_LIFE_WEEKS)
    median_shares = np.array(
        [_weighted_median(weekday, weights) for weekday in shares.T]
    )
    # The medians may not sum to 1, so distribute any shortfall in proportion to the means.
    median_shares += max(0, 1 - median_shares.sum()) * np.average(
        shares, axis=0, weights=weights
    )
    return median_shares / median_shares.sum()


def _decay_weights(periods: np.ndarray, half_life: float) -> np.ndarray:
    """Return exponential decay weights for ascending periods, with weight 1 for the latest."""
    return 2.0 ** ((periods - periods[-1:]) / half_life)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _expand_with_factors(df: DataFrame, factors: np.ndarray) -> DataFrame:
    """Explode each row into one row per future `offset`, with that period's `factor`."""
    return df.select(
        "*", F.posexplode(F.lit(factors.tolist())).alias("offset", "factor")
    )

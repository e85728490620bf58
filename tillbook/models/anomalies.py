"""Detect daily subsidiary and producer GMV anomalies caused by feed failures or wrong prices.

Daily GMV is heavy-tailed, and most outliers are just promotions or large orders. A day is therefore
flagged only if its GMV is far from the baseline *and* the underlying purchases show a cause.

One model scores every subject (a subsidiary or producer). Each subject's estimates are shrunk
towards pooled estimates, so a producer with three orders relies on the pooled baseline and a
high-volume producer on its own history.

Each day is evaluated on two bases: all data received so far (`settled`), and the data as of the end
of the order day (`that_night`). A feed outage that was later backfilled shows only on the second.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT_TYPE, gmv, zero_if_null, total
from tillbook.operators.joins import join_aggregate
from tillbook.operators.spans import DAYS, explode_spans
from tillbook.operators.state import StateView
from tillbook.quality.prices import find_price_outliers
from tillbook.sources.feeds import Events
from tillbook.sources.workspace import materialize

POOL_KEYS = ["basis", "level"]
SUBJECT_KEYS = [*POOL_KEYS, "subject"]
# Number of a subject's active days (days with orders) on each side of the rolling baseline window.
NEIGHBOUR_DAYS = 14
# Weight of the pooled prior, in equivalent days or, for weekday seasonality, equivalent purchases.
POOLED_DAYS = 1
POOLED_PURCHASES = 100
# Standard deviations by which a count must fall below its expected value to indicate a fault.
COUNT_DEVIATIONS = 3.0
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826
MIN_LOG_SPREAD = 0.1

_METRIC_COLUMNS = ("purchases", "priced", "gmv", "excess_gmv")
# The four series a purchase can contribute to. `<feed>_on_time` is true if the feed reported the
# purchase by the end of its order day.
_SERIES_STACK_EXPR = """stack(4,
    'settled', 'producer', string(producer_id), true, gmv, excess_gmv,
    'settled', 'subsidiary', subsidiary, true, gmv, excess_gmv,
    'that_night', 'producer', string(producer_id), purchase_on_time,
        if(product_item_on_time, gmv, NULL), NULL,
    'that_night', 'subsidiary', subsidiary, purchase_on_time AND extra_info_on_time,
        if(product_item_on_time, gmv, NULL), NULL
) AS (basis, level, subject, counts, gmv, excess_gmv)"""


def detect_anomalous_days(
    events: Events, through: date, threshold: float = 2.5
) -> DataFrame:
    """Return anomalous order days per `basis` and subsidiary or producer (`level`, `subject`).

    `score` is the robust z-score of the day's GMV against `normal_gmv` on a logarithmic scale, and
    its absolute value is at least `threshold`. `cause` is one of:

    - wrong_price: prices far from their product's median explain at least half the deviation;
    - missing_purchases: fewer than half the expected purchases were reported;
    - missing_items: purchases were reported, but less than half the usual share has a price.

    A gap without orders is tested as a whole and flagged on each of its days, regardless of length.
    Orders are expected up to and including `through`, so permanently inactive subjects are flagged
    too.
    """
    score = F.col("score")
    deviation = F.col("gmv") - F.col("normal_gmv")
    expected_priced = F.col("purchases") * F.col("priced_share")
    cause = (
        F.when(F.try_divide("excess_gmv", deviation) >= 0.5, "wrong_price")
        .when(score > 0, None)
        .when(F.col("too_few"), "missing_purchases")
        .when(
            _is_below_expected(F.col("priced"), expected_priced, F.col("active_days")),
            "missing_items",
        )
    )
    log_deviation = F.asinh("gmv") - F.asinh("normal_gmv")
    return (
        _flag_low_volume_days(
            _add_baselines(materialize(_aggregate_active_days(events))), through
        )
        .withColumn(
            "normal_gmv", F.sinh("usual_size") * _weekday_factor(F.col(DAYS.step))
        )
        .withColumn("score", log_deviation / F.col("spread"))
        .filter(F.abs(score) >= threshold)
        .select(
            *SUBJECT_KEYS,
            F.col(DAYS.step).alias("order_day"),
            "purchases",
            "gmv",
            F.col("normal_gmv").cast(AMOUNT_TYPE),
            F.round(score, 2).alias("score"),
            cause.alias("cause"),
        )
        .filter("cause IS NOT NULL")
    )


def _build_orders(events: Events) -> DataFrame:
    """Return each purchase with its order day, GMV, and an on-time flag per feed."""
    view = StateView(
        "producer_id",
        "order_date",
        "product_id",
        "subsidiary",
        "item_quantity",
        "unit_price",
    )
    first_landing_dates = (
        F.expr(f"min(if({name} IS NULL, NULL, landing_date)) AS {name}")
        for name in view.images
    )
    landing_struct = F.struct(*first_landing_dates).alias("landed")
    latest_records = (
        view.stack(events).groupBy("purchase_id").agg(*view.newest(), landing_struct)
    )
    states = materialize(
        view.unpack(latest_records, "landed").filter("order_date IS NOT NULL")
    )
    order_day = F.col("order_date").cast("date")
    on_time_flags = {
        f"{name}_on_time": F.col("landed")[name] <= order_day for name in view.images
    }
    price_outliers = find_price_outliers(states, min_prices=1).select(
        "purchase_id", "excess_gmv"
    )
    return states.join(price_outliers, "purchase_id", "left").withColumns(
        {"order_day": order_day, "gmv": gmv(), **on_time_flags}
    )


def _aggregate_active_days(events: Events) -> DataFrame:
    """Aggregate daily metrics per subject, for days with orders."""
    return (
        _build_orders(events)
        .selectExpr(f"order_day AS {DAYS.step}", _SERIES_STACK_EXPR)
        .filter("counts")
        .groupBy(*SUBJECT_KEYS, DAYS.step)
        .agg(
            F.count("*").alias("purchases"),
            F.count("gmv").alias("priced"),
            total("gmv").alias("gmv"),
            total("excess_gmv").alias("excess_gmv"),
        )
    )


def _add_baselines(daily_metrics: DataFrame) -> DataFrame:
    """Add each subject's weekday-adjusted baselines. Window partitions hold one row per day."""
    subject_window = Window.partitionBy(*SUBJECT_KEYS)
    day = F.col(DAYS.step)
    rolling_window = subject_window.orderBy(day).rowsBetween(
        -NEIGHBOUR_DAYS, NEIGHBOUR_DAYS
    )
    weekday_counts = [
        F.sum(F.col("purchases") * (F.weekday(day) == n).cast("int")) for n in range(7)
    ]
    pooled_stats = daily_metrics.groupBy(POOL_KEYS).agg(
        F.avg(F.asinh("gmv")).alias("pooled_size"),
        F.stddev_pop(F.asinh("gmv")).alias("pooled_spread"),
        F.array(
            *((count + 1) / (F.sum("purchases") + 7) for count in weekday_counts)
        ).alias("rhythm"),
    )

    def shrink_to_pooled(estimate: Column, pooled_column: str) -> Column:
        other_days = F.col("active_days") - 1
        return (estimate * other_days + F.col(pooled_column) * POOLED_DAYS) / (
            other_days + POOLED_DAYS
        )

    total_purchases = F.sum("purchases").over(subject_window)
    pooled_shares = F.col("rhythm")
    weekday_shares = (
        (count.over(subject_window) + POOLED_PURCHASES * pooled_shares[n])
        / (total_purchases + POOLED_PURCHASES)
        for n, count in enumerate(weekday_counts)
    )
    log_gmv = F.asinh(F.col("gmv") / _weekday_factor(day))
    daily_purchases = F.col("purchases")
    robust_stddev = (
        F.median(F.abs(log_gmv - F.col("usual_size"))).over(subject_window)
        * MAD_TO_STDDEV
    )
    return (
        join_aggregate(daily_metrics, pooled_stats, POOL_KEYS)
        .withColumns(
            {
                "active_days": F.count("*").over(subject_window),
                "priced_share": F.sum("priced").over(subject_window) / total_purchases,
                "rhythm": F.array(*weekday_shares),
            }
        )
        .withColumns(
            {
                "usual_size": shrink_to_pooled(
                    F.percentile(log_gmv, 0.5).over(rolling_window), "pooled_size"
                ),
                "usual_count": F.percentile(
                    daily_purchases / _weekday_factor(day), 0.5
                ).over(rolling_window),
            }
        )
        .withColumn(
            "spread",
            F.greatest(
                shrink_to_pooled(robust_stddev, "pooled_spread"), F.lit(MIN_LOG_SPREAD)
            ),
        )
    )


def _flag_low_volume_days(baselines: DataFrame, through: date) -> DataFrame:
    """Flag days with `too_few` purchases, adding rows for statistically significant order gaps."""
    day = F.col(DAYS.step)
    ordered_window = Window.partitionBy(*SUBJECT_KEYS).orderBy(DAYS.step)
    trailing_window = ordered_window.rowsBetween(-2 * NEIGHBOUR_DAYS, 0)
    active_day_rate = F.count("*").over(trailing_window) / (
        F.datediff(day, F.min(day).over(trailing_window)) + 1
    )
    gap_days = F.datediff(F.least(F.col(DAYS.until) - 1, F.lit(through)), day)
    weighted_gap_days = sum(
        F.floor((gap_days + 7 - n) / 7) * _weekday_factor(day + n) for n in range(1, 8)
    )
    expected_in_gap = F.col("usual_count") * active_day_rate * weighted_gap_days
    # Active days after a gap also support the rate estimate, but are downweighted by its length.
    days_before_gap = F.count("*").over(ordered_window)
    effective_days = days_before_gap + (
        F.col("active_days") - days_before_gap
    ) / F.greatest(gap_days, F.lit(1))
    with_outage_flag = baselines.withColumn(
        DAYS.until, F.lead(day).over(ordered_window)
    ).withColumns(
        {
            "active_day": day,
            "is_outage": (gap_days > 0)
            & _is_below_expected(F.lit(0), expected_in_gap, effective_days),
        }
    )
    gap_filled = explode_spans(
        with_outage_flag,
        DAYS,
        F.when(F.col("is_outage"), F.lit(through)).otherwise(day),
    )
    is_active = day == F.col("active_day")
    expected = F.col("usual_count") * _weekday_factor(day)
    is_low_volume = ~is_active | _is_below_expected(
        F.col("purchases"), expected, F.col("active_days")
    )
    metrics = {
        name: zero_if_null(F.when(is_active, F.col(name))) for name in _METRIC_COLUMNS
    }
    return gap_filled.withColumns({**metrics, "too_few": is_low_volume})


def _weekday_factor(day: Column) -> Column:
    return 7 * F.col("rhythm")[F.weekday(day)]


def _is_below_expected(
    count: Column, expected: Column, observed_days: Column
) -> Column:
    """Check whether `count` is under half of `expected` and the shortfall is significant.

    Counts are modelled as Poisson, with extra variance when the rate is estimated from few days.
    """
    shortfall = expected - count
    variance = expected + expected * expected / observed_days
    return (shortfall * 2 > expected) & (
        shortfall > COUNT_DEVIATIONS * F.sqrt(variance)
    )

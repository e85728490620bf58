"""Tests for the models on small synthetic datasets with known patterns and edge-case rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import bag, day, days, event, feeds, make_dataframe, collect_tuples
from tillbook.analytics.gmv import get_approved_orders
from tillbook.functions.money import AMOUNT_TYPE
from tillbook.models.anomalies import detect_anomalous_days
from tillbook.models.approval import build_labelled_initial_states, predict_approval
from tillbook.models.forecasts import (
    forecast_daily_gmv,
    forecast_producer_revenue,
    extrapolate_trend,
)
from tillbook.models.imputation import impute_subsidiaries
from tillbook.models.outcomes import value_open_gmv
from tillbook.sources.exports import PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA, Sales


def test_approval_model_learns_producer_rates_without_leakage(spark):
    def make_start_event(key, timestamp, producer):
        return event(key, timestamp, producer_id=producer, purchase_status="INICIADA")

    def make_approval_event(key, timestamp):
        return event(key, timestamp, purchase_status="APROVADA")

    def collect_predictions(purchases, items):
        initial_states_df = build_labelled_initial_states(
            feeds(spark, purchases, items)
        )
        return sorted(
            collect_tuples(
                predict_approval(initial_states_df, day("02-01"), days("03-01"))
            )
        )

    # The approval rate is 90% for producer 0 and 10% for producer 1.
    known_events = [
        make_start_event(key, "2023-01-10", key % 2) for key in range(100, 500)
    ]
    known_events += [
        make_approval_event(key, "2023-01-11")
        for key in range(100, 500)
        if (key % 20 < 2) == key % 2
    ]
    known_events += [
        make_start_event(key, "2023-03-01", producer)
        for key, producer in {1: 0, 2: 1, 3: None, 4: 99}.items()
    ]
    known_events += [
        make_start_event(1, "2023-03-01", 0),
        make_start_event(None, "2023-03-01", 0),
        make_approval_event(5, "2023-03-01"),
    ]
    future_events = [
        make_approval_event(2, "2023-03-08"),
        make_approval_event(3, "2023-03-08 00:00:01"),
    ]

    predictions = collect_predictions(
        known_events + future_events, [event(1, "2023-03-02", price="9999.00")]
    )
    keys, approved, probs = zip(*predictions)
    assert (keys, approved) == ((1, 2, 3, 4), (False, True, False, False))
    assert probs == pytest.approx([0.9, 0.1, 0.5, 0.5], abs=0.06)
    assert [row[2] for row in collect_predictions(known_events, [])] == pytest.approx(
        probs
    )


def test_subsidiary_is_imputed_from_producer_without_label_leakage(spark):
    training_cases = (
        [(1, "andina")] * 3
        + [(1, "exterior")]
        + [(2, "exterior")] * 3
        + [(None, "exterior")]
    )
    cases = [(*case, datetime(2023, 1, 5)) for case in training_cases]
    cases += [
        (1, "exterior", datetime(2023, 3, 5)),
        (1, "", datetime(2023, 1, 5)),
        (99, None, datetime(2023, 3, 5)),
        (None, "andina", None),
    ]
    purchases = [event(None, "2023-03-05", producer_id=1)]
    extras = []
    for key, (producer, subsidiary, ordered_at) in enumerate(cases):
        purchases += [
            event(key, "2023-03-05", producer_id=producer, order_date=ordered_at)
        ] * 2
        extras.append(event(key, "2023-03-05", subsidiary=subsidiary))
    imputed_df = impute_subsidiaries(
        feeds(spark, purchases, extras=extras), day("02-01")
    )
    assert sorted(collect_tuples(imputed_df)) == [
        (8, "exterior", "andina", 0.625),
        (9, None, "andina", 0.625),
        (10, None, "exterior", 0.625),
        (11, "andina", "exterior", 0.625),
    ]


def test_producer_forecast_is_flat_for_constant_sales(spark):
    first_week = day("2022-10-03")

    def make_sale(producer, week_offset, item_id=1, release_date=first_week):
        return (
            None,
            None,
            producer,
            item_id,
            0,
            first_week + timedelta(weeks=week_offset),
            release_date,
        )

    purchases = [
        make_sale(producer, week) for week in range(-30, 0) for producer in (1, 1, 1, 2)
    ]
    purchases += [make_sale(1, 0)] * 50 + [
        make_sale(3, 0),
        make_sale(None, -1),
        make_sale(1, -1, item_id=None),
    ]
    purchases += [make_sale(2, -1, release_date=None)]
    sales = Sales(
        make_dataframe(spark, PURCHASE_SCHEMA, purchases),
        make_dataframe(
            spark,
            PRODUCT_ITEM_SCHEMA,
            [(1, 0, 7, 2, Decimal(5)), (None, 0, 7, 1, Decimal(1))],
        ),
    )
    assert set(bag(forecast_producer_revenue(sales, first_week, weeks=1))) == {
        (1, first_week, 50, 500, 3, 30),
        (2, first_week, 0, 0, 1, 10),
    }


def test_gmv_forecast_does_not_leak_future_data(messy_events):
    orders_df = get_approved_orders(messy_events)
    horizon = days("07-04", "07-31")
    with_future, without_future = (
        bag(forecast_daily_gmv(df, horizon).drop("actual_gmv"))
        for df in (orders_df, orders_df.filter(F.col("order_day") < horizon.start))
    )
    assert with_future and with_future == without_future


def test_gmv_forecast_includes_recurring_large_orders_but_not_outlier(spark):
    daily_amounts = [1] * 400 + [600]
    rows = [
        ("andina", order_day, Decimal(gmv))
        for order_day in days("02-14", "07-03")
        for gmv in daily_amounts
    ]
    rows.append(("andina", day("07-01"), Decimal(1_000_000)))
    orders_df = make_dataframe(
        spark, {"subsidiary": "string", "order_day": "date", "gmv": AMOUNT_TYPE}, rows
    )
    forecast_df = forecast_daily_gmv(orders_df, days("07-04", "07-10"))
    assert collect_tuples(forecast_df, "forecast_gmv") == [(pytest.approx(1000),)] * 7


def test_extrapolation_follows_trend_and_ignores_spike():
    weekly_values = np.array([0, 0, *range(10, 22)], dtype=float)
    weekly_values[-2] = 500
    assert extrapolate_trend(weekly_values, np.arange(2)) == pytest.approx([22, 23])
    assert extrapolate_trend(np.zeros(5), np.arange(2)) == pytest.approx([0, 0])


def test_open_gmv_is_weighted_by_producer_approval_odds(spark):
    status_sequences = {
        1: ["INICIADA", "APROVADA"],
        2: ["INICIADA", "CANCELADA"],
        3: ["INICIADA"] * 2,
    }
    purchases = [
        event(key, f"2023-01-0{day_of_month}", producer_id=7, purchase_status=status)
        for key, statuses in status_sequences.items()
        for day_of_month, status in enumerate(statuses, 1)
    ]
    purchases += [
        event(4, "2023-01-01", producer_id=7, purchase_status="INICIADA"),
        event(5, "2023-01-01", producer_id=None, purchase_status="EM_ANALISE"),
        event(None, "2023-01-01", producer_id=7, purchase_status="INICIADA"),
    ]
    items = [
        event(key, "2023-01-01", item_quantity=2, price="10.00")
        for key in (1, 2, 3, 3, 5)
    ]
    assert set(collect_tuples(value_open_gmv(feeds(spark, purchases, items)))) == {
        (7, "INICIADA", 2, 20, 0.25, 5),
        (None, "EM_ANALISE", 1, 20, None, None),
    }


def test_flags_injected_faults_but_not_promotion_spike(spark):
    rng = random.Random(5)
    volume_overrides = {day("02-07"): 0, day("02-15"): 90}
    purchases, items, extras = [], [], []
    for order_day in days("01-02", "03-12"):
        baseline_volume = rng.randint(27, 33) // (2 if order_day.weekday() > 4 else 1)
        for order_index in range(volume_overrides.get(order_day, baseline_volume)):
            ordered_at = datetime.fromisoformat(str(order_day)) + timedelta(
                minutes=order_index
            )
            key = len(purchases)
            landing_date = "01-26" if order_day == day("01-25") else None
            purchases.append(
                event(
                    key,
                    str(ordered_at),
                    landing_date,
                    producer_id=1,
                    order_date=ordered_at,
                )
            )
            extras.append(event(key, str(ordered_at), subsidiary="andina"))
            price = (
                "5000.00" if (order_day, order_index) == (day("01-19"), 0) else "50.00"
            )
            if order_day != day("03-01"):
                items.append(
                    event(
                        key, str(ordered_at), product_id=1, item_quantity=1, price=price
                    )
                )
    purchases += [
        purchases[0],
        event(None, "2023-02-07"),
        event(-1, "2023-02-07", producer_id=1),
    ]
    anomalies_df = detect_anomalous_days(
        feeds(spark, purchases, items, extras), through=day("03-13")
    )
    both_bases = ("settled", "that_night")
    faults = [
        ("01-19", "wrong_price", ["settled"]),
        ("01-25", "missing_purchases", ["that_night"]),
        ("02-07", "missing_purchases", both_bases),
        ("03-01", "missing_items", both_bases),
        ("03-13", "missing_purchases", both_bases),
    ]
    assert set(
        collect_tuples(anomalies_df, "basis", "level", "subject", "order_day", "cause")
    ) == {
        (basis, *subject, day(date_str), cause)
        for subject in (("producer", "1"), ("subsidiary", "andina"))
        for date_str, cause, bases in faults
        for basis in bases
    }


def test_anomaly_detection_covers_low_volume_producers_and_entire_outage(spark):
    outage_days = days("03-01", "04-09")
    orders = [
        (1, order_day, "50.00")
        for order_day in days("01-02", "04-30")
        if order_day not in outage_days
    ] * 4
    orders += [
        (2, day("01-05"), "40.00"),
        (2, day("02-11"), "4000.00"),
        (2, day("03-20"), "40.00"),
    ]
    orders += [(3, day("01-10"), "50.00")] * 60
    purchases, items = [], []
    for key, (producer, order_day, price) in enumerate(orders):
        ordered_at = datetime.fromisoformat(str(order_day))
        purchases.append(
            event(key, str(ordered_at), producer_id=producer, order_date=ordered_at)
        )
        items.append(
            event(
                key, str(ordered_at), product_id=producer, item_quantity=1, price=price
            )
        )
    anomalies_df = detect_anomalous_days(
        feeds(spark, purchases, items), through=day("04-30")
    )
    producer_anomalies_df = anomalies_df.filter(
        "basis = 'settled' AND level = 'producer'"
    )
    assert set(
        collect_tuples(producer_anomalies_df, "subject", "order_day", "cause")
    ) == {
        *(("1", outage_day, "missing_purchases") for outage_day in outage_days),
        ("2", day("02-11"), "wrong_price"),
    }


def test_gmv_forecast_includes_old_and_large_orders(spark):
    rows = [("andina", order_day, Decimal(100)) for order_day in days("01-03", "07-03")]
    rows += [
        ("andina", order_day, Decimal(700))
        for _, order_day, _ in rows
        if order_day.weekday() == 0
    ]
    rows.append(("exterior", day("01-03"), Decimal(100)))
    orders_df = make_dataframe(
        spark, {"subsidiary": "string", "order_day": "date", "gmv": AMOUNT_TYPE}, rows
    )
    forecast_df = forecast_daily_gmv(orders_df, days("07-04", "07-10"))
    totals = dict(collect_tuples(forecast_df.groupBy("subsidiary").sum("forecast_gmv")))
    assert sum(totals.values()) == pytest.approx(1400) and totals["exterior"] > 0

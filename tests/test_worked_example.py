"""Tests for a published three-purchase example whose history and closings can be checked by hand."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from tests.support import bag, day, days, event, feeds, collect_tuples
from tillbook.functions.changes import BOOKING_ATTRIBUTES
from tillbook.plans.event_history import EventHistory
from tillbook.plans.replay import ReplayJob, daily_snapshots, history_of_runs
from tillbook.quality.audits import find_invalid_intervals

# Events for purchases 55, 56 and 69.
PURCHASES = [
    event(55, "2023-01-20 22:00", buyer_id=15947, producer_id=852852),
    event(55, "2023-02-05 10:00", buyer_id=160001, producer_id=852852),
    event(56, "2023-01-26 00:01", buyer_id=36798, producer_id=963963),
    event(69, "2023-02-26 03:00", buyer_id=160001, producer_id=96967),
]
ITEMS = [
    event(55, "2023-01-20 22:02", product_id=696969, item_quantity=10, price="50.00"),
    event(55, "2023-01-24 22:02", product_id=696969, item_quantity=10, price="60.00"),
    event(55, "2023-07-12 09:00", product_id=696969, item_quantity=10, price="55.00"),
    event(
        56, "2023-01-25 23:59:59", product_id=808080, item_quantity=120, price="2400.00"
    ),
    event(69, "2023-02-26 03:00", product_id=373737, item_quantity=2, price="2000.00"),
]
EXTRAS = [
    event(55, "2023-01-23 00:05", subsidiary="nacional"),
    event(55, "2023-03-12 07:00", subsidiary="internacional"),
    event(56, "2023-01-25 23:59:59", subsidiary="internacional"),
    event(69, "2023-02-28 01:10", subsidiary="nacional"),
]
# A present-day run, followed by out-of-order backfills.
RUN_ORDER = [
    "2026-02-12",
    "01-23",
    "01-26",
    "02-05",
    "02-28",
    "07-12",
    "03-12",
    "01-20",
]
VERSION_COLUMNS = (
    "purchase_id",
    "buyer_id",
    "item_gmv",
    "valid_from",
    "valid_to",
    "is_current",
)
VERSIONS_AFTER_RUNS = Counter(
    [
        (55, 160001, 550, day("2026-02-12"), day("01-23"), False),
        (55, 15947, 600, day("01-26"), day("07-12"), False),
        (55, 160001, 600, day("03-12"), day("01-20"), False),
        (56, 36798, 288000, day("2026-02-12"), None, True),
        (69, 160001, 4000, day("2026-02-12"), None, True),
    ]
)


@pytest.fixture(scope="module")
def events(spark):
    return feeds(spark, PURCHASES, ITEMS, EXTRAS)


@pytest.fixture(scope="module")
def replayed(spark, events, tmp_path_factory):
    job = ReplayJob(
        spark, str(tmp_path_factory.mktemp("example")), count_later_days=True
    )
    for run_day in RUN_ORDER:
        job.run(events, days(run_day))
    return job


def test_snapshot_requires_only_a_purchase_event(events):
    df = daily_snapshots(events, days("01-19", "01-26"))
    assert sorted(
        collect_tuples(df, "transaction_date", "purchase_id", "subsidiary", "item_gmv")
    ) == [
        (day("01-20"), 55, None, 500),
        (day("01-21"), 55, None, 500),
        (day("01-22"), 55, None, 500),
        (day("01-23"), 55, "nacional", 500),
        (day("01-24"), 55, "nacional", 600),
        (day("01-25"), 55, "nacional", 600),
        (day("01-26"), 55, "nacional", 600),
        (day("01-26"), 56, "internacional", 288000),
    ]


def test_runs_alternately_close_and_insert_versions(replayed):
    assert bag(replayed.history.read(), *VERSION_COLUMNS) == VERSIONS_AFTER_RUNS


def test_single_pass_history_matches_sequential_runs(events):
    history_df = history_of_runs(events, [day(run_day) for run_day in RUN_ORDER])
    assert bag(history_df, *VERSION_COLUMNS) == VERSIONS_AFTER_RUNS


def test_audit_detects_invalid_intervals(replayed):
    assert collect_tuples(find_invalid_intervals(replayed.history.read())) == [
        (55, 3, 2, False, True)
    ]


def test_hashes_cover_product_subsidiary_quantity_and_price(replayed):
    hash_inputs = [
        "696969||internacional||10||55.00",
        "696969||nacional||10||60.00",
        "696969||internacional||10||60.00",
        "808080||internacional||120||2400.00",
        "373737||nacional||2||2000.00",
    ]
    expected = Counter(
        (hashlib.sha256(text.encode()).hexdigest(),) for text in hash_inputs
    )
    assert bag(replayed.history.read(), "hash_diff") == expected


def test_closing_sums_snapshots_available_at_run_time(replayed):
    january_gmv = (1100, 288000)
    all_purchases_gmv = (4000, 288550)
    expected = {
        "02-05": {
            "01-01": january_gmv,
            "02-01": (600, 288000),
            "2026-02-01": all_purchases_gmv,
        },
        "02-28": {
            "01-01": january_gmv,
            "02-01": (5200, 576000),
            "2026-02-01": all_purchases_gmv,
        },
    }
    expected["07-12"] = {**expected["02-28"], "07-01": all_purchases_gmv}
    closing_rows = collect_tuples(replayed.closings.read().drop("created_at"))
    for as_of, gmv_by_month in expected.items():
        assert {row[1:] for row in closing_rows if row[0] == day(as_of)} == {
            (day(month), subsidiary, gmv)
            for month, amounts in gmv_by_month.items()
            for subsidiary, gmv in zip(("nacional", "internacional"), amounts)
        }


@pytest.mark.parametrize(
    ("tracked", "starts"),
    [
        (BOOKING_ATTRIBUTES, "01-20 01-23 01-24 03-12 07-12"),
        ((*BOOKING_ATTRIBUTES, "buyer_id"), "01-20 01-23 01-24 02-05 03-12 07-12"),
    ],
)
def test_rebuilt_history_has_no_gaps(spark, events, tmp_path, tracked, starts):
    history = EventHistory(spark, str(tmp_path), tracked)
    history.rebuild(events)
    intervals = collect_tuples(
        history.table.read().filter("purchase_id = 55"), "valid_from", "valid_to"
    )
    bounds = [*map(day, starts.split()), None]
    assert sorted(intervals) == list(zip(bounds, bounds[1:]))

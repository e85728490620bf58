"""Test queries against manually computed results on a small dataset."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import bag, day, days, event, write_data_folder
from tillbook.registry import QUERIES


def make_item_event(purchase_id, event_time, product_id, item_id, price, landed=None):
    values = {
        "product_id": product_id,
        "prod_item_id": item_id,
        "item_quantity": 2,
        "price": price,
    }
    return event(purchase_id, event_time, landed, **values)


def make_run_request(request_id, job_name, submitted_at, start=None, end=None):
    return request_id, job_name, datetime.fromisoformat(submitted_at), start, end


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write the test dataset and return its directory.

    Purchase 1 changes its item and is refunded after 9 days, purchase 2 is refunded after
    2 days, and purchase 3 has a misspelt status.
    """
    return write_data_folder(
        tmp_path_factory.mktemp("by_hand"),
        purchase_events=[
            event(
                1,
                "2023-01-01",
                product_id=10,
                prod_item_id=100,
                purchase_status="APROVADA",
            ),
            event(
                1,
                "2023-01-10",
                product_id=10,
                prod_item_id=101,
                purchase_status="REEMBOLSADA",
            ),
            event(2, "2023-01-01", product_id=20, purchase_status="APROVADA"),
            event(2, "2023-01-03", product_id=20, purchase_status="REEMBOLSADA"),
            event(3, "2023-01-02", purchase_status=" reembolsada"),
        ],
        product_item_events=[
            make_item_event(1, "2023-01-01", 10, 100, "5.00"),
            make_item_event(1, "2023-01-03", 11, 101, "7.00"),
            make_item_event(2, "2023-01-01", 20, 200, "1.00", landed="01-03"),
            make_item_event(3, "2023-01-02", 30, 300, "4.00"),
        ],
        extra_info_events=[
            event(purchase_id, "2023-01-01", subsidiary="andina")
            for purchase_id in (1, 2, 4)
        ],
        drifted_item_events=[
            {"purchase_value": raw_value, "landing_date": day("01-05")}
            for raw_value in ("47.00", "47,00", "R$ 3", " ", None)
        ],
        purchase=[
            (
                None,
                None,
                None,
                item_id,
                0,
                day(order_date),
                day(order_date) if is_released else None,
            )
            for item_id, order_date, is_released in [
                *[
                    (1, "01-05", True),
                    (1, "02-05", False),
                    (1, "02-05", True),
                    (1, "03-05", False),
                ],
                *[
                    (2, "01-20", True),
                    (2, "06-20", False),
                    (3, "01-07", True),
                    (3, "01-07", True),
                ],
            ]
        ],
        run_requests=[
            make_run_request(1, "replay", "2023-01-02"),
            make_run_request(2, "replay", "2023-01-03"),
            make_run_request(3, "incremental", "2023-01-02"),
            make_run_request(4, "incremental", "2023-01-04"),
            make_run_request(
                5, "incremental", "2023-01-05", "2023-01-01", "2023-01-02"
            ),
        ],
    )


# Query name -> (options, columns to compare, expected rows).
CASES = {
    "latest_feed_states": (
        {"day": day("01-03")},
        "purchase_id purchase_status checkout_product_id product_id unit_price subsidiary",
        [
            (1, "APROVADA", 10, 11, 7, "andina"),
            (2, "REEMBOLSADA", 20, 20, 1, "andina"),
            (3, " reembolsada", None, 30, 4, None),
            (4, None, None, None, None, "andina"),
        ],
    ),
    "history_as_of": (
        {"day": day("01-02")},
        "purchase_id item_gmv valid_from valid_to",
        [
            (1, 10, day("01-01"), day("01-03")),
            (2, 2, day("01-01"), None),
            (3, 8, day("01-02"), None),
        ],
    ),
    "history_change_feed": (
        {"day": day("01-03")},
        "action purchase_id item_gmv valid_from valid_to",
        [
            ("close", "1", 10, day("01-01"), day("01-03")),
            ("insert", "1", 14, day("01-03"), None),
            ("close", "2", 0, day("01-01"), day("01-03")),
            ("insert", "2", 2, day("01-03"), None),
        ],
    ),
    "stale_replay_days": (
        {"days": days("01-01", "01-03")},
        "transaction_date request_id missed_events missed_purchases",
        [(day("01-01"), 1, 1, 1), (day("01-03"), None, 2, 2)],
    ),
    "irregular_landing_days": (
        {},
        "landing_date events loads out_of_order",
        [(day("01-01"), 6, 2, 1), (day("01-02"), 2, 1, 1), (day("01-10"), 1, 0, 0)],
    ),
    "conformance_losses": (
        {},
        "column_name events blank lost example",
        [
            ("purchase_value", 5, 2, 2, "47,00"),
            *((name, 5, 5, 0, None) for name in ("prod_item_id", "item_quantity")),
            *(
                (name, 5, 5, 0, None)
                for name in ("transaction_date", "transaction_datetime")
            ),
        ],
    ),
    "label_spellings": (
        {},
        "",
        [("purchase_status", " reembolsada", "REEMBOLSADA", 1, 8)],
    ),
    "feed_disagreements": ({}, "", [(1, "product_id", 10, 11, True, 14)]),
    "multi_item_purchases": ({}, "", [(1, 2, 14, 24)]),
    "refund_vintages": ({}, "", [(day("01-01"), "andina", 2, 2, 16, 2, 16, 16, 0)]),
    "subscription_retention": (
        {},
        "payment_number cohort_subscriptions reached released retention",
        [(1, 2, 2, 2, 1), (2, 2, 2, 1, 1), (3, 2, 1, 0, 0.5)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_manually_computed_result(spark, shop, name):
    options, columns, expected_rows = CASES[name]
    assert bag(
        QUERIES[name](spark, shop, **options), *columns.split()
    ) == dict.fromkeys(expected_rows, 1)

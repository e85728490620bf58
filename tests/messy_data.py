"""Generate a small synthetic marketplace dataset with frequent edge cases.

Values are sampled from small pools and timestamps cluster in a few weeks. This produces many
ties, changes on consecutive days, value-to-null and null-to-empty-string updates, and late- or
early-arriving events.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.support import Row, day

BUSY_DAYS = [
    day(text)
    for text in ("01-01", "01-20", "02-27", "05-01", "06-30", "07-14", "07-30")
]
TIMES = [time(0), time(0, 29), time(0, 59), time(1), time(6), time(23, 59, 59, 250000)]
STATUSES = ["APROVADA", "APROVADA", "INICIADA", "CANCELADA", "aprovada", "", None]
SUBSIDIARIES = ["domestica", "exterior", "doméstica", "a||b", "", "", None]
PRICES = [
    *map(Decimal, "10.00 10.00 12.50 0.00 -3.10 0.99 9999999999999999.99".split()),
    None,
]
QUANTITIES = [1, 1, 2, 0, -1, 2_000_000_000, -2_000_000_000, None]
# These IDs sort differently as numbers and as strings.
IDS = [9, 10, 3_000_000_000, None]
# Synthetic dates that are deliberately invalid.
BAD_DATES = [
    "2023-02-30",
    "17/03/2023",
    "",
    None,
    " 2023-01-20",
    "2023-1-5",
    "2023-01-20\n",
]


def generate_messy_tables(seed: int, purchases: int = 40) -> dict[str, list[Row]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime | None:
        return choice(
            [datetime.combine(choice(BUSY_DAYS) - timedelta(1), choice(TIMES)), None]
        )

    def generate_events(count: int, make_attributes: Callable[[], Row]) -> list[Row]:
        rows: list[Row] = []
        for _ in range(count):
            purchase_id = choice(
                [0, rng.randrange(purchases), rng.randrange(purchases)]
            )
            base_date = BUSY_DAYS[
                (purchase_id + choice([0, 0, 0, 1, 3])) % len(BUSY_DAYS)
            ]
            event_time = datetime.combine(
                base_date + timedelta(rng.randint(-2, 2)), choice(TIMES)
            )
            business_date = event_time.date() - timedelta(choice([0, 0, 0, 1, 3]))
            previous_events = [row for row in rows if row["purchase_id"] == purchase_id]
            rows.append(
                {
                    **(
                        choice(previous_events)
                        if previous_events and rng.random() < 0.4
                        else make_attributes()
                    ),
                    "purchase_id": purchase_id if rng.random() > 0.03 else None,
                    "transaction_datetime": event_time if rng.random() > 0.03 else None,
                    "transaction_date": (
                        str(business_date) if rng.random() > 0.06 else choice(BAD_DATES)
                    ),
                    "landing_date": _clamp_landing_date(
                        business_date + timedelta(choice([0, 0, 0, 1, 2, -1, -2, 30]))
                    ),
                }
            )
        duplicates = rng.sample(rows, count // 10)
        redelivered = [
            {
                **row,
                "landing_date": _clamp_landing_date(row["landing_date"] + timedelta(1)),
            }
            for row in rng.sample(rows, count // 10)
        ]
        return rows + duplicates + redelivered

    def random_order_date() -> date | None:
        boundary_date = choice(
            [date(2020, 12, 31), date(2021, 12, 31), date(2022, 10, 2), None]
        )
        return boundary_date and boundary_date + timedelta(
            choice([-31, -30, -8, -7, 0, 1])
        )

    def random_item_key() -> Row:
        return {
            "prod_item_id": choice([*range(12), None]),
            "prod_item_partition": choice([0, 1, None]),
        }

    def random_date_bound() -> str | None:
        return choice(
            [
                None,
                None,
                "",
                "ontem",
                *(f"2023-01-{d}" for d in (18, 19, 20, 21, 22, 32)),
            ]
        )

    return {
        "purchase_events": generate_events(
            purchases * 6,
            lambda: {
                "buyer_id": choice([*IDS, *range(100, 160)]),
                "producer_id": choice(IDS),
                "product_id": choice(IDS),
                "prod_item_id": choice([*IDS, None, None]),
                "release_date": random_timestamp(),
                "order_date": random_timestamp(),
                "purchase_status": choice(STATUSES),
            },
        ),
        "product_item_events": generate_events(
            purchases * 4,
            lambda: {
                "product_id": choice(IDS),
                "prod_item_id": choice(IDS),
                "item_quantity": choice(QUANTITIES),
                "purchase_value": choice(PRICES),
            },
        ),
        "extra_info_events": generate_events(
            purchases * 4, lambda: {"subsidiary": choice(SUBSIDIARIES)}
        ),
        "drifted_item_events": [
            {
                "purchase_id": choice(IDS),
                "transaction_date": random_order_date(),
                "transaction_datetime": choice(
                    [*BAD_DATES, str(random_timestamp()), "2023-01-20T24:00:00"]
                ),
                "purchase_value": choice(
                    ["47", " 47.0049 ", "47,00", "1e3", ".5", "-0.50", None]
                ),
                "item_quantity": choice(
                    ["+3", "2.7", "-0.5", "2 un", "2147483648", "3.", "", None]
                ),
                "landing_date": choice(BUSY_DAYS),
            }
            for _ in range(60)
        ],
        "purchase": [
            {
                "buyer_id": choice([*range(30), None]),
                "producer_id": choice([*range(70), None]),
                "order_date": random_order_date(),
                "release_date": random_order_date(),
                **random_item_key(),
            }
            for _ in range(600)
        ],
        "product_item": [
            {
                "product_id": choice(IDS),
                "puritem_quantity": choice([1, 1, 2, -1, None]),
                "purchase_value": choice([*PRICES[:-2], None]),
                **random_item_key(),
            }
            for _ in range(40)
        ],
        "run_requests": [
            {
                "request_id": request_id,
                "job_name": choice(["replay", "replay", "incremental", "Replay"]),
                "submitted_at": datetime(2023, 1, rng.randint(18, 26), choice([3, 15])),
                "start_date": random_date_bound(),
                "end_date": random_date_bound(),
            }
            for request_id in range(60)
        ],
        "erasure_requests": [
            {"buyer_id": choice([*IDS, *range(100, 170)])} for _ in range(20)
        ],
    }


def _clamp_landing_date(landing_date: date) -> date:
    return min(max(landing_date, day("01-01")), day("07-31"))

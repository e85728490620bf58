"""Pure-Python reference implementations of the two load jobs, processing one day at a time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from decimal import Context, Decimal
from fractions import Fraction
from itertools import chain

from tests.support import Row
from tillbook.functions.changes import ALL_ATTRIBUTES, BOOKING_ATTRIBUTES
from tillbook.sources.feeds import FEEDS

Tables = Mapping[str, list[Row]]


def _parse_business_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def _get_latest_events(
    tables: Tables, predicate: Callable[[Row], bool]
) -> list[dict[int, Row]]:
    """For each feed, return the latest valid event matching `predicate` per purchase."""

    def sort_key(row: Row) -> list:
        return [
            (row[name] is not None, row[name])
            for name in ("transaction_datetime", *row)
        ]

    latest_by_feed = []
    for feed in FEEDS:
        rows = [{name: row[name] for name in feed.schema} for row in tables[feed.table]]
        rows = [
            {**row, "transaction_date": _parse_business_date(row["transaction_date"])}
            for row in rows
        ]
        required_columns = ("purchase_id", "transaction_datetime", "transaction_date")
        rows = [
            row
            for row in rows
            if None not in map(row.get, required_columns) and predicate(row)
        ]
        latest_by_feed.append(
            {row["purchase_id"]: row for row in sorted(rows, key=sort_key)}
        )
    return latest_by_feed


def _merge_feed_states(purchase: Row, item: Row, extra: Row) -> dict:
    return {
        **{name: purchase.get(name) for name in (*ALL_ATTRIBUTES, "transaction_date")},
        "product_id": item.get("product_id"),
        "item_quantity": item.get("item_quantity"),
        "unit_price": item.get("purchase_value"),
        "subsidiary": extra.get("subsidiary"),
    }


def _has_changed(old: Row, new: Row, tracked_columns: Iterable[str]) -> bool:
    return any(
        old[name] != new[name] and {old[name], new[name]} != {"", None}
        for name in tracked_columns
    )


def _compute_gmv(state: Row) -> Decimal | None:
    factors = state["item_quantity"], state["unit_price"]
    return None if None in factors else Context(prec=38).multiply(*factors)


def _aggregate_monthly_gmv(states: Iterable[Row], empty: int | None) -> list[Row]:
    amounts_by_group: dict[tuple, list] = {}
    for state in states:
        group_key = state["transaction_date"].replace(day=1), state["subsidiary"]
        amounts = amounts_by_group.setdefault(group_key, [])
        amounts += (
            [] if _compute_gmv(state) is None else [Fraction(_compute_gmv(state))]
        )
    return [
        {
            "reference_month": month,
            "subsidiary": subsidiary,
            "monthly_gmv": sum(values) if values else empty,
        }
        for (month, subsidiary), values in amounts_by_group.items()
    ]


class _ReferenceTables:
    def __init__(self) -> None:
        self.versions: list[dict] = []
        self.current: dict[int, dict] = {}
        self.snapshots: dict[date, list[Row]] = {}
        self.closings: dict[date, list[Row]] = {}

    def rows(self, table: str, *columns: str) -> Counter:
        """Select `columns` from 'history', 'snapshots' or 'closings' as a multiset with string IDs."""
        rows = {
            "history": self.versions,
            "snapshots": [row for rows in self.snapshots.values() for row in rows],
            "closings": [
                {**row, "as_of_date": day}
                for day, rows in self.closings.items()
                for row in rows
            ],
        }[table]
        return Counter(
            tuple(
                (
                    str(row[name])
                    if name.endswith("_id") and row[name] is not None
                    else row[name]
                )
                for name in columns
            )
            for row in rows
        )

    def _open(self, state: Row) -> None:
        version = {**state, "valid_from": state["transaction_date"], "valid_to": None}
        self.current[state["purchase_id"]] = version
        self.versions.append(version)


class Replay(_ReferenceTables):
    def load(self, tables: Tables, day: date, include_later_days: bool = False) -> None:
        purchases, items, extras = _get_latest_events(
            tables, lambda row: row["transaction_date"] <= day
        )
        self.snapshots[day] = []
        for purchase_id, purchase in purchases.items():
            state = _merge_feed_states(
                purchase, items.get(purchase_id, {}), extras.get(purchase_id, {})
            )
            state.update(purchase_id=purchase_id, transaction_date=day)
            self.snapshots[day].append(state)
            if purchase_id not in self.current:
                self._open(state)
            elif _has_changed(self.current[purchase_id], state, BOOKING_ATTRIBUTES):
                self.current.pop(purchase_id)["valid_to"] = day
        included_snapshots = (
            rows
            for snapshot_date, rows in self.snapshots.items()
            if snapshot_date <= day or include_later_days
        )
        self.closings[day] = _aggregate_monthly_gmv(
            chain.from_iterable(included_snapshots), empty=None
        )


class Incremental(_ReferenceTables):
    def load(self, tables: Tables, day: date) -> None:
        latest_by_feed = _get_latest_events(
            tables, lambda row: row["landing_date"] == day
        )
        states = dict(self.current)
        for purchase_id in set().union(*latest_by_feed):
            purchase, item, extra = (
                events.get(purchase_id, {}) for events in latest_by_feed
            )
            previous_version = self.current.get(purchase_id, {})
            state = states[purchase_id] = {
                **_merge_feed_states(purchase, item, extra),
                "purchase_id": purchase_id,
            }
            for name in (*ALL_ATTRIBUTES, "transaction_date"):
                fallback_sources = (
                    (item, extra)
                    if name in ("prod_item_id", "transaction_date")
                    else ()
                )
                candidates = (
                    source.get(name)
                    for source in (state, previous_version, *fallback_sources)
                )
                state[name] = next(
                    (value for value in candidates if value is not None), None
                )
            if not previous_version or _has_changed(
                previous_version, state, ALL_ATTRIBUTES
            ):
                previous_version["valid_to"] = state["transaction_date"]
                self._open(state)
        self.snapshots[day] = [
            row for row in states.values() if row["transaction_date"] == day
        ]
        self.closings[day] = _aggregate_monthly_gmv(states.values(), empty=0)

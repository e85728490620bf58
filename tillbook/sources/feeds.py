"""Definitions and event validation rules for the three change data capture (CDC) feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.functions.dates import parse_strict_date
from tillbook.functions.money import PRICE_TYPE
from tillbook.sources.schemas import Schema

ENVELOPE_COLUMNS = (
    "purchase_id",
    "transaction_datetime",
    "transaction_date",
    "landing_date",
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A CDC feed in which each row is the full after-image of one change."""

    name: str
    schema: Schema

    @property
    def table(self) -> str:
        """The name of the table that holds the feed."""
        return f"{self.name}_events"

    @property
    def attributes(self) -> list[str]:
        """The columns that describe the purchase rather than the event."""
        return [name for name in self.schema if name not in ENVELOPE_COLUMNS]

    @property
    def precedence(self) -> list[str]:
        """The sort key for picking the latest event: event time, then tie-breakers in schema order.

        Events have no ID and can share a timestamp. Breaking ties on the remaining columns makes
        the result deterministic regardless of arrival order.
        """
        excluded = ("purchase_id", "transaction_datetime")
        return [
            "transaction_datetime",
            *(name for name in self.schema if name not in excluded),
        ]

    @property
    def usable_schema(self) -> Schema:
        """The schema of events that passed validation."""
        return {**self.schema, "transaction_date": "date"}

    @property
    def text_id_schema(self) -> Schema:
        """The schema for a source with string IDs."""
        return {
            col: "string" if dtype == "bigint" else dtype
            for col, dtype in self.schema.items()
        }

    @property
    def exchange_schema(self) -> Schema:
        """The schema contract for consumers of a single day: string IDs, floating-point prices."""
        return {
            col: "double" if dtype == PRICE_TYPE else dtype
            for col, dtype in self.text_id_schema.items()
            if col != "landing_date"
        }


# Feed schemas, with columns in source order.
PURCHASE = Feed(
    "purchase",
    {
        "purchase_id": "bigint",
        "buyer_id": "bigint",
        "producer_id": "bigint",
        "product_id": "bigint",
        "prod_item_id": "bigint",
        "release_date": "timestamp_ntz",
        "order_date": "timestamp_ntz",
        "transaction_datetime": "timestamp_ntz",
        "purchase_status": "string",
        "transaction_date": "string",
        "landing_date": "date",
    },
)
ITEM = Feed(
    "product_item",
    {
        "purchase_id": "bigint",
        "product_id": "bigint",
        "prod_item_id": "bigint",
        "item_quantity": "int",
        "purchase_value": PRICE_TYPE,
        "transaction_datetime": "timestamp_ntz",
        "transaction_date": "string",
        "landing_date": "date",
    },
)
EXTRA = Feed(
    "extra_info",
    {
        "purchase_id": "bigint",
        "subsidiary": "string",
        "transaction_datetime": "timestamp_ntz",
        "transaction_date": "string",
        "landing_date": "date",
    },
)
FEEDS = (PURCHASE, ITEM, EXTRA)

# Payment status values in the purchase feed. Matching is case- and whitespace-sensitive.
APPROVED = "APROVADA"
OPEN_STATUSES = ("INICIADA", "EM_ANALISE")
REVERSED_STATUSES = ("REEMBOLSADA", "CONTESTADA")

Events = Mapping[Feed, DataFrame]


def is_approved(status_col: str = "purchase_status") -> Column:
    """Return a predicate that is true when the status exactly matches `APPROVED`."""
    return F.col(status_col) == APPROVED


def timed(df: DataFrame) -> DataFrame:
    """Keep events with a non-null purchase ID and timestamp."""
    return df.filter("purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL")


def business_day() -> Column:
    """Parse transaction_date as a date, returning null if it is invalid."""
    return parse_strict_date("transaction_date")


def filter_usable_events(df: DataFrame, end_date: date | None = None) -> DataFrame:
    """Keep events with a key, timestamp and valid date, and cast transaction_date to a date.

    Valid date strings sort chronologically, so the inclusive `end_date` filter uses the raw column.
    Unlike a filter on the parsed date, it can be pushed down to the Parquet reader.
    """
    if end_date is not None:
        df = df.filter(f"transaction_date <= '{end_date.isoformat()}'")
    valid_df = timed(df).filter(F.isnotnull(business_day()))
    return valid_df.withColumn(
        "transaction_date", F.expr("try_cast(transaction_date AS date)")
    )


def filter_rejected_events(df: DataFrame) -> DataFrame:
    """Return the raw events that `filter_usable_events` rejects, with the first failed `reason`."""
    reason = (
        F.when(F.isnull("purchase_id"), "no_purchase_id")
        .when(F.isnull("transaction_datetime"), "no_datetime")
        .when(F.coalesce(F.length("transaction_date"), F.lit(0)) == 0, "no_date")
        .when(business_day().isNull(), "bad_date")
    )
    return df.withColumn("reason", reason).filter("reason IS NOT NULL")


def filter_events(events: Events, condition: Column) -> Events:
    """Filter every feed by the same condition."""
    return {feed: df.filter(condition) for feed, df in events.items()}


def union_feeds(
    events: Events, transform: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    """Transform each feed to a common schema and union the results with a leading `feed` column."""
    transformed_dfs = (
        transform(feed, df).select(F.lit(feed.name).alias("feed"), "*")
        for feed, df in events.items()
    )
    return reduce(DataFrame.unionByName, transformed_dfs)


def landing_span(events: Events) -> DayRange | None:
    """Return the landing date range across all feeds, or None if there are no events."""
    landing_dates_df = union_feeds(events, lambda _, df: df.select("landing_date"))
    first, last = landing_dates_df.agg(
        F.min("landing_date"), F.max("landing_date")
    ).first()
    return None if first is None else DayRange(first, last)

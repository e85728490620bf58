"""Purchase state, built from the latest event in each feed.

Instead of aggregating each feed and joining the three results, the feeds are unioned and
aggregated once. Each event is encoded as a *row image*, a struct with fields in precedence order,
so the latest event is the maximum image. Map-side partial aggregation reduces even a hot purchase
key to one row per task before the shuffle.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.feeds import (
    ENVELOPE_COLUMNS,
    EXTRA,
    FEEDS,
    ITEM,
    PURCHASE,
    Events,
    Feed,
    filter_usable_events,
)
from tillbook.sources.ids import text_ids
from tillbook.sources.schemas import Schema, ddl

# Source feed and column for each state attribute.
ATTRIBUTE_SOURCES = {
    "buyer_id": (PURCHASE, "buyer_id"),
    "producer_id": (PURCHASE, "producer_id"),
    "checkout_product_id": (PURCHASE, "product_id"),
    "prod_item_id": (PURCHASE, "prod_item_id"),
    "release_date": (PURCHASE, "release_date"),
    "order_date": (PURCHASE, "order_date"),
    "purchase_status": (PURCHASE, "purchase_status"),
    "purchase_event_at": (PURCHASE, "transaction_datetime"),
    "purchase_event_date": (PURCHASE, "transaction_date"),
    "product_id": (ITEM, "product_id"),
    "item_prod_item_id": (ITEM, "prod_item_id"),
    "item_quantity": (ITEM, "item_quantity"),
    "unit_price": (ITEM, "purchase_value"),
    "item_event_at": (ITEM, "transaction_datetime"),
    "item_event_date": (ITEM, "transaction_date"),
    "subsidiary": (EXTRA, "subsidiary"),
    "extra_event_at": (EXTRA, "transaction_datetime"),
    "extra_event_date": (EXTRA, "transaction_date"),
}


class StateView:
    """A projection of purchase attributes that reads only the required feeds and columns.

    A purchase exists from its first purchase event onward or, with `any_feed`, from its first
    event in any of the view's feeds.
    """

    def __init__(self, *attributes: str, any_feed: bool = False) -> None:
        self.attributes = attributes
        self.any_feed = any_feed
        self._sources = {name: ATTRIBUTE_SOURCES[name] for name in attributes}
        required = list(self._sources.values())
        if not any_feed:
            required.append(ATTRIBUTE_SOURCES["purchase_event_at"])
        # Prune trailing columns: they only break ties between events equal on all required ones.
        self._image_fields: dict[Feed, list[str]] = {}
        for feed in FEEDS:
            positions = [
                feed.precedence.index(name)
                for source, name in required
                if source is feed
            ]
            if positions:
                self._image_fields[feed] = feed.precedence[: max(positions) + 1]

    @property
    def feeds(self) -> tuple[Feed, ...]:
        """The feeds that the view reads."""
        return tuple(self._image_fields)

    @property
    def images(self) -> Schema:
        """The schema of the row image columns, one per feed and named after it."""
        return {
            feed.name: f"struct<{ddl({name: feed.usable_schema[name] for name in fields})}>"
            for feed, fields in self._image_fields.items()
        }

    @property
    def schema(self) -> Schema:
        """The schema of the attribute columns."""
        return {
            name: feed.usable_schema[column]
            for name, (feed, column) in self._sources.items()
        }

    def stack(self, events: Events, as_of: date | None = None) -> DataFrame:
        """Union usable events dated on or before `as_of`, with one row image column per feed."""
        feed_dfs = (
            filter_usable_events(events[feed], as_of).selectExpr(
                *ENVELOPE_COLUMNS,
                f"{_row_image_expr(fields, text_ids(events[feed]))} AS {feed.name}",
            )
            for feed, fields in self._image_fields.items()
        )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feed_dfs)

    def newest(self) -> list[Column]:
        """Return aggregate expressions that select each feed's latest row image."""
        return [F.expr(f"max({name}) AS {name}") for name in self.images]

    def fold(self, images_df: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the latest row images per purchase and `keys`. The result can be re-aggregated."""
        return images_df.groupBy("purchase_id", *keys).agg(*self.newest())

    def unpack(
        self, latest_df: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Select the attributes and `passthrough_cols` from rows whose purchase exists."""
        if not self.any_feed:
            latest_df = latest_df.filter(F.isnotnull(PURCHASE.name))
        return latest_df.select("purchase_id", *passthrough_cols, *self.values())

    def latest(self, events: Events, as_of: date | None = None) -> DataFrame:
        """Return one row per purchase with its state as of a date, using all events by default."""
        return self.unpack(self.fold(self.stack(events, as_of)))

    def compare(self, events: Events, old_date: date, new_date: date) -> DataFrame:
        """Return the `old` (null if absent) and `new` state of each purchase as of `new_date`."""
        return (
            self.stack(events, new_date)
            .groupBy("purchase_id")
            .agg(
                self.state_where(F.col("transaction_date") <= old_date).alias("old"),
                self.state_where(F.lit(True)).alias("new"),
            )
            .filter("new IS NOT NULL")
        )

    def state_where(self, condition: Column) -> Column:
        """Aggregate a purchase's events that match `condition` into a struct of attributes.

        The result is null if the purchase does not exist based on those events. Combine several
        of these expressions to compare states at different times in a single aggregation.
        """
        latest = {
            feed: F.max(F.when(condition, F.col(feed.name))) for feed in self.feeds
        }
        values = (
            latest[feed][field].alias(name)
            for name, (feed, field) in self._sources.items()
        )
        exists = F.bool_or(condition) if self.any_feed else latest[PURCHASE].isNotNull()
        return F.when(exists, F.struct(*values))

    def values(self) -> list[Column]:
        """Return expressions that extract the attributes from the row image columns."""
        sources = self._sources.items()
        return [
            F.expr(f"{feed.name}.{field} AS {name}") for name, (feed, field) in sources
        ]


def _row_image_expr(fields: list[str], string_id_cols: set[str]) -> str:
    """Build the row image SQL. String IDs break ties by numeric value first, like numeric IDs."""
    exprs = (
        f"try_cast({n} AS bigint) AS {n}_value, {n}" if n in string_id_cols else n
        for n in fields
    )
    return f"struct({', '.join(exprs)})"

"""Apply daily incremental updates in one batch, without looping over days.

On each landing day, the non-null values of each feed's latest event are merged into the purchase's
latest version. The result is that day's state, which becomes a new version if an attribute changed.

A state can differ from the latest version without creating a new one: the date is not a tracked
attribute, and replacing null with an empty string does not count as a change. These *transient*
differences apply to that day only, since the next day starts from the latest version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.changes import ALL_ATTRIBUTES
from tillbook.operators.joins import split_by_possible_match
from tillbook.operators.sizing import repartition_by_purchase
from tillbook.operators.state import StateView
from tillbook.operators.versions import is_change
from tillbook.sources.feeds import Events
from tillbook.sources.schemas import select_as

STATE_COLUMNS = (*ALL_ATTRIBUTES, "transaction_date")

_VIEW = StateView(
    *ALL_ATTRIBUTES,
    "item_prod_item_id",
    "purchase_event_date",
    "item_event_date",
    "extra_event_date",
    any_feed=True,
)
# Only purchase events overwrite these columns. Values from the other feeds only fill nulls.
_FALLBACKS = {
    "prod_item_id": "item_prod_item_id",
    "transaction_date": "coalesce(item_event_date, extra_event_date)",
}
_PURCHASE_WINDOW = "PARTITION BY purchase_id ORDER BY day"
_CUMULATIVE_WINDOW = f"{_PURCHASE_WINDOW} ROWS UNBOUNDED PRECEDING"


def daily_updates(events: Events) -> DataFrame:
    """Return the values of each feed's latest event per purchase and landing `day`."""

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return _VIEW.fold(df, "landing_date")

    images = _VIEW.stack(events).select("purchase_id", "landing_date", *_VIEW.images)
    latest = _VIEW.unpack(
        aggregate_by_day(repartition_by_purchase(images, aggregate_by_day)),
        "landing_date",
    )
    return latest.selectExpr(
        "purchase_id",
        "landing_date AS day",
        *ALL_ATTRIBUTES,
        "purchase_event_date AS transaction_date",
        *(f"{expr} AS spare_{name}" for name, expr in _FALLBACKS.items()),
    )


def apply_updates(updates: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Return state spans for each updated purchase; `is_version` flags those that open a version.

    `current_versions` holds the versions in effect before the first update. Only those of updated
    purchases are used: each becomes its purchase's seed span, which has a null `day` and does not
    open a version.

    `closed_on` is the day of the purchase's next version, and `next_date` is that version's
    transaction date. A seed span also has the `period` its version is stored under. Days may be
    dates or integers.
    """
    dtypes = dict(updates.dtypes)
    transient_cols = [
        "transaction_date",
        *(name for name in ALL_ATTRIBUTES if dtypes[name] == "string"),
    ]
    seed_schema = {name: dtypes[name] for name in ("purchase_id", *STATE_COLUMNS)}
    candidates, _ = split_by_possible_match(
        select_as(current_versions, {**seed_schema, "period": "date"}),
        updates,
        "purchase_id",
    )
    # A merge join co-partitions versions and updates. After a broadcast, both would need a shuffle.
    seeds = candidates.join(updates.hint("merge"), "purchase_id", "left_semi")
    states = _merge_daily_states(
        updates.unionByName(seeds, allowMissingColumns=True), transient_cols
    )
    return _as_spans(states, transient_cols)


def _merge_daily_states(updates: DataFrame, transient_cols: list[str]) -> DataFrame:
    """Build daily states with same-day (`today`) and versioned (`kept`) transient column values."""
    # Forward-filling all updates is enough to detect versions, since discarded updates are no-ops.
    states = updates.selectExpr(
        "purchase_id",
        "day",
        "period",
        f"lead(day) OVER ({_PURCHASE_WINDOW}) AS next_day",
        f"struct({', '.join(transient_cols)}) AS brought",
        *(_forward_fill_expr(name, name) for name in ALL_ATTRIBUTES),
        *(f"spare_{name}" for name in _FALLBACKS),
    )
    versioned_exprs = (
        _forward_fill_expr(name, f"if(is_version, brought.{name}, NULL)")
        for name in transient_cols
    )
    same_day_exprs = (
        f"coalesce(brought.{name}, kept.{name}) AS {name}" for name in transient_cols
    )
    version_start_expr = "if(is_version, struct(day, brought.transaction_date), NULL)"
    return (
        states.withColumn("is_version", is_change(states, ALL_ATTRIBUTES, "day"))
        .selectExpr(
            "*",
            f"struct({', '.join(versioned_exprs)}) AS kept",
            f"lead({version_start_expr}) IGNORE NULLS OVER ({_PURCHASE_WINDOW}) AS successor",
        )
        .withColumn("today", F.expr(f"struct({', '.join(same_day_exprs)})"))
    )


def _forward_fill_expr(name: str, value_expr: str) -> str:
    """Build SQL to forward-fill `value_expr`, defaulting to the first non-null fallback, if any."""
    exprs = [f"last({value_expr}) IGNORE NULLS OVER ({_CUMULATIVE_WINDOW})"]
    if name in _FALLBACKS:
        exprs.append(f"first(spare_{name}) IGNORE NULLS OVER ({_CUMULATIVE_WINDOW})")
    return f"coalesce({', '.join(exprs)}) AS {name}"


def _as_spans(states: DataFrame, transient_cols: list[str]) -> DataFrame:
    """Emit one span per state, plus a second when the next day reverts to the latest version."""
    return states.selectExpr(
        "purchase_id",
        "period",
        "is_version AND day IS NOT NULL AS is_version",
        *(name for name in ALL_ATTRIBUTES if name not in transient_cols),
        """inline(
            CASE WHEN today <> kept AND NOT next_day <=> day + 1
                 THEN array(struct(day, day + 1 AS next_day, today.*),
                            struct(day + 1 AS day, next_day, kept.*))
                 ELSE array(struct(day, next_day, today.*))
            END)""",
        "successor.day AS closed_on",
        """CASE WHEN successor IS NOT NULL
                THEN coalesce(successor.transaction_date, kept.transaction_date)
           END AS next_date""",
    )

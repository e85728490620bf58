"""Replay events to build the state history of each purchase."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.spans import DAYS, Axis
from tillbook.operators.state import StateView
from tillbook.sources.feeds import Events


def timeline(
    images_df: DataFrame,
    view: StateView,
    axis: Axis = DAYS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build purchase state spans from row images tagged with the step they become visible at.

    Events are pre-aggregated so the window sees at most one row per purchase and step. State is
    forward-filled with a running maximum rather than the last value, because events can become
    visible out of order.
    """
    window = Window.partitionBy("purchase_id", *group_cols).orderBy(axis.step)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward_filled = view.fold(images_df, *group_cols, axis.step).withColumns(
        {
            **{image: F.max(image).over(cumulative_window) for image in view.images},
            axis.until: F.lead(axis.step).over(window),
        }
    )
    return view.unpack(forward_filled, *group_cols, axis.step, axis.until)


def daily_timeline(
    events: Events,
    view: StateView,
    start: date | None = None,
    end: date | None = None,
    as_landed: bool = False,
) -> DataFrame:
    """Build purchase state spans by business date. Events before `start` take effect on `start`.

    With `as_landed`, late-arriving events take effect on their landing date, so each day reflects
    only the data available at the end of that day.
    """
    date_cols = (
        ["transaction_date", "landing_date"] if as_landed else ["transaction_date"]
    )
    visible_from = F.greatest(*date_cols, F.lit(start).cast("date"))
    images_df = view.stack(events, end).withColumn(DAYS.step, visible_from)
    if as_landed and end is not None:
        images_df = images_df.filter(F.col(DAYS.step) <= end)
    if start is not None and start == end:
        span_bounds = {DAYS.step: F.lit(start), DAYS.until: F.lit(None).cast("date")}
        return view.unpack(view.fold(images_df)).withColumns(span_bounds)
    return timeline(images_df, view)

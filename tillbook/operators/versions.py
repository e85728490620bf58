"""SCD Type 2 purchase versions, computed for any number of days in a single pass.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). It also records the load
dates on which it was inserted (`processing_date`) and closed (`closed_on`). Every window in this
module processes at most one row per purchase and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.changes import build_comparison_struct
from tillbook.operators.joins import split_by_possible_match
from tillbook.operators.spans import DAYS, explode_spans

VERSION_KEY = ["purchase_id", "valid_from"]


def is_change(states: DataFrame, tracked_cols: Sequence[str], order_col: str) -> Column:
    """Flag each purchase's first row and any row whose `tracked_cols` differ from the prior row."""
    values = build_comparison_struct(states, tracked_cols)
    return ~values.eqNullSafe(
        F.lag(values).over(Window.partitionBy("purchase_id").orderBy(order_col))
    )


def build_contiguous_versions(
    spans: DataFrame,
    tracked_cols: Sequence[str],
    extra_cols_by_date: Mapping[date, Sequence[str]] | None = None,
) -> DataFrame:
    """Build a version for each day a tracked column changes, valid until the next change.

    `extra_cols_by_date` maps a start date to additional columns tracked from that date onward.
    """
    changed = is_change(spans, tracked_cols, DAYS.step)
    for start_date, cols in (extra_cols_by_date or {}).items():
        changed |= (F.col(DAYS.step) >= start_date) & is_change(spans, cols, DAYS.step)
    changes = spans.withColumn("changed", changed).filter("changed")
    next_change = F.lead(DAYS.step).over(
        Window.partitionBy("purchase_id").orderBy(DAYS.step)
    )
    return _spans_to_versions(changes.withColumn(DAYS.until, next_change)).drop(
        "changed"
    )


def select_effective_runs(spans: DataFrame, end_date: date) -> DataFrame:
    """Return the daily runs in which the close-only rule can close or insert a version.

    The history converges within two runs of a change, so later days of a span are skipped.
    """
    runs = explode_spans(spans, DAYS, F.least(F.col(DAYS.step) + 1, F.lit(end_date)))
    return runs.withColumn("run_order", F.unix_date(DAYS.step))


def close_only_versions(runs: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Build the history from runs that each either close a changed version or insert a missing one.

    `runs` holds one snapshot row per purchase and run, with that run's `day` and `run_order`; any
    existing current version sorts first. The run after a close finds no current version and always
    inserts one. In a sequence of consecutive runs that all detect a change, the odd-numbered runs
    therefore close a version, so runs do not need to be evaluated sequentially.
    """
    run_window = Window.partitionBy("purchase_id").orderBy("run_order")
    numbered_runs = runs.withColumns(
        {
            "turn": F.row_number().over(run_window),
            "changed": is_change(runs, tracked_cols, "run_order"),
        }
    )
    run_number = F.col("turn")
    last_unchanged_run = F.max(
        F.when((run_number == 1) | ~F.col("changed"), run_number)
    ).over(run_window)
    write_runs = (
        numbered_runs.withColumn("closes", (run_number - last_unchanged_run) % 2 == 1)
        .withColumn("inserts", F.lag("closes", default=True).over(run_window))
        .filter("closes OR inserts")
    )
    inserted = write_runs.withColumn(
        DAYS.until, F.lead(DAYS.step).over(run_window)
    ).filter("inserts")
    return _spans_to_versions(inserted).drop(
        "turn", "changed", "closes", "inserts", "run_order"
    )


def close_superseded(
    existing_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Close each current version at the start of its purchase's first version in `new_versions`."""
    first_new_versions = new_versions.groupBy("purchase_id").agg(
        F.min_by("valid_from", "processing_date").alias("next_from"),
        F.min("processing_date").alias("next_loaded"),
    )
    candidates, unmatched = split_by_possible_match(
        existing_versions, new_versions, "purchase_id"
    )
    return _close_versions(
        candidates.join(first_new_versions, "purchase_id", "left").unionByName(
            unmatched, True
        ),
        F.coalesce("valid_to", "next_from"),
        F.coalesce("closed_on", "next_loaded"),
    ).select(*existing_versions.columns)


def roll_back_versions(
    versions: DataFrame, opened: Column, closed: Column
) -> DataFrame:
    """Roll back loads: drop versions matching `opened` and reopen those matching `closed`."""
    stays_closed = ~closed.eqNullSafe(True)
    return _close_versions(
        versions.filter(~opened),
        F.when(stays_closed, F.col("valid_to")),
        F.when(stays_closed, F.col("closed_on")),
    )


def diff_histories(
    old: DataFrame, new: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the versions that differ as `old` and `new` structs, with null for a missing side."""
    joined = old.select(*VERSION_KEY, F.struct("*").alias("old")).join(
        new.select(*VERSION_KEY, F.struct("*").alias("new")), VERSION_KEY, "full"
    )
    return joined.filter(sides_differ(compare_cols))


def sides_differ(compare_cols: Sequence[str]) -> Column:
    """Match `diff_histories` rows where one side is missing or any of `compare_cols` differs."""
    equality_sql = " AND ".join(
        f"old.{name} <=> new.{name}" for name in ("valid_from", *compare_cols)
    )
    return F.expr(f"NOT ({equality_sql})")


def _spans_to_versions(spans: DataFrame) -> DataFrame:
    """Convert date spans to versions whose `processing_date` equals their `valid_from`."""
    versions = spans.withColumns(
        dict.fromkeys(("valid_from", "processing_date"), F.col(DAYS.step))
    )
    return _close_versions(versions, F.col(DAYS.until), F.col(DAYS.until)).drop(
        DAYS.step, DAYS.until
    )


def _close_versions(
    versions: DataFrame, valid_to: Column, closed_on: Column
) -> DataFrame:
    with_end_dates = versions.withColumns(
        {"valid_to": valid_to, "closed_on": closed_on}
    )
    return with_end_dates.withColumn("is_current", F.isnull("closed_on"))

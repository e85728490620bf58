"""Incremental job: each run reads only its own landing days and merges them into the history."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import ONE_DAY, DayRange
from tillbook.functions.changes import ALL_ATTRIBUTES
from tillbook.functions.dates import month_start
from tillbook.functions.money import gmv_or_zero
from tillbook.operators.overlay import daily_updates, apply_updates
from tillbook.operators.spans import DAYS, Axis, aggregate_active_spans
from tillbook.plans.layouts import WIDE_PURCHASE
from tillbook.plans.load import LoadJob, Output
from tillbook.sources.bronze import DayFolders
from tillbook.sources.feeds import Events, filter_events
from tillbook.sources.files import without_partition_coalescing
from tillbook.sources.ids import ids_as_text
from tillbook.sources.run_log import Run
from tillbook.sources.schemas import select_as

_DATED_PURCHASE = {"transaction_date": "date", **WIDE_PURCHASE}
_BY_ARRIVAL = Axis(DAYS.step, "closed_on")
_BY_BUSINESS_DAY = Axis("transaction_date", "next_date")


class IncrementalJob(LoadJob):
    """Applies each landing day's events to the stored current versions.

    A day's snapshot contains the purchases whose transaction_date, as of that day, equals that day.
    Its closing counts every known purchase once, in the month of its transaction_date.

    Versions are valid from their transaction_date, which a late event can move backwards. With
    `dated_by_arrival` they are valid from their landing day instead, so that no interval is ever
    empty or inverted. The setting is persisted with the history; a conflicting value is rejected.
    """

    name = "incremental"
    snapshot_schema = {"processing_date": "date", **_DATED_PURCHASE}
    version_schema = _DATED_PURCHASE
    tracked = ALL_ATTRIBUTES
    # Write the history first because its merge can reject the run.
    phases = ((Output.HISTORY,), (Output.SNAPSHOTS, Output.CLOSINGS))

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        outputs: Iterable[Output] = Output,
        dated_by_arrival: bool | None = None,
    ) -> None:
        super().__init__(spark, root, outputs)
        stored = self.history.settings.get("dated_by_arrival")
        if None not in (stored, dated_by_arrival) and stored != dated_by_arrival:
            raise ValueError(
                f"{self.history.path} was loaded with dated_by_arrival={stored}"
            )
        self.dated_by_arrival = bool(stored or dated_by_arrival)

    def run_from_folders(self, input_root: str, days: DayRange) -> None:
        """Load `days` from the daily folders under `input_root` using `catch_up`."""
        self.catch_up(DayFolders(self.spark, input_root).read_events, days)

    def catch_up(
        self, read_events: Callable[[DayRange], Events], days: DayRange
    ) -> None:
        """Load `days`, and reprocess all later days if they were built on stale versions.

        This allows backfilling a skipped or changed day: the tables end up as if every day had
        been loaded in order. `read_events` returns the events for any date range.
        """
        events = read_events(days)
        last_run = self.runs.latest()
        last_day = self._last_loaded_after(days.end)
        if last_day is None:
            self.run(events, days)
            return
        # An interrupted catch-up may have corrected the history but not the other tables.
        interrupted = last_run is not None and not self.runs.is_complete(last_run)
        versions = self.versions(self._spans(self.admit(events), days))
        if not interrupted and self.history.holds(versions, days):
            self.run(events, days)
        else:
            reload_days = DayRange(days.start, last_day)
            _ForcedReload(self.spark, self.root, self.outputs).run(
                read_events(reload_days), reload_days
            )

    def with_missed_days(self, days: DayRange) -> DayRange:
        """Extend `days` backwards to cover skipped days and the last run, if it was interrupted."""
        start_dates = [days.start]
        last_closed = self.closings.last_filled_day()
        last_run = self.runs.latest()
        if last_closed is not None:
            start_dates.append(last_closed + ONE_DAY)
        if last_run is not None and not self.runs.is_complete(last_run):
            start_dates.append(last_run.days.start)
        return DayRange(min(start_dates), days.end)

    def roll_back(self, day: date) -> None:
        """Restore the tables to their state after `day`, so that later days can be reloaded."""
        self.history.roll_back(day)
        for table in (self.snapshots, self.closings):
            table.empty(table.partitions_for(d for d in table.days() if d > day))

    def lay_over(self, updates: DataFrame, current: DataFrame) -> DataFrame:
        """Apply `updates` to the `current` versions and return spans with erased buyers masked."""
        derived_columns = {"item_gmv": gmv_or_zero()}
        if self.erased.exist():
            # A null would keep the previous buyer, so overwrite with "" and then convert to null.
            updates = self.erased.hide(ids_as_text(updates, ["buyer_id"]), blank="")
            derived_columns["buyer_id"] = F.nullif("buyer_id", F.lit(""))
        return apply_updates(updates, current).withColumns(derived_columns)

    def versions(self, spans: DataFrame) -> DataFrame:
        """Convert the spans that start a new version into history rows."""
        validity = _BY_ARRIVAL if self.dated_by_arrival else _BY_BUSINESS_DAY
        return spans.filter("is_version").selectExpr(
            "*",
            f"{DAYS.step} AS processing_date",
            f"{validity.step} AS valid_from",
            f"{validity.until} AS valid_to",
            "closed_on IS NULL AS is_current",
        )

    def store_snapshots(self, states: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the snapshot partitions present in `states` and clear the rest of `days`."""
        df = states.select(*_DATED_PURCHASE)
        df = self.snapshots.gathered(
            df.selectExpr("*", "transaction_date AS processing_date")
        )
        with without_partition_coalescing(self.spark):
            self.snapshots.replace(df, self.snapshots.partitions_for(days))

    def _last_loaded_after(self, day: date) -> date | None:
        self.history.recover()
        later_closing_days = [d for d in self.closings.days() if d > day]
        if not later_closing_days and self.closings.exists():
            return None
        last_day = self.closings.last_filled_day() or self.history.last_load_since(day)
        return last_day if last_day and last_day > day else None

    def _spans(self, events: Events, days: DayRange) -> DataFrame:
        updates = daily_updates(filter_events(events, days.covers("landing_date")))
        return self.lay_over(updates, self.history.current_before(days.start))

    def _snapshot_rows(self, spans: DataFrame, days: DayRange) -> DataFrame:
        txn_date = F.col("transaction_date")
        outside_span = (txn_date < F.col(DAYS.step)) | (txn_date >= F.col(DAYS.until))
        updated = spans.filter(~outside_span.eqNullSafe(True))
        # A future-dated event appears on its transaction_date even if nothing lands that day.
        unchanged = self.history.current_before(days.start).join(
            select_as(spans, WIDE_PURCHASE), "purchase_id", "left_anti"
        )
        # Numeric ids are cheaper to shuffle, so cast them to strings only on write.
        df = updated.select(*_DATED_PURCHASE)
        df = df.union(select_as(unchanged, dict(df.dtypes)))
        return df.filter(days.covers("transaction_date"))

    def _write_snapshots(self, spans: DataFrame, run: Run) -> None:
        self.store_snapshots(self._snapshot_rows(spans, run.days))

    def _write_history(self, spans: DataFrame, run: Run) -> None:
        self.history.settings.update({"dated_by_arrival": self.dated_by_arrival})
        superseded = spans.filter("period IS NOT NULL AND closed_on IS NOT NULL")
        self.history.merge(
            self.versions(spans), run.days.start, run.days.end, superseded
        )

    def _write_closings(self, spans: DataFrame, run: Run) -> None:
        # Stored purchases form the opening balance; an updated one's first span reverses its entry.
        balance_columns = ["transaction_date", "subsidiary", "item_gmv"]
        opening_balance = self.history.current_before(run.days.start).select(
            *balance_columns, F.lit(run.days.start).alias(DAYS.step)
        )
        balance_spans = spans.select(
            *balance_columns, DAYS.step, DAYS.until
        ).unionByName(opening_balance, allowMissingColumns=True)
        closings = monthly_balances(balance_spans, F.lit(run.days.end))
        self.store_closings(
            closings.withColumnRenamed(DAYS.step, "as_of_date"), run.days
        )


class _ForcedReload(IncrementalJob):
    """Reloads days whose stored rows are known to be stale, replacing all of those rows."""

    def _write_snapshots(self, spans: DataFrame, run: Run) -> None:
        self.store_snapshots(self._snapshot_rows(spans, run.days), run.days)


def monthly_balances(spans: DataFrame, last_step: Column) -> DataFrame:
    """Sum `monthly_gmv` per subsidiary and step through `last_step`, counting purchases once."""
    df = spans.withColumn("reference_month", month_start("transaction_date"))
    group_by = ["reference_month", "subsidiary"]
    measures = {"monthly_gmv": F.col("item_gmv")}
    return aggregate_active_spans(df, DAYS, last_step, group_by, measures).filter(
        "members > 0"
    )

"""Replay job: each run rebuilds all purchases from all events dated up to its processing dates.

It does not depend on earlier runs and handles late-arriving events automatically, at the cost of
a full scan of the feeds.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.functions.changes import BOOKING_ATTRIBUTES, build_comparison_struct
from tillbook.functions.dates import is_in_dates, month_start
from tillbook.functions.money import AMOUNT_TYPE, gmv, gmv_or_zero
from tillbook.operators.sizing import estimate_num_partitions
from tillbook.operators.spans import (
    DAYS,
    Axis,
    aggregate_active_spans,
    explode_spans,
    repartition_by_block,
)
from tillbook.operators.state import StateView
from tillbook.operators.timeline import daily_timeline
from tillbook.operators.versions import (
    close_only_versions,
    select_effective_runs,
    roll_back_versions,
)
from tillbook.plans.facts import FactTable
from tillbook.plans.layouts import BOOKED_PURCHASE
from tillbook.plans.load import LoadJob, Output
from tillbook.sources import files
from tillbook.sources.feeds import Events
from tillbook.sources.run_log import Run
from tillbook.sources.tables import Table
from tillbook.sources.workspace import ScratchDir

BOOKED_VIEW = StateView("buyer_id", "producer_id", *BOOKING_ATTRIBUTES)
# Sort order within snapshot files, chosen to benefit from Parquet's run-length encoding.
SNAPSHOT_ORDER = (
    "product_id",
    "producer_id",
    "unit_price",
    "item_quantity",
    "subsidiary",
)

SNAPSHOT_TOTALS = {
    "day": "date",
    "subsidiary": "string",
    "purchases": "bigint",
    "priced": "bigint",
    "gmv": AMOUNT_TYPE,
    "stamp": "string",
    "reference_month": "date",
}


def as_snapshot(states: DataFrame) -> DataFrame:
    """Convert daily purchase states to snapshot table rows."""
    return states.withColumnRenamed(DAYS.step, "transaction_date").withColumn(
        "item_gmv", gmv()
    )


def snapshots_of(spans: DataFrame, days: DayRange) -> DataFrame:
    """Expand a daily timeline into snapshots for `days`, sorted for a date-partitioned write."""
    end = F.lit(days.end)
    sort_cols = [name for name in SNAPSHOT_ORDER if name in spans.columns]
    blocks = repartition_by_block(spans, DAYS, end, len(days), order=sort_cols)
    # Sort before adding GMV, the widest numeric column, which the writer's sort would buffer too.
    return as_snapshot(explode_spans(blocks, DAYS, end).sortWithinPartitions(DAYS.step))


def daily_snapshots(
    events: Events, days: DayRange, view: StateView = BOOKED_VIEW
) -> DataFrame:
    """Compute a snapshot of all purchases for each of `days`, without writing it.

    Spark cannot prune columns used to compare events or sort rows. Callers that need only a few
    attributes should pass a narrower `view`, which must include quantity and price.
    """
    return snapshots_of(daily_timeline(events, view, days.start, days.end), days)


def snapshot_totals(
    spans: DataFrame, axis: Axis, last_step: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the `purchases` count, `priced` count and `gmv` per snapshot and subsidiary."""
    measures = {"priced": gmv().isNotNull().cast("int"), "gmv": gmv_or_zero()}
    totals = aggregate_active_spans(
        spans, axis, last_step, [*group_cols, "subsidiary"], measures
    )
    return totals.withColumnRenamed("members", "purchases").filter("purchases > 0")


def sum_over_snapshots(totals: DataFrame, axis: Axis, last_step: Column) -> DataFrame:
    """Compute monthly GMV at each step from the snapshot totals whose spans cover that step.

    This sums across days, so a purchase is counted once for each snapshot that contains it.
    """
    monthly = totals.withColumn("reference_month", month_start("day"))
    measures = {"priced": F.col("priced"), "gmv": F.col("gmv")}
    return (
        aggregate_active_spans(
            monthly, axis, last_step, ["reference_month", "subsidiary"], measures
        )
        .filter("members > 0")
        .withColumn("monthly_gmv", F.when(F.col("priced") > 0, F.col("gmv")))
    )


def history_of_runs(events: Events, run_days: Sequence[date]) -> DataFrame:
    """Simulate the history produced by single-day runs executed in the given order."""
    spans = daily_timeline(events, BOOKED_VIEW, min(run_days), max(run_days))
    run_day = F.col("run_day")
    runs = (
        spans.select(
            "*", F.posexplode(F.lit(list(run_days))).alias("run_order", "run_day")
        )
        .filter(DAYS.holds(run_day))
        .withColumn(DAYS.step, run_day)
        .drop("run_day", DAYS.until)
    )
    return close_only_versions(runs, BOOKING_ATTRIBUTES).withColumn("item_gmv", gmv())


class ReplayJob(LoadJob):
    """Writes a full snapshot, a history update and a closing for each day.

    The history follows the close-only rule: a run that detects a change closes the current
    version, and the next run inserts the new one. Rerunning the latest run's date range replaces
    that run instead of appending another.

    A day's closing sums the stored snapshots up to and including that day. With `count_later_days`
    it also includes snapshots dated after the run, i.e. everything stored at the time.

    To avoid scanning every snapshot for a closing, each one is pre-aggregated into `totals`.
    Totals are valid only while their stamp matches the marker file in the snapshot's partition.
    Overwriting the partition removes the marker, so the next closing recomputes its totals.

    With `as_landed`, each day uses only the events that had landed by then, so a single run
    reproduces the output of a series of nightly runs.
    """

    name = "replay"
    snapshot_schema = {"transaction_date": "date", **BOOKED_PURCHASE}
    version_schema = {**snapshot_schema, "opened_by": "int", "closed_by": "int"}
    tracked = BOOKING_ATTRIBUTES
    phases = (tuple(Output),)
    counted = frozenset({Output.HISTORY, Output.SNAPSHOTS})

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        outputs: Iterable[Output] = Output,
        count_later_days: bool = False,
        as_landed: bool = False,
    ) -> None:
        super().__init__(spark, root, outputs)
        self.count_later_days = count_later_days
        self.as_landed = as_landed
        self.totals = Table(
            spark, f"{root}/snapshot_totals", SNAPSHOT_TOTALS, ["reference_month"]
        )
        self.facts = FactTable(spark, root)

    def tables(self) -> dict[str, Table]:
        facts = {"fact_purchase": self.facts} if self.facts.exists() else {}
        return {**super().tables(), **facts}

    def load_facts(self, days: DayRange) -> None:
        """Load the stored snapshots for `days` into the fact table."""
        self.facts.load(self.snapshots.read_days(days), days)

    def store_snapshots(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the snapshot partitions for `days`, clearing any day with no rows in `df`."""
        with files.without_partition_coalescing(self.spark):
            self.snapshots.replace(df, self.snapshots.partitions_for(days))

    def stamp_snapshots(self, days: Iterable[date], stamp: str) -> None:
        """Write marker files linking the stored snapshots for `days` to the totals with `stamp`."""
        for partition in self.snapshots.partitions() & self.snapshots.partitions_for(
            days
        ):
            files.touch(self.spark, f"{self.snapshots.path}/{partition}/_{stamp}.stamp")

    def store_totals(
        self, totals: DataFrame, days: Collection[date], stamp: str | None
    ) -> None:
        """Overwrite the totals for `days`. `stamp` is None if their snapshots are not stored."""
        self.totals.recover()
        months = self.totals.partitions_for(day.replace(day=1) for day in days)
        retained = self.totals.read(months).filter(~is_in_dates("day", days))
        df = totals.withColumns(
            {"stamp": F.lit(stamp), "reference_month": month_start("day")}
        )
        self.totals.rewrite(df.select(*SNAPSHOT_TOTALS).unionByName(retained), months)

    def mend_totals(self, but_for: Iterable[date] = ()) -> None:
        """Recompute totals that an interrupted run left out of sync with the stored snapshots."""
        self.totals.recover()
        excluded_days = set(but_for)
        stamps = self.totals.read().select("day", "stamp").distinct()
        stamp_by_day = dict(stamps.collect()) if self.totals.exists() else {}
        marker_paths = set(
            files.glob_paths(self.spark, self.snapshots.path, "*=*/_*.stamp")
        )
        stale_days = {
            day
            for day in {*self.snapshots.days(), *filter(stamp_by_day.get, stamp_by_day)}
            - excluded_days
            if f"transaction_date={day}/_{stamp_by_day.get(day)}.stamp"
            not in marker_paths
        }
        if stale_days:
            stamp = uuid.uuid4().hex
            spans = self.snapshots.read_days(stale_days).selectExpr(
                "*",
                f"transaction_date AS {DAYS.step}",
                f"transaction_date + 1 AS {DAYS.until}",
            )
            self.store_totals(
                snapshot_totals(spans, DAYS, F.lit(max(stale_days))), stale_days, stamp
            )
            self.stamp_snapshots(stale_days, stamp)

    def merge_runs(
        self,
        runs: DataFrame,
        run_number: int,
        days: DayRange,
        partitions: set[str],
        purchase_ids: DataFrame | None = None,
        sized: bool = False,
    ) -> None:
        """Merge `runs` into the history using the close-only rule, rewriting `partitions`.

        Earlier changes with the same `run_number` are rolled back first. If `purchase_ids` is
        given, `runs` must contain only those purchases, and all other versions are copied as is.
        If `sized`, `runs` is counted and repartitioned so that each task can sort in memory.
        """
        matches_run = {
            name: F.col(name) == run_number for name in ("opened_by", "closed_by")
        }
        stored = roll_back_versions(
            self.history.read(partitions), *matches_run.values()
        )
        current = stored.filter("is_current")
        unchanged = stored.filter("NOT is_current")
        if purchase_ids is not None:
            unchanged = unchanged.unionByName(
                current.join(purchase_ids, "purchase_id", "left_anti")
            )
            current = current.join(purchase_ids, "purchase_id", "left_semi")
        current = current.select(
            "purchase_id",
            *BOOKED_VIEW.attributes,
            F.col("valid_from").alias(DAYS.step),
            "opened_by",
            "created_at",
            "request_id",
        )
        runs = runs.unionByName(current, allowMissingColumns=True)
        if sized:
            # Double the count: a task sorts its output versions while still holding its sorted runs.
            runs = runs.repartition(
                estimate_num_partitions(self.spark, 2 * runs.count()), "purchase_id"
            )
        versions = close_only_versions(runs, self.tracked).withColumns(
            {
                "transaction_date": F.col("valid_from"),
                "item_gmv": gmv(),
                "opened_by": F.coalesce("opened_by", F.lit(run_number)),
                "closed_by": F.when(~F.col("is_current"), run_number),
            }
        )
        if sized and not self.history.partitions():
            self.history.reset(versions, days.end, days.start)
            return
        self.history.revise(
            self.history.filed(versions, days.end).unionByName(unchanged), partitions
        )

    def _prepare(self, run: Run) -> None:
        if Output.CLOSINGS in self.outputs:
            self.mend_totals(but_for=run.days)

    def _spans(self, events: Events, days: DayRange) -> DataFrame:
        spans = daily_timeline(
            events, BOOKED_VIEW, days.start, days.end, self.as_landed
        )
        return self.erased.hide(spans)

    def _write_snapshots(self, spans: DataFrame, run: Run) -> None:
        self.store_snapshots(snapshots_of(spans, run.days), run.days)
        self.stamp_snapshots(run.days, run.marker)

    def _write_history(self, spans: DataFrame, run: Run) -> None:
        history, days = self.history, run.days
        partitions = history.periods(current=False, since=days.start, through=days.end)
        if run.attempt > 1 or not history.partitions():
            # A previous attempt may have modified any purchase.
            partitions |= history.periods(current=True)
            self.merge_runs(
                select_effective_runs(spans, days.end),
                run.number,
                days,
                partitions,
                sized=True,
            )
            return

        def select_tracked(states: DataFrame) -> DataFrame:
            return states.select(
                "purchase_id",
                build_comparison_struct(states, self.tracked).alias("values"),
            )

        with ScratchDir(self.spark) as scratch:
            current = history.current()
            changed = select_tracked(spans).join(
                select_tracked(current), ["purchase_id", "values"], "left_anti"
            )
            changed = scratch.keep(changed.select("purchase_id"))
            partitions |= history.periods(
                True, since=days.start.replace(day=1), through=days.end
            )
            partitions |= history.partitions_of(
                current.join(changed, "purchase_id", "left_semi")
            )
            runs = select_effective_runs(
                spans.join(changed, "purchase_id", "left_semi"), days.end
            )
            self.merge_runs(runs, run.number, days, partitions, changed)

    def _write_closings(self, spans: DataFrame, run: Run) -> None:
        days = list(run.days)
        start = F.lit(run.days.start)
        end = F.lit(run.days.end)
        stamp = run.marker if Output.SNAPSHOTS in self.outputs else None
        self.store_totals(snapshot_totals(spans, DAYS, end), days, stamp)

        effective_from = F.when(F.col("day") <= end, F.greatest("day", start))
        if self.count_later_days:
            effective_from = effective_from.otherwise(start)
        axis = Axis("as_of_date", "counts_until")
        totals = self.totals.read().withColumns(
            {axis.step: effective_from, axis.until: F.lit(None).cast("date")}
        )
        self.store_closings(sum_over_snapshots(totals, axis, end), days)

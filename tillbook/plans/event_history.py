"""A contiguous SCD Type 2 history by business date, independent of event arrival order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import ONE_DAY
from tillbook.functions.changes import BOOKING_ATTRIBUTES, change_hash
from tillbook.functions.money import gmv
from tillbook.operators.joins import join_aggregate
from tillbook.operators.spans import DAYS
from tillbook.operators.state import StateView
from tillbook.operators.timeline import daily_timeline, timeline
from tillbook.operators.versions import (
    VERSION_KEY,
    diff_histories,
    build_contiguous_versions,
    sides_differ,
)
from tillbook.plans.history import HistoryTable
from tillbook.plans.layouts import BOOKED_PURCHASE
from tillbook.plans.replay import BOOKED_VIEW
from tillbook.sources.feeds import Events
from tillbook.sources.settings import Settings
from tillbook.sources.tables import align_id_types
from tillbook.sources.workspace import ScratchDir, materialize


class EventHistory:
    """Stores a version for a purchase's first snapshot day and each day a `tracked` column changes.

    To track more columns from a given date, open the same path with the expanded list and `extend`
    from that date. Added columns read as null in older versions, whose files are not rewritten.

    The table settings store each column list with its effective date, and the history's end date.
    If `tracked` is omitted, the stored lists are used. Conflicting arguments raise ValueError.
    """

    def __init__(
        self, spark: SparkSession, path: str, tracked: Sequence[str] | None = None
    ) -> None:
        self._spark, self._path = spark, path
        self._asked = list(tracked) if tracked else None
        tracked_by_date = Settings(spark, path).get("tracked")
        self._open(
            tracked_by_date or {str(date.min): self._asked or list(BOOKING_ATTRIBUTES)}
        )

    def rebuild(self, events: Events, through: date | None = None) -> None:
        """Overwrite the table with the history of all events dated on or before `through`.

        An explicit `tracked` list applies to all dates. The existing history stays readable until
        the new one has been computed.
        """
        events = align_id_types(events, [self.table])
        if self._asked:
            self._open({str(date.min): self._asked})
        self.table.reset(
            self._versions(daily_timeline(events, self.view, end=through)), through
        )
        self.table.settings.update(
            {"tracked": self._lists, "through": str(through or date.max)}
        )

    def extend(
        self, events: Events, start_date: date, through: date | None = None
    ) -> None:
        """Merge versions from `start_date` onward into the history.

        The first day is compared with the previous day's state derived from the events, not with
        the stored hash, so a newly tracked column opens a version only when its value changes.
        """
        end_date = self._end()
        if end_date is not None and start_date - ONE_DAY > end_date:
            raise ValueError(
                f"the history ends on {end_date}; starting on {start_date} would leave a gap"
            )
        if self._asked and not set(self._asked) >= set(self.tracked):
            raise ValueError(
                f"the history tracks {self.tracked}; only a rebuild can track less"
            )
        events = align_id_types(events, [self.table])
        if self._asked and set(self._asked) != set(self.tracked):
            prior_tracked = {
                start: cols
                for start, cols in self._lists.items()
                if start < str(start_date)
            }
            self._open({**prior_tracked, str(start_date): self._asked})
        self.table.settings.update({"tracked": self._lists})
        spans = daily_timeline(events, self.view, start_date - ONE_DAY, through)
        with ScratchDir(self.table.spark) as scratch:
            versions = scratch.keep(
                self._versions(spans).filter(F.col("valid_from") >= start_date)
            )
            self.table.merge(versions, start_date, through)
        self.table.settings.update(
            {"through": str(max(through or date.max, end_date or date.min))}
        )

    def repair(
        self, events: Events, landed_after: date, through: date | None = None
    ) -> DataFrame:
        """Apply late events that arrived after `landed_after` to a history ending on `through`.

        Only affected purchases are replayed. Returns the versions that were inserted, deleted, or
        updated in a tracked column or `valid_to`, with their new values (old values for deletes).
        """
        end_date = self._end() or through
        if through not in (None, end_date):
            raise ValueError(f"the history ends on {end_date}, not on {through}")
        if self._asked and set(self._asked) != set(self.tracked):
            raise ValueError(
                f"the history tracks {self.tracked}; a repair cannot change that"
            )
        events = align_id_types(events, [self.table])
        through = end_date
        all_events = self.view.stack(events, through).withColumn(
            DAYS.step, F.col("transaction_date")
        )
        with ScratchDir(self.table.spark) as scratch:
            late_purchase_ids = all_events.filter(
                F.col("landing_date") > landed_after
            ).select("purchase_id")
            affected_ids = scratch.keep(late_purchase_ids.distinct())
            replay_events = join_aggregate(
                all_events, affected_ids, ["purchase_id"], "left_semi"
            )
            old = self.table.read().join(affected_ids, "purchase_id", "left_semi")
            new = self.table.filed(self._versions(timeline(replay_events, self.view)))
            changes = materialize(
                diff_histories(old, new, [*self.view.attributes, "valid_to"])
            )
        to_delete, to_insert = (
            changes.filter(F.isnotnull(s)).select(f"{s}.*") for s in ("old", "new")
        )
        self.table.correct(to_delete, to_insert)

        report_cols = ["valid_to", *self.tracked]
        action = F.when(F.isnull("old"), "insert").when(F.isnull("new"), "delete")
        return changes.filter(sides_differ(report_cols)).select(
            *VERSION_KEY,
            action.otherwise("update").alias("action"),
            *(F.coalesce("new", "old")[name].alias(name) for name in report_cols),
        )

    def _open(self, tracked_by_date: Mapping[str, Sequence[str]]) -> None:
        """Set up the view and table from cumulative tracked column lists keyed by start date."""
        self._lists = tracked_by_date
        self.tracked = tracked_by_date[max(tracked_by_date)]
        self.view = StateView(*dict.fromkeys([*BOOKED_VIEW.attributes, *self.tracked]))
        schema = {**BOOKED_PURCHASE, **self.view.schema}
        self.table = HistoryTable(self._spark, self._path, schema, self.tracked)

    def _end(self) -> date | None:
        through = self.table.settings.get("through")
        return date.fromisoformat(through) if through else None

    def _versions(self, spans: DataFrame) -> DataFrame:
        """Build versions, populating and hashing the columns tracked as of each `valid_from`."""
        start_dates = sorted(self._lists)
        extra_cols_by_date = {
            date.fromisoformat(start): self._lists[start] for start in start_dates[1:]
        }
        versions = build_contiguous_versions(
            spans, self._lists[start_dates[0]], extra_cols_by_date
        )
        versions = versions.withColumns({"item_gmv": gmv(), "hash_diff": F.lit(None)})
        for start, end in reversed(list(pairwise(start_dates))):
            tracked_cols, is_later_period = self._lists[start], F.col(
                "valid_from"
            ) >= date.fromisoformat(end)
            untracked_cols = set(self.view.attributes) - {
                *BOOKED_VIEW.attributes,
                *tracked_cols,
            }
            hash_diff = F.when(is_later_period, F.col("hash_diff")).otherwise(
                change_hash(tracked_cols)
            )
            versions = versions.withColumns(
                {
                    "hash_diff": hash_diff,
                    **{
                        name: F.when(is_later_period, F.col(name))
                        for name in untracked_cols
                    },
                }
            )
        return versions

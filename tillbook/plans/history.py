"""SCD Type 2 history table stored as plain Parquet, with merge, rollback and correction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.days import ONE_DAY, DayRange
from tillbook.functions.changes import change_hash
from tillbook.functions.dates import month_start
from tillbook.operators.spans import Axis
from tillbook.operators.versions import (
    VERSION_KEY,
    close_superseded,
    roll_back_versions,
)
from tillbook.plans.layouts import VALIDITY
from tillbook.sources.files import small_splits
from tillbook.sources.schemas import Schema, empty_frame, select_as
from tillbook.sources.tables import Partitions, Table

METADATA_SCHEMA = {
    "hash_diff": "string",
    "processing_date": "date",
    "closed_on": "date",
    "created_at": "timestamp",
    "request_id": "bigint",
    "period": "date",
}
_AUDIT_COLUMNS = ("hash_diff", "created_at", "request_id")
# Columns that may differ between loads of the same version, or are derived from other columns.
_NOT_COMPARED = ("valid_to", "is_current", "closed_on", "period", *_AUDIT_COLUMNS)
# Without a shuffle, each task may write a file per partition. Above this count, a shuffle is cheaper.
PARTITION_COUNT_THRESHOLD = 12
# The equivalent limit for an initial load, which has full-size tasks and two partitions per month.
DAY_COUNT_THRESHOLD = 366


class OutOfOrderLoadError(RuntimeError):
    """Raised when a load would change versions that later loads depend on."""


class HistoryTable(Table):
    """SCD Type 2 table of purchase versions, partitioned to minimize the data a merge touches.

    Current versions are partitioned by the month they were inserted, and a merge rewrites only the
    months that contain a superseded version. The versions it closes go to new partitions, keyed by
    the merge's last day in each month, which later merges neither read nor write.

    Each new version is stored with a hash of its `tracked` attributes and a write timestamp.
    """

    def __init__(
        self, spark: SparkSession, path: str, purchase: Schema, tracked: Sequence[str]
    ) -> None:
        schema = {**purchase, **VALIDITY, **METADATA_SCHEMA}
        super().__init__(spark, path, schema, partition_by=("is_current", "period"))
        self.tracked = tracked

    def periods(
        self, current: bool, since: date = date.min, through: date = date.max
    ) -> set[str]:
        """Return the current or closed partitions whose period is in the inclusive date range."""
        prefix = f"is_current={str(current).lower()}/period="
        lower = f"{prefix}{since}"
        upper = f"{prefix}{through}"
        return {
            partition for partition in self.partitions() if lower <= partition <= upper
        }

    def current(self) -> DataFrame:
        """Return the current versions."""
        return self.read(self.periods(current=True))

    def current_before(self, day: date) -> DataFrame:
        """Return the versions that were current before the load of `day`, even if it has run."""
        self._require_order_from(day)
        still_current = self.periods(current=True, through=day - ONE_DAY)
        closed_since = self.periods(current=False, since=day)
        versions = self._before(day, still_current | closed_since).filter("is_current")
        if closed_since and versions.isEmpty():
            # Rerun of the initial load: avoid shuffling every purchase for a join with no matches.
            return empty_frame(self.spark, self.schema)
        return versions.withColumn("period", month_start("processing_date"))

    def valid_on(self, day: date) -> DataFrame:
        """Return the versions whose validity interval contains `day`."""
        return self.read().filter(Axis("valid_from", "valid_to").holds(F.lit(day)))

    def change_feed(self, days: DayRange) -> DataFrame:
        """Return the change data feed for `days`, for replicating the history to another system.

        There is one row per version closed or inserted (`action`), showing its state after its
        `load_day`. Upserting the rows in that order, keyed on purchase_id and processing_date,
        advances a replica from the day before `days` to the end of the range.
        """
        stored = self.read(self._changed_since(days.start))
        inserted = roll_back_versions(
            stored, opened=F.lit(False), closed=F.lit(True)
        ).selectExpr("'insert' AS action", "processing_date AS load_day", "*")
        closed = stored.selectExpr("'close' AS action", "closed_on AS load_day", "*")
        return (
            inserted.unionByName(closed).filter(days.covers("load_day")).drop("period")
        )

    def last_load_since(self, day: date) -> date | None:
        """Return the latest load date on or after `day` that inserted a version, if any."""
        recent = self.read(self.periods(current=True, since=day.replace(day=1)))
        loaded_since = recent.filter(F.col("processing_date") >= day)
        return loaded_since.agg(F.max("processing_date")).first()[0]

    def holds(self, versions: DataFrame, days: DayRange) -> bool:
        """Check whether `versions` match the stored versions inserted by the loads of `days`."""
        stored = self.read(self._changed_since(days.start)).filter(
            days.covers("processing_date")
        )
        return _fingerprint(stored) == _fingerprint(self.filed(versions))

    def filed(self, versions: DataFrame, through: date | None = None) -> DataFrame:
        """Conform `versions` to the table schema and derive the `period` partition column."""
        return _to_storage_schema(versions, through, self.schema)

    def reset(
        self, versions: DataFrame, through: date | None = None, since: date = date.min
    ) -> None:
        """Overwrite the whole history with `versions`, loaded from `since` to `through`."""
        self.recover()
        # Numeric ids take a third of the space in a sort, so cast them to strings only on write.
        bigints = {col: dtype for col, dtype in versions.dtypes if dtype == "bigint"}
        overrides = {
            col: bigints.get(col, dtype)
            for col, dtype in self.schema.items()
            if dtype == "string"
        }
        conformed = _to_storage_schema(versions, through, {**self.schema, **overrides})
        is_short_range = (
            through is not None and (through - since).days < DAY_COUNT_THRESHOLD
        )
        sorted_df = conformed.sortWithinPartitions(*self.partition_by)
        with small_splits(self.spark):
            output_df = self._stamped(
                sorted_df if is_short_range else self.gathered(conformed)
            )
            self.replace(output_df, self.partitions())

    def rewrite(
        self, df: DataFrame, partitions: Partitions, append_to: Partitions = ()
    ) -> None:
        with small_splits(self.spark):
            super().rewrite(df, partitions, append_to)

    def merge(
        self,
        versions: DataFrame,
        since: date,
        through: date | None = None,
        superseded: DataFrame | None = None,
    ) -> None:
        """Insert a batch of already chained `versions` and close the versions they supersede.

        Closes and inserts happen in a single write. The merge is idempotent: repeating it writes
        nothing. Merging different versions for the same days first rolls back the earlier merge,
        and is rejected if later loads depend on it. `versions` is read more than once. A caller
        that already has the `superseded` versions can pass their `period` to avoid a table scan.
        """
        self.recover()
        if not self.partitions():
            self.reset(versions, through, since)
            return
        versions = self.filed(versions, through)
        days = DayRange(since, through or date.max)
        last_load = self.last_load_since(since)
        if last_load is not None:
            if self.holds(versions, days):
                return
            if last_load > days.end:
                raise OutOfOrderLoadError(
                    f"the events of {since} to {through} differ from those that later days were "
                    f"built on; run again through {last_load}, or roll the history back first"
                )
        if superseded is None:
            superseded = self.current().join(versions, "purchase_id", "left_semi")
        partitions = self.partitions_of(
            superseded.selectExpr("true AS is_current", "period")
        )
        partitions |= self._changed_since(since)
        stored = close_superseded(self._before(since, partitions), versions)
        self.revise(self.filed(stored, through).unionByName(versions), partitions)

    def roll_back(self, day: date) -> None:
        """Restore the table to its state after the load of `day`, using only its own rows."""
        self.recover()
        self._require_order_from(day + ONE_DAY)
        if self.last_load_since(day + ONE_DAY) is not None:
            # Versions that stay closed go to the partition for `day`, along with its existing rows.
            # Earlier months lose no current versions, so reopened ones are only appended to them.
            earlier = self.periods(True) - self.periods(True, since=day.replace(day=1))
            affected = self._changed_since(day) - earlier
            self.rewrite(
                self.filed(self._before(day + ONE_DAY, affected), day),
                affected,
                earlier,
            )
        if self.settings.get("through", "") > str(day):
            self.settings.update({"through": str(day)})

    def correct(self, stale: DataFrame, corrected: DataFrame) -> None:
        """Replace `stale` versions with `corrected` ones, rewriting only affected partitions."""
        corrected = self.filed(corrected)
        partitions = self.partitions_of(stale.unionByName(corrected))
        if partitions:
            unchanged = self.read(partitions).join(stale, VERSION_KEY, "left_anti")
            self.revise(unchanged.unionByName(corrected), partitions)

    def revise(
        self, df: DataFrame, partitions: set[str], shuffled: bool = True
    ) -> None:
        """Rewrite `partitions` from `df`. Set `shuffled` to False if it is partitioned as read."""
        needs_repartition = (
            shuffled and not 0 < len(partitions) <= PARTITION_COUNT_THRESHOLD
        )
        output_df = self.gathered(df) if needs_repartition else df
        self.rewrite(self._stamped(output_df), partitions)

    def _stamped(self, df: DataFrame) -> DataFrame:
        """Fill in missing audit values. Done last, as the hash would double the shuffle size."""
        return df.withColumns(
            {
                "hash_diff": F.coalesce("hash_diff", change_hash(self.tracked)),
                "created_at": F.coalesce("created_at", F.current_timestamp()),
            }
        )

    def _before(self, day: date, partitions: Partitions) -> DataFrame:
        stored = self.read(partitions)
        return roll_back_versions(
            stored, F.col("processing_date") >= day, F.col("closed_on") >= day
        )

    def _changed_since(self, day: date) -> set[str]:
        """Return the partitions that rolling back the loads from `day` onward could change."""
        closed = self.periods(current=False, since=day)
        return closed | self.periods(
            current=True, since=date.min if closed else day.replace(day=1)
        )

    def _require_order_from(self, day: date) -> None:
        unordered_through = self.settings.get("unordered_through", "")
        if str(day) <= unordered_through:
            raise OutOfOrderLoadError(
                f"the days through {unordered_through} were loaded in the order of requests, so "
                "there is no earlier state to return to; load them in order into a new folder"
            )


def _to_storage_schema(
    versions: DataFrame, through: date | None, schema: Schema
) -> DataFrame:
    closed_period = F.least(F.last_day("closed_on"), F.lit(through).cast("date"))
    opened_period = month_start("processing_date")
    period = F.when(F.col("is_current"), opened_period).otherwise(closed_period)
    audit_nulls = {
        name: F.lit(None) for name in _AUDIT_COLUMNS if name not in versions.columns
    }
    return select_as(versions.withColumns({"period": period, **audit_nulls}), schema)


def _fingerprint(versions: DataFrame) -> Row:
    """Return a row count and a 64-bit checksum. Both are order-independent, avoiding a shuffle."""
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_args = ", ".join(
        f"{c}, {c} IS NULL" for c in versions.columns if c not in _NOT_COMPARED
    )
    return versions.selectExpr("count(*)", f"bit_xor(xxhash64({hash_args}))").first()

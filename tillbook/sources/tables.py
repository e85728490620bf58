"""Output tables: plain partitioned Parquet directories that any engine can read."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.feeds import Events
from tillbook.sources.ids import ids_as_text, text_ids, with_text_ids
from tillbook.sources.schemas import Schema, ddl, empty_frame, select_as
from tillbook.sources.settings import Settings
from tillbook.sources.workspace import ScratchDir

# A partition is identified by its path relative to the table, such as "as_of_date=2023-07-15".
Partitions = Iterable[str]


class Table:
    """A Parquet table with a declared schema. Supports only one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.settings = Settings(spark, path)
        self._declared = schema

    @cached_property
    def schema(self) -> Schema:
        """The declared schema, with any ID columns that arrived as strings widened to string."""
        return with_text_ids(self._declared, self.settings.get("text_ids", ()))

    def keep_as_text(self, id_columns: Collection[str]) -> None:
        """Permanently widen `id_columns` to string, rewriting existing numeric values once."""
        self.recover()
        string_id_columns = sorted({*id_columns, *self.settings.get("text_ids", ())})
        existing_df, old_schema = self.read(), self.schema
        self.schema = with_text_ids(self._declared, string_id_columns)
        if self.schema != old_schema and self.partitions():
            self._rewrite(
                self.gathered(existing_df),
                self.partitions(),
                {"text_ids": string_id_columns},
            )
        else:
            self.settings.update({"text_ids": string_id_columns})

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self.path)

    def partitions(self) -> set[str]:
        """Return the existing partitions."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return set(files.glob_paths(self.spark, self.path, pattern))

    def days(self) -> list[date]:
        """Return the partition dates, ascending. Requires a single date partition column."""
        return sorted(
            date.fromisoformat(name.partition("=")[2]) for name in self.partitions()
        )

    def last_filled_day(self) -> date | None:
        """Return the date of the latest non-empty partition, or None if there is none."""
        non_empty_days = (
            d for d in reversed(self.days()) if not self.read_days([d]).isEmpty()
        )
        return next(non_empty_days, None)

    def partitions_for(self, days: Iterable[date]) -> set[str]:
        """Return the partition paths for `days`. Requires a single date partition column."""
        (partition_column,) = self.partition_by
        return {f"{partition_column}={day}" for day in days}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that `df` would be written to."""
        path_segments = (
            F.concat(F.lit(f"{name}="), name) for name in self.partition_by
        )
        partitions_df = df.select(F.concat_ws("/", *path_segments)).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or scan only `partitions`. A missing table or partition gives no rows."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            existing_partitions = self.partitions().intersection(partitions)
            paths = [
                f"{self.path}/{partition}" for partition in sorted(existing_partitions)
            ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(ddl(self.schema)).option("basePath", self.path)
        with files.batched_listing(self.spark):
            return reader.parquet(*paths).selectExpr(*self.schema)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for `days`. Requires a single date partition column."""
        return self.read(self.partitions_for(days))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so small partitions get one file and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def create(self, df: DataFrame) -> None:
        """Write `df` as a new table. If the path already exists, fail without modifying it."""
        string_id_columns = self._new_text_ids(df)
        self.schema = with_text_ids(self.schema, string_id_columns)
        self._writer(df).parquet(self.path, mode="errorifexists")
        if string_id_columns:
            self.settings.update({"text_ids": string_id_columns})

    def replace(self, df: DataFrame, partitions: Partitions = ()) -> None:
        """Overwrite the partitions present in `df`, leaving other partitions' files untouched.

        Any of `partitions` that receives no rows is truncated, since dynamic partition overwrite
        alone would keep its old rows.
        """
        if string_id_columns := self._new_text_ids(df):
            self.keep_as_text(string_id_columns)
        existing_partitions = (
            self.partitions().intersection(partitions) if partitions else ()
        )
        files_before = {
            partition: self._files(partition) for partition in existing_partitions
        }
        _overwrite(self._writer(df), self.path, "dynamic")
        stale_partitions = [
            name
            for name, old_files in files_before.items()
            if self._files(name) == old_files
        ]
        run_concurrently(
            self.spark,
            (partial(self._empty, partition) for partition in stale_partitions),
        )
        self._announce()

    def empty(self, partitions: Partitions) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        existing_partitions = self.partitions().intersection(partitions)
        run_concurrently(
            self.spark,
            (partial(self._empty, partition) for partition in existing_partitions),
        )
        self._announce()

    def rewrite(
        self, df: DataFrame, partitions: Partitions, append_partitions: Partitions = ()
    ) -> None:
        """Overwrite `partitions` with a DataFrame derived from those same partitions.

        Spark swaps partitions one at a time, so a job that fails midway would lose the input it
        needs to restart. The data is therefore written once to a staging directory, and the files
        are then moved into place. `recover` can complete an interrupted move.

        For `append_partitions`, existing files are kept and new rows are appended.
        """
        existing_partitions = self.partitions().intersection(partitions)
        if existing_partitions or append_partitions:
            self._rewrite(df, existing_partitions, {}, append_partitions)
        else:
            self.replace(df)

    def recover(self) -> None:
        """Finish an interrupted `rewrite`. Writers call this before they read the table."""
        markers = set(files.glob_paths(self.spark, self._staging_root, "*.*"))
        for marker in markers:
            name, _, state = marker.rpartition(".")
            if state == "ready" and f"{name}.published" not in markers:
                self._publish(f"{self._staging_root}/{name}")
        vars(self).pop("schema", None)

    def abandoned(self) -> list[str]:
        """List orphaned staging directories that hold uncommitted data from interrupted writes."""
        staged = files.glob_paths(self.spark, self.path, "_staging/*")
        orphaned = [
            name for name in staged if "." not in name and f"{name}.ready" not in staged
        ]
        orphaned += files.glob_paths(self.spark, self.path, ".spark-staging-*")
        return [f"{self.path}/{name}" for name in orphaned]

    @property
    def _staging_root(self) -> str:
        return f"{self.path}/_staging"

    def _staged(self, staging_path: str) -> Table:
        return Table(self.spark, staging_path, self.schema, self.partition_by)

    def _rewrite(
        self,
        df: DataFrame,
        overwrite_partitions: set[str],
        settings: Mapping[str, Any],
        append_partitions: Partitions = (),
    ) -> None:
        """Stage and publish `df`, committing `settings` together with the data."""
        staging = ScratchDir(self.spark, self._staging_root)
        try:
            self._staged(staging.path).create(df)
        except BaseException:
            staging.discard()
            raise
        for partition in overwrite_partitions:
            files.touch(self.spark, f"{staging.path}/{partition}/_replace")
        for partition in append_partitions:
            files.touch(self.spark, f"{staging.path}/{partition}/_extend")
        files.write_text(self.spark, f"{staging.path}.ready", json.dumps(settings))
        self._publish(staging.path)
        staging.discard()

    def _publish(self, staging_path: str) -> None:
        existing_partitions = self.partitions()

        def commit_partition(partition: str) -> None:
            source = f"{staging_path}/{partition}"
            target = f"{self.path}/{partition}"
            is_overwrite = partition in existing_partitions and not files.exists(
                self.spark, f"{source}/_extend"
            )
            if is_overwrite and not files.exists(self.spark, f"{source}/_emptied"):
                self._empty(partition)
            files.touch(self.spark, f"{source}/_emptied")
            for name in files.glob_paths(self.spark, source, "*.parquet"):
                files.move(self.spark, f"{source}/{name}", f"{target}/{name}")

        run_concurrently(
            self.spark,
            (
                partial(commit_partition, name)
                for name in self._staged(staging_path).partitions()
            ),
        )
        self.settings.update(
            json.loads(files.read_text(self.spark, f"{staging_path}.ready") or "{}")
        )
        files.touch(self.spark, f"{staging_path}.published")
        self._announce()

    def _empty(self, partition: str) -> None:
        data_schema = {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in self.partition_by
        }
        _overwrite(
            empty_frame(self.spark, data_schema).write,
            f"{self.path}/{partition}",
            "static",
        )

    def _announce(self) -> None:
        """Refresh the registered catalog tables, since the session caches their file listings."""
        for name in self.settings.get("published_as", ()):
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)

    def _new_text_ids(self, df: DataFrame) -> list[str]:
        return sorted(
            name for name in text_ids(df) if self.schema.get(name) == "bigint"
        )

    def _files(self, partition: str) -> list[str]:
        return files.glob_paths(self.spark, f"{self.path}/{partition}", "*")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return files.parquet_writer(select_as(df, self.schema)).partitionBy(
            *self.partition_by
        )


def align_id_types(events: Events, tables: Collection[Table]) -> Events:
    """Widen an ID column to string in all `tables` and the returned events if any has that type."""
    for table in tables:
        table.recover()
    string_ids_per_table = (table.settings.get("text_ids", ()) for table in tables)
    string_id_columns = text_ids(*events.values()).union(*string_ids_per_table)
    for table in tables if string_id_columns else ():
        table.keep_as_text(string_id_columns)
    return {feed: ids_as_text(df, string_id_columns) for feed, df in events.items()}


def _overwrite(writer: DataFrameWriter, path: str, overwrite_mode: str) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )

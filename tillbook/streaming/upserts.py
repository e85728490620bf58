"""A keyed Parquet sink for micro-batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate
from tillbook.sources import files
from tillbook.sources.schemas import Schema, ddl, empty_frame, select_as
from tillbook.sources.settings import Settings
from tillbook.streaming.job import Batch

# Lookups read whole Parquet pages and filter on a bounded number of key ranges.
PAGE_ROWS = 2_000
MAX_RANGES = 256
# `last_batch` is null for keys that appear only in the base folder.
_LATEST_BATCH_FILTER = "last_batch IS NULL OR batch_id = last_batch"


class UpsertTable:
    """A merge-on-read table in which a batch's rows for a key replace that key's earlier rows.

    Each batch writes only its own rows to a separate delta folder, and readers resolve each key
    from the latest folder that contains it. The pre-batch snapshot stays readable, which makes
    every update idempotent. Deltas are compacted every `fold_every` batches to bound the number of
    folders a reader opens. The base is rewritten only once the deltas reach half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = ("purchase_id",),
        fold_every: int = 32,
    ) -> None:
        self.spark = spark
        self.path = path
        self._settings = Settings(spark, path)
        self.schema = {**schema, **self._settings.get("types", {})}
        self.keys = list(keys)
        self.fold_every = fold_every

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return (
            self._newest(self._live_folders())
            .filter("NOT removed")
            .select(*self.schema)
        )

    def lookup(self, batch: Batch, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the keys in `keys_df` as they were before `batch`.

        `keys_df` is evaluated multiple times. Files are sorted by key, so predicate pushdown skips
        Parquet pages outside the requested key ranges.
        """
        folders = self._live_folders(before=batch.id)
        stored = self._scan(folders)
        deltas = self._scan(folders[1:])
        if folders and self.keys[0] == "purchase_id":
            key_filter = _build_key_range_filter(keys_df, "purchase_id")
            stored = stored.filter(key_filter)
            deltas = deltas.filter(key_filter)
        requested_keys = keys_df.selectExpr(*self.keys, "true AS is_wanted")
        last_batches = (
            requested_keys.unionByName(deltas, allowMissingColumns=True)
            .groupBy(self.keys)
            .agg(
                F.max("batch_id").alias("last_batch"),
                F.bool_or("is_wanted").alias("is_wanted"),
            )
            .filter("is_wanted")
        )
        matched = join_aggregate(stored, last_batches, self.keys).filter(
            _LATEST_BATCH_FILTER
        )
        return matched.filter("NOT removed").select(*self.schema)

    def upsert(
        self, batch: Batch, df: DataFrame, removed: Column | None = None
    ) -> DataFrame:
        """Upsert `df`, deleting the keys for which `removed` is true.

        Returns the rows as written, with the tombstone flag in a `removed` column.
        """
        self._follow_ids(batch, df)
        is_deleted = F.lit(False) if removed is None else removed.eqNullSafe(True)
        delta_folder = self._write(
            batch.id, "changes", df.withColumn("removed", is_deleted)
        )
        previous_folders = self._live_folders(before=batch.id)
        if len(previous_folders) >= self.fold_every:
            self._fold(batch, [*previous_folders, delta_folder])
        return self._scan([delta_folder]).drop("batch_id")

    def merge(
        self,
        batch: Batch,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        removed: Column | None = None,
    ) -> DataFrame:
        """Union `df` with the stored rows for its keys, apply `merge_fn` and upsert the result."""
        self._follow_ids(batch, df)
        df = select_as(df, self.schema)
        if self._live_folders(before=batch.id):
            df = batch.scratch.keep(df)
            df = df.unionByName(self.lookup(batch, df))
        return self.upsert(batch, merge_fn(df), removed)

    def add(
        self, batch: Batch, increments: DataFrame, removed: Column | None = None
    ) -> None:
        """Add `increments`, which may be negative, to the totals in the non-key columns."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name) for name in self.schema if name not in self.keys
            )
            return df.groupBy(self.keys).agg(*sums)

        self.merge(batch, sum_by_key(increments), sum_by_key, removed)

    @property
    def _stored_schema(self) -> Schema:
        return {**self.schema, "batch_id": "bigint", "removed": "boolean"}

    def _follow_ids(self, batch: Batch, df: DataFrame) -> None:
        """Evolve the schema to match top-level or nested string IDs. Allowed on new tables only."""
        type_overrides = {
            name: dtype
            for name, dtype in df.dtypes
            if "_id:string" in f"{name}:{dtype}"
            and self.schema.get(name, dtype) != dtype
        }
        if type_overrides and self._live_folders(before=batch.id):
            raise ValueError(
                f"{self.path} holds numeric ids; start the stream in a new folder"
            )
        if type_overrides:
            self._settings.update({"types": type_overrides})
            self.schema = {**self.schema, **type_overrides}

    def _fold(self, batch: Batch, folders: list[str]) -> None:
        base_size, *delta_sizes = (
            files.size(self.spark, f"{self.path}/{f}") for f in folders
        )
        if 2 * sum(delta_sizes) >= base_size:
            kind = "folded"
            compacted = self._newest(folders).filter("NOT removed")
        else:
            kind = "joined"
            compacted = self._newest(folders[1:])
        self._write(batch.id, kind, compacted.repartitionByRange(*self.keys))

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the latest committed base folder, if any, and the delta folders that follow it."""
        active: list[str] = []
        for marker in files.glob_paths(self.spark, self.path, "*/_complete"):
            folder = marker.partition("/")[0]
            batch_id, _, kind = folder.partition("-")
            if before is None or int(batch_id) < before:
                retained_by_kind = {
                    "folded": [],
                    "joined": active[:1],
                    "changes": active,
                }
                active = [*retained_by_kind[kind], folder]
        return active

    def _newest(self, folders: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest folder that contains it, including tombstones."""
        deltas = self._scan(folders[1:])
        last_batches = deltas.groupBy(self.keys).agg(
            F.max("batch_id").alias("last_batch")
        )
        return join_aggregate(
            self._scan(folders), last_batches, self.keys, "left"
        ).filter(_LATEST_BATCH_FILTER)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self._stored_schema)
        reader = self.spark.read.schema(ddl(self._stored_schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, batch_id: int, kind: str, df: DataFrame) -> str:
        folder = f"{batch_id:012d}-{kind}"
        sorted_df = df.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(
            self.keys[0]
        )
        writer = files.parquet_writer(select_as(sorted_df, self._stored_schema))
        writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.parquet(f"{self.path}/{folder}", mode="overwrite")
        files.touch(self.spark, f"{self.path}/{folder}/_complete")
        return folder


def _build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown filter of narrow ranges that cover all keys in `keys_df`.

    Keys are grouped into ranges by length and prefix, so an outlier such as an old key gets its own
    range. Uses the longest prefix whose estimated range count does not exceed `MAX_RANGES`.
    """
    groupings = [
        "''",
        *(f"length({key}) || ':' || left({key}, {size})" for size in range(24)),
    ]
    counts = keys_df.selectExpr(
        *(f"approx_count_distinct({expr})" for expr in groupings)
    ).first()
    group_expr = [
        expr for expr, count in zip(groupings, counts) if count <= MAX_RANGES
    ][-1]
    bounds = keys_df.groupBy(F.expr(group_expr)).agg(F.min(key), F.max(key)).collect()

    def to_literal(value: int | str) -> str:
        return (
            f"{value}L"
            if isinstance(value, int)
            else f"string(X'{value.encode().hex()}')"
        )

    def build_predicate(ranges: list[Row]) -> str:
        if len(ranges) > 1:
            return (
                f"({build_predicate(ranges[::2])} OR {build_predicate(ranges[1::2])})"
            )
        return f"({key} >= {to_literal(ranges[0][1])} AND {key} <= {to_literal(ranges[0][2])})"

    return F.expr(build_predicate(bounds) if bounds else "false")

"""Bronze landing zone: raw events partitioned as `<feed>/year=YYYY/month=MM/day=DD`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.feeds import FEEDS, Events, Feed, union_feeds
from tillbook.sources.ids import ids_as_text, text_ids, with_text_ids
from tillbook.sources.schemas import Schema, conform, empty_frame
from tillbook.sources.tables import Table

FOLDER_LEVELS = ("year", "month", "day")


class DayFolders:
    """Reader and writer for the daily partitions of all feeds under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def land(self, events: Events) -> None:
        """Write all rows unchanged, partitioned by landing_date.

        Landing a day again overwrites its partition, so rows are not duplicated.
        """
        with files.without_partition_coalescing(self.spark):
            run_concurrently(
                self.spark, (partial(self._land, *item) for item in events.items())
            )

    def span(self) -> DayRange | None:
        """Return the partition date range across all feeds, or None if there are no partitions."""
        partitions = set().union(
            *(self._table(feed, feed.schema).partitions() for feed in FEEDS)
        )
        return (
            DayRange(
                _parse_folder_date(min(partitions)), _parse_folder_date(max(partitions))
            )
            if partitions
            else None
        )

    def read(
        self, feed: Feed, days: DayRange, schema: Schema | None = None
    ) -> DataFrame:
        """Read the partitions for `days`, conformed to `schema` (default: the feed's schema).

        An ID column stored as a string on any of these days stays a string. No other partitions
        are opened. A missing partition is treated as empty, but an unreadable file raises an
        error because skipping it would silently lose changes.
        """
        schema = schema or feed.schema
        raw_dfs = [df for _, df in self._scans(feed, days)]
        schema = with_text_ids(schema, text_ids(*raw_dfs))
        dated_dfs = (
            df.withColumn("landing_date", F.make_date(*FOLDER_LEVELS)) for df in raw_dfs
        )
        conformed_dfs = [conform(df, schema) for df in dated_dfs]
        return reduce(
            DataFrame.unionByName, conformed_dfs or [empty_frame(self.spark, schema)]
        )

    def read_events(self, days: DayRange) -> Events:
        """Read all feeds for `days`. An ID column that is a string in one feed is cast in all."""
        with files.batched_listing(self.spark):
            dfs = run_concurrently(
                self.spark, (partial(self.read, feed, days) for feed in FEEDS)
            )
        string_id_cols = text_ids(*dfs)
        return {feed: ids_as_text(df, string_id_cols) for feed, df in zip(FEEDS, dfs)}

    def id_layouts(self, feed: Feed) -> dict[str, frozenset[str]]:
        """Map each of a feed's partitions to its string-typed ID columns, oldest first."""
        days = self.span()
        scans = self._scans(feed, days) if days else []
        return {
            path: frozenset(text_ids(df))
            for partitions, df in scans
            for path in partitions
        }

    def expose_day(self, feed: Feed, day: date, view: str | None = None) -> DataFrame:
        """Register one day as a temp view with the exchange schema (default: `<table>_of_day`)."""
        view = view or f"{feed.table}_of_day"
        self.read(
            feed, DayRange.single(day), feed.exchange_schema
        ).createOrReplaceTempView(view)
        return self.spark.table(view)

    def census(self, days: DayRange) -> DataFrame:
        """Return event statistics per feed and day, with zero counts for missing partitions."""
        landed_df = union_feeds(
            self.read_events(days),
            lambda _, df: df.select(
                "landing_date", "purchase_id", "transaction_datetime"
            ),
        )
        stats_df = landed_df.groupBy("feed", "landing_date").agg(
            F.count("*").alias("events"),
            F.count_distinct("purchase_id").alias("purchases"),
            F.min("transaction_datetime").alias("first_event"),
            F.max("transaction_datetime").alias("last_event"),
        )
        expected_df = days.calendar(self.spark, "landing_date").withColumn(
            "feed", F.explode(F.lit([feed.name for feed in FEEDS]))
        )
        return expected_df.join(stats_df, ["feed", "landing_date"], "left").fillna(0)

    def _table(self, feed: Feed, schema: Schema) -> Table:
        columns = {**schema, **dict.fromkeys(FOLDER_LEVELS, "string")}
        return Table(self.spark, f"{self.root}/{feed.name}", columns, FOLDER_LEVELS)

    def _land(self, feed: Feed, df: DataFrame) -> None:
        date_parts = F.split(F.col("landing_date").cast("string"), "-")
        partition_cols = {
            name: date_parts[index] for index, name in enumerate(FOLDER_LEVELS)
        }
        # Rebalancing writes one file for a small partition and splits a large one across tasks.
        partitioned_df = df.hint("rebalance", "landing_date").withColumns(
            partition_cols
        )
        self._table(feed, dict(df.dtypes)).replace(partitioned_df)

    def _scans(
        self, feed: Feed, days: DayRange
    ) -> list[tuple[Sequence[str], DataFrame]]:
        table = self._table(feed, feed.schema)
        return self._scan(
            table.path, sorted(table.partitions().intersection(map(_folder, days)))
        )

    def _scan(
        self, path: str, partitions: Sequence[str]
    ) -> list[tuple[Sequence[str], DataFrame]]:
        """Read partitions in one scan, bisecting the range if their schemas cannot be merged."""
        if not partitions:
            return []
        reader = self.spark.read.options(
            basePath=path, mergeSchema=True, ignoreCorruptFiles=False
        )
        try:
            return [
                (
                    partitions,
                    reader.parquet(*(f"{path}/{subdir}" for subdir in partitions)),
                )
            ]
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []
        except Py4JJavaError as error:
            if len(partitions) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            middle = len(partitions) // 2
            return self._scan(path, partitions[:middle]) + self._scan(
                path, partitions[middle:]
            )


def _folder(day: date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def _parse_folder_date(partition: str) -> date:
    return datetime.strptime(partition, "year=%Y/month=%m/day=%d").date()

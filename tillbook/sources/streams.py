"""Streaming Parquet file sources for the feeds, each read with its declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.bronze import DayFolders
from tillbook.sources.feeds import FEEDS, Events, Feed
from tillbook.sources.ids import ids_as_text, text_ids, with_text_ids
from tillbook.sources.schemas import Schema, ddl

# Process a backlog in micro-batches of this size, so a failure replays only one batch.
BATCH_BYTES = 256 * 2**30
# By default, Spark skips newly arrived files whose timestamp is more than a week old.
_MAX_FILE_AGE = "36500d"


def stream_events(
    spark: SparkSession, data_dir: str, *feeds: Feed, batch_bytes: int = BATCH_BYTES
) -> Events:
    """Stream existing and new files in `data_dir` for the given feeds (all three by default)."""
    return {
        feed: _stream(
            spark, f"{data_dir}/{feed.table}.parquet", feed.schema, batch_bytes
        )
        for feed in feeds or FEEDS
    }


def stream_day_folders(
    spark: SparkSession, root: str, *feeds: Feed, batch_bytes: int = BATCH_BYTES
) -> Events:
    """Stream a landing zone's daily partitions for the given feeds (all three by default).

    IDs are cast to strings if any partition stores them as strings. New partitions must match the
    ID types of the latest one: a type change fails the stream, which must then be restarted from
    scratch in a new directory.
    """
    landing_zone = DayFolders(spark, root)
    streams_by_feed = {
        feed: _stream_layouts(landing_zone, feed, batch_bytes)
        for feed in feeds or FEEDS
    }
    string_id_columns = text_ids(
        *(df for streams in streams_by_feed.values() for df in streams)
    )
    return {
        feed: reduce(
            DataFrame.unionByName,
            (ids_as_text(df, string_id_columns) for df in streams),
        )
        for feed, streams in streams_by_feed.items()
    }


def _stream_layouts(
    landing_zone: DayFolders, feed: Feed, batch_bytes: int
) -> list[DataFrame]:
    """Build one stream per ID type layout, filtering by path to avoid opening other files."""
    layouts = landing_zone.id_layouts(feed)
    latest_layout = next(reversed(layouts.values()), frozenset())
    partition = F.regexp_extract(
        "_metadata.file_path", r"year=\d+/month=\d+/day=\d+", 0
    )

    def build_stream(string_id_columns: frozenset[str]) -> DataFrame:
        path = f"{landing_zone.root}/{feed.name}"
        schema = with_text_ids(feed.schema, string_id_columns)
        df = _stream(landing_zone.spark, path, schema, batch_bytes)
        included = [
            name for name, layout in layouts.items() if layout == string_id_columns
        ]
        excluded = sorted(layouts.keys() - included)
        return df.filter(
            ~partition.isin(excluded)
            if string_id_columns == latest_layout
            else partition.isin(included)
        )

    return [
        build_stream(layout)
        for layout in sorted({latest_layout, *layouts.values()}, key=sorted)
    ]


def _stream(
    spark: SparkSession, path: str, schema: Schema, batch_bytes: int
) -> DataFrame:
    reader = spark.readStream.schema(ddl(schema)).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.parquet(path)

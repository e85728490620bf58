"""Readers for a data directory with one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import PRICE_TYPE
from tillbook.sources import files
from tillbook.sources.feeds import FEEDS, Events, Feed
from tillbook.sources.ids import with_text_ids
from tillbook.sources.schemas import Schema, ddl
from tillbook.sources.settings import Settings

PURCHASE_SCHEMA = {
    "purchase_id": "bigint",
    "buyer_id": "bigint",
    "producer_id": "bigint",
    "prod_item_id": "bigint",
    "prod_item_partition": "bigint",
    "order_date": "date",
    "release_date": "date",
}
PRODUCT_ITEM_SCHEMA = {
    "prod_item_id": "bigint",
    "prod_item_partition": "bigint",
    "product_id": "bigint",
    "puritem_quantity": "int",
    "purchase_value": PRICE_TYPE,
}
RUN_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "job_name": "string",
    "submitted_at": "timestamp_ntz",
    "start_date": "string",
    "end_date": "string",
}


class Sales(NamedTuple):
    """The historical relational export: purchases and the items they reference."""

    purchases: DataFrame
    items: DataFrame


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: Schema | None = None
) -> DataFrame:
    """Read a table with `schema`, or infer the schema from its files if none is given."""
    reader = spark.read if schema is None else spark.read.schema(ddl(schema))
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all events of a feed, preserving ID columns that this library wrote as strings."""
    string_id_cols = Settings(spark, f"{data_dir}/{feed.table}.parquet").get(
        "text_ids", ()
    )
    return read_table(
        spark, data_dir, feed.table, with_text_ids(feed.schema, string_id_cols)
    )


def read_events(spark: SparkSession, data_dir: str, *feeds: Feed) -> Events:
    """Read all events of the given feeds (default: all three)."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds or FEEDS}


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Read the purchase and product_item tables."""
    return Sales(
        read_table(spark, data_dir, "purchase", PURCHASE_SCHEMA),
        read_table(spark, data_dir, "product_item", PRODUCT_ITEM_SCHEMA),
    )


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's log of job submissions."""
    return read_table(spark, data_dir, "run_requests", RUN_REQUEST_SCHEMA)


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read buyer erasure requests, preserving the source ID type (numeric or string)."""
    return read_table(spark, data_dir, "erasure_requests")


def register_source_views(spark: SparkSession, data_dir: str) -> None:
    """Register each known table in `data_dir` as a temp view with the same name."""
    other_tables = ("purchase", "product_item", "run_requests", "erasure_requests")
    for table in (*(feed.table for feed in FEEDS), *other_tables):
        if files.exists(spark, f"{data_dir}/{table}.parquet"):
            read_table(spark, data_dir, table).createOrReplaceTempView(table)

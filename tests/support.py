"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillbook.days import DayRange
from tillbook.plans.load import LoadJob
from tillbook.sources.exports import (
    PRODUCT_ITEM_SCHEMA,
    PURCHASE_SCHEMA,
    RUN_REQUEST_SCHEMA,
)
from tillbook.sources.feeds import FEEDS, Events
from tillbook.sources.schemas import Schema, ddl
from tillbook.sources.tables import Table

Row = Mapping[str, Any]

DRIFTED_ITEM_SCHEMA = {
    "purchase_id": "bigint",
    "transaction_date": "date",
    "transaction_datetime": "string",
    "product_id": "bigint",
    "purchase_value": "string",
    "item_quantity": "string",
    "offer_note": "string",
    "landing_date": "date",
}
TABLES = {
    **{feed.table: feed.schema for feed in FEEDS},
    "drifted_item_events": DRIFTED_ITEM_SCHEMA,
    "purchase": PURCHASE_SCHEMA,
    "product_item": PRODUCT_ITEM_SCHEMA,
    "run_requests": RUN_REQUEST_SCHEMA,
    "erasure_requests": {"buyer_id": "bigint", "requested_at": "timestamp_ntz"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(38,2)": pa.decimal128(38, 2),
}


def day(text: str) -> date:
    """Parse a yyyy-MM-dd or MM-dd date. The year defaults to 2023."""
    return date.fromisoformat(text if len(text) == 10 else f"2023-{text}")


def days(start: str, end: str | None = None) -> DayRange:
    return DayRange(day(start), day(end or start))


def event(
    purchase_id: int | None, at: str, landed: str | None = None, **values: Any
) -> Row:
    """Build an event row whose transaction and landing dates default to the date of `at`."""
    event_time = datetime.fromisoformat(at)
    if "price" in values:
        values["purchase_value"] = Decimal(values.pop("price"))
    return {
        "purchase_id": purchase_id,
        "transaction_datetime": event_time,
        "transaction_date": event_time.date().isoformat(),
        "landing_date": day(landed) if landed else event_time.date(),
        **values,
    }


def make_arrow_table(schema: Schema, rows: Iterable[Row | Sequence[Any]]) -> pa.Table:
    """Build an Arrow table from mappings or schema-ordered tuples. Missing fields are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[Row | Sequence[Any]]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), ddl(schema))


def feeds(
    spark: SparkSession,
    purchases: Iterable[Row] = (),
    items: Iterable[Row] = (),
    extras: Iterable[Row] = (),
) -> Events:
    return {
        feed: make_dataframe(spark, feed.schema, rows)
        for feed, rows in zip(FEEDS, (purchases, items, extras))
    }


def write_data_folder(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write every input table as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def bag(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison, rounding floats."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in collect_tuples(rows, *columns)
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    assert actual.columns == expected.schema.names
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:2]}; "
        f"{len(missing)} missing, such as {missing[:2]}"
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def rows_written() -> Iterator[list[int]]:
    """Record the row count of each output table write in the block, including staged writes."""
    row_counts, original_writer = [], Table._writer

    def counting_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
        row_counts.append(rows.count())
        return original_writer(table, rows)

    with patch.object(Table, "_writer", counting_writer):
        yield row_counts


def read_job_tables(job: LoadJob) -> dict[str, Counter]:
    """Read a load job's tables as multisets, excluding load metadata columns."""
    tables = {
        "history": job.history,
        "snapshots": job.snapshots,
        "closings": job.closings,
    }
    metadata_columns = ("created_at", "period", "opened_by", "closed_by")
    return {
        name: bag(table.read().drop(*metadata_columns))
        for name, table in tables.items()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

"""Helpers for IDs that are declared numeric but may arrive as strings such as `HP-17` or `007`.

String IDs are never cast to numbers, which would lose keys or cause collisions. If a column is a
string in any file, feed or stored table of a job, it is cast to string in all of them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.schemas import Schema

ID_COLUMNS = ("purchase_id", "buyer_id", "producer_id", "product_id", "prod_item_id")


def text_ids(*dfs: DataFrame) -> set[str]:
    """Return the ID columns that are string-typed in any of `dfs`."""
    string_cols = {name for df in dfs for name, dtype in df.dtypes if dtype == "string"}
    return {name.lower() for name in string_cols}.intersection(ID_COLUMNS)


def with_text_ids(schema: Schema, columns: Collection[str]) -> Schema:
    """Return a copy of `schema` with `columns` typed as string, ignoring any that are absent."""
    return {
        name: "string" if name in columns else dtype for name, dtype in schema.items()
    }


def ids_as_text(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast `columns` to string, ignoring any that are absent from `df`."""
    casts = {name: F.col(name).cast("string") for name in columns if name in df.columns}
    return df.withColumns(casts) if casts else df

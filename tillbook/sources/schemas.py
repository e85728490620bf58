"""Schemas as ordered mappings from column name to SQL type, and helpers to enforce them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.parsing import parse_text

Schema = Mapping[str, str]


def ddl(schema: Schema) -> str:
    """Return the schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with `schema`. The optimizer prunes joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter(F.lit(False))


def select_as(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns from trusted input. Fails if a column is missing."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Conform untrusted input to `schema` without dropping rows or failing on bad values.

    Known columns are cast, missing columns are filled with nulls and extra columns are dropped.
    Values that cannot be cast become null.
    """
    return df.withColumns(conversions(df, schema)).select(*schema)


def conversions(df: DataFrame, schema: Schema) -> dict[str, Column]:
    """Build a cast for each `schema` column that is missing from `df` or has a different type."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def cast_column(name: str, target_type: str) -> Column:
        if name not in source_types:
            return F.lit(None).cast(target_type)
        if source_types[name] == "string":
            return parse_text(F.col(name), target_type)
        return F.col(name).try_cast(target_type)

    return {
        name: cast_column(name, dtype)
        for name, dtype in schema.items()
        if source_types.get(name) != dtype
    }

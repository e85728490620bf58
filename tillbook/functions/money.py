"""Exact monetary arithmetic. Gross merchandise value (GMV) is quantity times unit price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Return `value`, replacing null with 0."""
    return F.coalesce(value, F.lit(0))


def gmv(quantity_col: str = "item_quantity", price_col: str = "unit_price") -> Column:
    """Return quantity times price, or null if either is null."""
    return F.expr(f"CAST({quantity_col} * {price_col} AS {AMOUNT_TYPE})")


def gmv_or_zero(
    quantity_col: str = "item_quantity", price_col: str = "unit_price"
) -> Column:
    """Return quantity times price, or 0 if either is null."""
    return zero_if_null(gmv(quantity_col, price_col))


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 when there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(AMOUNT_TYPE)

"""Change detection for purchases. Empty strings and nulls are treated as equal throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The format of hash_diff: the separator, and the attributes of each variant in hashing order.
HASH_SEPARATOR = "||"
BOOKING_ATTRIBUTES = ("product_id", "subsidiary", "item_quantity", "unit_price")
ALL_ATTRIBUTES = (
    "prod_item_id",
    "order_date",
    "release_date",
    "purchase_status",
    "buyer_id",
    "producer_id",
    "product_id",
    "subsidiary",
    "item_quantity",
    "unit_price",
)


def change_hash(attributes: Sequence[str]) -> Column:
    """Return the lowercase hex SHA-256 of the delimited attributes, with nulls as empty strings."""
    string_exprs = ", ".join(
        f"coalesce(CAST({name} AS string), '')" for name in attributes
    )
    return F.expr(f"sha2(concat_ws('{HASH_SEPARATOR}', {string_exprs}), 256)")


def build_comparison_struct(df: DataFrame, attributes: Sequence[str]) -> Column:
    """Build a struct that is equal for two rows of `df` if and only if all `attributes` match.

    Comparing structs is cheaper than hashing every row and avoids false matches when a value
    contains the hash separator.
    """
    dtypes = dict(df.dtypes)
    fields = (
        f"coalesce({name}, '')" if dtypes[name] == "string" else name
        for name in attributes
    )
    return F.expr(f"struct({', '.join(fields)})")

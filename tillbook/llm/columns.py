"""Text column expressions, and the row key used to join filter results back to documents."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.workspace import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of `pattern`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Otherwise Catalyst inlines the column into any lambda that reads it and recomputes it for
    each element.
    """
    return F.transform(F.array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return 0 to `count` - 1, or an empty array where a plain `sequence` would count down."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def between(values: Column, start: Column, end: Column) -> Column:
    """Return `values[start:end]`. Avoids `slice`, which copies the whole array inside a lambda."""
    return F.transform(index_range(end - start), lambda offset: values[start + offset])


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without `www.` from a URL or hostname, or null if it has none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(
        F.btrim(F.regexp_extract(F.lower(url), pattern, 1), F.lit(". ")), F.lit("")
    )


def row_key(*content_cols: str) -> Column:
    """Build a row key from `doc_id` and a content hash, so IDs may be null or duplicated."""
    content_hash = F.xxhash64(*content_cols, *(F.isnull(name) for name in content_cols))
    return F.struct(F.col("doc_id"), content_hash.alias("content")).alias("row_key")


def exclude_rows_by_key(
    documents: DataFrame, join_key: Column, rejected: DataFrame
) -> DataFrame:
    """Drop documents whose `join_key` matches a `row_key` in `rejected`, preserving all columns.

    The rejected keys are counted first, so the anti join shuffles the documents only if there
    are too many keys to broadcast.
    """
    rejected_keys = materialize(rejected.select("row_key"))
    keyed_docs = documents.select(join_key, F.struct("*").alias("row"))
    filtered_docs = keyed_docs.join(
        broadcast_if_small(rejected_keys, rejected_keys.count()), "row_key", "left_anti"
    )
    return filtered_docs.select("row.*")

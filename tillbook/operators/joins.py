"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate on null-safe keys, allowing skewed partitions to be split.

    A window over a hot key would put all of its rows in one task. So would a plain join: it reuses
    the aggregate's partitioning, and adaptive query execution only splits a skewed partition when
    both sides come directly from a shuffle. Null-safe keys are hashed differently, which forces
    that shuffle on `agg_df`.
    """
    aliases = {key: f"summary_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(agg_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast narrow `rows` if `max_row_count` fits the limit, else hint a sort-merge join."""
    return (
        F.broadcast(rows) if max_row_count <= MAX_BROADCAST_ROWS else rows.hint("merge")
    )


def split_by_possible_match(
    rows: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `other_df` on `key`.

    Only the possible matches need to be shuffled for a join. The keys of `other_df` are hashed
    into a bounded-size bitmap, which is broadcast. `key` must have the same type on both sides.
    """
    word_index = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {MAX_BROADCAST_ROWS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = other_df.groupBy(word_index.alias("sift_word")).agg(
        F.bit_or(bit_mask).alias("sift_bits")
    )
    probed = rows.join(F.broadcast(bitmap), word_index == F.col("sift_word"), "left")
    is_set = F.coalesce("sift_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(is_set).select(rows.columns), probed.filter(~is_set).select(
        rows.columns
    )

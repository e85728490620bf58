"""Mix sources to target weights, interleaving them evenly throughout the training order.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The training
order is a sequence of slots. Slot k gets the point k times the golden ratio, modulo 1, which the
cumulative weights map to a source; the source's r-th slot takes its r-th block. The ratio is
rounded so that the points fill a uniform grid, which gives each source its exact block count.

Planning shuffles only document sizes, not text. Running totals are range-partitioned, so neither
one huge source nor millions of small ones pass through a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_WORD_PATTERN,
    between,
    bind,
    matches,
    row_key,
    text_or_empty,
)
from tillbook.operators.joins import join_aggregate
from tillbook.operators.running import running_totals
from tillbook.sources.workspace import materialize

BLOCK_WORDS = 2048
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
# Bin size that turns the range join between points and sources into an equi-join.
_CELL = 1024


class MixPlan(NamedTuple):
    """The sampling plan for a training mix.

    `sizes`: one row per document, with `row_key`, `source` and `size` in words.
    `sources`: one row per source, with `weight`, `source_size`, `target` and `quota` (the rounded
    target).
    `pieces`: one row per document chunk, with its block's `slot`, its `offset` in the block,
    `row_key`, `source`, `epoch` (0 for the first use), `first_word` and `n_words`.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (`taken`)."""
        sampled_words = self.pieces.groupBy("row_key").agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = self.sizes.join(sampled_words, "row_key", "left").fillna(0, "taken")
        return join_aggregate(doc_usage, self.sources, ["source"]).select(
            "row_key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the chunks with `doc_id` and `text`. Training order is by `slot` and `offset`."""
        chunk_struct = F.struct("slot", "offset", "epoch", "first_word", "n_words")
        doc_chunks = self.pieces.groupBy("row_key").agg(
            F.collect_list(chunk_struct).alias("places")
        )

        def extract_chunks(words: Column) -> Column:
            def add_text(chunk: Column) -> Column:
                chunk_words = between(
                    words, chunk.first_word, chunk.first_word + chunk.n_words
                )
                return chunk.withField("text", F.concat_ws("", chunk_words))

            return F.transform("places", add_text)

        words = matches(
            F.col("text"), f"{NON_WHITESPACE_WORD_PATTERN}{WHITESPACE_PATTERN}*"
        )
        return (
            documents.select(row_key("text", "source"), "source", "text")
            .repartition("row_key")
            .dropDuplicates(["row_key"])
            .join(doc_chunks, "row_key")
            .select("row_key.doc_id", "source", F.inline(bind(words, extract_chunks)))
        )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_repeats: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_share` times the corpus word count, allocated to sources by weight.

    `weights` is either a mapping by source (missing sources get 0) or a list assigned round-robin
    to sources in name order. Each target is capped at `max_repeats` times the source size, and the
    excess is redistributed. Targets are met to the word, so a source's last block may be short and
    its last document truncated. The plan is deterministic for the same rows and `seed`.

    Words are split on ASCII whitespace; null text has no words and is never sampled. A null source
    is its own source and sorts last. Duplicate rows count as one document, null or non-unique
    `doc_id` values are preserved, and other columns are ignored. Empty input gives an empty plan.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, total_share, max_repeats) < 0 or block_words < 1:
        raise ValueError(
            "weights are needed, no amount may be negative, and blocks hold a word"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(NON_WHITESPACE_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    sizes = materialize(
        documents.select(row_key("text", "source"), "source", size).distinct()
    )
    weighted = _assign_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    sources = materialize(_allocate_targets(weighted, total_share, max_repeats))
    chunks = _blocks(sizes, sources, block_words, seed).join(
        build_source_schedule(sources, block_words), "block"
    )
    return MixPlan(sizes, sources, chunks.drop("block"))


def build_source_schedule(
    sources: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Assign a `block` (`source`, `rank`) to each `slot`, based on each source's `quota`."""
    block_counts = sources.filter("quota > 0").selectExpr(
        "source", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    n_slots = block_counts.agg(F.sum("blocks")).first()[0] or 0
    source_ranges = running_totals(
        block_counts, [], [F.col("source")], {"end": F.col("blocks")}
    ).selectExpr(
        "source",
        "end - blocks AS start",
        "end",
        f"explode(sequence((end - blocks) DIV {_CELL}, (end - 1) DIV {_CELL})) AS cell",
    )
    point_expr = f"bigint(CAST(id AS decimal(19)) * {find_golden_stride(n_slots)} % {max(n_slots, 1)})"
    points = sources.sparkSession.range(n_slots).selectExpr(
        "id AS slot", f"{point_expr} AS point", f"{point_expr} DIV {_CELL} AS cell"
    )
    assignments = points.join(source_ranges, "cell").filter(
        "start <= point AND point < end"
    )
    ranked = running_totals(
        assignments.select("source", "slot"),
        ["source"],
        [F.col("slot")],
        {"nth": F.lit(1)},
    )
    return ranked.selectExpr("slot", "struct(source, nth - 1 AS rank) AS block")


def find_golden_stride(n_slots: int) -> int:
    """Find a stride near `n_slots` / golden ratio that visits every slot exactly once.

    Smaller terms in the continued fraction of stride / n_slots give more evenly spread points.
    """

    def continued_fraction_sum(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 100), ideal + 100), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=continued_fraction_sum,
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_aggregate(sources, weights_df, ["source"], "left").fillna(
            0.0, "weight"
        )
    ranked = running_totals(
        sources, [], [F.asc_nulls_last("source")], {"nth": F.lit(1)}
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("nth") - 1) % len(weights)
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _allocate_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Allocate the word budget by weight, using water-filling to respect each source's cap.

    Sources reach their caps in order of size / weight. For each source, assume all earlier ones are
    capped and divide the remaining budget by the remaining weight. The maximum of these levels is
    the one that iterative redistribution would converge to.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    order = [F.try_divide(size, weight).asc_nulls_last(), F.col("source")]
    cumulative = running_totals(sources, [], order, {"sizes": size, "weights": weight})
    remaining_budget = total_share * F.col("sizes_total") - max_repeats * (
        F.col("sizes") - size
    )
    remaining_weight = F.col("weights_total") - F.col("weights") + weight
    level = (
        cumulative.agg(
            F.max(F.when(weight > 0, remaining_budget / remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(max_repeats * size, level * weight)
    quota = F.least(F.round(target).cast("long"), F.floor(max_repeats * size))
    return sources.withColumns({"target": target, "quota": quota})


def _blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Reshuffle each source per epoch and split its first `quota` words into blocks."""
    doc_epochs = join_aggregate(
        sizes.filter("size > 0"), sources.filter("quota > 0"), ["source"]
    ).selectExpr(
        "row_key",
        "source",
        "size",
        "quota",
        "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch",
    )
    order = [
        F.col("epoch"),
        F.xxhash64(F.lit(seed), "epoch", "row_key"),
        F.col("row_key"),
    ]
    return (
        running_totals(doc_epochs, ["source"], order, {"reached": F.col("size")})
        .selectExpr("*", "reached - size AS start", "least(reached, quota) AS end")
        .filter("start < end")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words})) AS rank",
        )
        .selectExpr("*", f"greatest(start, rank * {block_words}) AS first")
        .selectExpr(
            "struct(source, rank) AS block",
            f"first % {block_words} AS offset",
            "row_key",
            "source",
            "epoch",
            "first - start AS first_word",
            f"least(end, (rank + 1) * {block_words}) - first AS n_words",
        )
    )

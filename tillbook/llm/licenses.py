"""License detection using an exact set-similarity join of text blocks with notice templates.

A block matches a template if it contains a given fraction of the template's distinct words, in any
order, so reworded and rewrapped notices are detected. Words are sorted by ascending corpus
frequency. The prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (2008), then prune only pairs that cannot reach the threshold.

Only built-in DataFrame functions are used. Texts are read once and never shuffled; the size of
collected or broadcast data is bounded by the size of the templates.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    ALPHANUMERIC_WORD_PATTERN,
    bind,
    index_range,
    lower_ascii,
    matches,
    row_key,
    text_or_empty,
)
from tillbook.llm.license_notices import PHRASES, TEMPLATES
from tillbook.sources.workspace import materialize

Notices = Sequence[tuple[str, str]]

# Split blocks at a sentence-ending line or a blank line, so wrapped lines stay together.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"


def scan_licenses(
    documents: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Label each `text` using exact matches of `phrases` and containment matches of `templates`.

    Both are sequences of (label, text) pairs. Words are runs of ASCII letters, digits and non-ASCII
    characters, with ASCII letters lowercased.

    Returns one row per input row, with `doc_id`, `n_words` and:
    - `n_base`, `base_labels`: the number of phrase matches and their labels;
    - `first_word`, `last_word`: the zero-based start positions of the first and last phrase
      matches, or null if there are none;
    - `matches`: the `block` (zero-based), `template` (index), `label` and `containment` of every
      template match that reaches `threshold`;
    - `score`: the highest containment among `matches`, or 0 if there are none;
    - `labels`: the base labels plus the labels of each block's best matches, including ties.

    Arrays are sorted. Null text is treated as empty. Duplicate rows and null IDs are preserved,
    and other columns are ignored. Empty input produces empty output.
    """
    notice_tokens = [_words(text) for _, text in (*templates, *phrases)]
    if not (0 < threshold <= 1 and templates and all(notice_tokens)):
        raise ValueError(
            "threshold must be in (0, 1], and templates and phrases need words"
        )
    vocabulary = sorted({word for _, text in templates for word in _words(text)})
    parsed = materialize(_parse(documents, vocabulary, phrases))
    blocks = parsed.select("row_key", F.posexplode("blocks").alias("block", "tokens"))
    template_matches = (
        _join_templates(
            blocks, _sort_by_block_frequency(blocks, vocabulary), templates, threshold
        )
        .groupBy("row_key", "block")
        .agg(
            F.collect_set(F.struct("block", "template", "label", "containment")).alias(
                "matches"
            ),
            F.max("containment").alias("score"),
        )
        .withColumn("best", F.expr("filter(matches, m -> m.containment = score).label"))
        .groupBy("row_key")
        .agg(
            F.flatten(F.collect_list("matches")).alias("matches"),
            F.flatten(F.collect_set("best")).alias("best"),
            F.max("score").alias("score"),
        )
    )
    return parsed.join(template_matches, "row_key", "left").selectExpr(
        "row_key.doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.start)) AS first_word",
        "bigint(array_max(places.start)) AS last_word",
        "sort_array(array_distinct(places.label)) AS base_labels",
        "sort_array(array_union(places.label, coalesce(best, array()))) AS labels",
        "coalesce(score, 0D) AS score",
        "sort_array(coalesce(matches, array())) AS matches",
    )


def _words(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD_PATTERN, text.encode().lower().decode())


def _parse(documents: DataFrame, vocabulary: list[str], phrases: Notices) -> DataFrame:
    """Extract each row's phrase matches (`places`) and in-vocabulary words per block (`blocks`)."""

    def find_phrases(words: Column) -> Column:
        empty_array = F.array().cast("array<struct<start: int, label: string>>")
        return F.concat(
            empty_array,
            *(
                _find_phrase_positions(words, label, _words(text))
                for label, text in phrases
            ),
        )

    def filter_to_vocabulary(words: Column) -> Column:
        return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    block_texts = F.split(lower_ascii(text_or_empty()), BLOCK_END_PATTERN)
    blocks = F.transform(
        block_texts, lambda block: matches(block, ALPHANUMERIC_WORD_PATTERN)
    )
    return documents.select(row_key("text"), blocks.alias("blocks")).select(
        "row_key",
        F.size(F.flatten("blocks")).cast("long").alias("n_words"),
        bind(F.flatten("blocks"), find_phrases).alias("places"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _find_phrase_positions(words: Column, label: str, phrase: list[str]) -> Column:
    n_candidates = F.when(F.array_contains(words, phrase[0]), F.size(words)).otherwise(
        0
    )

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (
                F.get(words, start + offset) == word
                for offset, word in enumerate(phrase)
            ),
        )

    starts = F.filter(index_range(n_candidates), matches_at)
    return F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort `vocabulary` by the number of corpus blocks containing each word, rarest first."""
    tokens = blocks.select(F.explode("tokens").alias("token"))
    counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _join_templates(
    blocks: DataFrame, token_order: list[str], templates: Notices, threshold: float
) -> DataFrame:
    """Return one row per (block, template) pair whose containment is at least `threshold`."""
    min_containment = Fraction(threshold).limit_denominator(10**6)
    rank = {word: position for position, word in enumerate(token_order)}
    template_sets = [sorted(set(_words(text)), key=rank.get) for _, text in templates]
    min_overlaps = [math.ceil(min_containment * len(words)) for words in template_sets]
    template_rows = (
        F.struct(*map(F.lit, (index, label, words, min_overlap)))
        for index, ((label, _), words, min_overlap) in enumerate(
            zip(templates, template_sets, min_overlaps)
        )
    )
    template_prefixes = (
        blocks.sparkSession.range(1)
        .select(
            F.inline(F.array(*template_rows)).alias(
                "template", "label", "wanted", "needed"
            )
        )
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (at, token)",
        )
    )
    block_prefixes = (
        blocks.filter(F.size("tokens") >= min(min_overlaps))
        .withColumn("tokens", F.array_intersect(F.lit(token_order), "tokens"))
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min(min_overlaps)} + 1)) AS (place, token)",
        )
    )
    length_filter = "size(tokens) >= needed"
    positional_filter = "least(size(tokens) - place, size(wanted) - at) >= needed"
    return (
        block_prefixes.join(F.broadcast(template_prefixes), "token")
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("shared", F.array_intersect("wanted", "tokens"))
        .filter("token = get(shared, 0) AND size(shared) >= needed")
        .withColumn("containment", F.size("shared") / F.size("wanted"))
    )

"""Reconstruct email and forum threads from quoted text.

Archives often lack reply headers, but a reply quotes its parent. Each message is split by quote
level into sentences, which are robust to trimming and rewrapping. Sentence hashes link each quote
to its original message, and pointer doubling then resolves each reply's root.

Only built-in DataFrame functions are used. Each sentence has one original, however often it is
quoted, and a conversation is never collected into a single row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    between,
    bind,
    index_range,
    trim_whitespace,
    text_or_empty,
)
from tillbook.operators.joins import join_aggregate
from tillbook.operators.running import running_totals
from tillbook.sources.workspace import ScratchDir, materialize

QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said):\s*$"
SENTENCE_END_PATTERN = r"[.!?]\s"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Group messages (`message_id`, `forum`, `sent`, `author`, `text`) into conversations.

    A line's quote level is its number of leading `>`. Sentences are matched within a `forum`,
    ignoring case, whitespace and punctuation. A sentence's original is the first message, by `sent`
    and then id, to contain it unquoted. A message's parent is the earlier original that it quotes
    at the lowest level; ties are broken by most quoted characters, then by the latest message.

    Returns one row per message: `conversation_id` (the root's id), `position` (zero-based, ordered
    by `depth` and then time, so a reply follows its parent), `depth`, `message_id`, `parent_id`,
    the parent's `quote_level` in the reply, `forum`, `sent`, `author`, and `text` without quotes
    and "... wrote:" lines.

    Null text is treated as empty. A message with no matched quotes starts a new conversation. Null
    forums are grouped together, and null timestamps sort first. Rows with a null id are dropped,
    and duplicate ids keep the earliest row. Other columns are ignored. Empty input gives no rows.
    """
    parsed = materialize(_parse(messages))
    with ScratchDir(messages.sparkSession) as scratch:
        parents = scratch.keep(
            parsed.select("message_id", "sent").join(
                _find_parents(parsed), "message_id", "left"
            )
        )
        ranked = running_totals(
            parents.join(_find_roots(parents, scratch), "message_id"),
            ["conversation_id"],
            [F.col("depth"), F.col("sent"), F.col("message_id")],
            {"nth": F.lit(1)},
        )
    return (
        ranked.drop("sent")
        .join(parsed, "message_id")
        .selectExpr(
            "conversation_id",
            "nth - 1 AS position",
            "depth",
            "message_id",
            "parent_id",
            "quote_level",
            "forum",
            "sent",
            "author",
            "text",
        )
    )


def _parse(messages: DataFrame) -> DataFrame:
    """Parse each message into its unquoted `text` and its `passages` (level, hash and length)."""
    content = F.struct("sent", "forum", "author", text_or_empty().alias("text"))
    unquoted_lines = F.filter("lines", lambda line: line.level == 0).body
    return (
        messages.filter(F.isnotnull("message_id"))
        .groupBy("message_id")
        .agg(F.min(content).alias("content"))
        .select("message_id", "content.*")
        .withColumn("lines", _parse_lines(F.col("text")))
        .withColumn("passages", bind(F.col("lines"), _split_passages))
        .withColumn("text", trim_whitespace(F.array_join(unquoted_lines, "\n")))
        .drop("lines")
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote `level` and `body`, dropping quote attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            line_after_next = F.get(lines, index + 2)
            level_after_blank = F.when(
                trim_whitespace(next_line.body) == "", line_after_next.level
            )
            precedes_quote = (
                F.greatest(next_line.level, level_after_blank, F.lit(0)) > line.level
            )
            return ~(precedes_quote & line.body.rlike(ATTRIBUTION_PATTERN))

        return F.filter(lines, is_content)

    return bind(F.transform(F.split(text, r"\r?\n"), parse_line), drop_attributions)


def _split_passages(lines: Column) -> Column:
    """Split each paragraph (consecutive lines at one quote level) into hashed sentences."""

    def is_paragraph_start(index: Column) -> Column:
        prev_line = F.get(lines, index - 1)
        return ~prev_line.level.eqNullSafe(lines[index].level) | (
            trim_whitespace(prev_line.body) == ""
        )

    def split_paragraphs(starts: Column) -> Column:
        def hash_sentences(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(lines))
            text = F.lower(F.array_join(between(lines, start, end).body, " "))
            normalized = F.transform(
                F.split(text, SENTENCE_END_PATTERN),
                lambda s: F.regexp_replace(s, r"[\s\p{Z}\p{P}]+", ""),
            )
            return F.transform(
                F.array_remove(normalized, ""),
                lambda sentence: F.struct(
                    lines[start].level.alias("level"),
                    F.xxhash64(sentence).alias("hash"),
                    F.length(sentence).alias("length"),
                ),
            )

        return F.flatten(F.transform(starts, hash_sentences))

    return bind(
        F.filter(index_range(F.size(lines)), is_paragraph_start), split_paragraphs
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    join_keys = ["forum", "hash", "length"]
    message_key = F.struct("sent", "message_id")
    passages = parsed.select("forum", message_key.alias("by"), F.inline("passages"))
    originals = (
        passages.filter("level = 0")
        .groupBy(*join_keys)
        .agg(F.min("by").alias("original"))
    )
    return (
        join_aggregate(passages.filter("level > 0"), originals, join_keys)
        .filter(F.col("original") < F.col("by"))
        .groupBy(F.col("by.message_id").alias("message_id"), "level", "original")
        .agg(F.sum("length").alias("quoted"))
        .groupBy("message_id")
        .agg(F.expr("max(struct(-level AS nearness, quoted, original)) AS best"))
        .selectExpr(
            "message_id",
            "best.original.message_id AS parent_id",
            "-best.nearness AS quote_level",
        )
    )


def _find_roots(parents: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find each message's root and depth. Each iteration doubles the distance covered."""
    ancestors = parents.selectExpr(
        "message_id",
        "coalesce(parent_id, message_id) AS ancestor",
        "bigint(parent_id IS NOT NULL) AS depth",
        "parent_id IS NULL AS done",
    )
    while not ancestors.filter("NOT done").isEmpty():
        next_hops = ancestors.selectExpr(
            "message_id AS ancestor", "struct(ancestor, depth, done) AS next"
        )
        updated = (
            ancestors.filter("NOT done")
            .join(next_hops, "ancestor")
            .selectExpr(
                "message_id",
                "next.ancestor",
                "depth + next.depth AS depth",
                "next.done",
            )
        )
        ancestors = scratch.keep(ancestors.filter("done").unionByName(updated))
    return ancestors.selectExpr("message_id", "ancestor AS conversation_id", "depth")

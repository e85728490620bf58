"""Document-level quality rules and host-level quality filtering.

If a host serves mostly low-quality documents, all of its documents are rejected. Raw failure rates
would reject a small host for one bad page, so they are shrunk towards a beta prior fitted to all
hosts. Only built-in DataFrame functions are used, and only counts are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    NON_WHITESPACE_WORD_PATTERN,
    bind,
    extract_host,
    index_range,
    matches,
    row_key,
    exclude_rows_by_key,
    text_or_empty,
)
from tillbook.operators.joins import join_aggregate
from tillbook.sources.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


class QualityRules(NamedTuple):
    """Quality thresholds. The first two reject a document; the first four count against its host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    repeat_words: int = 8
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), site_col: str = "source"
) -> DataFrame:
    """Evaluate `rules` for each `text` and for its host, given as a name or URL in `site_col`.

    Returns one row per input row, with `row_key`, `doc_id`, `host` and:
    - `n_words`, `word_chars`: the count and total length of words, split on ASCII whitespace;
    - `n_symbols`: the number of symbol characters;
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by an n-gram of length `repeat_words` that occurs more than
      once in the text, compared by 64-bit hash;
    - `base_failed` (too short or too repetitive), `failed` (any rule), the host's smoothed
      `failure_rate`, and `kept` (neither `base_failed` nor from a rejected host).

    Null text is treated as empty and fails. Documents without a host skip the host check.
    Duplicate rows are each counted and returned, null IDs are preserved, and a rate equal to its
    threshold passes. Other columns are ignored. Empty input produces empty output.
    """
    metrics = materialize(_compute_quality_metrics(documents, rules, site_col))
    host_rates = estimate_host_failure_rates(metrics).select("host", "failure_rate")
    is_host_rejected = F.coalesce(
        F.col("failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    metrics_with_rates = join_aggregate(metrics, host_rates, ["host"], "left")
    return metrics_with_rates.withColumn(
        "kept", ~F.col("base_failed") & ~is_host_rejected
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), site_col: str = "source"
) -> DataFrame:
    """Return the input rows that `evaluate_quality` marks as `kept`, unchanged."""
    rejected = evaluate_quality(documents, rules, site_col).filter("NOT kept")
    return exclude_rows_by_key(documents, row_key("text", site_col), rejected)


def estimate_host_failure_rates(metrics: DataFrame) -> DataFrame:
    """Return `documents` and `failures` counts and the posterior mean `failure_rate` per `host`."""
    host_counts = (
        metrics.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts)
    posterior_mean = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    return host_counts.withColumn("failure_rate", posterior_mean)


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength by the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. The variance of the
    rates is mean * (1 - mean) * (avg_inv_count + (1 - avg_inv_count) / (strength + 1)), where
    avg_inv_count is the average of 1 / documents. The moments are rounded because floating-point
    sums depend on summation order.
    """
    rate = F.col("failures") / F.col("documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, variance, avg_inv_count = (round(moment or 0.0, 10) for moment in moments)
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * avg_inv_count
    if excess_variance <= 0:
        return mean, max_strength
    return mean, min(
        max(
            mean * (1 - mean) * (1 - avg_inv_count) / excess_variance - 1, min_strength
        ),
        max_strength,
    )


def _compute_quality_metrics(
    documents: DataFrame, rules: QualityRules, site_col: str
) -> DataFrame:
    text = text_or_empty()
    tokenized = documents.select(
        row_key("text", site_col),
        "doc_id",
        extract_host(F.col(site_col)).alias("host"),
        matches(text, NON_WHITESPACE_WORD_PATTERN).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_WORD_PATTERN)
        ).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(
            F.col("words"), lambda w: _count_repeated_words(w, rules.repeat_words)
        ),
    }

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    too_repetitive = exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    too_many_symbols = exceeds_percent(
        "n_symbols", rules.max_symbols_per_100_words, "n_words"
    )
    too_many_dup_lines = exceeds_percent(
        "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
    )
    metric_columns = (count.cast("long").alias(name) for name, count in counts.items())
    return (
        tokenized.select("row_key", "doc_id", "host", *metric_columns)
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "failed", F.col("base_failed") | too_many_symbols | too_many_dup_lines
        )
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. Texts without repeats skip the sort."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            equals_prev, equals_next = (
                F.get(sorted_ngrams, index + step).window == entry.window
                for step in (-1, 1)
            )
            return equals_prev | equals_next

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, start: F.struct(h.alias("window"), start.alias("start"))
        )
        n_repeated = bind(
            bind(F.sort_array(ngrams), find_repeated_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_repeated
        ).otherwise(0)

    return bind(_hash_ngrams(words, ngram_size), count_from_hashes)


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Compute a 64-bit hash of each n-gram. Each pass doubles the span, up to `ngram_size`."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        def hash_pairs(bound_hashes: Column) -> Column:
            count = F.greatest(F.size(bound_hashes) - step, F.lit(0))
            heads = F.slice(bound_hashes, 1, count)
            tails = F.slice(bound_hashes, 1 + step, count)
            return F.zip_with(heads, tails, lambda head, tail: F.xxhash64(head, tail))

        return bind(hashes, hash_pairs)

    hashes, span = F.transform(words, lambda word: F.xxhash64(word)), 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes, span = extend_hashes(hashes, step), span + step
    return hashes

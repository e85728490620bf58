"""Test quality metrics against brute-force counts, and host filtering on synthetic hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, prose, split_on_whitespace, windows
from tests.support import bag, make_dataframe, collect_tuples
from tillbook.llm.columns import extract_host
from tillbook.llm.host_rules import (
    drop_low_quality,
    estimate_host_failure_rates,
    evaluate_quality,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 8))
    repeat_starts = [
        i for i, ngram in enumerate(windows(words, 8)) if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(8)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repeated_text = prose(rng, 15)
    texts = [
        None,
        "",
        " \n \n",
        "a\n\na\na \n#*$ %&|<> 😀 x\x0by",
        "a " * 9,
        prose(rng, 20),
    ]
    texts += [
        f"{repeated_text} {prose(rng, n_filler)} {repeated_text}"
        for n_filler in (69, 70)
    ]
    texts += [prose(rng, rng.randrange(80), 2) for _ in range(40)] + [
        prose(rng, 60_000, 4)
    ]
    metrics_df = evaluate_quality(documents(spark, enumerate(texts)))
    assert sorted(collect_tuples(metrics_df, "doc_id", *METRIC_COLUMNS)) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]


def test_drops_low_quality_host_but_keeps_host_with_few_samples(spark):
    rng = random.Random(2)
    host_counts = {f"site{n}.example": (45, 5) for n in range(30)}
    host_counts |= {
        "https://WWW.junk.example/a": (10, 90),
        "small.example": (1, 2),
        None: (1, 30),
    }
    rows = [
        (None, prose(rng, 30) if i < n_passing else "too short", host)
        for host, (n_passing, n_failing) in host_counts.items()
        for i in range(n_passing + n_failing)
    ]
    corpus = documents(spark, [*rows, rows[0], (1, prose(rng, 30), "junk.example")])
    expected_df = corpus.filter(
        "text <> 'too short' AND NOT coalesce(source, '') LIKE '%junk%'"
    )
    assert bag(drop_low_quality(corpus)) == bag(expected_df)


def test_failure_rate_estimate_recovers_beta_prior(spark):
    rng = random.Random(3)
    true_rates = {str(host): rng.betavariate(2, 8) for host in range(2000)}
    rows = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(20)
    ]
    observed_df = make_dataframe(
        spark, {"host": "string", "failed": "boolean"}, [*rows, ("new", True)]
    )
    smoothed_rates = dict(
        collect_tuples(estimate_host_failure_rates(observed_df), "host", "failure_rate")
    )
    assert smoothed_rates["new"] == pytest.approx(3 / 11, abs=0.015)


def test_extracts_host_from_urls_and_hostnames(spark):
    expected = {
        "HTTP://user@WWW.Example.org:80/a?b#c": "example.org",
        "//m.example.org.?q=a@b": "m.example.org",
        "http://[::1]:8/": "[::1]",
        "src1": "src1",
        "": None,
        None: None,
    }
    urls_df = make_dataframe(spark, {"url": "string"}, [(url,) for url in expected])
    assert (
        dict(collect_tuples(urls_df.withColumn("host", extract_host(F.col("url")))))
        == expected
    )

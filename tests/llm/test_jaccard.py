"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    lower_ascii,
    prose,
    split_on_whitespace,
    windows,
)
from tests.support import collect_tuples
from tillbook.llm.jaccard import drop_near_duplicates, cluster_near_duplicates


def brute_force(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace(lower_ascii(text))
        shingles[doc_id] = (
            set(windows(words, min(width, len(words)))) if words else set()
        )
    min_similarity = Fraction(str(threshold))
    neighbors = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and x and len(x & y) >= min_similarity * len(x | y)
        ]
        for a, x in shingles.items()
    }
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return sorted(
        (key, len(shingles[key]), component_ids[key], len(neighbors[key]))
        for key in shingles
    )


def generate_clusters_and_chains(seed, vocab_size):
    rng = random.Random(seed)
    base_text = prose(rng, 150, vocab_size)
    chain = [prose(rng, 90, vocab_size)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = prose(rng, 20_000, vocab_size)
    texts = [
        None,
        None,
        "",
        " ",
        "Aé b",
        "aé B",
        "AÉ b",
        "aé",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *chain,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(100)]
    texts += [prose(rng, rng.randrange(1, 12), vocab_size) for _ in range(60)]
    texts += [base_text[: -rng.randrange(1, 250)] for _ in range(20)]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary", "tile_sets"),
    [(3, 0.9, 5000, 16), (5, 0.8, 5000, 256), (1, 0.5, 40, 40)],
)
def test_finds_each_similar_pair_exactly_once(
    spark, width, threshold, vocabulary, tile_sets
):
    rows = generate_clusters_and_chains(width, vocabulary)
    clusters_df = cluster_near_duplicates(
        documents(spark, rows),
        width,
        threshold,
        tile_sets=tile_sets,
        shard_bytes=30_000,
    )
    assert sorted(collect_tuples(clusters_df)) == brute_force(rows, width, threshold)


@pytest.mark.parametrize(
    ("width", "threshold", "tile_sets"), [(3, 0.9, 4), (5, 0.8, 16)]
)
def test_clusters_are_unchanged_without_link_counts(spark, width, threshold, tile_sets):
    rows = generate_clusters_and_chains(width, 5000)
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), width, threshold, tile_sets=tile_sets, count_links=False
    )
    assert sorted(collect_tuples(clusters_df)) == [
        row[:3] for row in brute_force(rows, width, threshold)
    ]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=1, threshold=0.9
    )
    assert sorted(collect_tuples(clusters_df)) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(random.Random(1), 200)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, None),
        (6, None),
    ]
    corpus = documents(spark, rows)
    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.dtypes == corpus.dtypes
    assert sorted(collect_tuples(deduped_df, "doc_id", "repeat")) == [
        (2, "extra"),
        (5, "extra"),
        (6, "extra"),
    ]

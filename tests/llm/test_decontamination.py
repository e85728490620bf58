"""Test the FM-index and decontamination against a brute-force scan."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import tokenize_alphanumeric, documents, prose, windows
from tests.support import bag, make_dataframe, collect_tuples
from tillbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from tillbook.llm.fm_index import FmIndex, build_suffix_array

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
TEXTS = st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=200)


@given(TEXTS)
@settings(deadline=None)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(TEXTS, st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 20))
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_interval):
    index = FmIndex(np.array(symbols), sample_interval)
    encoded_pattern = np.array([symbol * (symbol in symbols) for symbol in pattern])
    (row,), (count,) = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i
        for i, ngram in enumerate(windows(symbols, len(pattern)))
        if list(ngram) == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def brute_force(text, items):
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        width = min(13, len(tokenize_alphanumeric(item_text)))
        item_ngrams = set(windows(tokenize_alphanumeric(item_text), width))
        for i, ngram in enumerate(windows(words, width) if width else ()):
            if ngram in item_ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        hit_positions,
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(3)
    items = [
        (item_id, prose(rng, rng.choice([2, 12, 13, 40]))) for item_id in range(5, 25)
    ]
    texts = [
        None,
        "",
        "?!",
        f"{prose(rng, 80_000)} {items[0][1]}",
        "x x x",
        "x y_z, É.",
    ]
    for _, item_text in items * 3:
        excerpt = ", ".join(
            item_text.split()[rng.randrange(2) : rng.choice([13, 14, 40])]
        )
        texts.append(
            f"{prose(rng, rng.choice([0, 247, 248]))} {excerpt.replace('w', 'W')}"
        )
    items += [
        (100, items[0][1]),
        (5, "x x"),
        (None, "y z"),
        (7, None),
        (8, "..."),
        (9, "é"),
    ]

    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_dataframe(spark, BENCHMARK_SCHEMA, items),
        shard_bytes=5000,
        block_bytes=block_bytes,
    )

    def summarize_row(row):
        hit_positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        assert len(hit_positions) == row["n_hit"] and not any(
            span["end"] in hit_positions for span in row["spans"]
        )
        return row["n_words"], hit_positions, row["item_ids"], row["contaminated"]

    assert {
        row["doc_id"]: summarize_row(row) for row in result_df.toArrow().to_pylist()
    } == {doc_id: brute_force(text, items) for doc_id, text in enumerate(texts)}


def test_matches_do_not_cross_document_boundaries(spark):
    corpus = documents(
        spark, [(1, "b a"), (2, "b a"), (2, "b a"), (None, None), (None, "a b")]
    )
    clean_df = drop_contaminated(
        corpus.coalesce(1), make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    )
    assert bag(clean_df) == bag(corpus.filter("NOT text <=> 'a b'"))
    assert bag(
        drop_contaminated(corpus, make_dataframe(spark, BENCHMARK_SCHEMA, []))
    ) == bag(corpus)


def test_remove_spans_strips_contaminated_text(spark):
    text = "Keep this: Two, plus two; four.\nAnd this!"
    benchmark = make_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, "two plus two"), (2, "two four")]
    )
    matches_df = find_contamination(documents(spark, [(1, text)]), benchmark)
    clean_df = matches_df.select(
        remove_spans(F.lit(text), F.col("spans")).alias("text")
    )
    assert collect_tuples(clean_df) == [("Keep this.\nAnd this!",)]

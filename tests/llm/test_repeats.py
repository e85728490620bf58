"""Test substring deduplication against a brute-force n-gram scan."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    prose,
    split_on_whitespace,
    windows,
)
from tests.support import collect_tuples
from tillbook.llm.repeats import remove_repeats


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_on_whitespace(text), set()
        for i, ngram in enumerate(windows(words, width)):
            if ngram in seen:
                removed_positions.update(range(i, i + width))
            seen.add(ngram)
        results[doc_id] = (
            [w for i, w in enumerate(words) if i not in removed_positions],
            len(words),
            removed_positions,
        )
    return results


@pytest.mark.parametrize(
    ("width", "vocabulary"), [(20, 3), (20, 5000), (7, 3), (1, 5000)]
)
def test_removes_all_but_first_occurrence(spark, width, vocabulary):
    rng = random.Random(width)
    shared_words = prose(rng, 60, vocabulary).split()
    texts = [None, "", " \n", "a " * 300, prose(rng, 60_000, vocabulary)]
    for _ in range(150):
        start = rng.randrange(30)
        passage = " ".join(shared_words[start : start + rng.choice([19, 20, 21, 30])])
        texts.append(
            f"{prose(rng, rng.randrange(12))}\t{passage}\n{prose(rng, rng.randrange(3))}"
        )
    texts += [
        apply_random_edits(rng, " ".join(shared_words), n_edits)
        for n_edits in (0, 0, 1, 2, 3)
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))

    actual = (
        remove_repeats(documents(spark, rows), width, shard_bytes=20_000)
        .toArrow()
        .to_pylist()
    )

    def summarize_row(row):
        removed_positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        assert len(removed_positions) == row["n_removed"]
        assert not any(span["end"] in removed_positions for span in row["spans"])
        return split_on_whitespace(row["text"]), row["n_words"], removed_positions

    assert {row["doc_id"]: summarize_row(row) for row in actual} == brute_force(
        rows, width
    )


def test_preserves_whitespace_and_is_case_sensitive(spark):
    rows = [(1, "a b c d"), (2, "x\ty a\nb c  z\n"), (3, "A b c")]
    deduped_df = remove_repeats(documents(spark, rows), 3)
    assert sorted(collect_tuples(deduped_df, "doc_id", "text")) == [
        rows[0],
        (2, "x\ty   z\n"),
        rows[2],
    ]


def test_returns_one_row_per_non_null_doc_id(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "a b c"),
        (2, "x y z"),
        (2, None),
    ]
    deduped_df = remove_repeats(documents(spark, rows), 3)
    assert sorted(collect_tuples(deduped_df, "doc_id", "text")) == [
        (1, "a b c"),
        (2, "x y z"),
    ]


def test_reuses_text_shuffle_across_all_three_passes(spark, sample_data, capsys):
    deduped_df = remove_repeats(
        spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1

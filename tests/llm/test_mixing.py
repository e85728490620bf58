"""Test source mixing against iterative quota redistribution, and check schedule uniformity."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpora import documents, prose, split_on_whitespace
from tests.support import bag, make_dataframe, collect_tuples
from tillbook.llm.mixing import find_golden_stride, plan_mix, build_source_schedule

RNG = random.Random(1)
SOURCES = {"B": 3, "a": 150, "b": 40, "empty": 0, "é": 60, None: 25}
ROWS = [
    (1000 * source_idx + doc_idx, prose(RNG, RNG.randrange(1, 120)), source)
    for source_idx, (source, n_docs) in enumerate(SOURCES.items())
    for doc_idx in range(n_docs)
] + [(-1, None, "empty"), (-2, " ", "a"), (None, prose(RNG, 20_000), "é")]
SETTINGS = {
    "weights": (3, 1, 2),
    "total_share": 1.5,
    "max_repeats": 2,
    "block_words": 64,
}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [*ROWS, ROWS[0]])


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus, **SETTINGS)


def compute_expected_targets(sizes):
    weights, capped = dict(zip(SOURCES, cycle((3, 1, 2)))), {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_meets_target_word_count(mix):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_on_whitespace(text))
    targets = compute_expected_targets(sizes)
    usage = collect_tuples(mix.usage())
    assert len(usage) == len(ROWS)
    for _, doc_size, source_size, target, n_sampled, source in usage:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert doc_size * (target // max(source_size, 1)) <= n_sampled <= 2 * doc_size
        sampled_counts[source] += n_sampled
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_blocks_are_fully_packed_and_reconstruct_texts(mix, corpus):
    chunks = mix.texts(corpus).orderBy("slot", "offset").toArrow().to_pylist()
    block_sizes = defaultdict(int)
    epoch_words = defaultdict(list)
    for chunk in chunks:
        assert block_sizes[chunk["source"], chunk["slot"]] == chunk["offset"]
        block_sizes[chunk["source"], chunk["slot"]] += len(
            split_on_whitespace(chunk["text"])
        )
        epoch_words[chunk["doc_id"], chunk["epoch"]] += split_on_whitespace(
            chunk["text"]
        )
    assert [slot for _, slot in block_sizes] == list(range(len(block_sizes)))
    last_slots = dict(block_sizes.keys())
    assert all(
        size == 64 or slot == last_slots[source]
        for (source, slot), size in block_sizes.items()
    )
    doc_words = {doc_id: split_on_whitespace(text) for doc_id, text, _ in ROWS}
    assert all(
        words == doc_words[doc_id][: len(words)]
        for (doc_id, _), words in epoch_words.items()
    )
    assert sum(
        words != doc_words[doc_id] for (doc_id, _), words in epoch_words.items()
    ) <= len(last_slots)


def test_mix_is_deterministic_after_repartitioning(mix, corpus):
    rerun_mix = plan_mix(corpus.repartition(5), **SETTINGS)
    original_df, rerun_df = (
        m.pieces.select("slot", "offset", "row_key.doc_id") for m in (mix, rerun_mix)
    )
    assert bag(original_df) == bag(rerun_df)


def test_excludes_sources_without_weights(corpus):
    usage_df = plan_mix(corpus, {"a": 3, None: 1}, total_share=0.1).usage()
    sampled_counts = dict(
        collect_tuples(usage_df.filter("taken > 0").groupBy("source").sum("taken"))
    )
    assert sampled_counts.keys() == {"a", None} and sampled_counts[
        "a"
    ] == pytest.approx(3 * sampled_counts[None], abs=2)


def test_schedule_interleaves_sources_proportionally(spark):
    quotas = {"a": 7000, "b": 2000, "c": 990, None: 10}
    quotas_df = make_dataframe(
        spark, {"source": "string", "quota": "bigint"}, quotas.items()
    )
    schedule = collect_tuples(
        build_source_schedule(quotas_df, 1).orderBy("slot").select("block.*")
    )
    for name, quota in quotas.items():
        assert [rank for source, rank in schedule if source == name] == list(
            range(quota)
        )
        deviation = np.cumsum(
            [(source == name) - quota / 10_000 for source, _ in schedule]
        )
        assert np.abs(deviation).max() < 5


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030, 10**13])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(find_golden_stride(slots), slots) == 1

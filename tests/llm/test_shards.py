"""Test corpus-wide word counts using batched shard lookups, both direct and relayed."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, prose, split_on_whitespace
from tests.support import collect_tuples
from tillbook.llm.arrays import NON_WHITESPACE_MASK, TokenizedTexts, build_list_array
from tillbook.llm.shards import LookupRequest, Shards


@pytest.mark.parametrize(("shard_bytes", "most_packets"), [(10_000, 30), (1000, 18)])
def test_computes_global_word_counts_within_packet_limit(
    spark, shard_bytes, most_packets
):
    rng = random.Random(1)
    rows = list(enumerate([None, "", *(f"hot {prose(rng, 80)}" for _ in range(400))]))

    def build_count_request(shard):
        words = TokenizedTexts(shard["text"], NON_WHITESPACE_MASK, lower=False)
        hashes, counts = np.unique(words.hashes(), return_counts=True)
        return LookupRequest(hashes, hashes, counts)

    def attach_global_counts(shard, totals):
        words = TokenizedTexts(shard["text"], NON_WHITESPACE_MASK, lower=False)
        counts = totals[np.unique(words.hashes(), return_inverse=True)[1]].astype(
            np.int64
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "counts": build_list_array(counts, words.counts),
            }
        )

    shards = Shards(documents(spark, rows), shard_bytes)
    responses_df = shards.ask(
        build_count_request,
        lambda word_ids, counts: np.bincount(word_ids, counts)[word_ids] % 256,
    )
    result_df = shards.visit(
        attach_global_counts, "doc_id long, counts array<long>", responses_df
    )

    totals = Counter(word for _, text in rows for word in split_on_whitespace(text))
    expected = {
        doc_id: [totals[word] % 256 for word in split_on_whitespace(text)]
        for doc_id, text in rows
    }
    assert dict(result_df.collect()) == expected
    assert max(Counter(collect_tuples(responses_df, "sender")).values()) <= most_packets

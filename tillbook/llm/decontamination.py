"""Benchmark decontamination with an FM-index per shard of the training texts.

The corpus is never shuffled. Each task indexes the texts that it reads, one shard at a time, and
runs a backward search for every benchmark n-gram. Words are compared byte for byte.
The benchmark is broadcast in blocks of bounded size. Each additional block costs another pass
over the corpus but does not change the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    ALPHANUMERIC_MASK,
    TokenizedTexts,
    coverage_mask,
    build_list_array,
    concat_ranges,
    split_text_batches,
)
from tillbook.llm.columns import (
    ALPHANUMERIC_WORD_PATTERN,
    bind,
    index_range,
    matches,
    row_key,
    exclude_rows_by_key,
    text_or_empty,
)
from tillbook.llm.fm_index import FmIndex

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find n-gram overlap between documents (`doc_id`, `text`) and a benchmark (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    An n-gram is `ngram_size` consecutive words of an item, or the whole item if it is shorter.

    Returns per document: `row_key`, `doc_id`, `n_words`, `n_hit` (words covered by any match), the
    merged removal `spans` as half-open ranges of word positions, the sorted `item_ids` as strings,
    and `contaminated` (true if there are hits and they cover at least `min_percent` of the words).

    A null text has no words. Items with a null ID produce hits but are not listed, and duplicate
    item IDs are listed once. Duplicate documents yield one row; a null or non-unique `doc_id` is
    preserved. Other columns are ignored. If the benchmark is empty, no document is contaminated.
    """
    if ngram_size < 1:
        raise ValueError("phrase_words must be at least 1")
    sc = documents.sparkSession.sparkContext
    texts = documents.select(row_key("text"), text_or_empty().alias("text"))
    block_results = [
        _search(texts, sc.broadcast(_encode_phrases(items, ngram_size)), shard_bytes)
        for items in _blocks(benchmark, block_bytes)
    ]

    def collect_sorted_union(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column)))).alias(
            column
        )

    n_hit = F.size("hits").cast("long")
    return (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("row_key", "n_words")
        .agg(collect_sorted_union("hits"), collect_sorted_union("item_ids"))
        .select(
            "row_key",
            "row_key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            bind(F.col("hits"), _merge_hits_into_spans).alias("spans"),
            "item_ids",
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the rest unchanged."""
    contaminated = find_contamination(documents, benchmark).filter("contaminated")
    return exclude_rows_by_key(documents, row_key("text"), contaminated)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in `spans` from `text`, along with the separators preceding them."""
    separator_pattern = ALPHANUMERIC_WORD_PATTERN.replace("[^", "[").removesuffix("+")
    removed_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )

    def join_remaining_tokens(tokens: Column) -> Column:
        remaining_positions = F.array_except(
            index_range(F.size(tokens)), removed_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: tokens[position]), ""
        )

    return bind(
        matches(
            text,
            f"{separator_pattern}*+{ALPHANUMERIC_WORD_PATTERN}|{separator_pattern}+",
        ),
        join_remaining_tokens,
    )


def _merge_hits_into_spans(hits: Column) -> Column:
    """Merge sorted word positions into maximal contiguous half-open spans."""
    starts = F.filter(
        hits, lambda position, i: ~F.get(hits, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        hits, lambda position, i: ~F.get(hits, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield one or more blocks of items, each exceeding `block_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), "text", F.octet_length("text")
    )
    block, current_bytes = [], 0
    for item_id, text, item_bytes in items.filter("text <> ''").toLocalIterator():
        if current_bytes >= block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, text))
        current_bytes += item_bytes
    yield block


def _encode_phrases(
    items: list[tuple[str | None, str]], ngram_size: int
) -> SimpleNamespace:
    """Encode the n-grams of a block of items as spans over a single sequence of word IDs."""
    words = TokenizedTexts(
        pa.array([text for _, text in items], pa.string()),
        ALPHANUMERIC_MASK,
        lower=True,
    )
    encoded_words = words.spellings().dictionary_encode()
    item_indices, starts, lengths = words.windows(ngram_size)
    return SimpleNamespace(
        item_ids=[item_id for item_id, _ in items],
        vocabulary=encoded_words.dictionary,
        words=encoded_words.indices.to_numpy(),
        items=item_indices,
        starts=starts,
        lengths=lengths,
    )


def _search(
    texts: DataFrame, broadcast_ngrams: Broadcast, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_text_batches(batches, shard_bytes):
            yield _search_shard(shard, broadcast_ngrams.value)

    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.mapInArrow(
        search_partition,
        f"row_key {key_type}, n_words long, hits array<long>, item_ids array<string>",
    )


def _search_shard(shard: pa.RecordBatch, ngrams: SimpleNamespace) -> pa.RecordBatch:
    words = TokenizedTexts(shard["text"], ALPHANUMERIC_MASK, lower=True)
    encoded_words = words.spellings().dictionary_encode()
    doc_indices = words.owners()
    # Word IDs start at 2. Each document ends with the separator 1, so matches cannot span documents.
    word_positions = np.arange(len(words)) + doc_indices
    symbols = np.ones(len(words) + len(shard), np.int32)
    symbols[word_positions] = encoded_words.indices.to_numpy() + 2
    index = FmIndex(symbols)

    vocab_to_symbol = (
        pc.index_in(ngrams.vocabulary, encoded_words.dictionary)
        .fill_null(-2)
        .to_numpy()
        + 2
    )
    first_rows, match_counts = index.search(
        vocab_to_symbol[ngrams.words], ngrams.starts, ngrams.lengths
    )
    matched_ngrams = np.flatnonzero(match_counts)
    _, first_indices, ngram_ids = np.unique(
        first_rows[matched_ngrams] << 32 | ngrams.lengths[matched_ngrams],
        return_index=True,
        return_inverse=True,
    )
    unique_ngrams = matched_ngrams[first_indices]
    occurrence_ngram_ids = np.repeat(
        np.arange(len(unique_ngrams)), match_counts[unique_ngrams]
    )
    starts = np.searchsorted(
        word_positions,
        index.locate(
            concat_ranges(first_rows[unique_ngrams], match_counts[unique_ngrams])
        ),
    )
    ends = starts + ngrams.lengths[unique_ngrams][occurrence_ngram_ids]
    hits = np.flatnonzero(coverage_mask(starts, ends, len(words)))

    item_ids_by_ngram = defaultdict(set)
    item_ids_by_doc = [set() for _ in range(len(shard))]
    for ngram_id, item_index in zip(
        ngram_ids.tolist(), ngrams.items[matched_ngrams].tolist()
    ):
        item_ids_by_ngram[ngram_id].add(ngrams.item_ids[item_index])
    for doc_index, ngram_id in set(
        zip(doc_indices[starts].tolist(), occurrence_ngram_ids.tolist())
    ):
        item_ids_by_doc[doc_index] |= item_ids_by_ngram[ngram_id]
    return pa.record_batch(
        {
            "row_key": shard["row_key"],
            "n_words": words.counts,
            "hits": build_list_array(
                hits - words.bounds[doc_indices[hits]],
                np.bincount(doc_indices[hits], minlength=len(shard)),
            ),
            "item_ids": pa.array(
                [list(ids - {None}) for ids in item_ids_by_doc], pa.list_(pa.string())
            ),
        }
    )

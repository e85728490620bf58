"""Substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half the minimum repeat length, so the first
occurrence of any repeat contains a whole block. These blocks are the anchors.

1. Look up every block-sized rolling window among the anchors of the whole corpus.
2. Extend each hit, on both the anchor and probe sides, to every window of the minimum repeat length
   in which the block starts in the first half. Group these extensions by fingerprint and treat the
   earliest as the original. Hits are never joined pairwise, so the cost is linear rather than
   quadratic in the number of occurrences.
3. Merge overlapping or adjacent duplicate extensions into maximal spans and remove them.

A false positive in step 1 only costs time. A false match in step 2 requires a 64-bit hash collision
among the windows of one shard or hash range, whose size does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    NON_WHITESPACE_MASK,
    RollingHash,
    TokenizedTexts,
    coverage_mask,
    build_list_array,
    concat_ranges,
)
from tillbook.llm.shards import SHARD_BYTES, LookupRequest, Shards

_ANCHOR, _RECURS = 1, 2
_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>"
)


def remove_repeats(
    documents: DataFrame, min_words: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also starts earlier in the corpus.

    The corpus is ordered by `doc_id`, then by position in the text. Words are split on ASCII
    whitespace and compared exactly. All repeats are detected before any text is removed.

    Returns one row per document: `doc_id`, the remaining `text` with whitespace preserved,
    `n_words` before removal, `n_removed`, and the removed `spans` as half-open word ranges.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored. Empty input gives no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    shards = Shards(documents, shard_bytes)
    hits = shards.ask(
        lambda shard: _ShardWindows(shard, min_words).probes(), _matches_anchor
    )
    duplicates = shards.ask(
        lambda shard, hit_flags: _ShardWindows(shard, min_words).extensions(hit_flags),
        _seen_earlier,
        hits,
    )
    return shards.visit(
        lambda shard, *results: _ShardWindows(shard, min_words).cut(*results),
        _SCHEMA,
        hits,
        duplicates,
    )


def _matches_anchor(windows: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Flag windows that occur more than once in the corpus, at least once as an anchor."""
    is_anchor = np.bincount(windows, flags & _ANCHOR) > 0
    is_repeated = np.bincount(windows, 1 + (flags & _RECURS)) > 1
    return (is_anchor & is_repeated)[windows]


def _seen_earlier(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(windows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, windows, doc_ids)
    return min_doc_ids[windows] < doc_ids


class _ShardWindows:
    """Rolling word windows for one shard. Words are indexed consecutively in corpus order."""

    def __init__(self, shard: pa.Table, min_words: int) -> None:
        self._ids = shard["doc_id"].to_numpy()
        self._words = TokenizedTexts(shard["text"], NON_WHITESPACE_MASK, lower=False)
        self._word_hashes = self._words.hashes()
        self._rolling = RollingHash(self._word_hashes)
        self._width = min_words
        self._block = (min_words + 1) // 2
        self._positions = concat_ranges(0, self._words.counts)
        self._remaining = (
            np.repeat(self._words.counts, self._words.counts) - self._positions
        )

    def probes(self) -> LookupRequest:
        """Build a request of distinct block-sized windows with per-shard anchor/repeat flags."""
        starts, hashes, window_ids = self._blocks()
        flags = (np.bincount(window_ids) > 1).astype(np.uint8) * _RECURS
        flags[window_ids[self._positions[starts] % self._block == 0]] |= _ANCHOR
        return LookupRequest(hashes, hashes.astype(np.uint32), flags)

    def extensions(self, hit_flags: np.ndarray) -> LookupRequest:
        """Build a request of distinct extended hits, each with its first `doc_id` in this shard."""
        starts, hashes, first_indices, _ = self._extend(hit_flags)
        codes = RollingHash(self._word_hashes, seed=2).of(
            starts[first_indices], self._width
        )
        return LookupRequest(
            hashes, codes, self._ids[self._words.owners()[starts[first_indices]]]
        )

    def cut(self, hit_flags: np.ndarray, seen_earlier: np.ndarray) -> pa.Table:
        """Merge duplicate extensions into spans and remove them, keeping first occurrences."""
        words = self._words
        starts, _, first_indices, window_ids = self._extend(hit_flags)
        duplicate_starts = starts[
            (seen_earlier[window_ids] > 0)
            | (starts > starts[first_indices][window_ids])
        ]
        is_removed = coverage_mask(
            duplicate_starts, duplicate_starts + self._width, len(words)
        )
        span_starts = np.flatnonzero(
            is_removed & (~np.roll(is_removed, 1) | (self._positions == 0))
        )
        span_ends = np.flatnonzero(
            is_removed & (~np.roll(is_removed, -1) | (self._remaining == 1))
        )
        doc_indices = words.owners()
        n_docs = len(self._ids)
        spans = pa.StructArray.from_arrays(
            [self._positions[span_starts], self._positions[span_ends] + 1],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "text": self._texts_without(
                    doc_indices[span_starts],
                    words.starts[span_starts],
                    words.ends[span_ends],
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(doc_indices[is_removed], minlength=n_docs),
                "spans": build_list_array(
                    spans, np.bincount(doc_indices[span_starts], minlength=n_docs)
                ),
            }
        )

    def _blocks(self) -> tuple[np.ndarray, ...]:
        """Return the starts, distinct hashes and inverse indices of all block-sized windows."""
        starts = np.flatnonzero(self._remaining >= self._block)
        return starts, *np.unique(
            self._rolling.of(starts, self._block), return_inverse=True
        )

    def _extend(self, hit_flags: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return extension starts, distinct hashes, and first-occurrence and inverse indices."""
        starts, _, window_ids = self._blocks()
        hit_starts = starts[hit_flags[window_ids] > 0]
        leftmost = hit_starts - np.minimum(self._positions[hit_starts], self._block - 1)
        is_candidate = coverage_mask(leftmost, hit_starts + 1, len(self._words))
        starts = np.flatnonzero(is_candidate & (self._remaining >= self._width))
        hashes = self._rolling.of(starts, self._width)
        return starts, *np.unique(hashes, return_index=True, return_inverse=True)

    def _texts_without(
        self, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        data = self._words.data
        offsets = self._words.offsets.tolist()
        segments = [[] for _ in self._ids]
        cursors = offsets[:-1]
        for doc_index, start, end in zip(
            doc_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            segments[doc_index].append(data[cursors[doc_index] : start])
            cursors[doc_index] = end
        tails = (data[start : end - 1] for start, end in zip(cursors, offsets[1:]))
        texts = [
            b"".join([*doc_segments, tail])
            for doc_segments, tail in zip(segments, tails)
        ]
        return pa.array(texts, pa.binary()).view(pa.string())

"""Vectorized tokenization and hashing of Arrow text batches using NumPy."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Lookup tables of word bytes, matching `columns.NON_WHITESPACE_WORD_PATTERN` and
# `columns.ALPHANUMERIC_WORD_PATTERN`.
NON_WHITESPACE_MASK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` in each exceeds `target_bytes` by at most one row."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts)
        ]
        starts = np.flatnonzero(np.diff(offsets // target_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(texts)]):
            yield batch.slice(start, end - start)


class TokenizedTexts:
    """Texts tokenized into words, indexed consecutively across texts. A null text has no words.

    Word i is `data[starts[i]:ends[i]]`. Text t has words `bounds[t]` to `bounds[t + 1]`
    (exclusive), and its bytes begin at `offsets[t]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_byte_mask: bytes, lower: bool
    ) -> None:
        encoded_texts = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = b"\n".join([b"", *encoded_texts, b"\n" * 8])
        self.data = data.lower() if lower else data
        self.offsets = 1 + counts_to_offsets(
            np.array([len(text) + 1 for text in encoded_texts], np.int64)
        )
        is_word_byte = np.frombuffer(data.translate(word_byte_mask), np.bool_)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self._inside = is_word_byte

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each word n-gram.

        A text with at least one word but fewer than `ngram_size` yields one shorter n-gram.
        """
        ngram_counts = np.maximum(self.counts - ngram_size + 1, self.counts > 0)
        text_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        return (
            text_indices,
            concat_ranges(self.bounds[:-1], ngram_counts),
            np.minimum(self.counts, ngram_size)[text_indices],
        )

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.packed(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunk_hashes = mix64(
            self.packed(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
        )
        np.add.at(
            hashes, word_indices, mix64(chunk_hashes + chunk_offsets.view(np.uint64))
        )
        return hashes


class RollingHash:
    """Constant-time 64-bit polynomial hash of any word span. Seeds give independent hashes."""

    def __init__(self, word_hashes: np.ndarray, seed: int = 1) -> None:
        base = int(mix64(np.array([seed], np.uint64) * _GOLDEN_GAMMA)[0]) & ~7 | 5
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size, base, np.uint64)), out=self._sums[1:]
        )
        self._shifts = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the span of `lengths` words beginning at each start index."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )

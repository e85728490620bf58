"""An FM-index over the token IDs of one shard, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `symbols` must end with a unique 0 sentinel."""
    size = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits
        keys[: size - shift] |= symbols[shift:]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[slots] = suffixes[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lower_bits = self._words[positions >> 6] & (self._bit(positions) - np.uint64(1))
        return self._before[positions >> 6] + np.bitwise_count(lower_bits)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map `positions` along `bits` to the next wavelet level, where zeros precede ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class FmIndex:
    """The Burrows-Wheeler transform of positive `symbols`, with a sampled suffix array.

    Wavelet levels partition on the least significant bit first. After the last level the symbols
    are sorted, so descending from row i along symbol c ends at
    (number of symbols less than c) + (rank of c before i).
    """

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_interval == 0
        self._size = len(text)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        bwt = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, by backward search.

        Phrase i is `symbols[starts[i] : starts[i] + lengths[i]]`. Symbol 0 denotes an
        out-of-vocabulary word.
        """
        ranges = np.array(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._size)]
        )
        remaining = lengths.copy()
        active = np.flatnonzero(lengths > 0)
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            bounds = ranges[:, active]
            for level, bit_vector in enumerate(self._levels):
                bounds = bit_vector.descend(bounds, symbol >> level & 1)
            ranges[:, active] = bounds = bounds * (symbol > 0)
            active = active[(bounds[0] < bounds[1]) & (remaining[active] > 0)]
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions

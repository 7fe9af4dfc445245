"""Word-level FM-index over a single shard of texts (Ferragina and Manzini, 2000).

All methods are vectorised over arrays of phrases or rows.
"""

import numpy as np

from petrichor.llm.ragged import lengths_to_bounds, run_starts

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = lengths_to_bounds(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & mask
        )


class WaveletTree:
    """Pointerless wavelet tree for symbol rank queries, with one bit vector per level.

    Levels split on the least significant bit first, so the leaves are in symbol order. A traversal
    therefore ends at the count of smaller symbols plus the rank, which is the FM-index LF-mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self.levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF-mapping of each position; ``symbols`` defaults to those stored there."""
        for bit, level in enumerate(self.levels):
            go_right = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                go_right, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """FM-index over a sequence of non-negative symbols that ends in a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        self.size = len(symbols)
        self.preceding = WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range ``low:high`` matching each ``symbols[end - length:end]``.

        Negative values represent symbols that are absent from the indexed sequence.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self.size)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            symbol = symbols[ends[active] - step]
            absent = active[symbol < 0]
            low[absent] = high[absent] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            low[active] = self.preceding.descend(low[active], symbol)
            high[active] = self.preceding.descend(high[active], symbol)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start position by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            sampled = self.sampled.at(rows)
            positions[pending[sampled]] = (
                self.samples[self.sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self.preceding.descend(rows[~sampled])
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes with tied ranks."""
    size = len(symbols)
    counts = np.bincount(symbols)
    rank = lengths_to_bounds(counts)[symbols]
    tied = np.flatnonzero(counts[symbols] > 1)
    prefix_len = 1
    while len(tied):
        prefix_rank = rank[tied]
        sort_keys = prefix_rank * size + rank[tied + prefix_len]
        order = np.argsort(sort_keys)
        tied = tied[order]
        prefix_rank = prefix_rank[order]
        old_starts = run_starts(prefix_rank)
        new_starts = run_starts(sort_keys[order])
        rank[tied] = (
            prefix_rank
            + _last_flagged_index(new_starts)
            - _last_flagged_index(old_starts)
        )
        is_unique = new_starts & np.append(new_starts[1:], True)
        tied = tied[~is_unique]
        prefix_len = 2 * prefix_len
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    return suffixes


def _last_flagged_index(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last set flag at or before each position."""
    return np.maximum.accumulate(np.arange(len(flags)) * flags)

"""A compressed FM-index (Ferragina and Manzini 2000) over the word sequences of one shard."""

from typing import NamedTuple

import numpy as np

from kerbside.llm.ragged import lengths_to_offsets, stable_argsort
from kerbside.llm.suffixes import (
    MinSegmentTree,
    lcp_intervals,
    build_suffix_array,
    concat_with_terminators,
)


class _Level(NamedTuple):
    """The concatenated nodes of one wavelet tree level. Symbols below ``first_symbol`` end at shallower levels."""

    first_symbol: int
    first_position: int
    first_child: int
    bits: np.ndarray
    ones_before: np.ndarray
    child_shift: np.ndarray

    def descend(self, children: np.ndarray, positions: np.ndarray) -> np.ndarray:
        bit_index = positions - self.first_position
        word_index = bit_index >> 6
        rank1 = self.ones_before[word_index] + np.bitwise_count(
            self.bits[word_index] & ~(-1 << (bit_index & 63))
        )
        return self.child_shift[children - self.first_child] + np.where(
            children & 1, rank1, bit_index - rank1
        )


class WaveletTree:
    """A compressed sequence that supports rank queries, using roughly its entropy plus one bit per symbol.

    The tree is shaped by a Shannon code. Symbols must be consecutive integers from 0 that each occur at least
    once, and more frequent symbols should have smaller values.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        weights = np.maximum.accumulate(counts[::-1])[::-1]
        depths = np.frexp((weights.sum() - 1) // weights)[1].astype(np.int64)
        self._codes = lengths_to_offsets(1 << (depths[-1] - depths))[:-1]
        self._levels = []

        codes = self._codes[sequence]
        symbol_offsets = lengths_to_offsets(counts)
        for depth in range(depths[-1]):
            lower_bits = depths[-1] - 1 - depth
            first_symbol = np.searchsorted(depths, depth, "right")
            first_position = symbol_offsets[first_symbol]
            prefixes = self._codes[first_symbol:] >> lower_bits
            sizes = np.bincount(prefixes - prefixes[0], counts[first_symbol:]).astype(
                np.int64
            )
            is_right = (prefixes[0] + np.arange(len(sizes))) & 1
            # A child starts after all earlier children. Rank already counts those on the same side (left or right).
            opposite_counts = np.where(
                is_right,
                lengths_to_offsets(sizes * (1 - is_right))[:-1],
                lengths_to_offsets(sizes * is_right)[:-1],
            )

            active_codes = codes[first_position:].copy()
            children = active_codes >> lower_bits
            bits = np.zeros(len(active_codes) // 64 * 64 + 64, dtype=np.uint8)
            bits[: len(active_codes)] = children & 1
            words = np.packbits(bits, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            child_shift = first_position + opposite_counts
            level = _Level(
                first_symbol,
                first_position,
                prefixes[0],
                words.view("<i8"),
                ones_before,
                child_shift,
            )
            codes[level.descend(children, np.arange(first_position, len(codes)))] = (
                active_codes
            )
            self._levels.append(level)

    @property
    def bit_count(self) -> int:
        return sum(64 * len(level.bits) for level in self._levels)

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the total count of smaller symbols plus the symbol's count before the position.

        ``positions`` has one column per entry in ``symbols``.
        """
        sort_order = stable_argsort(symbols)
        symbols = symbols[sort_order]
        mapped_positions = positions.take(sort_order, axis=1)
        codes = self._codes[symbols]
        for lower_bits, level in zip(reversed(range(len(self._levels))), self._levels):
            start = symbols.searchsorted(level.first_symbol)
            mapped_positions[:, start:] = level.descend(
                codes[start:] >> lower_bits, mapped_positions[:, start:]
            )
        result = np.empty_like(mapped_positions)
        result[:, sort_order] = mapped_positions
        return result


class FmIndex:
    """An FM-index over sequences that each have a precedence. Stores neither the sequences nor their suffix array.

    Symbols must be consecutive integers from 0 that each occur at least once.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, precedence: np.ndarray
    ):
        counts = np.bincount(symbols)
        self._by_frequency = stable_argsort(stable_argsort(counts.max() - counts))
        sequence = concat_with_terminators(self._by_frequency[symbols], offsets)
        suffix_array, self._shared = build_suffix_array(sequence)
        # All terminators map to symbol 0 in the Burrows-Wheeler transform.
        self._transform = WaveletTree(
            np.maximum(sequence[suffix_array - 1] - len(precedence) + 1, 0)
        )
        self._precedence = MinSegmentTree(
            np.repeat(precedence.astype(np.int32), np.diff(offsets) + 1)[suffix_array]
        )
        self._intervals = np.repeat(
            np.array([[0], [len(suffix_array)]], dtype=np.int32),
            len(self._shared),
            axis=1,
        )
        nonzero_lcp_indices = np.flatnonzero(self._shared > 0)
        self._intervals[:, nonzero_lcp_indices] = lcp_intervals(
            self._shared, nonzero_lcp_indices
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, precedence: np.ndarray
    ) -> np.ndarray:
        """Return, for each query position, the longest match length in any indexed sequence of lower precedence.

        Backward search is vectorized across all query sequences. When a match cannot be extended by the next
        symbol, it falls back to its enclosing LCP interval and retries (Ohlebusch, Gog and Kügel 2010).
        """
        symbols = self._by_frequency[symbols] + 1
        statistics = np.zeros(len(symbols), dtype=np.int64)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        match_lengths = np.zeros(len(positions), dtype=np.int64)
        intervals = np.repeat([[0], [len(self._shared) - 1]], len(positions), axis=1)
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions[active]
            starts = starts[active]
            match_lengths = match_lengths[active]
            precedence = precedence[active]
            intervals = intervals.take(active, axis=1)
            extended_intervals = self._transform.sorted_position(
                symbols[positions], intervals
            )
            can_extend = self._precedence.any_below(*extended_intervals, precedence)
            intervals = np.where(can_extend, extended_intervals, intervals)
            match_lengths += can_extend
            statistics[positions] = match_lengths

            needs_retry = ~can_extend & (match_lengths > 0)
            low, high = intervals[:, needs_retry]
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            match_lengths[needs_retry], intervals[:, needs_retry] = (
                self._shared[boundary],
                self._intervals[:, boundary],
            )
            positions -= ~needs_retry
        return statistics

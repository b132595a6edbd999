"""Suffix arrays, longest common prefix (LCP) arrays and LCP intervals for bounded-size sequences within a task."""

import numpy as np

from kerbside.llm.ragged import run_start_mask, stable_argsort


def concat_with_terminators(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate sequences, ending each with a unique terminator that sorts before all symbols."""
    num_sequences = len(offsets) - 1
    return np.insert(symbols + num_sequences, offsets[1:], np.arange(num_sequences))


def build_suffix_array(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix's common prefix length with its predecessor).

    The last symbol must be unique. The LCP array has a -1 sentinel before the first suffix and after the last.
    Uses prefix doubling, sorting only the suffixes that are still tied in each round (Larsson and Sadakane 2007).
    """
    size = len(sequence)
    suffix_array = np.arange(size)
    rank = np.empty(size, dtype=np.int32)
    lcp = np.zeros(size + 1, dtype=np.int32)
    positions = np.arange(size)
    keys = sequence
    level_ranks = []
    while len(positions):
        order = stable_argsort(keys)
        suffix_array[positions] = suffixes = suffix_array[positions][order]
        is_group_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start)
        prefix_length = 1 << len(level_ranks)
        lcp[positions[~is_group_start]] = prefix_length
        level_ranks.append(rank.copy())
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * np.int64(size) + rank[suffixes + prefix_length]

    # Prefix doubling set the highest bit of each LCP value. Recover the lower bits from the saved ranks.
    for level in reversed(range(len(level_ranks) - 1)):
        positions = np.flatnonzero(lcp >> (level + 1))
        partial_lcp = lcp[positions]
        is_equal = (
            level_ranks[level][suffix_array[positions - 1] + partial_lcp]
            == level_ranks[level][suffix_array[positions] + partial_lcp]
        )
        lcp[positions[is_equal]] += 1 << level
    lcp[[0, size]] = -1
    return suffix_array, lcp


def lcp_intervals(lcp: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each position's half-open LCP interval: all suffixes with the prefix it shares with its predecessor."""
    tree = MinSegmentTree(lcp)
    return np.stack(
        [tree.nearest_smaller(positions, -1), tree.nearest_smaller(positions, 1)]
    )


class MinSegmentTree:
    """Range-minimum segment tree with vectorized queries, each taking logarithmic time."""

    def __init__(self, values: np.ndarray):
        self._leaves = size = 1 << len(values).bit_length()
        self._nodes = np.full(2 * size, np.iinfo(values.dtype).max, dtype=values.dtype)
        self._nodes[size : size + len(values)] = values
        while size := size // 2:
            children = self._nodes[2 * size : 4 * size]
            self._nodes[size : 2 * size] = np.minimum(children[::2], children[1::2])

    def any_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each half-open range contains a value below its threshold."""
        found = np.zeros(len(low), dtype=bool)
        active = np.flatnonzero(low < high)
        left = low[active] + self._leaves
        right = high[active] + self._leaves - 1
        while len(active):
            found[active] = is_below = (
                np.minimum(self._nodes[left], self._nodes[right]) < thresholds[active]
            )
            left, right = (left + 1) >> 1, (right - 1) >> 1
            remaining = np.flatnonzero(~is_below & (left <= right))
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
        return found

    def nearest_smaller(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Return the index of each position's nearest smaller value to the left (-1) or right (1). One must exist."""
        near_child_offset = int(direction < 0)
        thresholds = self._nodes[positions + self._leaves]
        nodes = positions + self._leaves + direction
        active = np.arange(len(positions))
        while len(active := active[self._nodes[nodes[active]] >= thresholds[active]]):
            adjacent = nodes[active] + direction
            nodes[active] = adjacent >> (adjacent & 1 == near_child_offset)
        active = np.arange(len(positions))
        while len(active := active[nodes[active] < self._leaves]):
            child = 2 * nodes[active] + near_child_offset
            nodes[active] = child + direction * (
                self._nodes[child] >= thresholds[active]
            )
        return nodes - self._leaves

"""Shingle sets and SuperMinHash signatures (Ertl 2017) for a chunk of texts within a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.ragged import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from kerbside.llm.texts import (
    GOLDEN_GAMMA,
    hash_strings,
    hash_windows,
    mix,
    split_words,
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles as a flat array with offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = hash_strings(
        words.values
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_windows(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature row per set. Two rows match in a slot with probability equal to their Jaccard similarity.

    Each element seeds its own permutation of the slots. Its hash for a slot is that slot's rank plus a random
    fraction, and each slot keeps the minimum. An element cannot have the same rank in two slots, so the estimate has
    lower variance than with independent hashes. Permutations are generated one rank at a time, and a set exits early
    once all its slots are filled, since later ranks cannot lower a minimum. Large sets finish at the first rank, so
    permutations are only materialized for the elements still active after it.
    """
    signatures = np.full((len(offsets) - 1) * num_slots, np.iinfo(np.uint64).max)
    empty_slot_counts = np.full(len(offsets) - 1, num_slots)
    set_ids, seeds = segment_ids(np.diff(offsets)), elements

    def update_signatures(
        set_ids: np.ndarray, slots: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Update the slot minima and return the indices of elements whose sets still have an empty slot."""
        flat_idx = set_ids * num_slots + slots
        np.minimum.at(signatures, flat_idx, hashes)
        empty_slot_counts[:] -= np.bincount(
            set_ids[signatures[flat_idx] == hashes], minlength=len(empty_slot_counts)
        )
        return np.flatnonzero(empty_slot_counts[set_ids] > 0)

    swap_idx, hashes = _draw_permutation_step(seeds, 0, num_slots)
    active = update_signatures(set_ids, swap_idx, hashes)
    set_ids, seeds, row_offsets = (
        set_ids[active],
        seeds[active],
        np.arange(len(active)) * num_slots,
    )
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
    )
    permutations[row_offsets + swap_idx[active]] = 0
    for rank in range(1, num_slots):
        if not len(seeds):
            break
        swap_idx, hashes = _draw_permutation_step(seeds, rank, num_slots)
        active = update_signatures(
            set_ids, permutations[row_offsets + swap_idx], hashes
        )
        permutations[row_offsets + swap_idx] = permutations[row_offsets + rank]
        set_ids, seeds, row_offsets = (
            set_ids[active],
            seeds[active],
            row_offsets[active],
        )
    return signatures.reshape(-1, num_slots)


def _draw_permutation_step(
    seeds: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index in ``[rank, num_slots)`` and its hash for this rank."""
    random_bits = mix(seeds + np.multiply(GOLDEN_GAMMA, rank + 1))
    return (
        rank + ((random_bits & 0xFFFFFFFF) * (num_slots - rank) >> 32).view(np.int64),
        random_bits >> 16 | rank << 48,
    )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature's bands of consecutive slots into LSH keys. Different bands get different keys."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot_values in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix(keys + slot_values)
    return keys.view(np.int64)

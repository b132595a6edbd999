"""Word-level encoding cache for byte-level tokenizers that use the standard GPT-2 split pattern."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.ragged import to_list_array
from kerbside.llm.texts import buffers, map_chunks, factorize, strings

# Pre-tokenization pattern. Byte-level BPE encodes each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 32 * 2**20
PAGE_BYTES = 2**20


def split_into_units(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into word-sized units, returning the flattened units and each text's offset into them.

    Splits only at boundaries that leave the matches of ``SPLIT_PATTERN`` unchanged: before a word's leading space,
    around a single newline, and between a letter and punctuation.
    """
    data, offsets = buffers(texts)
    is_visible_ascii = data - np.uint8(0x21) < 0x5E
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    is_non_space = is_visible_ascii | (data > 0xC2) & (data - np.uint8(0xE1) > 2)
    is_single_newline = (
        (data[1:-1] == ord("\n")) & is_visible_ascii[:-2] & is_non_space[2:]
    )

    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_visible_ascii[1:] & ~is_letter[1:]
    is_boundary[1:-2] |= is_single_newline
    is_boundary[2:-1] |= is_single_newline
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings(data, boundaries), np.searchsorted(boundaries, offsets)


class CachedEncoder:
    """Encodes full texts, calling ``encode_units`` only for cache misses, one chunk at a time.

    When the cache exceeds ``cache_bytes``, the newer half is evicted, since frequent units tend to appear early. The
    cache is stored in pages so that appends do not copy all of it and eviction frees memory.
    """

    def __init__(
        self,
        encode_units: Callable[[pa.StringArray], pa.ListArray],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_units = encode_units
        self._cache_bytes = cache_bytes
        self._known = pa.schema(
            {"unit": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        units, offsets = split_into_units(texts)
        codes, distinct_units = factorize(units)
        ids = self._ids_of(distinct_units).take(codes)
        _release_arrow_memory()
        return to_list_array(ids.flatten(), ids.offsets.to_numpy()[offsets])

    def _ids_of(self, distinct_units: pa.StringArray) -> pa.ListArray:
        lookup_idx = pc.index_in(self._known["unit"], value_set=distinct_units)
        hit_idx = lookup_idx.drop_null().to_numpy()
        ids = self._known["ids"].filter(lookup_idx.is_valid()).combine_chunks()
        result_idx = np.full(len(distinct_units), -1)
        result_idx[hit_idx] = np.arange(len(hit_idx))
        if len(cache_misses := distinct_units.filter(result_idx < 0)):
            result_idx[result_idx < 0] = len(hit_idx) + np.arange(len(cache_misses))
            _release_arrow_memory()
            encoded = map_chunks(self._encode_units, cache_misses)
            self._remember(pa.record_batch({"unit": cache_misses, "ids": encoded}))
            ids = pa.concat_arrays([ids, encoded])
        return ids.take(result_idx)

    def _remember(self, page: pa.RecordBatch) -> None:
        pages = self._known.to_batches()
        if pages and pages[-1].nbytes < PAGE_BYTES:
            page = pa.concat_batches([pages.pop(), page])
        self._known = pa.Table.from_batches([*pages, page])
        while (
            len(self._known) and self._known.get_total_buffer_size() > self._cache_bytes
        ):
            self._known = self._known[: len(self._known) // 2]


def _release_arrow_memory() -> None:
    """Release unused Arrow pool memory, which NumPy cannot reuse and the worker would retain after the task."""
    pa.default_memory_pool().release_unused()

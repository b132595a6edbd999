"""Executor-side helpers for text columns: size-bounded chunking, word splitting, and word and n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges, totals

CHUNK_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that chunks of very short texts stay bounded too.
ROW_BYTES = 128

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about ``chunk_bytes`` bytes of ``text``. A single text is never split."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        cumulative_bytes = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                    )
                ),
                batch.num_rows,
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= cumulative_bytes[end] - cumulative_bytes[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to a column of any size, one chunk at a time."""
    return pa.concat_arrays(
        [
            func(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        ]
    )


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from a data buffer and offsets. Inverse of :func:`buffers`."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


class Words(NamedTuple):
    """Texts split into words: the flattened words, each text's offset into them, and each word's byte offset."""

    values: pa.StringArray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join the words of each given span with single spaces."""
        return pc.binary_join(
            to_list_array(
                self.values.take(concat_ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            " ",
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    data, offsets = buffers(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        strings(data[is_word_byte], lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
        starts,
    )


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning their codes and the distinct values in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing its mixed 8-byte blocks. Deterministic across tasks."""
    data, offsets = buffers(values)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    remaining_bytes = np.repeat(
        lengths + 8 * block_offsets[:-1], block_counts
    ) - 8 * np.arange(block_offsets[-1])
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    blocks = uint64_view[np.repeat(offsets[1:], block_counts) - remaining_bytes]
    remaining_bytes = remaining_bytes.view(np.uint64)
    blocks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    return totals(mix(blocks + remaining_bytes * GOLDEN_GAMMA), block_offsets)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    return mix(combined)

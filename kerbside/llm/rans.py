"""Static range asymmetric numeral system (rANS) codec (Duda 2013) with interleaved lanes (Giesen 2014).

Token ids are split into blocks that share one frequency table. Within a block, token ``i`` belongs to lane
``i % LANES`` and all lanes read 32-bit words from one stream. Each block's checkpoint stores the lane states, so
blocks can be decoded independently. Encoding and decoding are vectorised, with one array row per block.
"""

import zlib
from typing import NamedTuple

import numpy as np

from kerbside.llm.ragged import lengths_to_offsets

LANES = 32
BLOCK_TOKENS = 32_768
PRECISION = 20
SLOTS = 1 << PRECISION
MIN_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the original token ids."""


class Block(NamedTuple):
    """An encoded block. Byte fields are little-endian, and the checksum covers the token ids as uint32 values."""

    n_tokens: int
    checkpoint: bytes
    words: bytes
    crc32: int


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Normalise token counts to sum to ``SLOTS``, giving every observed id a frequency of at least 1."""
    counts = np.bincount(ids)
    free_slots = SLOTS - np.count_nonzero(counts)
    if free_slots < 0:
        raise ValueError(f"A frequency table holds at most {SLOTS} different ids")
    frequencies = counts * free_slots // len(ids) + (counts > 0)
    frequencies[counts.argmax()] += SLOTS - frequencies.sum()
    return frequencies


def pack_table(frequencies: np.ndarray) -> bytes:
    """Serialise the frequency table as zlib-compressed uint32 values."""
    return zlib.compress(frequencies.astype("<u4").tobytes())


def unpack_table(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64)


def encode(
    ids: np.ndarray, frequencies: np.ndarray, block_tokens: int = BLOCK_TOKENS
) -> list[Block]:
    """Encode a non-empty array of token ids into blocks. Every id must have a non-zero frequency."""
    chunks = np.split(ids.astype("<u4"), range(block_tokens, len(ids), block_tokens))
    symbol_freqs, cumulative_freqs, pad_id = _with_padding_symbol(frequencies)
    n_steps = -(-len(chunks[0]) // LANES)
    buffer = np.full((len(chunks), n_steps, LANES), pad_id, dtype="<u4")
    for row, chunk in zip(buffer, chunks):
        row.reshape(-1)[: len(chunk)] = chunk

    # rANS is last-in, first-out, so encode in reverse. Each emitted word overwrites its token id in the buffer.
    states = np.full((len(chunks), LANES), MIN_STATE, dtype=np.int64)
    emitted = np.empty(buffer.shape, dtype=bool)
    for step in reversed(range(n_steps)):
        symbols = buffer[:, step].astype(np.intp)
        freq = symbol_freqs[symbols]
        emitted[:, step] = needs_renorm = states >> (63 - PRECISION) >= freq
        buffer[:, step] = states
        quotient, remainder = np.divmod(states >> (32 * needs_renorm), freq)
        states = (quotient << PRECISION) + remainder + cumulative_freqs[symbols]
    return [
        Block(
            len(chunk),
            state.astype("<i8").tobytes(),
            words[emit_mask].tobytes(),
            zlib.crc32(chunk),
        )
        for chunk, state, words, emit_mask in zip(chunks, states, buffer, emitted)
    ]


def decode(blocks: list[Block], frequencies: np.ndarray) -> np.ndarray:
    """Decode token ids from one or more blocks encoded with ``frequencies`` and verify their checksums."""
    if any(
        len(block.checkpoint) != 8 * LANES or len(block.words) % 4 for block in blocks
    ):
        raise CorruptBlockError("A block is cut off")
    symbol_freqs, cumulative_freqs, pad_id = _with_padding_symbol(frequencies)
    slot_to_symbol = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
    states = np.frombuffer(
        b"".join(block.checkpoint for block in blocks), "<i8"
    ).reshape(-1, LANES)
    words = np.frombuffer(b"".join(block.words for block in blocks) + bytes(4), "<u4")
    block_offsets = lengths_to_offsets([len(block.words) // 4 for block in blocks])
    lane_steps = -(
        (np.arange(LANES) - np.array([[block.n_tokens] for block in blocks])) // LANES
    )

    last_read = block_offsets[:-1, None] - 1
    buffer = np.empty((len(blocks), lane_steps.max(), LANES), dtype="<u4")
    for step in range(buffer.shape[1]):
        slots = states & (SLOTS - 1)
        buffer[:, step] = symbols = np.where(
            step < lane_steps, slot_to_symbol[slots], np.intp(pad_id)
        )
        states = (
            symbol_freqs[symbols] * (states >> PRECISION)
            + slots
            - cumulative_freqs[symbols]
        )
        needs_renorm = states < MIN_STATE
        read_positions = last_read + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(read_positions, mode="clip"), states
        )
        last_read = read_positions[:, -1:]

    chunks = [row.reshape(-1)[: block.n_tokens] for row, block in zip(buffer, blocks)]
    fully_consumed = (states == MIN_STATE).all() and np.array_equal(
        last_read[:, 0] + 1, block_offsets[1:]
    )
    if not fully_consumed or any(
        zlib.crc32(chunk) != block.crc32 for chunk, block in zip(chunks, blocks)
    ):
        raise CorruptBlockError("A block does not match its checksum")
    return np.concatenate(chunks)


def _with_padding_symbol(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return frequencies, cumulative frequencies and a padding id for short blocks that leaves the state unchanged."""
    return (
        np.append(frequencies, SLOTS),
        np.append(lengths_to_offsets(frequencies)[:-1], 0),
        len(frequencies),
    )

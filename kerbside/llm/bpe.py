"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge."""

import base64
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from kerbside.llm.corpus import select_id_and_text, broadcast_with_worker_cache
from kerbside.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges
from kerbside.llm.texts import buffers, iter_chunks
from kerbside.llm.token_cache import SPLIT_PATTERN, CachedEncoder
from kerbside.session import register_pickle_by_value

CHUNK_BYTES = 4 * 2**20
DECODED_ROWS = 1000
# One vectorized NumPy step costs about as much as this many merges in pure Python.
FEW_PIECES = 16
# Number of positions per vectorized merge batch. Each needs about 60 bytes of working memory.
GRID_CELLS = 2**18

ENCODED = "doc_id bigint, ids array<int>"
DECODED = f"{ENCODED}, decoded binary"


class ByteBpe:
    """BPE tokenizer loaded from a rank file. Each line holds a base64 token and its rank, which is also its id."""

    def __init__(self, spark: SparkSession, ranks_path: str | Path):
        register_pickle_by_value()
        self._ranks = broadcast_with_worker_cache(spark, ranks_path, Ranks)

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Tokenize every row and return ``doc_id`` and ``ids``, without a shuffle.

        Each match of the split pattern is encoded independently, with no special tokens. Null or empty text
        yields no ids. Duplicate rows and null document ids are preserved; other columns are dropped. Encoding
        a match of n bytes takes O(n log n) time, even for highly repetitive input.

        ``round_trip`` also applies :meth:`decode` in the same Python process, avoiding a second one.
        """
        ranks = self._ranks

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _decode_batches(ranks, _encode_batches(ranks, batches))
                if round_trip
                else _encode_batches(ranks, batches)
            )

        return select_id_and_text(docs).mapInArrow(
            apply, DECODED if round_trip else ENCODED
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the ``decoded`` bytes (null for a null list or any null or unknown id)."""
        ids_df = encoded_df.select(
            F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
        )
        return ids_df.mapInArrow(partial(_decode_batches, self._ranks), DECODED)


def _encode_batches(
    ranks: Callable[[], "Ranks"], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": ranks().encode(chunk["text"])}
        )


def _decode_batches(
    ranks: Callable[[], "Ranks"], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, DECODED_ROWS):
            chunk = batch.slice(offset, DECODED_ROWS)
            yield chunk.append_column("decoded", ranks().decode(chunk["ids"]))


class Ranks:
    """Worker-side lookup tables for a rank file. Adjacent tokens merge at the rank of their concatenated bytes."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line.strip())
        token_to_rank = {base64.b64decode(token): int(rank) for token, rank in lines}
        rank_to_token = {rank: token for token, rank in token_to_rank.items()}
        # The maximum rank + 1 is the sentinel for both an empty position and a pair that cannot be merged.
        self._none = max(rank_to_token) + 1
        self._tokens = pa.array(
            [rank_to_token.get(rank) for rank in range(self._none + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [token_to_rank[bytes([byte])] for byte in range(256)], dtype=np.int32
        )
        self._rank_of_pair = {
            token_to_rank[token[:split]] << 32 | token_to_rank[token[split:]]: rank
            for token, rank in token_to_rank.items()
            for split in range(1, len(token))
            if token[:split] in token_to_rank and token[split:] in token_to_rank
        }
        merges = np.array(
            [[*self._rank_of_pair, 2**62], [*self._rank_of_pair.values(), self._none]]
        )
        self._pairs, self._pair_ranks = merges.take(merges[0].argsort(), axis=1)
        # This engine's letter and number classes match tiktoken's. The regex module uses a newer Unicode version
        # and matches more characters.
        self._matches = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self.encode = CachedEncoder(self._encode_units)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(np.minimum(flat_ids.view(np.uint32), self._none))
        decoded = pc.binary_join(
            to_list_array(
                tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_units(self, units: pa.StringArray) -> pa.ListArray:
        pieces = pa.array(
            [piece for unit in units.to_pylist() for piece, _ in self._matches(unit)],
            pa.binary(),
        )
        data, offsets = buffers(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)

        # Store each token id at the offset of its first byte. Pieces already in the vocabulary need no merging.
        ids = np.full(len(data), self._none, dtype=np.int32)
        ids[starts] = (
            pc.index_in(pieces, value_set=self._tokens).fill_null(self._none).to_numpy()
        )
        depths = np.where(ids[starts] == self._none, np.frexp(lengths)[1], 0)
        for depth in np.unique(depths[depths > 0]).tolist():
            bucket = np.flatnonzero(depths == depth)
            batch_size = max(GRID_CELLS >> depth, 1)
            for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                byte_positions = concat_ranges(starts[rows], lengths[rows])
                valid_mask = np.arange(1 << depth) < lengths[rows, None]
                padded_ids = np.full(valid_mask.shape, self._none, dtype=np.int32)
                padded_ids[valid_mask] = self._byte_ids[data[byte_positions]]
                self._merge(padded_ids)
                ids[byte_positions] = padded_ids[valid_mask]
        token_mask = ids != self._none
        return to_list_array(
            ids[token_mask], lengths_to_offsets(token_mask)[buffers(units)[1]]
        )

    def _merge(self, ids: np.ndarray) -> None:
        """Apply vectorized BPE merges in place, with one piece per row.

        The width must be a power of two and the last column empty. Each row has a segment tree whose leaves pack
        (pair rank, start position), so the root identifies the leftmost pair with the lowest rank. A merge updates
        three leaves and their ancestors.
        """
        num_rows, width = ids.shape
        positions = np.arange(width, dtype=np.int32)
        after = np.tile(np.roll(positions, -1), (num_rows, 1))
        before = np.tile(np.roll(positions, 1), (num_rows, 1))
        tree = np.empty((num_rows, 2 * width), dtype=np.int64)
        tree[:, width:] = self._rank(ids, np.roll(ids, -1, axis=1)) * width + positions
        heights = np.arange(width.bit_length())
        for level_size in width >> heights[1:]:
            children = tree[:, 2 * level_size : 4 * level_size]
            tree[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        def update_tree(rows: np.ndarray, position: np.ndarray, rank) -> None:
            path = (width + position) >> heights[:, None]
            candidates = np.concatenate(
                [[np.int64(width) * rank + position], tree[rows, path[:-1] ^ 1]]
            )
            tree[rows, path] = np.minimum.accumulate(candidates)

        rows = np.arange(num_rows)
        while len(rows := rows[tree[rows, 1] < self._none * width]) > FEW_PIECES:
            merged_ids, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            prev_pos = before[rows, left]
            next_pos = after[rows, right]
            ids[rows, left], ids[rows, right] = merged_ids, self._none
            after[rows, left], before[rows, next_pos] = next_pos, left
            update_tree(rows, right, self._none)
            update_tree(rows, left, self._rank(merged_ids, ids[rows, next_pos]))
            update_tree(rows, prev_pos, self._rank(ids[rows, prev_pos], merged_ids))
        for row in rows:
            self._finish(
                *(memoryview(array[row]) for array in (ids, tree, before, after))
            )

    def _finish(
        self, ids: memoryview, tree: memoryview, before: memoryview, after: memoryview
    ) -> None:
        """Apply the remaining merges for one row of :meth:`_merge` in pure Python, reusing its segment tree."""
        width = len(ids)
        sentinel = self._none
        get_pair_rank = self._rank_of_pair.get

        def update_tree(position: int, rank: int) -> None:
            node = width + position
            min_key = width * rank + position
            while node and tree[node] != min_key:
                tree[node] = min_key
                if (sibling_key := tree[node ^ 1]) < min_key:
                    min_key = sibling_key
                node >>= 1

        while tree[1] < sentinel * width:
            merged_id, left = divmod(tree[1], width)
            right = after[left]
            prev_pos, next_pos = before[left], after[right]
            ids[left], ids[right] = merged_id, sentinel
            after[left], before[next_pos] = next_pos, left
            update_tree(right, sentinel)
            update_tree(
                prev_pos, get_pair_rank(ids[prev_pos] << 32 | merged_id, sentinel)
            )
            update_tree(left, get_pair_rank(merged_id << 32 | ids[next_pos], sentinel))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )

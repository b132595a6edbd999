"""Read and write token ids as entropy-coded blocks that can be decoded in parallel.

A folder contains ``segments/`` and ``manifest.json``. Each segment is a Parquet row, so Spark's commit protocol
makes writes safe against executor loss on any file system. A segment stores a few million token ids from consecutive
documents: their ``doc_ids`` and ``lengths``, one ``frequencies`` table, and the ``blocks`` encoded with it (see
:mod:`kerbside.llm.rans`). Its ``offset`` is relative to its ``part``, the partition of documents written by one
task. The manifest records each partition's start offset. It is written last and serves as the completion marker.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from kerbside.llm import rans
from kerbside.llm.corpus import select_id_and_text, broadcast_with_worker_cache
from kerbside.llm.ragged import to_list_array, lengths_to_offsets
from kerbside.llm.texts import buffers, iter_chunks, strings
from kerbside.llm.token_cache import CachedEncoder
from kerbside.session import register_pickle_by_value
from kerbside.sources.folders import Folder

FORMAT = {
    "coder": "rans",
    "version": 1,
    "lanes": rans.LANES,
    "precision": rans.PRECISION,
}
SEGMENT_TEXT_BYTES = 6 * 2**20
UNITS_PER_CALL = 256

BLOCK_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "checkpoint": pa.binary(),
        "words": pa.binary(),
        "crc32": pa.int64(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
        "blocks": pa.list_(BLOCK_TYPE),
    }
)
# Rows are large and already compressed, and readers load a whole row group into memory.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

Encoder = Callable[[pa.Array], pa.ListArray]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int = 0,
    block_tokens: int = rans.BLOCK_TOKENS,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> int:
    """Tokenize each text in full, append ``end_id``, write the ids in ``doc_id`` order and return the token count.

    ``tokenizer_path`` is a Hugging Face ``tokenizers`` JSON file. No special tokens are added, and any that appear
    in a text are encoded as plain text. Null or empty text produces only ``end_id``. Every row is written: ties on
    ``doc_id`` are broken by text hash, and null ids sort last. Other columns are ignored. The folder must not
    already contain token files.
    """
    spark = docs_df.sparkSession
    target = Folder(spark, folder)
    sorted_df = (
        select_id_and_text(docs_df)
        .withColumn("tie_break", F.xxhash64("text"))
        .orderBy(F.asc_nulls_last("doc_id"), "tie_break")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    encoder = broadcast_with_worker_cache(spark, tokenizer_path, load_encoder)
    encode_partition = partial(
        _encode_segments, encoder, end_id, block_tokens, segment_text_bytes
    )
    segments_df = sorted_df.mapInArrow(
        encode_partition, from_arrow_schema(SEGMENT_SCHEMA)
    )
    segments_df.write.options(**PARQUET_OPTIONS).parquet((target / "segments").uri)

    part_sizes = dict(_read_segments(target).groupBy("part").sum("n_tokens").collect())
    part_starts = list(
        accumulate(
            (
                part_sizes.get(part, 0)
                for part in range(max(part_sizes, default=-1) + 1)
            ),
            initial=0,
        )
    )
    target.publish_json(
        "manifest.json",
        {"format": FORMAT, "end_id": end_id, "part_starts": part_starts},
    )
    return part_starts[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32).

    ``start`` is the document's global token offset. A corrupt block fails the job.
    """
    register_pickle_by_value()
    source = Folder(spark, folder)
    manifest = source.read_json("manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{folder} is in an unknown format: {manifest['format']}")
    decode_partition = partial(_decode_segments, np.array(manifest["part_starts"]))
    return _read_segments(source).mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def load_encoder(content: bytes) -> Encoder:
    """Load a single-threaded encoder from tokenizer JSON. Plain byte-level tokenizers use a word-level cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    if not _is_plain_byte_level(json.loads(content)):
        return lambda texts: pa.array(
            [encode([text])[0].ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_units(units: pa.StringArray) -> pa.ListArray:
        batches = batched(units.to_pylist(), UNITS_PER_CALL)
        encoded = (encode([batch], is_pretokenized=True)[0].ids for batch in batches)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), buffers(units)[1]),
        )

    return CachedEncoder(encode_units)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer applies the standard split pattern to unmodified text and preserves every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


def _read_segments(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        (folder / "segments").uri
    )


def _encode_segments(
    encoder: Callable[[], Encoder],
    end_id: int,
    block_tokens: int,
    text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for chunk in iter_chunks(batches, text_bytes):
        encoded = encoder()(chunk["text"])
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
        frequencies = rans.build_frequency_table(ids)
        segment = {
            "part": chunk["part"][0].as_py(),
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": chunk["doc_id"].to_pylist(),
            "lengths": lengths + 1,
            "frequencies": rans.pack_table(frequencies),
            "blocks": rans.encode(ids, frequencies, block_tokens),
        }
        yield pa.RecordBatch.from_pylist([segment], SEGMENT_SCHEMA)
        offset += len(ids)


def _decode_segments(
    part_starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (segment,) = batch.slice(row_idx, 1).to_pylist()
            blocks = [rans.Block(**block) for block in segment["blocks"]]
            ids = rans.decode(blocks, rans.unpack_table(segment["frequencies"]))
            offsets = lengths_to_offsets(segment["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": part_starts[segment["part"]]
                    + segment["offset"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": strings(ids, 4 * offsets, pa.binary()),
                }
            )

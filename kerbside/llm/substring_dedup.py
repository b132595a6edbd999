"""Exact substring deduplication across documents, using one FM-index per corpus shard.

Querying every shard with every document would take quadratic time, so text is partitioned by content. A window's
*anchor* is the minimum hash of the shorter word n-grams inside it (a minimizer, Roberts et al. 2004). Equal windows
have equal anchors. Adjacent windows usually share an anchor, in which case they are merged into one *fragment*.

1. Hash-partition the documents into blocks and count anchors across all blocks.
2. Shuffle fragments whose anchor occurs more than once to that anchor's shard. No other window can be a duplicate.
3. Index each shard's fragments, then query the index with them. Emit the positions whose longest match in an
   earlier document is at least one window long.
4. Shuffle the matched intervals back to their blocks and remove them from the text.

Hot anchors are salted across several shards to limit skew. The few of their windows that remain unmatched are then
repartitioned by full window hash for a second search. Hashes are only used for partitioning; matching compares the
words themselves.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.corpus import (
    bind_group_function,
    select_id_and_text,
    estimate_num_partitions,
)
from kerbside.llm.fm_index import FmIndex
from kerbside.llm.ragged import (
    run_start_mask,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    stable_argsort,
    totals,
)
from kerbside.llm.texts import (
    Words,
    buffers,
    hash_strings,
    hash_windows,
    mix,
    factorize,
    split_words,
    strings,
)
from kerbside.operators.keyed import repartition_and_group
from kerbside.session import task_count

WINDOW_WORDS = 13
BLOCK_BYTES = 2 * 2**20
HOT_ANCHOR_THRESHOLD = 256
FRAGMENT_WINDOWS = 16

ANCHOR_SCHEMA = "target int, origin int, anchors array<bigint>, counts array<bigint>"
# Rows with text are fragments still to be searched. Rows with null text are matched word intervals.
FRAGMENT_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "block", "row", "start", "length"], pa.int32())
    | {"doc_id": pa.int64(), "crowded": pa.bool_(), "text": pa.string()}
)
CLEANED_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, copies bigint"
)


@dataclass(frozen=True)
class _ShardLayout:
    window: int
    shards: int
    crowd: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes.view(np.uint64)) % self.shards).astype(np.int32)


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``; the remaining ``text``, with removed words and their trailing
    whitespace deleted; the input's ``n_words``; ``n_removed``; and the ``removed`` word intervals, end exclusive.
    Duplicates are detected in the original input, not in the text left after removal.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are kept. Rows
    with a null id are excluded from matching. Other columns are dropped. ``block_bytes`` and ``crowd`` (the fragment
    count above which an anchor is salted) only control task size and never affect the result.
    """
    if window < 1:
        raise ValueError("A window has one word at least")
    texts_df = select_id_and_text(docs_df)
    num_tasks = task_count(docs_df.sparkSession)
    layout = _ShardLayout(
        window, max(estimate_num_partitions(texts_df, block_bytes), num_tasks), crowd
    )
    blocks_df = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), layout.shards).cast("int")
    )
    # Spark reuses this shuffle for all three downstream consumers.
    blocks_df = (
        blocks_df.repartition(num_tasks, "block")
        .groupBy("block", "doc_id", "text")
        .agg(F.count("*").alias("copies"))
    )

    def group_by_block() -> GroupedData:
        return blocks_df.select(
            [F.col(name).alias(name) for name in blocks_df.columns]
        ).groupBy("block")

    schema = from_arrow_schema(FRAGMENT_SCHEMA)
    anchor_counts_df = group_by_block().applyInArrow(
        bind_group_function(_count_anchors, layout), ANCHOR_SCHEMA
    )
    duplicate_anchors_df = repartition_and_group(
        anchor_counts_df, ["target"]
    ).applyInArrow(_find_duplicate_anchors, ANCHOR_SCHEMA)
    fragments_df = (
        group_by_block()
        .cogroup(repartition_and_group(duplicate_anchors_df, ["target"]))
        .applyInArrow(partial(_extract_fragments, layout), schema)
    )
    for _ in ("by anchor", "by window"):
        fragments_df = repartition_and_group(fragments_df, ["shard"]).applyInArrow(
            bind_group_function(_search_shard, layout), schema
        )
    intervals = repartition_and_group(
        fragments_df.select("block", "row", "start", "length"), ["block"]
    )
    cleaned_df = (
        group_by_block()
        .cogroup(intervals)
        .applyInArrow(_remove_intervals, CLEANED_SCHEMA)
    )
    return cleaned_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


class _Fragments(NamedTuple):
    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    """Sort a block deterministically, so that a row index identifies the same row in every stage."""
    return (
        block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


def _find_fragments(block: pa.RecordBatch, words: Words, window: int) -> _Fragments:
    anchor_words = max(window // 2, 1)
    ngram_hashes = hash_windows(hash_strings(words.values), anchor_words)
    num_windows = max(len(words.values) - window + 1, 0)
    minimizers = reduce(
        np.minimum,
        (
            ngram_hashes[shift : shift + num_windows]
            for shift in range(window - anchor_words + 1)
        ),
    )

    has_id = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    windows_per_text = np.maximum(words.counts - window + 1, 0) * has_id
    starts = concat_ranges(words.offsets[:-1], windows_per_text)
    anchors = minimizers[starts].view(np.int64)
    window_idx = np.arange(len(starts))
    is_run_start = run_start_mask(anchors) | run_start_mask(
        segment_ids(windows_per_text)
    )
    first_windows = np.flatnonzero(
        (window_idx - np.maximum.accumulate(window_idx * is_run_start))
        % FRAGMENT_WINDOWS
        == 0
    )
    return _Fragments(
        anchors[first_windows],
        starts[first_windows],
        np.diff(first_windows, append=len(starts)) + window - 1,
    )


def _pack_anchors_by_target(
    origin: pa.Scalar, targets: np.ndarray, anchors: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack anchors into one row per target, which is much cheaper to shuffle than one row per anchor."""
    order = stable_argsort(targets)
    offsets = np.append(np.flatnonzero(run_start_mask(targets[order])), len(order))
    return pa.table(
        {
            "target": targets[order[offsets[:-1]]],
            "origin": pa.repeat(origin, len(offsets) - 1),
            "anchors": to_list_array(anchors[order], offsets),
            "counts": to_list_array(counts[order], offsets),
        }
    )


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _count_anchors(layout: _ShardLayout, table: pa.Table) -> pa.Table:
    block = _sort_block(table)
    fragments = _find_fragments(block, split_words(block["text"]), layout.window)
    anchors, counts = np.unique(fragments.anchors, return_counts=True)
    return _pack_anchors_by_target(
        block["block"][0], layout.shard_of(anchors), anchors, counts
    )


def _find_duplicate_anchors(table: pa.Table) -> pa.Table:
    """Return each block's anchors that occur more than once in the corpus, with their global counts."""
    anchors = _flatten_to_numpy(table["anchors"])
    anchor_ids = np.unique(anchors, return_inverse=True)[1]
    counts = np.bincount(anchor_ids, _flatten_to_numpy(table["counts"])).astype(
        np.int64
    )[anchor_ids]
    block_ids = np.repeat(
        table["origin"].to_numpy(), table["anchors"].combine_chunks().value_lengths()
    )
    return _pack_anchors_by_target(
        table["target"][0],
        block_ids[counts > 1],
        anchors[counts > 1],
        counts[counts > 1],
    )


def _extract_fragments(
    layout: _ShardLayout, table: pa.Table, shared: pa.Table
) -> pa.Table:
    if not shared.num_rows:
        return FRAGMENT_SCHEMA.empty_table()
    block = _sort_block(table)
    words = split_words(block["text"])
    fragments = _find_fragments(block, words, layout.window)
    duplicate_anchors = _flatten_to_numpy(shared["anchors"])
    order = np.argsort(duplicate_anchors)
    lookup_idx = order.take(
        np.searchsorted(duplicate_anchors[order], fragments.anchors), mode="clip"
    )
    is_candidate = duplicate_anchors[lookup_idx] == fragments.anchors
    anchors, starts, lengths = (column[is_candidate] for column in fragments)

    # Cap the salt buckets at sqrt(count), where both search passes see the same number of copies of a window.
    counts = _flatten_to_numpy(shared["counts"])[lookup_idx[is_candidate]]
    salt_buckets = np.ceil(np.minimum(counts / layout.crowd, np.sqrt(counts))).astype(
        np.uint64
    )
    salt = (
        mix((starts + (block["block"][0].as_py() << 32)).view(np.uint64)) % salt_buckets
    )
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    columns = {
        "shard": layout.shard_of(anchors.view(np.uint64) + salt),
        "block": block["block"].take(rows),
        "row": rows,
        "start": starts - words.offsets[rows],
        "length": lengths,
        "doc_id": block["doc_id"].take(rows),
        "crowded": salt_buckets > 1,
        "text": words.joined(starts, lengths),
    }
    return pa.table(columns, FRAGMENT_SCHEMA)


def _search_shard(layout: _ShardLayout, table: pa.Table) -> pa.Table:
    """Return a shard's matched intervals, plus the unmatched windows of hot anchors as new fragments to search."""
    table = table.cast(FRAGMENT_SCHEMA)
    prior_intervals = table.filter(table["text"].is_null())
    fragments = table.filter(table["text"].is_valid())
    if not fragments.num_rows:
        return prior_intervals
    text_ids, distinct_texts = factorize(fragments["text"].combine_chunks())
    words = split_words(distinct_texts)
    window_counts = words.counts[text_ids] - layout.window + 1
    fragment_ids = segment_ids(window_counts)
    positions = concat_ranges(np.zeros_like(window_counts), window_counts)
    is_match = (
        _longest_matches(
            words, text_ids, fragments["doc_id"].to_numpy(), fragment_ids, positions
        )
        >= layout.window
    )

    def build_rows(window_idx: np.ndarray, **columns) -> pa.Table:
        source = fragments.drop_columns("text").take(fragment_ids[window_idx])
        columns |= {
            "start": source["start"].to_numpy() + positions[window_idx],
            "crowded": np.zeros(len(window_idx), dtype=bool),
        }
        return pa.table(
            dict(zip(source.column_names, source.columns)) | columns, FRAGMENT_SCHEMA
        )

    run_starts = np.flatnonzero(run_start_mask(is_match) | (positions == 0))
    match_starts = run_starts[is_match[run_starts]]
    run_lengths = np.diff(run_starts, append=len(is_match))[is_match[run_starts]]
    nulls = pa.nulls(len(match_starts))
    intervals = build_rows(
        match_starts, length=run_lengths + layout.window - 1, doc_id=nulls, text=nulls
    )

    retry_idx = np.flatnonzero(
        ~is_match & fragments["crowded"].to_numpy()[fragment_ids]
    )
    lengths = np.full(len(retry_idx), layout.window)
    texts = words.joined(
        words.offsets[text_ids[fragment_ids[retry_idx]]] + positions[retry_idx], lengths
    )
    retry_fragments = build_rows(
        retry_idx,
        length=lengths,
        text=texts,
        shard=layout.shard_of(hash_strings(texts)),
    )
    return pa.concat_tables([prior_intervals, intervals, retry_fragments])


def _longest_matches(
    words: Words,
    text_ids: np.ndarray,
    doc_ids: np.ndarray,
    fragment_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return matching statistics at the given fragment positions. ``text_ids`` maps fragments to texts in ``words``.

    Each distinct text is indexed under its earliest document. It is queried once for that document and once for
    all later documents, which share the same result.
    """
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    min_ranks = np.full(len(words.counts), len(doc_ranks))
    np.minimum.at(min_ranks, text_ids, doc_ranks)
    symbols = factorize(words.values)[0]
    index = FmIndex(symbols, words.offsets, min_ranks)

    query_keys, query_ids = np.unique(
        2 * text_ids + (doc_ranks > min_ranks[text_ids]), return_inverse=True
    )
    query_text_ids, is_later = np.divmod(query_keys, 2)
    lengths = words.counts[query_text_ids]
    offsets = lengths_to_offsets(lengths)
    symbols = symbols[concat_ranges(words.offsets[query_text_ids], lengths)]
    match_lengths = index.matching_statistics(
        symbols, offsets, min_ranks[query_text_ids] + is_later
    )
    return match_lengths[offsets[query_ids[fragment_ids]] + positions]


def _remove_intervals(table: pa.Table, intervals: pa.Table) -> pa.Table:
    block = _sort_block(table)
    words = split_words(block["text"])
    starts = words.offsets[intervals["row"].to_numpy()] + intervals["start"].to_numpy()
    is_removed = coverage_mask(
        starts, starts + intervals["length"].to_numpy(), len(words.values)
    )

    word_rows = segment_ids(words.counts)
    run_starts = np.flatnonzero(run_start_mask(is_removed) | run_start_mask(word_rows))
    span_starts = run_starts[is_removed[run_starts]]
    span_ends = (run_starts + np.diff(run_starts, append=len(is_removed)))[
        is_removed[run_starts]
    ]
    span_rows = word_rows[span_starts]
    span_offsets = np.searchsorted(span_rows, np.arange(block.num_rows + 1))
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[span_rows], span_ends - words.offsets[span_rows]],
        ["start", "end"],
    )

    data, offsets = buffers(block["text"])
    byte_starts = words.first_bytes[span_starts]
    byte_lengths = (
        np.minimum(
            np.append(words.first_bytes, len(data))[span_ends], offsets[span_rows + 1]
        )
        - byte_starts
    )
    cleaned_texts = strings(
        np.delete(data, concat_ranges(byte_starts, byte_lengths)),
        offsets - lengths_to_offsets(byte_lengths)[span_offsets],
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": cleaned_texts,
            "n_words": words.counts,
            "n_removed": totals(is_removed, words.offsets),
            "removed": to_list_array(spans, span_offsets),
            "copies": block["copies"],
        }
    )

"""Near-duplicate clustering: SuperMinHash LSH finds candidate pairs, and exact Jaccard similarity verifies them.

Comparing all pairs in a bucket is quadratic for a large cluster of duplicates, and only the connected components are
needed. Identical shingle sets are therefore deduplicated into one node, and buckets are then resolved in three steps.
Each is followed by union-find, and a bucket becomes inactive once all its members are in one component.

1. Compare every member with its bucket's leader.
2. For members of active buckets, count the shingles that also occur in another component. This is an upper bound on
   the overlap with any new match, so it prunes documents that only share a passage. Compare the rest with the
   member that has the highest fraction of shared shingles, which is central to its cluster.
3. Compare all remaining cross-component pairs that satisfy the bound, tile by tile within tasks.

Bucket sizes are not capped, so the result matches an all-pairs comparison within every bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import bind_group_function, select_id_and_text, sanitize_text
from kerbside.llm.ragged import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    totals,
)
from kerbside.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from kerbside.llm.texts import iter_chunks, factorize
from kerbside.operators.components import connected_components
from kerbside.operators.keyed import top_n_per_key, disable_broadcast
from kerbside.session import stage_with_metrics, stage_table

CHUNK_BYTES = 2**20
TILE_SHINGLES = 300_000
ROW_SHINGLES = 50
BROADCAST_ROWS = 150_000
NODE_LIMIT = 2**62

LINKS = "src bigint, dst bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    A pair with similarity s shares no bucket with a probability of about (1 - s ** band_slots) ** bands. With the
    defaults, this false negative rate is 3 in 10 million at the threshold and under 1 in a billion for s >= 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_slots: int = 4


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``similarity.percent``
    percent. The component id is the minimum ``doc_id`` in the connected component, and that document is kept.

    Rows with a null id, null text or no words match nothing and are kept. Duplicate rows get the same result.
    Rows with the same id but different text are clustered independently. Other columns are dropped.
    """
    return _assign_components(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, preserving all columns. Rows with the same id and text are deduplicated to one."""
    key_counts = _assign_components(docs, similarity).groupBy("key", "kept").count()
    duplicate_keys = _materialize_for_join(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)).select("key", "kept")
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), _key().alias("key"))
    result = keyed_docs.join(duplicate_keys, "key", "left_anti")
    if not (retained_keys := duplicate_keys.filter("kept")).isEmpty():
        exact_duplicates = keyed_docs.join(retained_keys, "key", "left_semi")
        result = result.unionByName(
            top_n_per_key(exact_duplicates, ["key"], [F.col("doc").cast("string")])
        )
    return result.select("doc.*")


def _key() -> Column:
    """Build a composite key from the id and text hash, since ids may not be unique."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def _materialize_for_join(rows: DataFrame) -> DataFrame:
    """Stage a narrow DataFrame for a broadcast join if it is small, or a splittable shuffle join otherwise."""
    staged, metrics = stage_with_metrics(rows, rows=F.count("*"))
    return (
        F.broadcast(staged)
        if metrics["rows"] <= BROADCAST_ROWS
        else disable_broadcast(staged)
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_id_and_text(docs).select(_key().alias("key"), "text")
    schema = "key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = stage_table(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    )

    doc_id = F.col("key.doc_id")
    sketches = sketches.withColumn(
        "digest",
        F.when(doc_id.isNotNull() & (F.col("n_shingles") > 0), F.col("digest")),
    )
    unique_sketches = top_n_per_key(
        sketches.filter(F.col("digest").isNotNull()), ["digest"], ["key"]
    )
    nodes = stage_table(
        unique_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    labels = _label_nodes(nodes, texts, similarity)
    min_doc_ids = _materialize_for_join(
        labels.groupBy("group").agg(F.min("key.doc_id").alias("least"))
    )
    labelled = nodes.join(labels.select("node", "group"), "node", "left")
    labelled = labelled.withColumn("group", F.coalesce("group", "node"))
    digest_components = labelled.join(min_doc_ids, "group", "left").select(
        "digest", F.coalesce("least", doc_id).alias("least")
    )
    component_id = F.coalesce("least", doc_id)
    return sketches.join(disable_broadcast(digest_components), "digest", "left").select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def _label_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component label (``group``) and ``key`` of each ``node`` that shares a bucket with another."""
    singletons = nodes.withColumns(
        {
            "group": F.col("node"),
            "size": F.col("n_shingles"),
            "sharable": F.col("n_shingles"),
        }
    )
    members = _find_active_members(
        singletons.withColumn("bucket", F.explode("buckets")), similarity
    )
    state = _materialize_for_join(
        _filter_to_members(singletons, members).select(
            "node", "key", "group", "size", "sharable"
        )
    )
    texts = disable_broadcast(
        stage_table(
            texts.join(state, "key").select("node", "text").dropDuplicates(["node"])
        )
    )

    def refresh_active_members() -> DataFrame:
        return _find_active_members(
            members.select("bucket", "node").join(state, "node"), similarity
        )

    state = _merge_components(state, _links_to_leaders(members, texts, similarity))
    if (members := refresh_active_members()).isEmpty():
        return state
    state = _with_shared_shingle_counts(state, members, texts, similarity)
    for find_edges in (_links_to_leaders, _find_remaining_edges):
        if (members := refresh_active_members()).isEmpty():
            break
        state = _merge_components(state, find_edges(members, texts, similarity))
    return state


def _filter_to_members(nodes: DataFrame, members: DataFrame) -> DataFrame:
    return nodes.join(
        _materialize_for_join(members.select("node").distinct()), "node", "left_semi"
    )


def _find_active_members(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members that could still connect two components, each with its bucket's ``leader``.

    ``reach`` is the size of the largest shingle set a member could match, given its overlap bound ``sharable``.
    """
    percent = similarity.percent
    eligible = members.filter(100 * F.col("sharable") >= percent * F.col("size"))
    eligible = eligible.withColumn(
        "reach", F.expr(f"sharable * {100 + percent} div {percent} - size")
    )
    # The leader has the highest shared fraction. Packing it with the node id keeps this a hash aggregation.
    leader_score = F.expr("sharable * 1000 div size").cast(
        "decimal(38, 0)"
    ) * NODE_LIMIT + F.col("node")
    bucket_stats = eligible.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_open"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.max(leader_score) % NODE_LIMIT).cast("bigint").alias("leader"),
    )
    candidates = eligible.join(
        _materialize_for_join(bucket_stats.filter("is_open")), "bucket"
    )
    within_size_bounds = (F.col("size") <= F.col("most_reach")) & (
        F.col("least_size") <= F.col("reach")
    )
    return stage_table(
        candidates.filter(within_size_bounds).select(
            "bucket", "node", "group", "size", "reach", "leader"
        )
    )


def _links_to_leaders(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component edges (``src``, ``dst``) for member-leader pairs that meet the Jaccard threshold."""
    member = F.struct("node", "group", "size", "reach")
    leaders = members.filter(F.col("node") == F.col("leader")).select(
        "bucket", member.alias("other")
    )
    pairs = (
        members.select("bucket", member.alias("one"))
        .join(_materialize_for_join(leaders), "bucket")
        .filter(
            "one.group != other.group AND one.size <= other.reach AND other.size <= one.reach"
        )
        .selectExpr(
            "one.node", "other.node AS other", "one.group AS src", "other.group AS dst"
        )
    )
    # Join the leader's text last, when its skewed partition is large enough for Spark to split.
    text_pairs = (
        pairs.distinct()
        .join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
    )
    return text_pairs.mapInArrow(partial(_compare_pairs, similarity), LINKS)


def _find_remaining_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find remaining edges by comparing members outside a bucket's largest component with all its members, in tiles."""
    component_weights = members.groupBy("bucket", "group").agg(
        F.sum(F.col("size") + ROW_SHINGLES).alias("weight")
    )
    tile_counts = component_weights.groupBy("bucket").agg(
        F.max_by("group", F.struct("weight", "group")).alias("largest"),
        F.ceil(F.sum("weight") / TILE_SHINGLES).alias("tile"),
        F.ceil((F.sum("weight") - F.max("weight")) / TILE_SHINGLES).alias("outer_tile"),
    )
    candidates = members.join(
        _materialize_for_join(tile_counts.filter(F.col("outer_tile") > 0)), "bucket"
    )

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        df = df.withColumns(
            {
                hash_col: F.pmod(F.xxhash64("node"), hash_col),
                "is_outer": F.lit(hash_col == "outer_tile"),
            }
        )
        return df.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        )

    outer_candidates = candidates.filter(F.col("group") != F.col("largest"))
    tiled = (
        assign_tiles(candidates, "tile", "outer_tile")
        .union(assign_tiles(outer_candidates, "outer_tile", "tile"))
        .join(texts, "node")
    )
    return tiled.groupBy("bucket", "tile", "outer_tile").applyInArrow(
        bind_group_function(_compare_tiles, similarity), LINKS
    )


def _merge_components(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated state."""
    components = connected_components(stage_table(edges)).withColumnRenamed(
        "node", "group"
    )
    state = state.join(_materialize_for_join(components), "group", "left")
    return _materialize_for_join(
        state.withColumn("group", F.coalesce("component", "group")).drop("component")
    )


def _with_shared_shingle_counts(
    state: DataFrame, members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Set ``sharable`` to the number of each member's shingles that also occur in a member of another component."""
    active_texts = texts.join(
        _materialize_for_join(
            _filter_to_members(state, members).select("node", "group")
        ),
        "node",
    )
    shingles = active_texts.mapInArrow(
        partial(_explode_shingles, similarity),
        "node bigint, group bigint, shingle bigint",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("is_shared"))
        .filter("is_shared")
    )
    counts = (
        shingles.join(_materialize_for_join(shared_shingles), "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    with_counts = state.join(_materialize_for_join(counts), "node", "left")
    return _materialize_for_join(
        with_counts.withColumn("sharable", F.coalesce("count", F.lit(0))).drop("count")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        shingles, offsets = compute_shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        band_keys = compute_band_keys(
            compute_signatures(
                shingles, offsets, similarity.bands * similarity.band_slots
            ),
            similarity.bands,
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "buckets": to_list_array(
                    band_keys.ravel(), np.arange(len(offsets)) * similarity.bands
                ),
            }
        )


def _explode_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        shingles, offsets = compute_shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        rows = chunk.select(["node", "group"]).take(segment_ids(np.diff(offsets)))
        yield rows.append_column("shingle", pa.array(shingles.view(np.int64)))


def _compare_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        text_indices, unique_texts = factorize(
            pa.concat_arrays([chunk["text"], chunk["other_text"]])
        )
        shingles, offsets = compute_shingle_sets(unique_texts, similarity.shingle_words)
        shingle_sets = np.split(shingles, offsets[1:-1])
        is_match = []
        for left, right in text_indices.reshape(2, -1).T.tolist():
            combined = np.sort(
                np.concatenate([shingle_sets[left], shingle_sets[right]])
            )
            union_size = np.count_nonzero(run_start_mask(combined))
            is_match.append(
                100 * (len(combined) - union_size) >= similarity.percent * union_size
            )
        yield chunk.select(["src", "dst"]).filter(np.array(is_match))


def _compare_tiles(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    shingles, offsets = compute_shingle_sets(
        rows["text"].combine_chunks(), similarity.shingle_words
    )
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    group, size, max_match_size, is_outer = (
        rows[name].to_numpy() for name in ("group", "size", "reach", "is_outer")
    )
    last_seen_in = np.full(len(unique_shingles), -1)
    edges = set()
    for i in np.flatnonzero(is_outer):
        candidates = np.flatnonzero(
            ~is_outer
            & (group != group[i])
            & (size <= max_match_size[i])
            & (size[i] <= max_match_size)
        )
        last_seen_in[shingles[offsets[i] : offsets[i + 1]]] = i
        overlap = totals(
            last_seen_in[shingles[concat_ranges(offsets[candidates], size[candidates])]]
            == i,
            lengths_to_offsets(size[candidates]),
        )
        matches = candidates[
            100 * overlap >= similarity.percent * (size[i] + size[candidates] - overlap)
        ]
        edges.update((group[i], dst) for dst in np.unique(group[matches]))
    return pa.table(
        list(np.array(list(edges), dtype=np.int64).reshape(-1, 2).T),
        names=["src", "dst"],
    )

"""Approximate nearest neighbours by cosine similarity, using beam search over one proximity graph per shard."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.corpus import bind_group_function
from kerbside.llm.proximity_graph import (
    BATCH_NODES,
    GraphConfig,
    beam_search,
    build_graph,
    find_entry_nodes,
)
from kerbside.llm.ragged import run_start_mask, to_list_array, lengths_to_offsets
from kerbside.operators.keyed import (
    broadcast_if_small,
    top_n_per_key,
    repartition_and_group,
)
from kerbside.session import stage_table

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192
SEARCH_BEAM_WIDTH = 128

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and its number of ``dimensions`` for each valid vector.

    Rows are dropped if the id is null or the vector is null, all zeros, or contains a null or non-finite value.
    Duplicate ids are resolved by keeping the vector that sorts first.
    """
    embedding = F.col("embedding")
    if dict(vectors.dtypes)["embedding"] != "array<float>":
        embedding = embedding.cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    rows = valid.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), embedding.alias("embedding")
    )
    return top_n_per_key(rows, ["vec_id"], ["embedding"]).withColumn(
        "dimensions", F.size("embedding")
    )


def build_index(
    vectors: DataFrame,
    shape: GraphConfig = GraphConfig(),
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Index the vectors that pass :func:`filter_valid_vectors`, returning a table with one row per graph node.

    Vectors are hash-partitioned by id into shards of about ``shard_vectors`` rows, regardless of how they cluster.
    Identical vectors within a shard share one node.
    """
    valid_vectors = stage_table(filter_valid_vectors(vectors))
    sharded = valid_vectors.join(
        _count_partitions_by_dimension(valid_vectors, shard_vectors, "shards"),
        "dimensions",
    )
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards")).drop(
        "shards"
    )
    schema = (
        "dimensions int, shard bigint, node bigint, is_entry boolean, vec_ids array<bigint>, "
        f"embedding {dict(valid_vectors.dtypes)['embedding']}, neighbours array<int>"
    )
    return stage_table(
        repartition_and_group(sharded, ["dimensions", "shard"]).applyInArrow(
            bind_group_function(_build_shard_index, shape), schema
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found per valid query.

    Scores are double-precision cosine similarities of the original vectors, with ties broken by the smaller id.
    A query never matches its own id or a vector of a different dimension. Each pair of query block and shard is
    searched in its own task, so neither side is broadcast. The result is empty if either input is empty.
    """
    queries = stage_table(filter_valid_vectors(queries))
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("shards"))
    partition_counts = broadcast_if_small(
        stage_table(
            shard_counts.join(
                _count_partitions_by_dimension(queries, block_queries, "blocks"),
                "dimensions",
            )
        )
    )

    def explode_range(count_col: str):
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    group_keys = ["dimensions", "shard", "block"]
    nodes = index.join(partition_counts, "dimensions").withColumn(
        "block", explode_range("blocks")
    )
    query_blocks = queries.join(partition_counts, "dimensions").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    cogrouped = repartition_and_group(nodes, group_keys).cogroup(
        repartition_and_group(
            query_blocks.withColumn("shard", explode_range("shards")), group_keys
        )
    )
    matches = cogrouped.applyInArrow(
        partial(_search_shard, k, max(beam, k + 1)),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _count_partitions_by_dimension(
    vectors: DataFrame, partition_size: int, output_col: str
) -> DataFrame:
    """Count the partitions of ``partition_size`` rows needed for each vector dimension."""
    return broadcast_if_small(
        vectors.groupBy("dimensions").agg(
            F.ceil(F.count("*") / partition_size).alias(output_col)
        )
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosine similarity while keeping squares in range."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _build_shard_index(shape: GraphConfig, shard: pa.Table) -> pa.Table:
    unique_vectors, node_ids = np.unique(
        _to_matrix(shard["embedding"]), axis=0, return_inverse=True
    )
    num_nodes = len(unique_vectors)
    permutation = np.random.default_rng(0).permutation(num_nodes)
    vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    graph = build_graph(_l2_normalize(vectors), shape)
    vec_ids = shard["vec_id"].to_numpy()
    row_offsets = np.arange(num_nodes + 1)
    return pa.table(
        {
            "dimensions": shard["dimensions"][:num_nodes],
            "shard": shard["shard"][:num_nodes],
            "node": np.arange(num_nodes),
            "is_entry": np.isin(np.arange(num_nodes), find_entry_nodes(graph)),
            "vec_ids": to_list_array(
                vec_ids[np.lexsort([vec_ids, node_ids])],
                lengths_to_offsets(np.bincount(node_ids)),
            ),
            "embedding": to_list_array(vectors.ravel(), row_offsets * vectors.shape[1]),
            "neighbours": to_list_array(graph.ravel(), row_offsets * graph.shape[1]),
        }
    )


def _search_shard(k: int, beam: int, shard: pa.Table, queries: pa.Table) -> pa.Table:
    if not shard.num_rows or not queries.num_rows:
        return MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    vectors = _rescale_vectors(_to_matrix(shard["embedding"]))
    graph = _to_matrix(shard["neighbours"])
    unit_vectors = _l2_normalize(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    entry_nodes = np.flatnonzero(shard["is_entry"].to_numpy())
    smallest_ids = pc.list_slice(shard["vec_ids"].combine_chunks(), 0, k + 1)

    matches = []
    for offset in range(0, queries.num_rows, BATCH_NODES):
        batch = queries.slice(offset, BATCH_NODES)
        query_vectors = _rescale_vectors(_to_matrix(batch["embedding"]))
        nodes = beam_search(
            unit_vectors, graph, entry_nodes, _l2_normalize(query_vectors), beam
        )
        dot_products = np.column_stack(
            [(vectors[column] * query_vectors).sum(axis=1) for column in nodes.T]
        )
        scores = dot_products / (
            norms[nodes] * np.linalg.norm(query_vectors, axis=1, keepdims=True)
        )
        query_idx, beam_idx = np.nonzero(nodes >= 0)
        vec_ids = smallest_ids.take(nodes[query_idx, beam_idx])
        id_counts = vec_ids.value_lengths().to_numpy()
        query_ids = np.repeat(batch["vec_id"].to_numpy()[query_idx], id_counts)
        matches.append(
            _top_k_matches(
                query_ids,
                vec_ids.flatten().to_numpy(),
                np.repeat(scores[query_idx, beam_idx], id_counts),
                k,
            )
        )
    return pa.concat_tables(matches)


def _top_k_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[query_ids[order] != vec_ids[order]]
    positions = np.arange(len(order))
    order = order[
        positions - np.maximum.accumulate(positions * run_start_mask(query_ids[order]))
        < k
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], schema=MATCH_SCHEMA
    )

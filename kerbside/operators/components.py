"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.operators.keyed import skew_safe_join
from kerbside.session import materialize, register_pickle_by_value

EDGES_PER_BATCH = 200_000


def connected_components(
    edges: DataFrame,
    partition_key: ColumnLike = "dst",
    batch_edges: int = EDGES_PER_BATCH,
) -> DataFrame:
    """Return each ``node`` and its ``component`` (an arbitrary member's id) for edges with bigint ``src`` and ``dst``.

    Each task finds the local components of its own edges. Nodes shared between tasks link those components into
    a much smaller contracted graph, which is processed the same way, so the number of iterations does not grow
    with path length. Edges are range-partitioned by ``partition_key``, which should keep nearby edges together;
    the choice of key does not affect how nodes are grouped.
    """
    register_pickle_by_value()
    edges = materialize(
        edges.select(as_column(partition_key).alias("locality"), "src", "dst")
    )
    levels, num_edges = [], max(edges.count(), 1)
    while num_edges:
        merge_partition = partial(
            _merge_batches, salt=len(levels), batch_edges=batch_edges
        )
        num_partitions = math.ceil(num_edges / batch_edges)
        # Sort so that a retried task forms the same batches and its output matches what downstream tasks already read.
        partitioned_edges = (
            edges.repartitionByRange(num_partitions, *edges.columns)
            if num_partitions > 1
            else edges.repartition(1)
        )
        roots = partitioned_edges.sortWithinPartitions(*edges.columns).mapInArrow(
            merge_partition, "node bigint, root bigint"
        )
        if num_partitions == 1:
            levels.append(roots.withColumnRenamed("root", "component"))
            break
        local_components = materialize(
            roots.groupBy("node").agg(
                F.min("root").alias("component"), F.collect_set("root").alias("roots")
            )
        )
        levels.append(local_components.select("node", "component"))
        root_edges = local_components.select(
            F.explode("roots").alias("src"), F.col("component").alias("dst")
        )
        edges = root_edges.filter(F.col("src") != F.col("dst")).select(
            F.col("dst").alias("locality"), "src", "dst"
        )
        num_edges = edges.count()

    labels = levels.pop()
    for finer_labels in reversed(levels):
        component_mapping = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        labels = skew_safe_join(finer_labels, component_mapping, ["component"])
        labels = labels.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _merge_batches(
    batches: Iterator[pa.RecordBatch], salt: int, batch_edges: int
) -> Iterator[pa.RecordBatch]:
    """Find a partition's local components in batches, so memory stays bounded regardless of partition size."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()]))
        num_buffered += batch.num_rows
        if num_buffered >= batch_edges:
            yield _merge(np.hstack(buffer), salt)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _merge(np.hstack(buffer), salt)


def _merge(edges: np.ndarray, salt: int) -> pa.RecordBatch:
    """Map each node to its root by union-find, hooking trees and compressing paths until no edge spans two trees.

    The root is the node with the smallest salted hash, so tasks choose roots consistently and a chain of
    consecutive ids still shrinks by a constant factor per iteration.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    hash_order = np.argsort(_splitmix64(nodes, salt), kind="stable")
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints.reshape(2, -1)]
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _splitmix64(values: np.ndarray, salt: int) -> np.ndarray:
    """Hash the salted values with the SplitMix64 mixing function."""
    mixed = (values.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))

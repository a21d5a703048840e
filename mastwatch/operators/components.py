"""Connected components by iterative graph contraction.

Each iteration partitions the edges into blocks of bounded size, contracts the components within each block,
and relabels the edges with their representatives. Representatives are chosen by a new hash in every iteration,
so a constant fraction of the nodes is eliminated each time and even a long chain converges in O(log n)
iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from mastwatch.operators.skew import salted_join
from mastwatch.session import materialize, get_shuffle_parallelism

BLOCK_LINKS = 500_000
# Below this edge count, merging in a single block is faster than scheduling another iteration.
_SMALL_BLOCK_LINKS = 20_000


def connected_components(edges: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Find the connected components of the undirected ``edges`` (``source``, ``target``).

    Returns ``node`` and ``component``, which is an arbitrary node of the same component. Nodes with
    only self-loops are excluded. Each task holds at most roughly ``block_links`` edges.
    """
    mappings: list[DataFrame] = []
    while True:
        edges = materialize(_deduplicate_links(edges))
        num_blocks = _block_count(edges, block_links)
        mapping = materialize(_merge_within_blocks(edges, num_blocks, len(mappings)))
        if num_blocks == 1:
            break
        mappings.append(mapping)
        edges = _relabel(_relabel(edges, "source", mapping), "target", mapping)
    for previous_mapping in reversed(mappings):
        mapping = materialize(_relabel(previous_mapping, "component", mapping))
    return mapping


def _block_count(edges: DataFrame, block_links: int) -> int:
    """Choose a block count that bounds block size and, given enough edges, uses all available parallelism."""
    num_edges = edges.count()
    parallelism = min(
        get_shuffle_parallelism(edges.sparkSession),
        math.ceil(num_edges / _SMALL_BLOCK_LINKS),
    )
    return max(1, parallelism, math.ceil(num_edges / block_links))


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    normalized = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return normalized.filter("source != target").distinct()


def _relabel(pairs: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("component").alias("_into"))
    joined = salted_join(pairs, lookup, [column], spread_by=pairs.columns, how="left")
    return joined.withColumn(column, coalesce("_into", column)).select(*pairs.columns)


def _merge_within_blocks(
    edges: DataFrame, num_blocks: int, iteration: int
) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within any block, using this iteration's hash."""

    def hash_priority(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    node_type = edges.schema["source"].dataType.simpleString()
    # Range partitioning co-locates adjacent edges and splits a high-degree node's edges by the other endpoint.
    return (
        edges.repartitionByRange(num_blocks, "source", "target")
        .withColumns(
            {
                "source_priority": hash_priority("source"),
                "target_priority": hash_priority("target"),
            }
        )
        .mapInArrow(_label_block, f"node {node_type}, component {node_type}")
        .groupBy("node")
        .agg(min_by("component", hash_priority("component")).alias("component"))
    )


def _label_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    endpoints = pa.concat_arrays([edges["source"], edges["target"]])
    priorities = np.concatenate([edges["source_priority"], edges["target_priority"]])
    nodes = endpoints.take(np.argsort(priorities)).unique()
    source, target = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    components = nodes.take(label_components(len(nodes), source, target))
    yield pa.record_batch({"node": nodes, "component": components})


def label_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[source] != labels[target]).any():
        source = labels[source[is_unmerged]]
        target = labels[target[is_unmerged]]
        np.minimum.at(labels, np.maximum(source, target), np.minimum(source, target))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels

"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration relabels every node with the lowest-hash node among itself and its neighbours, then
drops the resulting self-loops. This removes a constant fraction of the nodes regardless of graph
topology, so a chain of n nodes takes about log n iterations, each smaller than the last.

This implementation treats all nodes connected within one block of edges as neighbours. Each block
therefore contracts to one node per component in a single pass, requiring far fewer iterations.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.operators.joins import lookup_join
from foliospark.sources.scratch import materialize


def connected_components(edges: DataFrame, block_size: int = 2**19) -> DataFrame:
    """Return the `component` of each integer `node` linked to another by an edge (`a`, `b`).

    A component is identified by an arbitrary member node. Each task holds `block_size` edges in
    memory at a time.
    """
    edges = materialize(_normalize_edges(edges.selectExpr("bigint(a)", "bigint(b)")))
    label_mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        labels = materialize(_find_min_neighbours(edges, block_size, seed=iteration))
        label_mappings.append(labels)
        relabelled_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", labels, row_id="b"), "b", labels, row_id="a"
        )
        edges = materialize(_normalize_edges(relabelled_edges))

    # The last mapping is the smallest, so composing in reverse keeps the early joins small.
    components = edges.selectExpr("a AS node", "b AS component")
    for labels in reversed(label_mappings):
        components = materialize(
            _relabel_nodes(labels, "component", components, row_id="node")
        )
    return components


def _find_min_neighbours(edges: DataFrame, block_size: int, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_union_find_block, _iter_blocks(batches, block_size))

    return (
        edges.select(
            "a", "b", hash_node("a").alias("rank_a"), hash_node("b").alias("rank_b")
        )
        .mapInArrow(contract_blocks, "node long, lowest long")
        .groupBy("node")
        .agg(F.min_by("lowest", hash_node("lowest")).alias("component"))
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while len(table) >= block_size:
            yield table[:block_size]
            table = table[block_size:]
        buffered_batches = table.to_batches()
    if any(map(len, buffered_batches)):
        yield pa.Table.from_batches(buffered_batches)


def _union_find_block(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorized union-find: link roots to their lowest-ranked neighbour and compress paths."""
    endpoints, ranks = (
        np.concatenate([edges[f"{prefix}a"], edges[f"{prefix}b"]])
        for prefix in ("", "rank_")
    )
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices])
    nodes = nodes[rank_order]
    edge_index = np.argsort(rank_order)[inverse_indices].reshape(2, -1)
    roots = np.arange(len(nodes))
    while edge_index.size:
        np.minimum.at(roots, edge_index.max(axis=0), edge_index.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edge_index = roots[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    return pa.record_batch({"node": nodes, "lowest": nodes[roots]})


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, row_id: str
) -> DataFrame:
    lookup_df = labels.selectExpr(f"node AS {column}", "component AS _new")
    joined_df = lookup_join(df, lookup_df, column, row_id)
    return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )

"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by the edges in its partition, each node is
assigned to its lowest-ranked local root, and the edges are rewritten between those roots. Ranks are
re-randomized per iteration, so the graph shrinks by a constant factor regardless of its shape and
even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.primitives.spread import salt
from feedgauge.sources.scratch import materialize

EDGES_IN_MEMORY = 1_000_000


def with_connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    edges_in_memory: int = EDGES_IN_MEMORY,
    id_from: str = "node",
) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to each ``node``, given edges ``a``-``b``.

    The component ID is the minimum of the ``id_from`` column of ``nodes`` within the component.
    One component usually contains most nodes, so the aggregation and the join back are salted.
    """
    labelled_df = materialize(
        nodes.join(
            _label_components(edges, edges_in_memory), "node", "left"
        ).withColumns({"label": F.coalesce("label", "node"), "part": salt("node")})
    )
    component_window = Window.partitionBy("label")
    component_stats_df = (
        labelled_df.groupBy("label", "part")
        .agg(F.min(id_from).alias("smallest"), F.count("*").alias("size"))
        .select(
            "label",
            "part",
            F.min("smallest").over(component_window).alias("component_id"),
            F.sum("size").over(component_window).alias("component_size"),
        )
    )
    return labelled_df.join(component_stats_df, ["label", "part"]).drop("label", "part")


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, using in-memory union-find."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _label_components(
    edges: DataFrame, edges_in_memory: int, depth: int = 0
) -> DataFrame:
    """Return each ``node`` in ``edges`` with a ``label``: the ID of one node in its component."""

    def hash_rank(node_col: str) -> Column:
        # XXH64 of a single 64-bit value is one-to-one, so two nodes never share a rank.
        return F.xxhash64(F.lit(depth), node_col).alias(f"rank_{node_col}")

    local_roots_df = materialize(
        edges.select("a", "b", hash_rank("a"), hash_rank("b")).mapInArrow(
            lambda batches: map(
                _contract_local_edges, _rebatch(batches, edges_in_memory)
            ),
            "node long, root long",
        )
    )
    leaders_df = local_roots_df.groupBy("node").agg(
        F.min_by("root", hash_rank("root")).alias("leader")
    )
    root_leaders_df = leaders_df.select(
        F.col("node").alias("root"), F.col("leader").alias("other")
    )
    contracted_edges_df = materialize(
        local_roots_df.join(leaders_df, "node")
        .select("root", "leader")
        .distinct()
        .join(root_leaders_df, "root")
        .filter(F.col("leader") != F.col("other"))
        .select(
            F.least("leader", "other").alias("a"),
            F.greatest("leader", "other").alias("b"),
        )
        .distinct()
    )
    if contracted_edges_df.isEmpty():
        return leaders_df.withColumnRenamed("leader", "label")
    labels_df = _label_components(
        contracted_edges_df, edges_in_memory, depth + 1
    ).withColumnRenamed("node", "leader")
    return leaders_df.join(labels_df, "leader", "left").select(
        "node", F.coalesce("label", "leader").alias("label")
    )


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's record batches into tables of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_local_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node in its local component."""
    ids = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    _, first_indices, endpoint_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = ids[first_indices]
    roots = find_local_roots(len(nodes), *endpoint_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})

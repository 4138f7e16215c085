"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.groups import with_group_aggregates
from tidemark.session import materialize

LINKS_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (node, parent) to `root`, the smallest node in its component.

    Roots themselves get no row. Each iteration contracts every batch of edges into star graphs
    with the same connectivity, then redirects edges to their grandparent (pointer jumping).
    The loop converges when all stars agree on their roots, which takes a number of iterations
    logarithmic in the length of the longest path.
    """
    node, parent = F.col("node"), F.col("parent")
    while True:
        partitioned = edges.repartition(node).sortWithinPartitions(node)
        stars = materialize(
            partitioned.mapInArrow(_contract_edges, LINKS_SCHEMA), "stars"
        )
        candidates = stars.select(
            F.explode(F.array(node, parent)).alias("node"), parent
        )
        roots = candidates.groupBy(node).agg(
            F.min(parent).alias("root"), F.max(parent).alias("rival")
        )
        conflicts = roots.where(F.col("root") != F.col("rival"))
        if conflicts.isEmpty():
            return stars.select(node, parent.alias("root")).distinct()

        # Group each parent's incoming edges with its outgoing edges to find the grandparents.
        edges_by_parent = stars.unionByName(
            stars.select(node.alias("parent"), parent.alias("above")),
            allowMissingColumns=True,
        )
        grandparents = with_group_aggregates(
            edges_by_parent, "parent", "node", top=F.min("above")
        )
        edges = grandparents.where(node.isNotNull()).select(
            node, F.least("top", parent).alias("parent")
        )
        edges = edges.union(conflicts.select("rival", "root").distinct())


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_spanning_stars(
            np.asarray(batch["node"]), np.asarray(batch["parent"])
        )


def build_spanning_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node of the edges (`src`, `dst`) to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )

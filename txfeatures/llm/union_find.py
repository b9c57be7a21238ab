"""Connected components using union-find within tasks and pointer jumping across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.batches import (
    Batches,
    map_batches,
    numbers,
    align_batches_to_groups,
)
from txfeatures.operators.skew import lookup_join
from txfeatures.workspace import Scratch


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, tasks reduce their edges to a star forest, then every root is replaced by
    the smallest root assigned to it elsewhere. Path lengths at least halve per iteration, and
    tasks process only one batch of edges at a time, regardless of component size.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        links = scratch.store(_build_local_forests(links).distinct())
        if _has_converged(links):
            return links
        parents = links.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        with_parents = lookup_join(links, parents, ["root"])
        links = with_parents.select("node", F.coalesce("parent", "root").alias("root"))


def _build_local_forests(links: DataFrame) -> DataFrame:
    def find_batch_roots(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, ["node"]):
            nodes, roots = find_local_roots(
                numbers(batch["node"]), numbers(batch["root"])
            )
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    by_node = links.repartition("node").sortWithinPartitions("node")
    return map_batches(by_node, find_batch_roots, "node long, root long")


def _has_converged(links: DataFrame) -> bool:
    """Return True if no ``node`` has multiple roots or also appears as a ``root``."""
    endpoints = links.unpivot([], ["node", "root"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return node_stats.filter(F.col("has_root") & (F.col("links") > 1)).count() == 0

"""Iterative graph algorithms. Each iteration is materialized to shared storage to avoid recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.skew import find_hot_keys, lookup_join_presplit, lookup_join
from txfeatures.workspace import IterationMaterializer, cached, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Roots are omitted.

    ``edges`` has two columns of node ids. Large-star and small-star steps alternate (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014), so even a long chain converges in a
    logarithmic number of iterations, and the number of edges never grows.
    """
    endpoint_cols = edges.columns
    materializer = IterationMaterializer(edges.sparkSession, "components")
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = materializer.store(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_forest_of_stars(directed_edges):
        directed_edges = materializer.store(_contract_edges(directed_edges))
    return directed_edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from larger to smaller node ids."""
    edge_count = edges.count()
    hot_roots, hot_nodes = (
        find_hot_keys(edges, [endpoint], edge_count) for endpoint in ("root", "node")
    )

    root_min_neighbours = _find_min_neighbour(edges).withColumnRenamed("node", "root")
    large_star = lookup_join(
        edges, root_min_neighbours, ["root"], hot=hot_roots
    ).select("node", F.coalesce("least", "root").alias("root"))
    with_min_neighbour = lookup_join(
        large_star, _find_min_neighbour(large_star), ["node"], "inner", hot_nodes
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_neighbour.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("leads_down"),
    )
    return degrees.filter(F.col("leads_down") & (F.col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``. ``edges`` has ``node``, ``target`` and ``weight``.

    Scores start uniform and sum to 1. Dangling nodes distribute their score over all nodes, so
    each score is a common base score plus the contributions from incoming edges. The edges are
    partitioned by source node once; those of hot nodes are not repartitioned, to avoid skew.
    """
    nodes = materialize(nodes, "nodes")
    node_count = max(nodes.count(), 1)
    edges = materialize(edges, "edges")
    hot = find_hot_keys(edges, ["node"])
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, ["node"], "inner", hot).select(
        "node", "target", (F.col("weight") / F.col("outgoing")).alias("share")
    )

    base_score = 1 / node_count
    materializer = IterationMaterializer(nodes.sparkSession, "inflows")
    inflows = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    with (
        cached(transitions.filter(~hot.match).repartition("node")) as non_hot_edges,
        cached(transitions.filter(hot.match)) as hot_edges,
    ):
        for _ in range(iterations):
            contribution = (
                (base_score + F.zeroifnull("inflow")) * F.col("share") * damping
            )
            joined = lookup_join_presplit(
                non_hot_edges, hot_edges, inflows, hot, "left"
            )
            next_inflows = (
                joined.groupBy("target").agg(F.sum(contribution)).toDF("node", "inflow")
            )
            inflows = materializer.store(next_inflows)
            base_score = (
                1 - inflows.agg(F.zeroifnull(F.sum("inflow"))).first()[0]
            ) / node_count

    score = base_score + F.zeroifnull("inflow")
    return nodes.join(inflows, "node", "left").select(
        *nodes.columns, score.alias("score")
    )

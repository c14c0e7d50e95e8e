"""Connected components and shortest paths, implemented with joins and aggregations.

Each iteration is staged to shared storage to truncate lineage, so losing an executor costs only
one iteration. Neighbors are never collected or paired, so even a supernode with a third of all
edges is not a bottleneck.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from firstlight.plans.shaping import SizedFrame, broadcast_if_small, measure, stage
from firstlight.plans.workspace import Workspace, workspace
from firstlight.sources.folders import create_scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with a `component`, the ID of one of its members.

    Each iteration merges every node into a nearby node chosen by hash, then continues on the
    contracted graph (randomised contraction; Bögeholz, Brand and Todor, 2020). The graph shrinks
    by a constant factor, so even a path graph needs only a logarithmic number of iterations.
    """
    with workspace(edges.sparkSession) as scratch:
        remaining = scratch.measure(_simplify_edges(edges))
        parent_maps: list[SizedFrame] = []
        while remaining.count:
            parent_maps.append(
                scratch.measure(
                    _representatives(remaining.rows, len(parent_maps), scratch)
                )
            )
            remaining = scratch.measure(
                _simplify_edges(
                    _relabel_edges(remaining.rows, parent_maps[-1].for_join())
                )
            )

        components = remaining.rows.limit(0).toDF("node", "component")
        for parent_map in reversed(parent_maps):
            joined = parent_map.rows.join(
                components.toDF("parent", "component"), "parent", "left"
            )
            components = joined.select(
                "node", coalesce("component", "parent").alias("component")
            )
        return stage(components)


def find_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from `sources`, treating nodes that share a `hub` as neighbors.

    Returns each reachable `node` with its distance in `hops` and its smallest predecessor `via`.
    A neighbor is either unvisited or in the last two levels, so earlier levels are never rescanned.
    """
    spark = edges.sparkSession
    graph = measure(edges)
    levels_dir = create_scratch_folder(spark, "levels")
    null_node = lit(None).cast(sources.schema["node"].dataType)
    prev_frontier = frontier = measure(
        sources.select("node", null_node.alias("via")), f"{levels_dir}/hops=0"
    )
    for hops in count(1):
        if not frontier.count:
            break
        frontier_edges = graph.rows.join(frontier.for_join(), "node")
        hubs = frontier_edges.groupBy("hub").agg(F.min("node").alias("via"))
        neighbors = graph.rows.join(
            broadcast_if_small(hubs, graph.size_in_bytes), "hub"
        )
        unvisited = neighbors.join(
            prev_frontier.rows.union(frontier.rows), "node", "left_anti"
        )
        next_frontier = unvisited.groupBy("node").agg(F.min("via").alias("via"))
        prev_frontier = frontier
        frontier = measure(next_frontier, f"{levels_dir}/hops={hops}")
    return spark.read.parquet(levels_dir)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _representatives(edges: DataFrame, seed: int, scratch: Workspace) -> DataFrame:
    """Map each `node` to a `parent` for contraction.

    The parent is the node's lowest-hash neighbor, or that neighbor's own lowest-hash neighbor if
    it ranks lower. The two-hop lookup contracts a star in one step, whatever its center's hash.
    """

    def rank_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    adjacency = edges.toDF("node", "neighbor").unionByName(
        edges.toDF("neighbor", "node")
    )
    min_neighbors = scratch.measure(
        adjacency.groupBy("node").agg(F.min(rank_key("neighbor"))["id"].alias("best"))
    )
    two_hop = min_neighbors.rows.join(
        min_neighbors.for_join().toDF("best", "next_best"), "best"
    )
    parent = least(rank_key("best"), rank_key("next_best"))["id"]
    return two_hop.select("node", parent.alias("parent"))


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(parents.toDF(endpoint, "parent"), endpoint).drop(endpoint)
        edges = edges.withColumnRenamed("parent", endpoint)
    return edges

"""Connected components and shortest paths over an edge table ``(src, dst)``.

Both take a number of iterations logarithmic in the length of the longest chain. Each iteration is
materialized to truncate lineage, so losing an executor recomputes only part of one iteration.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.pairs import join_in_tiles
from sheetfeed.workspace import materialize, materialize_and_count


def connected_components(edges: DataFrame) -> Lookup:
    """Return ``(node, leader)`` for each node with an edge; the leader represents its component.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration replaces
    every node with the lowest-hash node among itself and its neighbors, shrinking the graph by a
    constant factor. This step is an aggregation, so high-degree nodes do not cause skew.
    """
    edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while True:
        leader_mappings.append(
            Lookup.of(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = _relabel(
            _relabel(edges, "src", leader_mappings[-1], "dst"),
            "dst",
            leader_mappings[-1],
            "src",
        )
        edges, n_edges = materialize_and_count(_normalize_edges(edges))
        if not n_edges:
            break
    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        relabeled = _relabel(mapping.rows, "leader", leaders, "node")
        # Relabeling preserves table size, so a small lookup can reuse its size estimate.
        leaders = (
            replace(mapping, rows=relabeled)
            if mapping.is_small
            else Lookup.of(relabeled)
        )
    return leaders


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, hops)`` for all distinct nodes where ``dst`` is reachable from ``src``.

    The search depth doubles in each iteration. Any longer shortest path starts with a shortest
    path of exactly the current depth, so only those frontier paths are extended.
    """
    direct_paths = edges.filter(F.col("src") != F.col("dst")).select(
        "src", "dst", F.lit(1).alias("hops")
    )
    paths, frontier_size = materialize_and_count(direct_paths.distinct())
    frontier, depth = paths, 1
    while frontier_size:
        prefixes = frontier.select("src", F.col("dst").alias("via"))
        extended = (
            join_in_tiles(prefixes, paths.toDF("via", "dst", "hops"), "via")
            .filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        depth *= 2
        is_frontier = F.col("hops") == depth
        unseen_paths = extended.join(paths.hint("merge"), ["src", "dst"], "anti")
        new_paths, frontier_size = materialize_and_count(
            unseen_paths, where=is_frontier
        )
        paths = paths.union(new_paths)
        frontier = new_paths.filter(is_frontier)
    return paths


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    src_hash, dst_hash = (
        F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("src", "dst")
    )
    min_hash_node = F.when(src_hash < dst_hash, F.col("src")).otherwise(F.col("dst"))
    incident_edges = edges.withColumn("node", F.explode(F.array("src", "dst")))
    leader = F.min_by(min_hash_node, F.least(src_hash, dst_hash))
    return incident_edges.groupBy("node").agg(leader.alias("leader"))


def _relabel(
    pairs: DataFrame, column: str, leaders: Lookup, other_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    renamed = leaders.select(**{column: "node"}, _leader="leader")
    joined = renamed.join(pairs, [column], "left", salt_by=other_column)
    return joined.select(other_column, F.coalesce("_leader", column).alias(column))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()

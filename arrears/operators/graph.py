"""Connected components and shortest distances for members linked by shared keys.

The input is a bipartite edge list with one row per member and key. Member pairs are never
enumerated, so the cost of a key is linear in its row count. Each iteration is materialized to
shared storage, which truncates lineage and allows recovery from the previous iteration if an
executor is lost.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from arrears.operators.dedup import union_all
from arrears.operators.skew import (
    skew_aware_join,
    distinct_with_totals,
    find_hot_keys_by_column,
    find_column_hot_keys,
    salted_join,
    repartition_unless_skewed,
    with_group_totals,
)
from arrears.sources.scratch import cached, materialize, materialize_with_count


def _contract_graph(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the node-to-leader mapping and the remaining edges.

    A node's leader is the node with the lowest hash among itself and its neighbours. Each new hash
    shrinks any graph by a constant factor on average (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A hash is used for two steps: the first gives a star's
    hub its lowest-hash label, and the second collapses the star.
    """
    priority = f"xxhash64(other, {step // 2})"
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    leader_expr = expr(f"min_by(other, {priority}) AS leader")
    leaders = materialize(neighbours.groupBy("node").agg(leader_expr))
    hot_keys = find_hot_keys_by_column(edges, ["a", "b"])
    for end, other_end in ("ab", "ba"):
        lookup = leaders.selectExpr(f"node AS {end}", f"leader AS leader_{end}")
        edges = salted_join(
            edges, lookup, end, "inner", hot=hot_keys[end], spread_by=other_end
        )
    contracted_edges = edges.where("leader_a <> leader_b").selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    )
    return leaders, contracted_edges.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    A component is identified by one of its nodes. ``edges`` is scanned multiple times.
    """
    contractions = []
    for step in count():
        leaders, contracted_edges = _contract_graph(edges, step)
        contractions.append(leaders)
        edges, edge_count = materialize_with_count(contracted_edges)
        if not edge_count:
            break

    labels = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        lookup = labels.withColumnRenamed("node", "leader")
        hot_keys = find_column_hot_keys(leaders, "leader")
        joined_df = salted_join(
            leaders, lookup, "leader", "left", hot=hot_keys, spread_by="node"
        )
        labels = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def find_connected_groups(
    memberships: DataFrame, member_col: str, key_col: str
) -> DataFrame:
    """Assign each member to a group of members transitively connected by shared keys.

    ``group_id`` is the group's smallest member; ``members`` and ``keys`` are its distinct member
    and key counts. Duplicate rows are allowed, and null keys create no connections.
    """
    # Link each member to the smallest member (anchor) of each of its keys; anchors count the keys.
    keyed_df = memberships.select(member_col, key_col).where(f"{key_col} IS NOT NULL")
    anchored_df = distinct_with_totals(keyed_df, key_col, anchor=F.min(member_col))
    null_key_df = memberships.where(f"{key_col} IS NULL").select(member_col)
    links = materialize(
        union_all([anchored_df, null_key_df])
        .groupBy(member_col, "anchor")
        .agg(expr(f"count_if({member_col} = anchor) AS own_keys"))
    )
    edges = links.where(f"anchor < {member_col}").selectExpr(
        "anchor AS a", f"{member_col} AS b"
    )
    labels = connected_components(edges).withColumnRenamed("node", member_col)
    labelled_df = materialize(
        links.groupBy(member_col)
        .agg(expr("sum(own_keys) AS own_keys"))
        .join(labels, member_col, "left")
        .withColumn("component", coalesce("component", member_col))
    )
    grouped_df = with_group_totals(
        labelled_df,
        "component",
        find_column_hot_keys(labelled_df, "component"),
        group_id=F.min(member_col),
        members=F.count("*"),
        keys=F.sum("own_keys"),
    )
    return grouped_df.select(member_col, "group_id", "members", "keys")


def _expand_bfs_frontiers(
    frontiers: list[DataFrame], edges: DataFrame, distances: range
) -> bool:
    """Append the BFS frontier for each distance. Return False once the search is exhausted."""
    hot_keys = find_hot_keys_by_column(edges, edges.columns)
    min_source = expr("min(source_id) AS source_id")

    def propagate(
        nodes: DataFrame, adjacency: DataFrame, src: str, dst: str
    ) -> DataFrame:
        neighbours = salted_join(
            adjacency, nodes, src, "inner", hot=hot_keys[src], spread_by=dst
        )
        return neighbours.select(dst, "source_id")

    with (
        cached(
            repartition_unless_skewed(edges, "member", hot_keys["member"])
        ) as by_member,
        cached(repartition_unless_skewed(edges, "key", hot_keys["key"])) as by_key,
    ):
        for hops in distances:
            keys = (
                propagate(frontiers[-1], by_member, "member", "key")
                .groupBy("key")
                .agg(min_source)
            )
            # Any neighbour that was already visited must be in one of the last two frontiers.
            frontier, frontier_size = materialize_with_count(
                union_all([propagate(keys, by_key, "key", "member"), *frontiers[-2:]])
                .groupBy("member")
                .agg(expr(f"coalesce(min(hops), {hops}) AS hops"), min_source)
                .where(f"hops = {hops}")
            )
            if not frontier_size:
                return False
            frontiers.append(frontier)
    return True


def find_nearest_source(
    memberships: DataFrame, member_col: str, key_col: str, sources: DataFrame
) -> DataFrame:
    """Return every member reachable from ``sources``, with ``hops`` and the nearest ``source_id``.

    Members that share a key are one hop apart, and ties resolve to the smallest source. The
    breadth-first search materializes each frontier once and stops when no new members are found.
    Edges are partitioned by each endpoint, so a hop shuffles only its frontier. Edges of visited
    members are pruned at increasing intervals. ``memberships`` must not contain duplicate rows.
    """
    edges = memberships.selectExpr(f"{member_col} AS member", f"{key_col} AS key")
    seeds = sources.selectExpr(
        f"{member_col} AS member", "0 AS hops", f"{member_col} AS source_id"
    )
    frontiers = [materialize(seeds)]
    distances = range(1, 2)
    while _expand_bfs_frontiers(frontiers, edges, distances):
        visited = materialize(union_all(frontiers[:-1]))
        edges = materialize(
            skew_aware_join(edges, visited, "member", "anti", spread_by="key")
        )
        frontiers = [visited, frontiers[-1]]
        distances = range(distances.stop, 4 * distances.stop)
    return union_all(frontiers).selectExpr(
        f"member AS {member_col}", "int(hops) AS hops", "source_id"
    )

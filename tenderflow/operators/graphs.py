"""Find roots and connected components at any depth in a logarithmic number of iterations.

Each iteration is materialized to scratch storage, so losing an executor recomputes at most part of
one iteration. Joins use `lookup_join` because the root of a large tree or component is a hot key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode, when

from tenderflow.operators.joins import lookup_join
from tenderflow.sources.scratch import materialize


def _advance_pointers(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each active path with the path from its end node, or mark it `arrived` if none."""
    next_paths = all_paths.selectExpr(
        "node AS reached", "struct(reached, depth, streak, arrived) AS onward"
    )
    return lookup_join(
        active_paths, next_paths, ["reached"], spread_by=["node"], how="left"
    ).selectExpr(
        "node",
        "coalesce(onward.reached, reached) AS reached",
        "depth + coalesce(onward.depth, 0) AS depth",
        "streak + if(streak = depth, coalesce(onward.streak, 0), 0) AS streak",
        "coalesce(onward.arrived, true) AS arrived",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node using pointer doubling.

    `edges` has one row (node, parent, marked) per node that has a parent. The result has one row
    per edge: `node`, `root`, `depth` (hops to the root), `streak` (marked edges before the first
    unmarked one) and `cyclic`. If the path enters a cycle, `root`, `depth` and `streak` are null.
    """
    initial_paths = edges.selectExpr(
        "node",
        "parent AS reached",
        "1L AS depth",
        "if(marked, 1L, 0L) AS streak",
        "false AS arrived",
    )
    active_paths = materialize(initial_paths, "links")
    resolved_paths = []
    while True:
        all_paths = reduce(DataFrame.unionByName, resolved_paths, active_paths)
        extended_paths = materialize(
            _advance_pointers(active_paths, all_paths), "links"
        )
        resolved_paths.append(extended_paths.filter("arrived"))
        active_paths = extended_paths.filter("NOT arrived")
        # Each iteration resolves at least the shortest path that leads to a root. If no path was
        # resolved, all remaining paths enter cycles.
        if not extended_paths.selectExpr("any(arrived) AND NOT every(arrived)").first()[
            0
        ]:
            break

    has_root = col("arrived")
    return reduce(DataFrame.unionByName, resolved_paths, active_paths).select(
        "node",
        when(has_root, col("reached")).alias("root"),
        when(has_root, col("depth")).alias("depth"),
        when(has_root, col("streak")).alias("streak"),
        (~has_root).alias("cyclic"),
    )


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "low"), ["low"], ["high"], "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], ["low"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    per_node = endpoints.groupBy("node").agg(
        expr("max(is_high) = 1 AND count(*) > 1 AS is_inner")
    )
    return per_node.filter("is_inner").count() == 0


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges (high, low) until each points directly to its component's minimum node.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never increases.
    """
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        if _is_star_forest(edges):
            return edges


def shared_groups(memberships: DataFrame) -> DataFrame:
    """Materialize the (group, member) rows whose group is non-null and has more than one row.

    Adds the group's `size` and its minimum member as `centre`. Most groups are singletons with no
    edges, so dropping them greatly reduces downstream data. `memberships` is read several times.
    """
    non_null = memberships.filter(col("group").isNotNull())
    group_stats = (
        non_null.groupBy("group")
        .agg(count("*").alias("size"), F.min("member").alias("centre"))
        .filter("size > 1")
    )
    return materialize(
        lookup_join(non_null, group_stats, ["group"], ["member"]), "shared-groups"
    )


def find_connected_components(members: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find the components of members connected by shared groups, directly or transitively.

    `members` has one row per `member`, and `memberships` is the output of `shared_groups`. Each
    member is labelled with `component` (the component's minimum member) and `component_size`.
    Groups are represented as stars around their centre to avoid enumerating all pairs.
    """
    edges = memberships.filter("member <> centre").selectExpr(
        "member AS high", "centre AS low"
    )
    stars = contract_to_stars(edges).selectExpr("high AS member", "low")
    sizes = stars.groupBy("low").count().toDF("component", "others")
    labelled = members.join(stars, "member", "left").selectExpr(
        "member", "coalesce(low, member) AS component"
    )
    return lookup_join(
        labelled, sizes, ["component"], spread_by=["member"], how="left"
    ).selectExpr("member", "component", "coalesce(others, 0) + 1 AS component_size")

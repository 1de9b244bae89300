"""Per-node reachable counts and maximum distances, computed without materializing the transitive closure.

Nodes with in-degree 1 form trees, each rooted at a *head* whose in-degree is 0 or greater than 1. A simple
cycle is broken at one node, which becomes its root. Every non-tree edge points to a root, so a node reaches
its own subtree plus the entire trees of some roots. Subtrees are aggregated by pointer doubling, and paths
are enumerated only between *junctions*: roots with incoming edges, and nodes where the paths to them branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.graph import (
    propagate_nearest_labels,
    shortest_paths,
    strongly_connected_components,
)
from emberline.operators.shaping import select_and_rename, union_all
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize, scratch_scope


def summarize_reachability(edges: DataFrame, counted_nodes: DataFrame) -> DataFrame:
    """Return, for each ``node`` in ``counted_nodes``, the number of other counted nodes ``reached``, if any.

    ``farthest`` is the maximum shortest-path distance to those nodes. ``edges`` must not contain duplicates
    or self-loops. Chains, trees and simple cycles of n nodes require O(n log n) rows.
    """
    with scratch_scope(edges.sparkSession) as keep_result:
        nodes = materialize(_with_subtree_stats(_build_forest(edges, counted_nodes)))
        cross_tree_reach = materialize(_compute_cross_tree_reach(edges, nodes))
        outside_depths = _max_depth_outside_subtree(
            nodes, cross_tree_reach.where(F.col("hops_home").isNotNull())
        )
        node_stats = (
            nodes.where("is_counted")
            .join(cross_tree_reach, "node", "left")
            .join(outside_depths, "node", "left")
        )
        reached = F.coalesce("size_home", "size") - 1 + F.zeroifnull("size_elsewhere")
        farthest = F.greatest(
            "far.hops", "far_elsewhere", F.col("hops_home") + F.col("deepest_outside")
        )
        return keep_result(
            node_stats.select(
                "node", reached.alias("reached"), farthest.alias("farthest")
            ).where("reached > 0")
        )


def _build_forest(edges: DataFrame, counted_nodes: DataFrame) -> DataFrame:
    """Return each node with its ``parent`` (null for a root) and ``has_exit``, which flags an edge to a root."""
    in_degrees = edges.groupBy("_to").agg(
        F.min("_from").alias("_from"), F.count("*").alias("owners")
    )
    single_parent_edges = materialize(
        in_degrees.where(F.col("owners") == 1).drop("owners")
    )
    cycles = (
        strongly_connected_components(single_parent_edges)
        .groupBy("label")
        .count()
        .where(F.col("count") > 1)
    )
    tree_edges = single_parent_edges.join(
        cycles.select(F.col("label").alias("_to")), "_to", "left_anti"
    )
    edges_with_parent = skew_join(
        edges,
        select_and_rename(tree_edges, {"_to": "_to", "_from": "parent"}),
        "_to",
        "left",
    )
    source_nodes = edges_with_parent.select(
        F.col("_from").alias("node"), F.col("parent").isNull().alias("has_exit")
    )
    by_node = union_all(
        [source_nodes, edges_with_parent.select(F.col("_to").alias("node"), "parent")]
    ).groupBy("node")
    nodes = by_node.agg(
        F.max("parent").alias("parent"), (F.count_if("has_exit") > 0).alias("has_exit")
    )
    return nodes.join(
        counted_nodes.withColumn("is_counted", F.lit(True)), "node", "left"
    ).fillna(False)


def _with_subtree_stats(forest: DataFrame) -> DataFrame:
    """Add each node's root (``head``) and ``depth``, and aggregate ``size``, ``far`` and ``has_exit`` over its subtree.

    ``size`` is the number of counted nodes in the subtree, and ``far`` is the farthest of them. Loop invariant:
    the aggregates cover descendants fewer than ``stride`` edges away, and ``above`` is the ancestor exactly
    ``stride`` edges up.
    """
    initial_columns = {
        "above": F.col("parent"),
        "head": F.coalesce("parent", "node"),
        "depth": F.col("parent").isNotNull().cast("long"),
        "size": F.col("is_counted").cast("long"),
        "far": F.when(
            F.col("is_counted"), F.struct(F.lit(0).cast("long").alias("hops"), "node")
        ),
        "is_open": F.lit(True),
    }
    state = materialize(forest.withColumns(initial_columns))
    stride = 1
    converged_dfs = []
    while not (
        nodes_with_ancestor := state.where(F.col("above").isNotNull())
    ).isEmpty():
        descendant_stats = nodes_with_ancestor.groupBy(
            F.col("above").alias("node")
        ).agg(
            F.sum("size").alias("more_size"),
            F.max(F.col("far").withField("hops", F.col("far.hops") + stride)).alias(
                "more_far"
            ),
            F.bool_or("has_exit").alias("more_exits"),
        )
        ancestors = state.select(
            F.col("node").alias("above"),
            F.struct("above", "head", "depth").alias("next"),
        )
        updated_columns = {
            "above": F.col("next.above"),
            "head": F.coalesce("next.head", "head"),
            "depth": F.col("depth") + F.zeroifnull("next.depth"),
            "size": F.col("size") + F.zeroifnull("more_size"),
            "far": F.greatest("far", "more_far"),
            "has_exit": F.greatest("has_exit", "more_exits"),
            "is_open": F.col("next.above").isNotNull() | F.col("more_size").isNotNull(),
        }
        joined = skew_join(state, ancestors, "above", "left").join(
            descendant_stats, "node", "left"
        )
        next_state = materialize(
            joined.withColumns(updated_columns).select(*state.columns)
        )
        stride = 2 * stride
        converged_dfs.append(next_state.where(~F.col("is_open")))
        state = next_state.where("is_open")
    return union_all([*converged_dfs, state]).drop("above", "is_open")


def _compute_cross_tree_reach(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each node's reachability through non-tree edges.

    ``size_elsewhere`` and ``far_elsewhere`` cover trees other than the node's own. If the node can reach its
    own root, ``hops_home`` is the distance to that root and ``size_home`` is the size of the whole tree.
    """
    is_root = F.col("parent").isNull()
    targets = nodes.where(is_root | F.col("has_exit")).select(
        F.col("node").alias("_to"), is_root.alias("into_head")
    )
    exit_path_edges = materialize(skew_join(edges, targets, "_to"))
    branch_nodes = (
        exit_path_edges.groupBy("_from")
        .count()
        .where(F.col("count") > 1)
        .select("_from")
    )
    junctions = materialize(
        branch_nodes.union(exit_path_edges.where("into_head").select("_to"))
        .distinct()
        .toDF("node")
    )
    junction_seeds = junctions.select(
        "node", F.col("node").alias("label"), F.lit(0).alias("hops")
    )
    steps = exit_path_edges.select(
        F.col("_from").alias("node"), F.col("_to").alias("via"), F.lit(1).alias("hops")
    )
    next_junctions = propagate_nearest_labels(
        junction_seeds, skew_join(steps, junctions, "node", "left_anti")
    )

    outgoing_steps = skew_join(steps, junctions, "node", "left_semi").drop("hops")
    junction_edges = skew_join(
        outgoing_steps, next_junctions.withColumnRenamed("node", "via"), "via"
    ).withColumn("hops", F.col("hops") + 1)
    edge_mapping = {"node": "_from", "label": "_to", "hops": "hops"}
    paths = shortest_paths(select_and_rename(junction_edges, edge_mapping)).unionByName(
        select_and_rename(junction_seeds, edge_mapping)
    )
    paths_to_roots = skew_join(
        paths,
        nodes.where(is_root).select(F.col("node").alias("_to"), "size", "far"),
        "_to",
    )

    start_nodes = next_junctions.withColumnRenamed("label", "_from").join(
        nodes.select("node", "head"), "node"
    )
    is_own_root = F.col("_to") == F.col("head")
    hops = F.col("hops")
    reachable_roots = skew_join(
        materialize(start_nodes.select("head", "_from").distinct()),
        paths_to_roots,
        "_from",
    )
    totals = reachable_roots.groupBy("_from", "head").agg(
        F.sum(F.when(~is_own_root, F.col("size"))).alias("size_elsewhere"),
        F.max(F.when(~is_own_root, hops + F.col("far.hops"))).alias("far_elsewhere"),
        F.max(F.when(is_own_root, F.col("size"))).alias("size_home"),
        F.max(F.when(is_own_root, hops)).alias("hops_home"),
    )
    total_distances = {
        name: F.col(name) + hops for name in ("far_elsewhere", "hops_home")
    }
    return (
        skew_join(start_nodes, totals, ["_from", "head"])
        .withColumns(total_distances)
        .drop("_from", "head", "hops")
    )


def _max_depth_outside_subtree(nodes: DataFrame, cycle_nodes: DataFrame) -> DataFrame:
    """For each node that can reach its own root, return the maximum counted-node depth in its tree outside its subtree."""
    cycle_node_stats = nodes.join(cycle_nodes, "node", "left_semi")
    parents = cycle_node_stats.select(
        F.col("node").alias("parent"),
        F.struct("depth", "far", "is_counted").alias("up"),
    )
    children = materialize(skew_join(nodes, materialize(parents), "parent"))
    contains_deepest = F.col("far.node").eqNullSafe(F.col("up.far.node"))
    candidate_depth = F.greatest(
        F.when(~contains_deepest, F.col("depth") + F.col("far.hops")),
        F.when(F.col("up.is_counted"), F.col("up.depth")),
    )
    runner_up_depths = children.groupBy("parent").agg(
        F.max(candidate_depth).alias("rival")
    )
    outside_depth = F.when(contains_deepest, F.col("rival")).otherwise(
        F.col("up.depth") + F.col("up.far.hops")
    )
    cycle_children = skew_join(
        children.join(cycle_nodes, "node", "left_semi"), runner_up_depths, "parent"
    ).withColumn("hops", F.lit(0))
    seeds = cycle_children.select(
        "node", (-outside_depth).alias("label"), "hops"
    ).dropna()
    depth_labels = propagate_nearest_labels(
        seeds, cycle_children.select("node", F.col("parent").alias("via"), "hops")
    )
    return depth_labels.select("node", (-F.col("label")).alias("deepest_outside"))

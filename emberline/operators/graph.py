"""Graph algorithms with no depth limit, over edge tables with ``_from`` and ``_to`` columns.

Each iteration runs a few joins and aggregations and materializes the output in the shared scratch
directory. Each algorithm runs to convergence and leaves only its final result there. Adjacency lists
are never collected, so a single vertex may own any fraction of the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.shaping import select_and_rename, union_all
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize, release, scratch_scope

# No simple path is this long. A link can only reach this hop count by going around a cycle.
_LONGEST_PATH = 2**31 - 1

# Switch from trimming to label propagation once an iteration removes less than this fraction of the edges.
_MIN_TRIM_SHARE = 0.1


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops."""
    return edges.where(F.col("_from") != F.col("_to")).select("_from", "_to").distinct()


def with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, value: str, how: str = "inner"
) -> DataFrame:
    """Join the ``value`` column of ``nodes`` onto both endpoints of each edge, as ``at_from`` and ``at_to``."""
    joined = edges
    for endpoint in ("_from", "_to"):
        endpoint_values = select_and_rename(
            nodes, {"node": endpoint, value: f"at{endpoint}"}
        )
        joined = skew_join(joined, endpoint_values, endpoint, how, skewed_like=edges)
    return joined


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a neighbour, with a representative of its undirected component as ``label``.

    Each iteration contracts nodes into a random nearby leader, which shrinks the graph by a constant factor
    on average. Total work is linear in the number of edges, and the number of iterations is logarithmic.
    """
    with scratch_scope(edges.sparkSession) as keep:
        remaining = materialize(_to_undirected(edges, "_from", "_to"))
        leader_mappings = []
        while not remaining.isEmpty():
            leader_mappings.append(
                _select_leaders(remaining, seed=len(leader_mappings))
            )
            contracted = materialize(
                _to_undirected(
                    with_endpoint_values(remaining, leader_mappings[-1], "label"),
                    "at_from",
                    "at_to",
                )
            )
            release(remaining)
            remaining = contracted

        labels = (
            leader_mappings.pop()
            if leader_mappings
            else remaining.toDF("node", "label")
        )
        for mapping in reversed(leader_mappings):
            resolved = skew_join(
                mapping, labels.toDF("label", "final"), "label", "left"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "label").alias("label")
            )
        return keep(labels)


def propagate_nearest_labels(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``(hops, label)`` for each ``node`` across its own seeds and all reachable seeds.

    ``seeds`` has the columns ``node, label, hops``. ``links`` has ``node, via, hops`` and lets the node
    inherit the label of ``via`` at that many additional hops. Pointer jumping skips nodes with a single
    outgoing link, so a chain converges in a number of iterations logarithmic in its length.
    """
    initial_state = union_all([seeds.withColumn("improved", F.lit(True)), links])
    with scratch_scope(initial_state.sparkSession) as keep:
        # Each iteration carries forward only labels that can still propagate, so the result needs every state.
        states = [
            materialize(initial_state.withColumn("hops", F.col("hops").cast("long")))
        ]
        while _may_improve(states[-1]):
            states.append(materialize(_propagate_labels_once(states[-1])))
        by_node = union_all(states).where(F.col("via").isNull()).groupBy("node")
        return keep(
            by_node.agg(F.min(F.struct("hops", "label")).alias("best")).select(
                "node", "best.*"
            )
        )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Give mutually reachable nodes the same ``label``. A node on no cycle is omitted or forms a singleton.

    Each node finds its minimum ancestor and minimum descendant under a random ordering of all nodes.
    If the two are equal, that node labels its component. An edge whose endpoints differ in either value
    is on no cycle, so the remaining graph splits into subgraphs for the next iteration.
    """
    components = [edges.limit(0).select("_from", "_to").toDF("node", "label")]
    with scratch_scope(edges.sparkSession) as keep:
        remaining = _trim_edges(
            edges.select("_from", "_to").where(F.col("_from") != F.col("_to"))
        )
        while not remaining.isEmpty():
            min_labels = materialize(
                _min_ancestor_and_descendant(remaining, seed=len(components))
            )
            is_resolved = F.col("first.above") == F.col("first.below")
            components.append(
                min_labels.where(is_resolved).select(
                    "node", F.col("first.above").alias("label")
                )
            )
            subgraph_edges = with_endpoint_values(
                remaining, min_labels.where(~is_resolved), "first"
            ).where(F.col("at_from") == F.col("at_to"))
            pruned = _drop_trees(_trim_edges(simplify_edges(subgraph_edges)))
            release(remaining)
            remaining = pruned
        return keep(union_all(components))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``hops`` from each node to every other reachable node, with ``hops`` as edge weight.

    Each iteration doubles the maximum number of edges per path. The result has one row per reachable pair,
    so callers should contract the graph as much as possible first.
    """

    def select_shortest(candidates: DataFrame) -> DataFrame:
        by_pair = candidates.where(F.col("_from") != F.col("_to")).groupBy(
            "_from", "_to"
        )
        return materialize(
            by_pair.agg(F.min(F.struct("hops", "edges")).alias("best")).select(
                "_from", "_to", "best.*"
            )
        )

    paths = select_shortest(edges.withColumn("edges", F.lit(1)))
    length = 1
    while not (frontier := paths.where(F.col("edges") == length)).isEmpty():
        prefixes = select_and_rename(
            frontier, {"_from": "_from", "_to": "middle", "hops": "first_hops"}
        )
        joined = skew_join(
            paths.withColumnRenamed("_from", "middle"), prefixes, "middle"
        )
        extended_paths = joined.withColumns(
            {
                "hops": F.col("hops") + F.col("first_hops"),
                "edges": F.col("edges") + length,
            }
        )
        next_paths = select_shortest(
            paths.unionByName(extended_paths.select(*paths.columns))
        )
        release(paths)
        paths, length = next_paths, 2 * length
    return paths.drop("edges")


def _to_undirected(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = edges.select(
        F.least(src_col, dst_col).alias("_from"),
        F.greatest(src_col, dst_col).alias("_to"),
    )
    return simplify_edges(ordered)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node``, ``neighbour`` and ``above`` (the neighbour is the source)."""
    directions = [
        F.struct(
            F.col(node).alias("node"),
            F.col(neighbour).alias("neighbour"),
            F.lit(above).alias("above"),
        )
        for node, neighbour, above in (("_to", "_from", True), ("_from", "_to", False))
    ]
    return edges.select(F.inline(F.array(*directions)))


def _random_order_key(node: str, seed: int) -> Column:
    """Return a ``(rank, id)`` sort key that puts nodes in a deterministic pseudorandom order."""
    return F.struct(
        F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("id")
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: its minimum neighbour or that node's minimum neighbour, whichever sorts first."""
    min_neighbour = F.min(_random_order_key("neighbour", seed))["id"]
    candidates = materialize(
        _symmetrize_edges(edges).groupBy("node").agg(min_neighbour.alias("pick"))
    )
    two_hop_candidates = skew_join(
        candidates, candidates.toDF("pick", "second_pick"), "pick"
    )
    leader = F.least(
        _random_order_key("pick", seed), _random_order_key("second_pick", seed)
    )["id"]
    leaders = materialize(two_hop_candidates.select("node", leader.alias("label")))
    release(candidates)
    return leaders


def _may_improve(state: DataFrame) -> bool:
    improved_count, link_count = state.agg(
        F.count_if("improved"), F.count("via")
    ).first()
    return improved_count > 0 and link_count > 0


def _propagate_labels_once(state: DataFrame) -> DataFrame:
    """Run one iteration of :func:`propagate_nearest_labels`. Rows with a ``via`` are links; the rest are labels.

    Only link targets can affect later iterations. Only their labels are carried forward, which
    shrinks the state, and only a better label for a link target counts as ``improved``.
    """
    is_link = F.col("via").isNotNull()
    nodes = state.groupBy("node").agg(
        F.min(F.when(~is_link, F.struct("hops", "label"))).alias("best"),
        F.min(F.when(is_link, F.struct("hops", "via"))).alias("link"),
        F.count("via").alias("link_count"),
    )
    links_with_targets = skew_join(
        state.where(is_link), nodes.withColumnRenamed("node", "via"), "via"
    )

    hops = F.col("hops")
    link_count = F.col("link_count")
    target_label = _state_row("via", F.col("best.hops"), label="best.label")
    propagated_label = _state_row(
        "node", hops + F.col("best.hops"), label="best.label", offered=True
    )
    next_link = F.when(
        link_count == 1, _state_row("node", hops + F.col("link.hops"), via="link.via")
    )
    next_link = next_link.when(link_count > 1, _state_row("node", hops, via="via"))
    candidates = links_with_targets.select(
        F.inline(F.array(target_label, propagated_label, next_link))
    )

    best_candidate = F.min(
        F.when(hops <= _LONGEST_PATH, F.struct("hops", "label", "offered"))
    )
    is_target = ~F.bool_and("offered")
    by_pair = candidates.where(~F.col("via").eqNullSafe(F.col("node"))).groupBy(
        "node", "via"
    )
    merged = by_pair.agg(
        best_candidate.alias("least"),
        (best_candidate["offered"] & is_target).alias("improved"),
    )
    return merged.where(F.col("least").isNotNull()).select(
        "node", "via", "least.hops", "least.label", "improved"
    )


def _state_row(
    node: str,
    hops: Column,
    via: str | None = None,
    label: str | None = None,
    offered: bool = False,
) -> Column:
    source_columns = {"node": node, "via": via, "label": label}
    fields = [
        (F.col(source) if source else F.lit(None)).alias(name)
        for name, source in source_columns.items()
    ]
    return F.struct(*fields, hops.alias("hops"), F.lit(offered).alias("offered"))


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Repeatedly remove edges incident to a source or sink node, until an iteration removes too few."""
    previous_count = float("inf")
    while True:
        node_flags = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg((F.bool_or("above") & ~F.bool_and("above")).alias("inner"))
        )
        trimmed = materialize(
            with_endpoint_values(edges, node_flags.where("inner"), "inner", "left_semi")
        )
        release(edges)
        edges, edge_count = trimmed, trimmed.count()
        if edge_count == 0 or edge_count > previous_count * (1 - _MIN_TRIM_SHARE):
            return edges
        previous_count = edge_count


def _drop_trees(edges: DataFrame) -> DataFrame:
    """Drop nodes whose only ancestor path ends at a root. Unlike trimming, this is fast on long chains."""
    if edges.isEmpty():
        return edges
    owner = F.when(F.col("above"), F.col("neighbour"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count(owner).alias("owners"), F.min(owner).alias("via"))
    )
    nodes = nodes.withColumn("hops", F.lit(0))
    roots = nodes.where(F.col("owners") == 0).select(
        "node", "hops", F.lit(True).alias("label")
    )
    tree_nodes = propagate_nearest_labels(
        roots, nodes.where(F.col("owners") == 1).drop("owners")
    )
    return materialize(
        skew_join(
            edges,
            select_and_rename(tree_nodes, {"node": "_from"}),
            "_from",
            "left_anti",
        )
    )


def _min_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its minimum ancestor and descendant as ``first``. Both include the node itself.

    Both searches run as a single label propagation, using one copy of each node per direction.
    """
    symmetric_edges = _symmetrize_edges(edges)
    node = F.struct("above", F.col("node").alias("id")).alias("node")
    via = F.struct("above", F.col("neighbour").alias("id")).alias("via")
    seeds = symmetric_edges.select(
        node, _random_order_key("node", seed).alias("label"), F.lit(0).alias("hops")
    ).distinct()
    labels = propagate_nearest_labels(
        seeds, symmetric_edges.select(node, via, F.lit(0).alias("hops"))
    )
    min_labels = F.struct(
        F.max(F.when(F.col("node.above"), F.col("label.id"))).alias("above"),
        F.max(F.when(~F.col("node.above"), F.col("label.id"))).alias("below"),
    )
    return (
        labels.groupBy(F.col("node.id").alias("id"))
        .agg(min_labels.alias("first"))
        .withColumnRenamed("id", "node")
    )

"""Test the graph algorithms against a pure-Python breadth-first search."""

import math
import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from emberline.operators import graph
from emberline.operators.reach import summarize_reachability
from emberline.plans.ownership.structure import downstream_devices
from emberline.sources import files
from tests.comparison import collect_rows
from tests.fleets import write_tables

LONG_CHAIN_LENGTH = 500


def make_random_edges(seed):
    """Generate a small random graph with duplicate edges, self-loops and a separate high-degree hub."""
    rng = random.Random(seed)
    edges = [(f"n{rng.randrange(70)}", f"n{rng.randrange(70)}") for _ in range(95)]
    return (
        edges
        + edges[:5]
        + [("n1", "n1"), ("x", "x")]
        + [("hub", f"leaf{i}") for i in range(50)]
    )


def chain(prefix, length):
    return list(pairwise(f"{prefix}{i}" for i in range(length)))


def distances(edges):
    """Return the shortest hop count from each node to every reachable node, including itself."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    hops_by_start = {}
    for start in {node for edge in edges for node in edge}:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for neighbor in adjacency[node] - hops.keys():
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
        hops_by_start[start] = hops
    return hops_by_start


def get_components(labels_df):
    """Group nodes by label and return the components with at least two nodes."""
    nodes_by_label = defaultdict(list)
    for node, label in collect_rows(labels_df.select("node", "label")):
        nodes_by_label[label].append(node)
    return {tuple(sorted(nodes)) for nodes in nodes_by_label.values() if len(nodes) > 1}


@pytest.fixture
def table(spark):
    return lambda edges: spark.createDataFrame(edges, "_from string, _to string")


@pytest.fixture
def writes(monkeypatch):
    """Record the DataFrames that the algorithms materialize, as a proxy for their iteration count."""
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    return materialized_dfs


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each scratch table, keyed by path."""
    row_counts = {}
    original_write_new = files.write_new

    def write_and_count(writer, path):
        original_write_new(writer, path)
        row_counts[path] = pyarrow.dataset.dataset(path).count_rows()

    monkeypatch.setattr(files, "write_new", write_and_count)
    return row_counts


def test_connected_components(table, writes):
    edges = make_random_edges(1) + chain("c", LONG_CHAIN_LENGTH)
    reachable = distances(edges + [edge[::-1] for edge in edges])
    assert get_components(graph.connected_components(table(edges))) == {
        tuple(sorted(hops)) for hops in reachable.values() if len(hops) > 1
    }
    assert len(writes) < 30


@pytest.mark.parametrize("seed", [1, 2])
def test_strongly_connected_components(table, seed):
    edges = make_random_edges(seed) + [
        ("p", "q"),
        ("q", "p"),
        ("q", "between"),
        ("between", "r"),
        ("r", "s"),
        ("s", "r"),
    ]
    reachable = distances(edges)
    components = {
        tuple(sorted(other for other in reachable[node] if node in reachable[other]))
        for node in reachable
    }
    assert get_components(graph.strongly_connected_components(table(edges))) == {
        nodes for nodes in components if len(nodes) > 1
    }


def test_scc_converges_quickly_on_long_cycle(table, writes):
    cycle = [*chain("c", LONG_CHAIN_LENGTH), (f"c{LONG_CHAIN_LENGTH - 1}", "c0")]
    assert get_components(graph.strongly_connected_components(table(cycle))) == {
        tuple(sorted(src for src, _ in cycle))
    }
    assert len(writes) < 20


def test_scc_converges_quickly_on_long_acyclic_chain(table, writes):
    assert (
        get_components(
            graph.strongly_connected_components(table(chain("c", LONG_CHAIN_LENGTH)))
        )
        == set()
    )
    assert len(writes) < 35


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_propagate_nearest_labels(spark, table, writes, seed):
    edges = (
        make_random_edges(seed)
        + chain("c", LONG_CHAIN_LENGTH)
        + [("u", "v"), ("v", "w"), ("w", "u")]
    )
    sources = ["n1", "n2", "n3", "c0", "hub"]
    seeds_df = spark.createDataFrame(
        [(node, node, 0) for node in sources], "node string, label string, hops int"
    )
    edges_df = table(edges).toDF("via", "node").withColumn("hops", F.lit(1))

    reachable = distances(edges)
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in reachable[source].items():
            candidates_by_node[node].append((hops, source))
    assert sorted(
        collect_rows(graph.propagate_nearest_labels(seeds_df, edges_df))
    ) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )
    assert len(writes) < 15


def test_shortest_paths_cleans_up_intermediate_tables(table, rows_written):
    edges = make_random_edges(4) + chain("c", 40)
    expected = [
        (start, end, hops)
        for start, ends in distances(edges).items()
        for end, hops in ends.items()
        if hops
    ]
    paths_df = graph.shortest_paths(table(edges).withColumn("hops", F.lit(1)))
    assert sorted(collect_rows(paths_df)) == sorted(expected)
    assert (
        len(rows_written) > 5 and sum(Path(path).exists() for path in rows_written) == 1
    )


def test_reachability_handles_trees_shared_nodes_and_cycles(spark, table):
    """Check many small disjoint graphs, from trees to cyclic graphs, counting only a subset of the nodes."""
    rng, edges = random.Random(0), set()
    for graph_id in range(80):
        pairs = [(rng.randrange(max(node - 4, 0), node), node) for node in range(1, 18)]
        pairs += [rng.sample(range(18), 2) for _ in range(graph_id % 5)] + [
            (rng.randrange(1, 18), 0)
        ] * (graph_id % 2)
        edges |= {(f"{graph_id}/{src}", f"{graph_id}/{dst}") for src, dst in pairs}
    reachable = distances(sorted(edges))
    counted_nodes = {node for node in sorted(reachable) if rng.random() < 0.7}
    hops_by_node = {
        node: [
            hops
            for other, hops in reachable[node].items()
            if hops and other in counted_nodes
        ]
        for node in counted_nodes
    }
    summary_df = summarize_reachability(
        table(sorted(edges)),
        spark.createDataFrame([(node,) for node in counted_nodes], "node string"),
    )
    assert sorted(collect_rows(summary_df)) == sorted(
        (node, len(hops), max(hops)) for node, hops in hops_by_node.items() if hops
    )


def test_downstream_devices_writes_n_log_n_rows_on_long_chain_and_cycle(
    spark, tmp_path, rows_written
):
    size = 20_000
    edges = [
        *chain("chain", size),
        *chain("cycle", size),
        (f"cycle{size - 1}", "cycle0"),
    ]
    devices = [
        (f"{prefix}{i}", *[None] * 8)
        for prefix in ("chain", "cycle")
        for i in range(size)
    ]
    result_df = downstream_devices(
        spark, write_tables(tmp_path, owns=edges, v_devices=devices)
    ).drop("type", "model")
    expected = [
        (f"chain{size - 1 - descendant_count}", 1, descendant_count, descendant_count)
        for descendant_count in range(1, size)
    ]
    expected += [(f"cycle{i}", 1, size - 1, size - 1) for i in range(size)]
    assert sorted(collect_rows(result_df)) == sorted(expected)
    assert sum(rows_written.values()) < 10 * len(devices) * math.log2(size)

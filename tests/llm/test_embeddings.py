"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberline.llm import embeddings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    min_reachable_ids,
)

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def expected_adjacency_matrix(vectors):
    return (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("shift", [0, 1])
def test_high_recall_and_no_false_positives_near_threshold(spark, shift):
    """A nonzero shift biases all vectors in one direction, mimicking the anisotropy of real embeddings."""
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(1500, 64)) + shift)
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(
                base_vectors, rng.uniform(0.88, 0.92, len(base_vectors)), rng
            ),
        ]
    )
    result = (
        embeddings.find_near_duplicates(table(spark, enumerate(vectors.tolist())))
        .orderBy("vec_id")
        .toArrow()
    )
    expected_degrees = expected_adjacency_matrix(vectors).sum(axis=1)
    assert (result["n_links"].to_numpy() <= expected_degrees).all()
    assert result["n_links"].to_numpy().sum() >= 0.97 * expected_degrees.sum() > 1000


def test_dense_cluster_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(2)
    # Vectors near the cluster centre form a clique; the rest require pairwise comparison.
    cluster = (
        rng.normal(size=32)
        + rng.normal(size=(120, 32)) * np.linspace(0.01, 0.2, 120)[:, None]
    )
    angles = np.arange(12) * 0.24
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 30))])
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:5], 3 * cluster[:2], chain, rng.normal(size=(150, 32))]
        )
    )
    adjacency = expected_adjacency_matrix(vectors)
    ids = list(range(len(vectors)))
    component_ids = min_reachable_ids(ids, zip(*np.nonzero(adjacency)))
    result = embeddings.find_near_duplicates(
        table(spark, enumerate(vectors.tolist())), block_rows=16
    )
    assert collect_multiset(result, *RESULT_COLUMNS) == Counter(
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i) for i in ids
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(None, [2.0, 2.0]), (22, [1.0, 1.0, 0.0]), (None, [-1.0, -1.0])]
    expected = [(i, 0, i, True) for i in range(12)] + [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
    ]
    expected += [(None, 3, 20, False), (22, 0, 22, True), (None, 0, None, True)]
    assert collect_multiset(
        embeddings.find_near_duplicates(table(spark, rows)), *RESULT_COLUMNS
    ) == Counter(expected)


@pytest.mark.parametrize("count", [0, 2])
def test_handles_empty_input_and_single_distinct_vector(spark, count):
    result = embeddings.find_near_duplicates(
        table(spark, [(i, [1.0, 2.0]) for i in range(count)])
    )
    assert collect_multiset(result, *RESULT_COLUMNS) == Counter(
        (i, 1, 0, i == 0) for i in range(count)
    )


def test_learned_rotation_reduces_quantisation_error_and_keeps_bits_balanced():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=2000)] + rng.normal(
        scale=0.3, size=(2000, 16)
    )
    vectors -= vectors.mean(axis=0)
    rotation = embeddings.learn_rotation(vectors, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(vectors @ rotation).sum() > 1.05 * np.abs(vectors).sum()
    assert np.abs((vectors @ rotation > 0).mean(axis=0) - 0.5).max() < 0.15

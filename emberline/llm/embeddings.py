"""Near-duplicate detection for embeddings using iterative quantization (ITQ; Gong and Lazebnik, 2011).

Rotations learned on a sample encode each vector as a long binary code with balanced bits. The code is
split into substrings, each the key of one hash table (multi-index hashing; Norouzi et al., 2012). Vectors
that collide in a table and whose full codes are within a Hamming radius are reranked by exact cosine
similarity. Only the codes are shuffled for candidate generation; embeddings are joined in for candidates only.

Vectors within half the threshold angle of the same leader are all pairwise linked. These *cliques* are
extracted from oversized buckets first and their links are counted without enumerating pairs, which avoids
quadratic work on large near-duplicate clusters.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.corpus import hash128
from emberline.llm.linking import (
    BLOCK_ROWS,
    Tile,
    drop_already_compared_pairs,
    assign_tiles,
    map_tiles,
    filter_candidate_members,
    find_component_roots,
    with_component_labels,
)
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize, scratch_scope

# Target number of vectors per bucket, which determines the key length in bits.
_BUCKET_SIZE = 64
_MIN_KEY_BITS, _MAX_KEY_BITS = 4, 40

_MAX_PRINCIPAL_AXES = 256
_MAX_ROTATIONS = 32
_ITERATIONS = 20
_MIN_PROBES = 1000
_ENCODE_BATCH_SIZE = 1024


class CodeIndex(NamedTuple):
    """Parameters for encoding unit vectors as binary codes and searching those codes.

    Each bit is the sign of one component of ``(vector - mean) @ planes``. There are ``tables`` hash tables, each
    keyed by ``key_bits`` bits. Candidate pairs have a Hamming distance of at most ``radius`` over the full code.
    """

    mean: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into 64-bit words."""
        bits = np.zeros(
            (len(unit_vectors), 64 * math.ceil(self.planes.shape[1] / 64)), bool
        )
        bits[:, : self.planes.shape[1]] = (unit_vectors - self.mean) @ self.planes > 0
        return np.packbits(bits, axis=1).view(np.uint64)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket ID in each hash table. A bucket ID modulo ``tables`` gives its table index."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.tables * self.key_bits
        ]
        keys = bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )
        return keys * self.tables + np.arange(self.tables)


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    max_sample: int = 6_000,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Rows are linked if their ``embedding`` cosine similarity is at least ``threshold``. The index is fitted on
    at most ``max_sample`` vectors and sized to achieve ``recall`` for pairs exactly at the threshold; recall is
    higher for more similar pairs. ``component_id`` is the minimum ID in the row's connected component, and
    ``kept`` is true if it equals ``vec_id``. A null ID is the minimum only if the component has no other ID.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. Duplicate rows are linked to each other. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashed = vectors.select(
        "vec_id", "embedding", F.when(is_valid, hash128("embedding")).alias("digest")
    )
    with scratch_scope(vectors.sparkSession) as persist_result:
        by_embedding = hashed.where(F.col("digest").isNotNull()).groupBy(
            "digest", "embedding"
        )
        deduplicated = by_embedding.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        points = materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        sample = (
            points.orderBy("digest")
            .limit(max_sample)
            .select("embedding")
            .toArrow()["embedding"]
            .combine_chunks()
        )
        index = fit_index(_to_unit_vectors(sample), points.count(), threshold, recall)
        codes = materialize(_encode_points(points, index))
        cliques = materialize(_find_cliques(codes, points, threshold, block_rows))
        matches = materialize(
            _find_neighbours(codes, cliques, points, index, threshold, block_rows)
        )
        matches = matches.unionByName(_count_clique_neighbours(cliques))

        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = with_component_labels(
            points.drop("embedding"),
            matches.select("node", "root").toDF("_from", "_to"),
        )
        nodes = materialize(nodes.join(degrees, "node", "left"))
        stats = skew_join(
            nodes,
            nodes.groupBy("label").agg(F.min("least_id").alias("group_id")),
            "label",
        )
        stats = stats.select(
            "digest",
            "group_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        )
        component_id = F.coalesce("group_id", "vec_id")
        return persist_result(
            skew_join(hashed.drop("embedding"), stats, "digest", "left").select(
                "vec_id",
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def fit_index(
    sample: np.ndarray, vector_count: int, threshold: float, recall: float
) -> CodeIndex:
    """Learn rotations on half of a ``sample`` of unit vectors, and size the index for ``vector_count`` vectors.

    Each sampled vector is paired with a synthetic neighbour exactly at the threshold. Hash tables are added
    until the collision rate of these pairs reaches ``recall`` in both the training and held-out halves. If it
    never does, the keys are shortened, down to zero bits if necessary.
    """
    if len(sample) < 2:
        return CodeIndex(np.zeros(1), np.ones((1, 1)), tables=1, key_bits=0, radius=1)
    rng = np.random.default_rng(0)
    training = sample[::2]
    probe_shape = (max(len(sample) // 2, _MIN_PROBES), sample.shape[1])
    probes = np.vstack(
        [np.resize(training, probe_shape), np.resize(sample[1::2], probe_shape)]
    )
    mean = training.mean(axis=0)
    principal_axes = np.linalg.eigh((training - mean).T @ (training - mean))[1][
        :, -_MAX_PRINCIPAL_AXES:
    ]
    projected = (training - mean) @ principal_axes
    neighbours = _perturb_probes(probes, sample, threshold, rng)

    target_bits = min(
        max(round(math.log2(vector_count / _BUCKET_SIZE)), _MIN_KEY_BITS), _MAX_KEY_BITS
    )
    planes = []
    bit_flips = np.empty((len(probes), 0), bool)
    while len(planes) < _MAX_ROTATIONS and not _count_required_tables(
        bit_flips, target_bits, recall
    ):
        planes.append(principal_axes @ learn_rotation(projected, rng))
        bit_flips = np.hstack(
            [
                bit_flips,
                ((probes - mean) @ planes[-1] > 0)
                != ((neighbours - mean) @ planes[-1] > 0),
            ]
        )
    for key_bits in range(target_bits, 0, -1):
        if table_count := _count_required_tables(bit_flips, key_bits, recall):
            return CodeIndex(
                mean,
                np.hstack(planes),
                table_count,
                key_bits,
                radius=int(bit_flips.sum(axis=1).max()),
            )
    return CodeIndex(mean, planes[0], tables=1, key_bits=0, radius=planes[0].shape[1])


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation that reduces quantization error, alternating binarization and Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vh = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = u @ vh
    return rotation


def _perturb_probes(
    probes: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each probe by ``arccos(cosine)`` in a random direction along which the sample varies."""
    left, right = sample[rng.integers(len(sample), size=(2, len(probes)))]
    direction = left - right + rng.normal(scale=1e-6, size=probes.shape)
    direction -= probes * np.sum(direction * probes, axis=1, keepdims=True)
    direction /= np.linalg.norm(direction, axis=1, keepdims=True) + 1e-300
    return cosine * probes + math.sqrt(1 - cosine**2) * direction


def _count_required_tables(bit_flips: np.ndarray, key_bits: int, recall: float) -> int:
    """Return how many hash tables reach ``recall`` given each pair's differing bits, or 0 if there are too few bits."""
    max_tables = bit_flips.shape[1] // key_bits
    collisions = (
        ~bit_flips[:, : max_tables * key_bits]
        .reshape(len(bit_flips), max_tables, key_bits)
        .any(axis=2)
    )
    meets_recall = (
        np.mean(np.split(np.logical_or.accumulate(collisions, axis=1), 2), axis=1).min(
            axis=0
        )
        >= recall
    )
    return int(meets_recall.argmax()) + 1 if meets_recall.any() else 0


def _pad_and_scale(vectors: pa.Array) -> np.ndarray:
    """Return a zero-padded float64 matrix, with rows scaled exactly by powers of two so squaring cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, dimensions: int | None = None) -> np.ndarray:
    matrix = _pad_and_scale(vectors)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        unit_vectors
        if dimensions is None
        else np.pad(unit_vectors, [(0, 0), (0, dimensions)])[:, :dimensions]
    )


def _encode_points(points: DataFrame, index: CodeIndex) -> DataFrame:
    """Return each ``node`` with its binary ``code`` and its ``buckets``, one per hash table."""

    def encode(vectors: pa.Array) -> pa.Array:
        batches = []
        for start in range(0, len(vectors), _ENCODE_BATCH_SIZE):
            codes = index.encode(
                _to_unit_vectors(
                    vectors[start : start + _ENCODE_BATCH_SIZE], len(index.mean)
                )
            )
            buckets = arrays.lists(
                index.buckets(codes).ravel(), np.arange(len(codes) + 1) * index.tables
            )
            batches.append(
                arrays.to_struct_array(
                    code=arrays.matrix_to_binary(codes), buckets=buckets
                )
            )
        return pa.concat_arrays(batches)

    encoded = F.arrow_udf(encode, "struct<code: binary, buckets: array<long>>")(
        "embedding"
    )
    return points.withColumn("coded", encoded).select("node", "coded.*")


def _find_cliques(
    codes: DataFrame, points: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Assign each ``node`` in an oversized bucket to the lowest ``leader`` within half the threshold angle, if any."""
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def is_close(left: pa.Array, right: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(left)
        cosines = np.sum(
            unit_vectors * _to_unit_vectors(right, unit_vectors.shape[1]), axis=1
        )
        return pc.and_(
            cosines >= min_cosine, pc.equal(left.value_lengths(), right.value_lengths())
        )

    members = codes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    oversized_buckets = materialize(bucket_stats.where(F.col("size") > block_rows))
    pairs = materialize(
        skew_join(members, oversized_buckets, "bucket")
        .select("node", "leader")
        .distinct()
    )
    with_node_embedding = pairs.join(
        points.select("node", "copies", "embedding"), "node"
    )
    leaders = points.select("node", "embedding").toDF("leader", "leaders_embedding")
    with_both_embeddings = skew_join(
        with_node_embedding, leaders, "leader", skewed_like=pairs
    )
    close_pairs = with_both_embeddings.where(
        F.arrow_udf(is_close, "boolean")("embedding", "leaders_embedding")
    )
    return close_pairs.groupBy("node", "copies").agg(F.min("leader").alias("leader"))


def _count_clique_neighbours(cliques: DataFrame) -> DataFrame:
    with_sizes = skew_join(
        cliques, cliques.groupBy("leader").agg(F.sum("copies").alias("rows")), "leader"
    )
    return with_sizes.select(
        "node",
        (F.col("rows") - F.col("copies")).alias("links"),
        F.col("leader").alias("root"),
    )


def _find_neighbours(
    codes: DataFrame,
    cliques: DataFrame,
    points: DataFrame,
    index: CodeIndex,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return, per tile and ``node``, the number of ``links`` to rows outside its clique and its component ``root``."""

    def find_candidate_pairs(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        tile_codes = arrays.binary_to_matrix(tile.rows["code"], np.uint64)
        hamming_distances = np.uint16(0)
        for left_words, right_words in zip(
            tile_codes[tile.left].T, tile_codes[tile.right].T
        ):
            hamming_distances = hamming_distances + np.bitwise_count(
                left_words[:, None] ^ right_words
            )
        src, dst = tile.pairs(hamming_distances <= index.radius)
        table_id = tile.rows["bucket"][0].as_py() % index.tables
        return (
            drop_already_compared_pairs(
                index.buckets(tile_codes)[:, :table_id], src, dst
            )
            if len(src)
            else (src, dst)
        )

    def rerank(tile: Tile) -> dict:
        src, dst = find_candidate_pairs(tile)
        matrix = _pad_and_scale(tile.rows["embedding"])
        lengths = tile.rows["embedding"].value_lengths().to_numpy()
        dot_products = matrix[tile.left] @ matrix[tile.right].T
        norms = np.linalg.norm(matrix, axis=1)
        cosines = dot_products[src, dst - tile.right.start] / (norms[src] * norms[dst])
        is_match = (cosines >= threshold) & (lengths[src] == lengths[dst])
        src, dst = src[is_match], dst[is_match]
        nodes = tile.rows["node"].to_numpy()
        copies = tile.rows["copies"].to_numpy()
        degrees = (
            np.bincount(src, copies[dst], len(nodes))
            + np.bincount(dst, copies[src], len(nodes))
        ).astype(int)
        columns = {
            "node": nodes,
            "links": degrees,
            "root": find_component_roots(nodes, src, dst),
        }
        return {name: column[degrees > 0] for name, column in columns.items()}

    # A leader may not belong to its own clique, so clique labels are negative to avoid colliding with node IDs.
    label = F.coalesce(-1 - F.col("leader"), "node").alias("label")
    labelled = materialize(
        codes.join(cliques, "node", "left").select(*codes.columns, label)
    )
    members = labelled.withColumn("bucket", F.explode("buckets")).drop("buckets")
    candidates = materialize(
        filter_candidate_members(
            assign_tiles(members, block_rows), find_candidate_pairs
        )
    )
    with_embeddings = candidates.join(
        points.select("node", "embedding", "copies"), "node"
    )
    return map_tiles(with_embeddings, rerank, "node long, links long, root long")

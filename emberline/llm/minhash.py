"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

Documents that match in any LSH band are candidates. Two bits of each MinHash value are packed into a
64-byte signature, and a candidate pair's similarity is estimated from bit counts, corrected for chance
collisions. Candidates that may reach the threshold are verified against their full shingle sets.

Three steps keep the cost linear for large duplicate groups. First, identical sets are deduplicated. Next,
each set is verified against a single leader from its buckets, which connects most components. Finally,
buckets that still contain multiple components are searched exhaustively, for cross-component edges only.

Each text is represented by its set of distinct five-word shingles, with A-Z lowercased. A shorter text
is a single shingle. A text that is null or has no words has an empty set and matches nothing.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.corpus import (
    wrap_rows,
    document_key,
    doc_id_from_key,
    text_or_empty,
    unwrap_rows,
)
from emberline.llm.linking import (
    BLOCK_ROWS,
    Tile,
    drop_already_compared_pairs,
    assign_tiles,
    map_tiles,
    filter_candidate_members,
    with_component_labels,
)
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize, scratch_scope

PERMUTATIONS = 256
BITS = 2

_SIGNATURE_WORDS = PERMUTATIONS * BITS // 64
_COLLISION_PROBABILITY = 2**-BITS

# Selects the low bit of every two-bit field.
_FIELD_MASK = 0x5555555555555555

# Pairs whose estimate is more than this many standard errors below the threshold are pruned.
_STANDARD_ERRORS = 4.5

# Sized so that a block's shingles stay in the CPU cache while all permutations are applied.
_BLOCK_BYTES = 512 * 1024


class MinHashConfig(NamedTuple):
    """MinHash LSH parameters. Sets match when their Jaccard similarity is at least ``percent`` percent.

    With ``bands`` bands of ``rows`` MinHash values each, the false negative rate at similarity s is
    ``(1 - s ** rows) ** bands``. By default that is 2 in 100,000 at the threshold, and 1 in 10^7 at 0.8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    rows: int = 5

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity required for a pair to be verified."""
        match_probability = (
            _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * self.percent / 100
        )
        std_error = math.sqrt(
            match_probability * (1 - match_probability) / PERMUTATIONS
        ) / (1 - _COLLISION_PROBABILITY)
        return self.percent / 100 - _STANDARD_ERRORS * std_error


def near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals
    the row's id. A null id is chosen only if the component has no other id. Duplicate rows get the same
    result. ``document`` is the row's key, and ``original`` is the key of its component's representative.
    """
    if config.bands * config.rows > PERMUTATIONS:
        raise ValueError(f"the bands may use {PERMUTATIONS} minima at most")
    with scratch_scope(docs.sparkSession) as materialize_result:
        sketches_df = materialize(_compute_sketches(docs, config))
        by_digest = sketches_df.where(F.col("n_shingles") > 0).groupBy(
            "digest", "bands", "signature"
        )
        distinct_df = by_digest.agg(F.min("document").alias("document"))
        sets_df = materialize(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        components_df = materialize(_cluster_sets(sets_df, docs, config, block_rows))
        representatives_df = components_df.groupBy("label").agg(
            F.min("document").alias("original")
        )
        digest_lookup_df = skew_join(components_df, representatives_df, "label").select(
            "digest", "original"
        )
        df = skew_join(
            sketches_df.select("document", "digest", "n_shingles"),
            digest_lookup_df,
            "digest",
            "left",
        )
        representative = F.coalesce("original", "document")
        doc_id = doc_id_from_key(F.col("document"))
        component_id = doc_id_from_key(representative)
        return materialize_result(
            df.select(
                doc_id.alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                doc_id.eqNullSafe(component_id).alias("kept"),
                "document",
                representative.alias("original"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Duplicate rows collapse to one."""
    components_df = near_duplicates(docs, config)
    representatives_df = components_df.where(
        F.col("document") == F.col("original")
    ).select("document")
    df = wrap_rows(docs, document=document_key()).join(
        representatives_df, "document", "left_semi"
    )
    return unwrap_rows(df.dropDuplicates(["document"]))


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes."""
    text_idx, codes, vocabulary = arrays.split_words(pc.ascii_lower(texts))
    word_hashes = arrays.hash_strings(vocabulary)[codes]
    counts = np.bincount(text_idx, minlength=len(texts))
    # Zero-pad short texts to the length of one shingle.
    pad_text_idx = np.repeat(
        np.arange(len(texts)),
        np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0),
    )
    pad_offsets = np.cumsum(counts)[pad_text_idx]
    word_hashes = np.insert(word_hashes, pad_offsets, 0)
    text_idx = np.insert(text_idx, pad_offsets, pad_text_idx)
    shingles, ends = arrays.ngram_hashes(word_hashes, text_idx, shingle_words)
    shingles_per_text = map(
        np.sort,
        np.split(
            arrays.mix64(shingles),
            np.searchsorted(text_idx[ends], np.arange(1, len(texts))),
        ),
    )
    return [hashes[arrays.mark_run_starts(hashes)] for hashes in shingles_per_text]


def compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a hash of the minimum element of each set under each permutation."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    # Multiplying by an odd number permutes the odd numbers, and no odd element is the minimum every time.
    elements = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
    starts = arrays.counts_to_offsets(sizes[sizes > 0])[:-1]
    permuted = np.empty_like(elements)
    multipliers = arrays.generate_odd_multipliers(PERMUTATIONS)
    minima = np.zeros((len(shingle_sets), PERMUTATIONS), np.uint64)
    minima[sizes > 0] = np.transpose(
        [
            np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), starts)
            for multiplier in multipliers.astype("u4")
        ]
    )
    return arrays.mix64(minima + multipliers)


def pack_low_bits(minhashes: np.ndarray) -> np.ndarray:
    """Pack the lowest two bits of each MinHash value, 32 values per 64-bit word."""
    fields = (minhashes & np.uint64(2**BITS - 1)).reshape(
        len(minhashes), _SIGNATURE_WORDS, -1
    )
    return np.bitwise_or.reduce(
        fields << np.arange(0, 64, BITS, dtype=np.uint64), axis=2
    )


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the pairwise Jaccard similarity between the packed signatures in ``left`` and ``right``."""
    mismatches = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, right.T):
        bits = left_words[:, None] ^ right_words
        mismatches += np.bitwise_count(
            (bits | bits >> np.uint64(1)) & np.uint64(_FIELD_MASK)
        )
    return _jaccard_from_mismatches(mismatches)


def _jaccard_from_mismatches(mismatches: np.ndarray | Column) -> np.ndarray | Column:
    return (1 - mismatches / PERMUTATIONS - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        minhashes = np.vstack(
            [
                compute_minhashes(shingle_sets[block])
                for block in arrays.iter_blocks(texts, _BLOCK_BYTES)
            ]
        )
        banded = minhashes[:, : config.bands * config.rows].reshape(
            len(shingle_sets), config.bands, config.rows
        )
        # The low byte of each key holds the band index.
        band_keys = banded.sum(axis=2) << np.uint64(8) | np.arange(
            config.bands, dtype=np.uint64
        )
        row_offsets = np.arange(len(shingle_sets) + 1)
        return arrays.to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            bands=arrays.lists(
                band_keys.view(np.int64).ravel(), row_offsets * config.bands
            ),
            signature=arrays.lists(
                pack_low_bits(minhashes).view(np.int64).ravel(),
                row_offsets * _SIGNATURE_WORDS,
            ),
        )

    schema = "struct<n_shingles: long, digest: binary, bands: array<long>, signature: array<long>>"
    sketches_df = docs.select(
        document_key().alias("document"),
        arrays.map_texts(sketch_texts, schema).alias("sketch"),
    )
    return sketches_df.select("document", "sketch.*")


def _cluster_sets(
    sets_df: DataFrame, docs: DataFrame, config: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return the ``digest``, ``document`` and component ``label`` of each shingle set."""
    bands_df = sets_df.select("node", F.explode("bands").alias("bucket"))
    buckets_df = bands_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    members_df = materialize(
        skew_join(
            bands_df,
            materialize(buckets_df.where(F.col("size") > 1).drop("size")),
            "bucket",
        )
    )
    candidate_docs_df = sets_df.join(members_df, "node", "left_semi").select(
        "document", "node"
    )
    texts_df = docs.select(
        document_key().alias("document"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    texts_df = materialize(
        texts_df.join(candidate_docs_df, "document")
        .dropDuplicates(["document"])
        .drop("document")
    )

    leader_edges_df = materialize(
        _verify_candidates(
            _pair_with_best_leader(members_df, sets_df, config), texts_df, config
        )
    )
    components_df = materialize(
        with_component_labels(
            sets_df.select("node", "digest", "document"), leader_edges_df
        )
    )

    labelled_df = materialize(
        members_df.drop("leader").join(components_df.select("node", "label"), "node")
    )
    tiles_df = assign_tiles(labelled_df, block_rows)
    earlier_bands = F.slice(
        "bands", 1, F.array_position("bands", F.col("bucket")).cast("int") - 1
    )
    tiles_df = tiles_df.join(
        sets_df.select("node", "bands", "signature"), "node"
    ).withColumn("bands", earlier_bands)
    candidates_df = filter_candidate_members(
        tiles_df, lambda tile: _find_candidate_pairs(tile, config)
    )
    cross_edges_df = materialize(
        _verify_candidates(materialize(candidates_df), texts_df, config)
    )
    return with_component_labels(components_df, cross_edges_df, "label").drop("node")


def _pair_with_best_leader(
    members_df: DataFrame, sets_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Build two-row tiles that pair each set with the most similar leader among its buckets."""
    pairs_df = materialize(
        members_df.where(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    signatures_df = sets_df.select("node", "signature")
    pairs_df = skew_join(
        pairs_df, signatures_df.toDF("leader", "leaders_signature"), "leader"
    ).join(signatures_df, "node")
    mismatches = F.aggregate(
        F.zip_with(
            "signature", "leaders_signature", lambda left, right: left.bitwiseXOR(right)
        ),
        F.lit(0),
        lambda acc, bits: acc
        + F.bit_count(bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(_FIELD_MASK)),
    )
    candidates_df = pairs_df.withColumn(
        "estimate", _jaccard_from_mismatches(mismatches)
    ).where(F.col("estimate") >= config.least_estimate)
    leader = F.struct(
        F.col("leader").alias("node"), F.col("leaders_signature").alias("signature")
    )
    best_leader_df = candidates_df.groupBy("node", "signature").agg(
        F.max_by(leader, F.struct("estimate", "leader")).alias("best")
    )
    tiles_df = best_leader_df.select(
        F.col("node").alias("bucket"),
        F.inline(F.array(F.struct("node", "signature"), "best")),
    )
    block_cols = dict.fromkeys(["block", "first_block", "second_block"], F.lit(0))
    return materialize(
        tiles_df.withColumns(
            {
                **block_cols,
                "label": F.col("node"),
                "bands": F.array().cast("array<long>"),
            }
        )
    )


def _find_candidate_pairs(
    tile: Tile, config: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-component pairs that may reach the threshold and did not collide in the earlier ``bands``."""
    signatures = arrays.lists_to_matrix(tile.rows["signature"]).view(np.uint64)
    is_candidate = (
        estimate_similarity(signatures[tile.left], signatures[tile.right])
        >= config.least_estimate
    )
    return drop_already_compared_pairs(
        arrays.lists_to_matrix(tile.rows["bands"]), *tile.pairs(is_candidate)
    )


def _verify_candidates(
    tiles_df: DataFrame, texts_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Verify candidates on their full shingle sets, returning a spanning forest of edges between labels per tile."""

    def verify_tile(tile: Tile) -> dict | None:
        texts = tile.rows["text"]
        labels = tile.rows["label"].to_numpy().copy()
        shingle_sets, edges = [], []
        for block in arrays.iter_blocks(texts):
            shingle_sets += build_shingle_sets(texts[block], config.shingle_words)
        for i, j in zip(
            *(indices.tolist() for indices in _find_candidate_pairs(tile, config))
        ):
            if labels[i] != labels[j] and _is_similar(
                shingle_sets[i], shingle_sets[j], config.percent
            ):
                edges.append((labels[i], labels[j]))
                labels[labels == labels[j]] = labels[i]
        return dict(zip(("_from", "_to"), np.transpose(edges))) if edges else None

    return map_tiles(
        skew_join(tiles_df, texts_df, "node"), verify_tile, "_from long, _to long"
    )


def _is_similar(left: np.ndarray, right: np.ndarray, threshold_percent: int) -> bool:
    merged = np.sort(np.concatenate([left, right]))
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= threshold_percent * (
        len(merged) - intersection_size
    )

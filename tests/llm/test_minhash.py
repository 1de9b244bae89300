"""Tests for MinHash near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import minhash
from tests.llm.corpora import (
    collect_multiset,
    documents,
    min_reachable_ids,
    make_edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1]) for row in rows]
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap and 4 * overlap >= 3 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return Counter(
        (doc_id, len(s), min_id, doc_id == min_id)
        for doc_id, s, min_id in zip(ids, sets, min_reachable_ids(ids, edges))
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_connected_components_match_brute_force(spark):
    at_threshold = [make_numbered_words("a", 0, 104), make_numbered_words("a", 0, 79)]
    below_threshold = [
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 78),
    ]
    chain = [
        make_numbered_words("c", start, start + 104) for start in range(0, 120, 10)
    ]
    short_texts = [
        "One two",
        "one\t TWO\n",
        "one two three",
        "É b",
        "é b",
        "a a a a a",
        "a a a a a a a",
    ]
    rows = [
        *enumerate([*at_threshold, *below_threshold, *chain, *short_texts]),
        (None, chain[0]),
        *make_edge_case_rows(),
    ]
    expected = brute_force_near_dedup(rows)
    assert (
        collect_multiset(
            minhash.near_duplicates(documents(spark, rows)), *RESULT_COLUMNS
        )
        == expected
    )
    assert {
        (1, 75, 0, False),
        (3, 74, 3, True),
        (15, 100, 4, False),
        (None, 100, 4, False),
    } <= set(expected)


def test_finds_all_matches_in_skewed_buckets(spark):
    """Texts dominated by one passage collide in many LSH buckets, but only some are near-duplicates."""
    rng = random.Random(0)
    passage = generate_text(0, 60)
    suffixes = [generate_text(100 + i // 2, rng.randint(4, 40)) for i in range(150)]
    rows = [(i, f"{passage} {suffix}") for i, suffix in enumerate(suffixes)]
    expected = brute_force_near_dedup(rows)
    assert (
        collect_multiset(
            minhash.near_duplicates(documents(spark, rows), block_rows=8),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert 20 < sum(is_kept for *_, is_kept in expected) < 120


def test_keeps_one_row_per_component(spark):
    text = generate_text(0, 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (3, f"{text} more"),
            (3, f"{text} more"),
            (None, text),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(3, f"{text} more"), (8, None), (9, "")]
    )


@pytest.mark.parametrize(
    ("shared", "similarity"), [(0, 0), (100, 1 / 3), (180, 9 / 11)]
)
def test_similarity_estimate_is_unbiased_with_bounded_variance(shared, similarity):
    pairs = [
        (
            make_numbered_words(f"w{n}-", 0, 204),
            make_numbered_words(f"w{n}-", 200 - shared, 404 - shared),
        )
        for n in range(300)
    ]
    left, right = (
        minhash.pack_low_bits(
            minhash.compute_minhashes(minhash.build_shingle_sets(pa.array(t), 5))
        )
        for t in zip(*pairs)
    )
    estimates = np.diag(minhash.estimate_similarity(left, right))
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() < 0.05

"""Tests for phrase extraction and fuzzy matching against pure-Python reference implementations."""

import random
from functools import cache
from itertools import combinations

import pytest
from emberline.operators.similarity import (
    edit_distance_join,
    jaccard,
    minhash_neighbours,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.fleets import LEXICON

# Synthetic notes mapped to their expected phrases.
EXPECTED_PHRASES = {
    "The small ring is near the control panel.": ["small ring", "control panel"],
    "low small control panel door, low and low": ["low small control panel door"],
    "acme Big Horn replaced; ACME": ["acme big horn", "acme"],
    "control\r\n\tpanel control-panel": ["control panel control"],
    "panel 3 panel 3b panel b3": ["panel b3"],
    "Été café crème 🔥 電池 交換": ["été", "café crème", "電池 交換"],
    "control\u00a0panel": None,
    "battery": None,
    " ": None,
    "": None,
    "panel " * 20_000: [" ".join(["panel"] * 20_000)],
    "low " * 20_000 + ". small ring": ["small ring"],
}


def naive_extract_phrases(tokens):
    """Extract phrases with a greedy left-to-right scan, taking the longest match at each position."""
    tag_by_word = dict(LEXICON)
    tags = [
        tag_by_word.get(
            token.lower(),
            "P" if token[0].isupper() else "N" if token[0].isalpha() else "O",
        )
        for token in tokens
    ]

    def find_run_end(tag, start):
        return next((i for i in range(start, len(tags)) if tags[i] != tag), len(tags))

    phrases, start = [], 0
    while start < len(tags):
        end = (
            find_run_end("P", start)
            if tags[start] == "P"
            else find_run_end("N", find_run_end("J", start))
        )
        if tags[start] == "P" or (end - start > 1 and tags[end - 1] == "N"):
            phrases.append(" ".join(tokens[start:end]).lower())
            start = end
        else:
            start += 1
    return phrases or None


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@pytest.mark.parametrize("limit", [1, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)
    probes, targets = (
        {"".join(rng.choices("abé🔥", k=rng.randrange(11))) for _ in range(150)}
        for _ in range(2)
    )
    pairs = [
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    ]
    dfs = [
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in (probes, targets)
    ]
    assert_same_rows(
        collect_rows(edit_distance_join(*dfs, limit)),
        [pair for pair in pairs if pair[2] <= limit],
    )


def test_jaccard_is_exact(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(30), rng.randrange(1, 15))) for _ in range(20)]
    members_df = spark.createDataFrame(
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        "set_id int, item int",
    )
    pairs = list(combinations(range(len(sets)), 2))
    actual = collect_rows(
        jaccard(spark.createDataFrame(pairs, "one int, other int"), members_df)
    )
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in pairs
        if sets[a] & sets[b]
    ]
    assert_same_rows([(*sorted(row[:2]), row[2]) for row in actual], expected)


def test_minhash_avoids_quadratic_pairs_for_identical_sets(spark):
    members_df = spark.createDataFrame(
        [(set_id, item) for set_id in range(300) for item in range(5)],
        "set_id int, item int",
    )
    pairs = collect_rows(minhash_neighbours(members_df, orderings=4, hashes=3, seed=0))
    assert {set_id for pair in pairs for set_id in pair} == set(range(300))
    assert len(pairs) < 4 * 300

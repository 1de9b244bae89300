"""Tests for the algebraic properties of paragraph fingerprints."""

import statistics

import pytest
from pyspark.sql import functions as F

from emberline.llm.fingerprints import (
    compare_versions,
    delete,
    fingerprint,
    from_hex,
    insert,
    to_hex,
)
from tests.comparison import get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\na\nb",
        "a\nb\nb",
        "ab",
        "a",
        "a" + "\nb" * 2**16,
    ]
    rows = compare_versions(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]), {}
    ).collect()
    pairs = {
        (tuple(sorted((row.text or "").split("\n"))), row.fingerprint) for row in rows
    }
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    assert (
        len(pairs)
        == len({paragraphs for paragraphs, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert {len(bytes.fromhex(digest)) for _, digest in pairs} == {256}


def test_insert_and_delete_update_stored_fingerprint(spark):
    """One case repeats a paragraph often enough to overflow the fingerprint lanes."""
    df = spark.createDataFrame(
        [("a\nb", "c\na"), ("", "x"), ("y", "z\n" * 99_999)], "text string, part string"
    )
    combined_fingerprint = fingerprint(F.concat_ws("\n", "part", "text"))
    fingerprints_df = df.select(
        from_hex(to_hex(fingerprint("text"))), fingerprint("part"), combined_fingerprint
    ).toDF(*"abc")
    a, b, c = map(F.col, "abc")
    assert all(
        map(all, fingerprints_df.select(insert(a, b) == c, delete(c, b) == a).collect())
    )


def test_similarity_tracks_fraction_of_shared_paragraphs(spark):
    def make_text(first_seed):
        return "\n".join(
            generate_text(seed, 9) for seed in range(first_seed, first_seed + 10)
        )

    rows = [
        (make_text(i), make_text(i), make_text(i + 5), make_text(i + 10), None)
        for i in range(0, 2000, 20)
    ]
    versions_df = spark.createDataFrame(
        rows, "text string, same string, half string, other string, absent string"
    )
    result_df = compare_versions(
        versions_df, {name: name for name in versions_df.columns[1:]}
    )
    similarities = result_df.toArrow().to_pydict()
    assert set(similarities["near_same"]) == {1.0}
    assert statistics.mean(similarities["near_half"]) == pytest.approx(0.5, abs=0.04)
    assert statistics.mean(similarities["near_other"]) < 0.08
    assert (
        0 <= min(similarities["near_absent"]) <= max(similarities["near_absent"]) < 0.5
    )
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "EvalPython" not in get_physical_plan(result_df)


def test_compare_versions_handles_empty_input(spark):
    assert compare_versions(documents(spark, []), {"own": "text"}).count() == 0

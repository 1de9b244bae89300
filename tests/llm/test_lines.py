"""Tests for line-level deduplication against a brute-force reference that indexes every line."""

import random
from collections import Counter, defaultdict

import pytest

from emberline.llm import lines
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_line_dedup(rows, min_documents, keep_first):
    occurrences = defaultdict(list)
    for doc_id, text in sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0),
    ):
        for position, line in enumerate(text.split("\n")):
            occurrences[line.encode().strip().lower()].append((doc_id, text, position))

    def should_keep(occurrence, line):
        key = line.encode().strip().lower()
        is_common = (
            key and len({other[:2] for other in occurrences[key]}) >= min_documents
        )
        return not is_common or (keep_first and occurrence == occurrences[key][0])

    results = Counter()
    for doc_id, text in ((row[0], row[1] or "") for row in rows):
        doc_lines = text.split("\n")
        kept_lines = [
            line
            for position, line in enumerate(doc_lines)
            if should_keep((doc_id, text, position), line)
        ]
        results[
            doc_id,
            "\n".join(kept_lines),
            len(doc_lines),
            len(doc_lines) - len(kept_lines),
        ] += 1
    return results


def make_corpus():
    """Build a skewed corpus where one banner makes up a third of all lines and spans several range partitions."""
    rng = random.Random(0)
    banners = ["Accept Cookies", " accept cookies\r", "\x0bACCEPT COOKIES\t"]
    other_lines = [
        "",
        "  ",
        "École",
        "école",
        " accept cookies",
        *(f"line {number}" for number in range(60)),
    ]
    texts = [
        [rng.choice(rng.choice([banners, other_lines, other_lines])) for _ in range(9)]
        for _ in range(120)
    ]
    for count in (9, 10):
        for text in texts[:count]:
            text += [f"In {count} Documents É"] * 2
    return [
        *enumerate(map("\n".join, texts)),
        (500, "\n".join([generate_text(0, 3), banners[0]] * 300)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (2, True), (1, True)]
)
def test_removes_common_lines(spark, min_documents, keep_first):
    docs_df = documents(spark, make_corpus())
    cleaned_df = lines.apply_bitmaps(
        docs_df, lines.build_keep_bitmaps(docs_df, min_documents, keep_first)
    )
    expected = brute_force_line_dedup(make_corpus(), min_documents, keep_first)
    assert (
        collect_multiset(cleaned_df, "doc_id", "kept_text", "n_lines", "n_dropped")
        == expected
    )


def test_bitmaps_encode_runs_and_dedup_preserves_columns(spark):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "x\ny\na\nb\nc\nz"), (3, None)])
    assert [
        (row.document.id, row.bitmap)
        for row in lines.build_keep_bitmaps(docs_df).collect()
    ] == [(2, [2, 5])]
    cleaned_df = lines.drop_common_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_multiset(cleaned_df, "text", "bitmap") == Counter(
        [("a\nb\nc", "extra"), ("x\ny\nz", "extra"), (None, "extra")]
    )
    assert "Python" not in get_physical_plan(cleaned_df)

"""Tests for prefix doubling and substring deduplication against a brute-force comparison of all windows."""

import random
from collections import Counter, defaultdict

import pytest

from emberline.llm.repeats import remove_repeats
from emberline.llm.suffixes import rank_shared_prefixes
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def brute_force_span_dedup(rows, min_bytes):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = Counter()
    for row, text in zip(rows, texts):
        spans = []
        for offset in (
            i
            for i in range(len(text) - min_bytes + 1)
            if window_counts[text[i : i + min_bytes]] > 1
        ):
            start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
            spans.append((start, offset + min_bytes))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        results[
            row[0],
            tuple(spans),
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
        ] += 1
    return results


def removed(spark, rows, min_bytes):
    result = (
        remove_repeats(documents(spark, rows), min_bytes)
        .select("doc_id", "spans", "kept")
        .collect()
    )
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in result
    )


def test_removes_repeated_spans_at_exact_byte_offsets(spark):
    passage = generate_text(10, 400)
    long_text = generate_text(1, 25_000)
    delimited = [
        f"{delimiter}{generate_text(size, 90)[:size]}{delimiter}"
        for size in (399, 400, 401)
        for delimiter in "<>"
    ]
    texts = [
        f"{generate_text(seed, 70)}{middle}{generate_text(-seed, 9)}"
        for seed, middle in enumerate(delimited, 20)
    ]
    texts += [
        passage,
        f"é{passage[:900]}",
        f"{passage[1000:1500]}#{passage[1501:]}",
        "|".join([generate_text(11, 80)] * 2),
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 300,
        "😀" * 150,
        long_text[70_000:70_450],
        "short",
        "short",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(long_words=25_000)]
    expected = brute_force_span_dedup(rows, 400)
    assert removed(spark, rows, 400) == expected
    bytes_removed = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans, _ in expected
    }
    assert [bytes_removed[doc_id] for doc_id in (0, 2, 4, 10, 11)] == [
        0,
        400,
        401,
        0,
        401,
    ]


@pytest.mark.parametrize(("size", "alphabet"), [(16, "ab"), (60, "ab"), (400, "abc")])
def test_handles_groups_spanning_batches_and_tasks(spark, configure, size, alphabet):
    """Most texts share a passage just under the minimum length; it is a repeat only where the random padding also matches."""
    configure(
        {
            ARROW_BATCH_SIZE_KEY: "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(size)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    shared_passage = random_text(size - 5)
    pool = random_text(6 * size)
    texts = [
        random_text(rng.randrange(size))
        + shared_passage
        + random_text(rng.randrange(size))
        for _ in range(90)
    ]
    texts += [
        random_text(9) + pool[rng.randrange(5 * size) :][: size + rng.randrange(-3, 9)]
        for _ in range(30)
    ]
    rows = list(enumerate(texts))
    assert removed(spark, rows, size) == brute_force_span_dedup(rows, size)


def test_salted_join_handles_heavily_duplicated_texts(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [generate_text(1, 90), None] * 9_000 + [
        f"{generate_text(seed, 80)} {generate_text(2, 90)}" for seed in range(3, 9)
    ]
    rows = list(enumerate(texts))
    assert removed(spark, rows, 400) == brute_force_span_dedup(rows, 400)


def test_handles_empty_input_and_rejects_small_min_bytes(spark):
    assert removed(spark, [], 400) == Counter()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(documents(spark, []), 8)


def test_ranks_match_iff_prefixes_match(spark, configure):
    configure({ARROW_BATCH_SIZE_KEY: "17"})
    rng = random.Random(0)
    sequences = [rng.choices([7, 8], weights=[5, 1], k=60) for _ in range(8)]
    prefixes = {
        (s, i): tuple(symbols[i : i + 11])
        for s, symbols in enumerate(sequences)
        for i in range(60)
    }
    rows = [
        (*position, prefix[0], len(prefix)) for position, prefix in prefixes.items()
    ]
    ranked_df = rank_shared_prefixes(
        spark.createDataFrame(rows, "sequence long, index int, symbol long, depth int")
    )

    def find_duplicate_groups(keyed_positions):
        positions_by_key = defaultdict(set)
        for position, key in keyed_positions:
            positions_by_key[key].add(position)
        return {
            frozenset(group) for group in positions_by_key.values() if len(group) > 1
        }

    assert find_duplicate_groups(
        (row[:2], row[2:]) for row in ranked_df.collect()
    ) == find_duplicate_groups(prefixes.items())

"""Tests for encoding, token statistics and sequence packing against whole-text tokenization and naive bin packing."""

import math
import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm import packing, token_counts
from emberline.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　",
    "  ",
    "'s",
    "'",
    "a",
    "Word",
    ".",
    ",",
    "12",
    "é",
    "’",
    "😀",
    "<|endoftext|>",
]


@cache
def plain_tokenizer(name=DEFAULT_VOCABULARY):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def shared_encoder(spark, name):
    return Encoder(spark, Path(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(text, name=DEFAULT_VOCABULARY):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def make_corpus():
    boundary_rows = [
        (200 + count, " a" * count, "xx", "a") for count in (62, 63, 64, 127)
    ]
    return [
        *((i, generate_text(i, i % 45), "xx", "ab"[i % 2]) for i in range(150)),
        *boundary_rows,
        *make_edge_case_rows(long_words=20_000),
    ]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(spark, name, texts):
    ids, offsets = shared_encoder(spark, name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_length_histogram_yields_totals_quantiles_and_truncation_stats(spark, encoder):
    lengths_by_source = defaultdict(list)
    for _, text, _, source in make_corpus():
        lengths_by_source[source].append(len(encode_token_ids(text)))
    histogram_df = token_counts.length_histogram(
        documents(spark, make_corpus()), encoder, by=["source"]
    )
    bins = collect_multiset(
        histogram_df,
        "group.source",
        "length",
        "n_docs",
        "total_tokens",
        "quantile",
        "truncated_tokens",
    )
    assert bins == Counter(
        (
            source,
            n,
            lengths.count(n),
            sum(lengths),
            sum(m <= n for m in lengths) / len(lengths),
            sum(min(m, n) for m in lengths),
        )
        for source, lengths in lengths_by_source.items()
        for n in set(lengths)
    )
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 17, 64, 1000, 10**9]
    assert collect_multiset(
        token_counts.length_quantiles(histogram_df, quantiles),
        "group.source",
        "share",
        "length",
    ) == Counter(
        (source, q, sorted(lengths)[max(math.ceil(q * len(lengths)), 1) - 1])
        for source, lengths in lengths_by_source.items()
        for q in quantiles
    )
    truncated_df = token_counts.truncated_totals(histogram_df, limits)
    assert collect_multiset(
        truncated_df, "group.source", "limit", "truncated_tokens", "docs_cut"
    ) == Counter(
        (source, n, sum(min(m, n) for m in lengths), sum(m > n for m in lengths))
        for source, lengths in lengths_by_source.items()
        for n in limits
    )


def test_packing_round_trips_every_document(spark, encoder):
    packed_df = packing.pack_pieces(
        packing.encode_and_chunk(
            documents(spark, make_corpus()), encoder, capacity=64, end_id=2
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    expected = Counter()
    for doc_id, text, *_ in make_corpus():
        ids = [*encode_token_ids(text), 2]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[
                doc_id, piece, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end])
            ] += 1
    pieces = packed_df.collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in pieces
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert sorted(map(len, sequences.values())) == naive_packed_lengths(
        [row.length for row in pieces], 64
    )
    assert sorted(sequences) == list(range(len(sequences)))


def naive_packed_lengths(lengths, capacity):
    """Return the sorted sequence lengths from packing one piece at a time.

    Pieces longer than a third of the capacity are paired greedily; the rest are placed by best-fit decreasing.
    """
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    packed_lengths = []
    while large_lengths:
        packed_lengths.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if n + packed_lengths[-1] <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            packed_lengths[-1] += paired_length
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (used for used in packed_lengths if used + n <= capacity), default=0
        ):
            packed_lengths.remove(best_fit)
        packed_lengths.append(best_fit + n)
    return sorted(packed_lengths)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20)))
def test_packing_plan_matches_naive_packing(histogram):
    packed_lengths = Counter()
    for placement in packing.plan_sequences(histogram, 30):
        for i in range(placement.count // placement.per_sequence):
            assert (
                packed_lengths[placement.first_sequence + i] == placement.first_offset
            )
            packed_lengths[placement.first_sequence + i] += (
                placement.length * placement.per_sequence
            )
    assert sorted(packed_lengths.values()) == naive_packed_lengths(
        list(Counter(histogram).elements()), 30
    )


def test_packing_plan_size_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist()
    assert len(packing.plan_sequences(dict(enumerate(counts, 1)), 1024)) < 10_000


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(
            spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"),
            64,
        )

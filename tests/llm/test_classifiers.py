"""Test the language models and quality classifier against reference implementations and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberline.llm import language, quality
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ren tu sha",
    "bb": "ka lo mi ren ut ash",
    "cc": "жи ра ло ве",
    "dd": "é où ça gne",
}


def generate_language_text(lang, seed, num_words=40):
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(600)
    ]
    return language.train(documents(spark, rows), max_documents=400)


def kneser_ney_bits(train_texts, text, order):
    """Compute cross-entropy in bits per symbol using the recursive definition of interpolated Kneser-Ney."""

    def get_ngrams(sample):
        padded = "^" * (order - 1) + sample + " "
        return [padded[i : i + order] for i in range(len(sample) + 1)]

    counts = {
        order: Counter(ngram for sample in train_texts for ngram in get_ngrams(sample))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        backoff_prob = probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -sum(math.log2(probability(ngram)) for ngram in get_ngrams(text)) / len(
        get_ngrams(text)
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    train_texts = [generate_language_text("aa", seed, 12) for seed in range(6)]
    texts = [
        generate_language_text("aa", 9, 5),
        generate_language_text("bb", 9, 5),
        "q",
    ]
    trained = language.train(
        documents(spark, [(0, text, "aa") for text in train_texts])
    )
    entropies, _ = language.compute_cross_entropies(
        pa.array([*texts, texts[0].upper().replace(" ", ", 1\n")]), trained.models
    )
    assert entropies[:, 0] == pytest.approx(
        [kneser_ney_bits(train_texts, text, 4) for text in [*texts, texts[0]]]
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, models):
    known_rows = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(1000, 1100)
    ]
    unknown_rows = [
        (seed, generate_text(seed, 40, "xy zzo qua ph"), "ee") for seed in range(50)
    ]
    predictions = language.identify_language(
        documents(spark, known_rows + unknown_rows), models
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.6
        for row in predictions
        if row.lang != "ee"
    )
    assert sum(row.rejected for row in predictions if row.lang != "ee") <= 0.06 * len(
        known_rows
    )
    assert all(row.rejected for row in predictions if row.lang == "ee")


def test_identify_language_uses_full_text_and_handles_edge_cases(spark, models):
    rows = [
        (
            0,
            f"{generate_language_text('cc', 0, 2000)} {generate_language_text('dd', 0, 9000)}",
        ),
        *make_edge_case_rows(),
    ]
    predictions = language.identify_language(documents(spark, rows), models).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, row.text or "")) else ["und"]
        )
        assert 0 <= row.score <= 1
    assert next(row.lang_pred for row in predictions if row.doc_id == 0) == "dd"


def test_language_training_handles_edge_cases_and_unlabelled_input(spark):
    duplicates = [
        (0, f"text {letter}", letter) for letter in "abcdefghijklmnopqrst"
    ] * 20
    trained = language.train(
        documents(spark, [*make_edge_case_rows(), *duplicates, (1, "123", "digits")])
    )
    assert trained.languages == [*"abcdefghijklmnopqrst", "xx"]
    unlabelled_df = documents(spark, [(1, "some text")])
    assert collect_multiset(
        language.identify_language(unlabelled_df, language.train(unlabelled_df)),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}


def make_quality_sample(seed):
    """Return a synthetic text and its quality label. One in five is deliberately corrupted, in one of four ways."""
    words = generate_text(seed, 60).split()
    corrupted_texts = [
        " ".join(word for word in words[:6] for _ in range(10)),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:8] * 8),
    ]
    return (
        (corrupted_texts[seed // 5 % 4], 0) if seed % 5 == 0 else (" ".join(words), 1)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").withColumn(
        "text", F.lit("extra")
    )


def test_held_out_quality_accuracy_is_robust_to_label_noise(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_SHARD", 400)
    rng = random.Random(0)
    docs = documents(
        spark,
        [
            *((seed, make_quality_sample(seed)[0]) for seed in range(2000)),
            *make_edge_case_rows(5000),
        ],
    )
    noisy_labels = [
        (seed, make_quality_sample(seed)[1] ^ (rng.random() < 0.03))
        for seed in range(1500)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (9999, 0),
        (5000, 0),
        (5020, 1),
        (5021, 1),
    ]
    model = quality.train(
        docs, labels(spark, noisy_labels + edge_case_labels), max_examples=1200
    )

    scores = docs.select("doc_id", quality.predict_quality(model)).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    is_correct = [
        (score >= 0.3) == make_quality_sample(doc_id)[1]
        for doc_id, score in scores
        if doc_id in range(1500, 2000)
    ]
    assert np.mean(is_correct) >= 0.99
    filtered_df = quality.filter_by_quality(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id, score in scores if score >= 0.3
    )


def test_sharded_training_converges_to_single_shard_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "_MAX_PASSES", 40)
    docs = documents(
        spark, [(seed, make_quality_sample(seed)[0]) for seed in range(300)]
    )
    labels_df = labels(
        spark, [(seed, make_quality_sample(seed)[1]) for seed in range(300)]
    )
    baseline_model = quality.train(docs, labels_df, cost=0.1)
    monkeypatch.setattr(quality, "_EXAMPLES_PER_SHARD", 100)
    sharded_model = quality.train(docs.repartition(5), labels_df, cost=0.1)
    assert np.array_equal(sharded_model.ratios, baseline_model.ratios)
    assert np.linalg.norm(
        sharded_model.weights - baseline_model.weights
    ) < 0.1 * np.linalg.norm(baseline_model.weights)


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, None)], 1 / 3)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, score
):
    docs = documents(spark, [(0, "some text"), (1, None)])
    scores = docs.select(
        quality.predict_quality(quality.train(docs, labels(spark, marks)))
    )
    assert [row[0] for row in scores.collect()] == pytest.approx([score, score])

"""Tests that ML models avoid shuffling every item-class pair and that broadcast limits do not affect results."""

import random

import pytest

from emberline.plans.learning import clustering, failure_labels
from tests.comparison import collect_rows
from tests.fleets import write_tables
from tests.workload import collect_plan_metrics, rows_shuffled


@pytest.fixture
def entries(spark):
    rng = random.Random(0)
    rows = [
        (point, feature, rng.random())
        for point in range(200)
        for feature in (point % 2, 2 + point % 29)
    ]
    return spark.createDataFrame(
        [*rows, (200, 0, 1.0), (201, 40, 1.0)], "point int, feature int, value double"
    )


def test_k_means_shuffle_size_is_bounded_by_input_rows(entries, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_STEPS", 1)
    assert (
        max(
            collect_plan_metrics(
                lambda: clustering.k_means(entries, 3, seed=0)[0], rows_shuffled
            )
        )
        <= entries.count()
    )


def test_k_means_result_is_independent_of_broadcast_limit(entries, monkeypatch):
    expected = [
        sorted(collect_rows(df)) for df in clustering.k_means(entries, 3, seed=0)
    ]
    monkeypatch.setattr(clustering, "_BROADCAST_MEANS", 9)
    assert [
        sorted(collect_rows(df)) for df in clustering.k_means(entries, 3, seed=0)
    ] == expected


@pytest.fixture
def labelled_notes(tmp_path):
    # Synthetic three-word notes whose first word appears under all 21 labels.
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    stages = [
        (
            key,
            f"label {key % 21}",
            f"the {letters[key % 21]} {rng.choice(letters)} {key}",
        )
        for key in range(500)
    ]
    return write_tables(
        tmp_path,
        deficiency_stages=[*stages, (501, None, "the zzyzx"), (502, None, "zzyzx")],
    )


def test_classifier_shuffle_size_is_bounded_by_word_count(spark, labelled_notes):
    assert (
        max(
            collect_plan_metrics(
                lambda: failure_labels.failure_label_review(spark, labelled_notes),
                rows_shuffled,
            )
        )
        <= 1503
    )


def test_classifier_result_is_independent_of_broadcast_limit(
    spark, labelled_notes, monkeypatch
):
    expected = sorted(
        collect_rows(failure_labels.failure_type_classifier(spark, labelled_notes))
    )
    monkeypatch.setattr(failure_labels, "_BROADCAST_COUNTS", 60)
    assert (
        sorted(
            collect_rows(failure_labels.failure_type_classifier(spark, labelled_notes))
        )
        == expected
    )

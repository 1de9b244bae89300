"""Naive Bayes classification of failure types from note text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.text import text_key, words
from emberline.operators.filters import drop_nulls
from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join, repartition_for_grouping
from emberline.operators.summaries import most_common
from emberline.plans.learning.holdout import is_holdout
from emberline.sources.scratch import materialize, scratch_scope
from emberline.sources.tables import Source, Tables

SMOOTHING = 0.1

# Fixed-point resolution for summing scores, which makes the sums independent of row order.
_UNIT = 1e-9

# Maximum number of word-label counts to broadcast, regardless of the number of words and labels.
_BROADCAST_COUNTS = 100_000


def failure_type_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the failure type of every deficiency's notes, to fill in missing labels and flag doubtful ones.

    The naive Bayes model is stored as a table of counts per word and label, so it scales to any number
    of either. Each note gets the most likely label among those that co-occur with one of its words,
    falling back to the most frequent label.
    """
    stages = Tables(spark, source).deficiency_stages.where(F.col("note") != "")
    notes = drop_nulls(stages.select("deficiency_id", "note")).distinct()
    return _with_predictions(
        notes.withColumn("is_holdout", is_holdout("deficiency_id")), stages
    )


def failure_label_review(
    spark: SparkSession, source: Source, *, min_confidence: float = 0.95
) -> DataFrame:
    """List the stages whose failure type is ``missing``, or ``doubtful`` given the text of their note.

    Every stage with a note and no label is included, with the predicted label and its confidence. A label is
    doubtful if a different one is predicted with at least ``min_confidence``.
    """
    stages = Tables(spark, source).deficiency_stages.where(F.col("note") != "")
    label = F.nullif("failure_types", F.lit(""))
    is_doubtful = (label != F.col("predicted_type")) & (
        F.col("confidence") >= min_confidence
    )
    finding = F.when(label.isNull(), "missing").when(is_doubtful, "doubtful")
    distinct_stages = stages.select("deficiency_id", "note", "failure_types").distinct()
    return drop_nulls(
        _with_predictions(distinct_stages, stages).withColumn("finding", finding),
        "finding",
    )


def _with_predictions(rows: DataFrame, stages: DataFrame) -> DataFrame:
    """Train on ``stages`` and add ``predicted_type`` and ``confidence`` to ``rows``, whose notes must occur there."""
    with scratch_scope(rows.sparkSession) as keep:
        examples = materialize(
            stages.where(
                ~is_holdout("deficiency_id") & (F.col("failure_types") != "")
            ).distinct()
        )
        label_aggs = F.count("*").alias("examples"), F.sum(
            F.size(_distinct_words())
        ).alias("words")
        labels = materialize(examples.groupBy("failure_types").agg(*label_aggs))
        max_prior = F.max("examples") / F.sum("examples")
        fallback_label, fallback_confidence = labels.agg(
            most_common("failure_types", "examples"), max_prior
        ).first()
        predictions = keep(
            _predict_labels(
                materialize(stages.select("note").distinct()), examples, labels
            )
        )
    joined = skew_join(
        rows.withColumn("note_key", text_key("note")), predictions, "note_key", "left"
    )
    return joined.select(
        *rows.columns,
        F.coalesce("predicted_type", F.lit(fallback_label)).alias("predicted_type"),
        F.coalesce("confidence", F.lit(fallback_confidence or 0.0)).alias("confidence"),
    )


def _predict_labels(
    notes: DataFrame, examples: DataFrame, labels: DataFrame
) -> DataFrame:
    """Predict a label and confidence for each ``note_key`` with at least one in-vocabulary word.

    A label's score starts from a baseline that treats all of the note's words as unseen, and each word seen with
    the label adds a gain. The confidence assumes an average word count for labels that match none of the words.
    """
    word = F.explode(_distinct_words()).alias("word")
    counts = materialize(
        examples.select("failure_types", word).groupBy("word", "failure_types").count()
    )
    word_aggs = (
        F.sum("count").alias("uses"),
        F.count("*").alias("labels"),
        F.min("failure_types").alias("first_label"),
    )
    vocabulary = materialize(counts.groupBy("word").agg(*word_aggs))
    example_count, avg_word_count, label_count = labels.agg(
        F.sum("examples"), F.avg("words"), F.count("*")
    ).first()
    vocabulary_size = vocabulary.count()

    max_score_rows = notes.count() * label_count
    keyed_notes = repartition_for_grouping(
        notes.withColumn("note_key", text_key("note")),
        "note_key",
        row_count=max_score_rows,
    )
    note_word_counts = _word_label_counts(
        keyed_notes.select("note_key", word), counts, vocabulary, max_score_rows
    )
    gain = _fixed_point_sum(F.log1p(F.col("count") / SMOOTHING)).alias("gain")
    gains = note_word_counts.groupBy("note_key", "failure_types").agg(
        gain, F.count_if("is_first").alias("firsts")
    )
    unseen_log_prob = -F.log(F.col("words") / SMOOTHING + vocabulary_size)
    score = F.log("examples") + F.col("known") * unseen_log_prob + F.col("gain")
    known_word_count = F.sum("firsts").over(Window.partitionBy("note_key"))
    with_label_stats = skew_join(gains, labels, "failure_types", skewed_like=examples)
    scored = with_label_stats.withColumn("known", known_word_count).withColumn(
        "score", score
    )

    by_note = scored.withColumn(
        "best", F.max("score").over(Window.partitionBy("note_key"))
    ).groupBy("note_key")
    default_unseen_log_prob = -math.log(
        (avg_word_count or 1) / SMOOTHING + vocabulary_size
    )
    unmatched_mass = ((example_count or 0) - F.sum("examples")) * F.exp(
        F.max("known") * default_unseen_log_prob - F.max("best")
    )
    normalizer = _fixed_point_sum(F.exp(F.col("score") - F.col("best"))) + F.nanvl(
        unmatched_mass, F.lit(0.0)
    )
    confidence = F.least(1 / normalizer, F.lit(1.0))
    return by_note.agg(
        most_common("failure_types", "score").alias("predicted_type"),
        confidence.alias("confidence"),
    )


def _word_label_counts(
    note_words: DataFrame, counts: DataFrame, vocabulary: DataFrame, max_score_rows: int
) -> DataFrame:
    """Look up the ``count`` per label for each word of a note. ``is_first`` flags one label per word.

    The result is partitioned by ``note_key`` for aggregation into at most ``max_score_rows`` rows. The most frequent
    words are broadcast-joined after that shuffle, so only the remaining words are shuffled once per label.
    """
    sort_order = [F.desc("uses"), F.col("word")]
    top_words = vocabulary.orderBy(*sort_order).limit(_BROADCAST_COUNTS)
    top_words = top_words.withColumn(
        "so_far", F.sum("labels").over(Window.orderBy(*sort_order))
    )
    common_words = F.broadcast(
        materialize(
            top_words.where(F.col("so_far") <= _BROADCAST_COUNTS).select("word")
        )
    )
    count_struct = F.struct(
        "failure_types",
        "count",
        (F.col("failure_types") == F.col("first_label")).alias("is_first"),
    )
    model = materialize(
        counts.join(vocabulary, "word").select("word", count_struct.alias("seen"))
    )

    rare_matches = skew_join(
        note_words.join(common_words, "word", "left_anti"), model, "word"
    )
    combined = union_all(
        [rare_matches, note_words.join(common_words, "word", "left_semi")]
    )
    broadcast_model = F.broadcast(
        model.join(common_words, "word", "left_semi").toDF("word", "sent")
    )
    matched = repartition_for_grouping(
        combined, "note_key", row_count=max_score_rows
    ).join(broadcast_model, "word", "left")
    return matched.withColumn("seen", F.coalesce("seen", "sent")).select(
        "note_key", "seen.*"
    )


def _distinct_words() -> Column:
    return F.array_distinct(words("note"))


def _fixed_point_sum(value: Column) -> Column:
    return F.sum(F.rint(value / _UNIT).cast("long")) * _UNIT

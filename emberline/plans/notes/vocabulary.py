"""Word and bigram frequency analysis of deficiency notes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import word_bigrams, words
from emberline.operators.filters import drop_nulls
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_GROUPS = 256


def distinctive_note_words(
    spark: SparkSession,
    source: Source,
    *,
    min_cases: int = 3,
    min_percent: int = 1,
    min_lift: int = 2,
) -> DataFrame:
    """Return words with high lift in one failure type's notes relative to all notes.

    A case is a (deficiency, failure type) pair. It contains a word if any of its notes does.
    """
    stages = drop_nulls(Tables(spark, source).deficiency_stages)
    # Append an empty-string sentinel to every case, so its count is the total number of cases.
    note_words = F.explode(F.array_append(F.array_distinct(words("note")), "")).alias(
        "word"
    )
    by_word = stages.select("failure_types", "deficiency_id", note_words).groupBy(
        "failure_types", "word"
    )
    counts = materialize(
        by_word.agg(F.count_distinct("deficiency_id").alias("case_count"))
    )

    case_count = F.col("case_count")
    type_totals = counts.where(F.col("word") == "").select(
        "failure_types", case_count.alias("type_cases")
    )
    word_totals = counts.groupBy("word").agg(F.sum(case_count).alias("word_cases"))
    total_cases = type_totals.agg(F.sum("type_cases")).scalar()
    candidates = counts.where((F.col("word") != "") & (case_count >= min_cases))
    with_totals = skew_join(
        skew_join(candidates, type_totals, "failure_types"), word_totals, "word"
    )
    word_stats = with_totals.withColumn("all_cases", total_cases)

    # Cross-multiply as decimals to keep the threshold comparison exact and avoid overflow.
    observed = case_count.cast("decimal(38,0)") * F.col("all_cases")
    expected = F.col("type_cases").cast("decimal(38,0)") * F.col("word_cases")
    meets_min_percent = case_count * 100 >= F.col("type_cases") * min_percent
    distinctive = word_stats.where(
        meets_min_percent & (observed >= expected * min_lift)
    )
    share = case_count / F.col("type_cases")
    lift = share / (F.col("word_cases") / F.col("all_cases"))
    return distinctive.select(
        "failure_types", "word", "case_count", share.alias("share"), lift.alias("lift")
    )


def approx_frequent_word_pairs(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Return the bigrams that make up at least ``min_share`` of all bigrams, with approximate counts.

    Fixed-size frequent-items sketches are built in a single pass, so the bigrams themselves are never shuffled.
    The count error is less than an eighth of the threshold, and the cutoff is lowered by that amount, so
    there are no false negatives.
    """
    tolerance = min_share / 8
    # A sketch that tracks k items has a maximum error of 2.7 / k of the total count.
    max_items_tracked = F.lit(math.ceil(3 / tolerance))
    k = F.lit(math.ceil(1 / (min_share - 2 * tolerance)))

    notes = drop_nulls(Tables(spark, source).deficiency_stages, "note").select(
        words("note").alias("words")
    )
    task_group = (F.spark_partition_id() % SKETCH_GROUPS).alias("task_group")
    bigrams = notes.select(task_group, F.explode(word_bigrams("words")).alias("pair"))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("pair"), max_items_tracked
    )
    sketches = bigrams.groupBy("task_group").agg(
        sketch.alias("sketch"), F.count("*").alias("pairs")
    )

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, k)
    # Spark fails when combining zero sketches. A constant grouping key makes empty tasks skip the combine.
    summary = sketches.groupBy(F.lit("all")).agg(
        top_k.alias("top"), F.sum("pairs").alias("total")
    )

    estimates = summary.select(F.inline("top"), "total")
    frequent = estimates.where(
        F.col("count") >= F.col("total") * (min_share - tolerance)
    )
    return frequent.select(
        F.col("item").alias("word_pair"), F.col("count").alias("count_estimate")
    )

"""Noun phrase extraction from notes, using the user-supplied part-of-speech lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import phrases
from emberline.operators.filters import drop_nulls
from emberline.operators.skew import skew_join
from emberline.operators.summaries import top_n_per_group
from emberline.plans.facts import distinct_notes
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def noun_phrases(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct note with its stage count and its noun phrases in order of appearance."""
    tables = Tables(spark, source)
    return phrases.noun_phrases(distinct_notes(tables), "note", tables.lexicon)


def top_failure_phrases(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the top noun phrases for each failure type, ranked by distinct deficiency count."""
    tables = Tables(spark, source)
    stages = drop_nulls(tables.deficiency_stages)
    # Materialize the phrases, or predicate pushdown makes Spark extract them again for every stage row.
    note_phrases = materialize(
        phrases.noun_phrases(stages.select("note").distinct(), "note", tables.lexicon)
    )
    occurrences = skew_join(stages, note_phrases, "note").withColumn(
        "phrase", F.explode("phrases")
    )
    counts = occurrences.groupBy("failure_types", "phrase").agg(
        F.count_distinct("deficiency_id").alias("deficiency_count")
    )
    ranked = top_n_per_group(
        counts, ["failure_types"], [F.desc("deficiency_count"), F.asc("phrase")], top
    )
    return ranked.select("failure_types", "rank", "phrase", "deficiency_count")

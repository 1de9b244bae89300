"""Topic clustering of notes, to find themes beyond the predefined failure types."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.text import text_key, words
from emberline.operators.skew import skew_join
from emberline.operators.summaries import top_n_per_group
from emberline.plans.facts import distinct_notes
from emberline.plans.learning.clustering import k_means
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def note_topics(
    spark: SparkSession,
    source: Source,
    *,
    topics: int = 24,
    words_per_topic: int = 8,
    min_wordings: int = 2,
    max_share: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Assign each distinct note a ``topic``, with that topic's top words and total stage count.

    Notes are short and cover a single subject, so topics are clusters of TF-IDF vectors by cosine distance.
    Notes with the same content words are deduplicated into one *wording*, so boilerplate does not dominate.

    The vocabulary size is unlimited. Words are filtered only by document frequency: those in fewer than
    ``min_wordings`` wordings or in more than ``max_share`` of all wordings are dropped as uninformative.
    The topic is null for a note with no remaining words.
    """
    notes = distinct_notes(Tables(spark, source)).withColumn(
        "wording", _content_words("note")
    )
    notes = materialize(
        notes.withColumn("point", text_key(F.array_join("wording", " ")))
    )
    assignments, centroids = k_means(
        _normalized_idf_vectors(notes, min_wordings, max_share),
        topics,
        seed,
        by_angle=True,
    )
    clustered_notes = skew_join(notes, assignments, "point", "left")

    top_words = top_n_per_group(
        centroids, ["cluster"], [F.desc("mean"), F.col("feature")], words_per_topic
    ).groupBy("cluster")
    topic_words = top_words.agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature")))["feature"].alias(
            "topic_words"
        )
    )
    topic_summaries = (
        clustered_notes.groupBy("cluster")
        .agg(F.sum("stage_count").alias("topic_stage_count"))
        .join(topic_words, "cluster")
    )
    return clustered_notes.join(F.broadcast(topic_summaries), "cluster", "left").select(
        "note",
        "stage_count",
        F.col("cluster").alias("topic"),
        "topic_words",
        "topic_stage_count",
    )


def _content_words(column: str) -> Column:
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return F.sort_array(
        F.array_except(
            F.filter(words(column), lambda word: F.length(word) > 2), stop_words
        )
    )


def _normalized_idf_vectors(
    notes: DataFrame, min_wordings: int, max_share: float
) -> DataFrame:
    """Build an L2-normalized inverse document frequency (IDF) vector for each wording."""
    wordings = materialize(notes.select("point", "wording").distinct())
    doc_count = wordings.count()
    entries = wordings.select("point", F.explode("wording").alias("feature"))
    doc_freqs = (
        entries.groupBy("feature")
        .count()
        .where(F.col("count").between(min_wordings, doc_count * max_share))
    )
    idf = F.log((doc_count + 1) / F.col("count"))
    squared_norm = F.sum(F.pow(idf, 2).cast("decimal(38, 24)")).over(
        Window.partitionBy("point")
    )
    with_doc_freqs = skew_join(entries, materialize(doc_freqs), "feature")
    return with_doc_freqs.select(
        "point", "feature", (idf / F.sqrt(squared_norm)).alias("value")
    )

"""A part-of-speech tagger trained on occurrences of lexicon words in the notes.

No hand-tagged text is needed. Every occurrence of a lexicon word is a training example for its tag,
with suffixes, capitalization and the neighbouring words and tags as features.

The lexicon's class distribution differs from that of out-of-vocabulary (OOV) words: function words are a small,
closed class, while new nouns keep appearing. The training priors are therefore divided out of the predicted
probabilities, and the OOV priors are estimated from the OOV words themselves (Saerens et al., 2002).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.phrases import (
    OTHER_TAG,
    PHRASE_TAGS,
    explode_tokens,
    gather_phrases,
    tag_by_shape,
)
from emberline.operators.skew import skew_join
from emberline.operators.summaries import most_common
from emberline.plans.facts import distinct_notes
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

HASH_BUCKETS = 2**14

# A lexicon tag is overridden only if the context makes another tag this many times as likely.
LEXICON_ODDS = 20.0

# Effective sample size of a word's contexts, which are highly correlated. Of the values from
# 1 to 3, this one gives the best accuracy on words held out of the lexicon.
CONTEXTS_PER_WORD = 3

# Less frequent words are mostly typos, so they are excluded when estimating class priors.
MIN_OCCURRENCES = 5

# Columns that describe one occurrence of a word, from which the model's features are derived.
CONTEXT_COLUMNS = [
    "word",
    "shape",
    "word_before",
    "word_after",
    "tag_before",
    "tag_after",
]


def noun_phrases_trained(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the noun phrases of each distinct note, using a trained tagger that also handles OOV words."""
    tables = Tables(spark, source)
    return gather_phrases(
        tag_in_context(distinct_notes(tables), "note", tables.lexicon)
    )


def lexicon_suggestions(
    spark: SparkSession, source: Source, *, min_notes: int = 5
) -> DataFrame:
    """Return recurring words missing from the lexicon, each with the tag predicted for it in the most notes."""
    tables = Tables(spark, source)
    tokens = tag_in_context(distinct_notes(tables), "note", tables.lexicon)
    by_note = tokens.where(_is_word() & F.col("listed_tag").isNull()).groupBy(
        "word", "text_key"
    )
    tag_counts = (
        by_note.agg(F.min_by("tag", "position").alias("tag"))
        .groupBy("word", "tag")
        .count()
    )
    suggestions = tag_counts.groupBy("word").agg(
        most_common("tag", "count").alias("tag"),
        F.sum("count").alias("note_count"),
        (F.max("count") / F.sum("count")).alias("agreement"),
    )
    return suggestions.where(F.col("note_count") >= min_notes)


def tag_in_context(texts: DataFrame, column: str, lexicon: DataFrame) -> DataFrame:
    """Tokenize distinct texts and add each token's ``tag``, predicted by a model trained on the same texts.

    Contexts are deduplicated before training and scoring.
    """
    tokens = materialize(
        _with_context_columns(
            skew_join(explode_tokens(texts, column), lexicon, "word", "left")
        )
    )
    contexts = materialize(
        tokens.where(_is_word()).groupBy(*CONTEXT_COLUMNS, "listed_tag").count()
    )

    tags = sorted(
        row.listed_tag
        for row in contexts.select("listed_tag").dropna().distinct().collect()
    )
    if len(tags) < 2:
        return tokens.withColumn(
            "tag", F.coalesce("listed_tag", tag_by_shape(F.col("token")))
        )
    tagged = skew_join(
        tokens, materialize(_predict_tags(contexts, tags)), CONTEXT_COLUMNS, "left"
    )
    return tagged.withColumn("tag", F.coalesce("tag", "listed_tag", F.lit(OTHER_TAG)))


def _is_word() -> Column:
    return ~F.col("shape").isin("number", "mark")


def _with_context_columns(tokens: DataFrame) -> DataFrame:
    """Add the context columns. Each window partition holds the tokens of a single text."""
    token = F.col("token")
    shape = (
        F.when(token.rlike(r"\A\p{Lu}[\p{Lu}\p{Nd}]*+\z"), "upper")
        .when(token.rlike(r"\A\p{Lu}"), "capital")
        .when(token.rlike(r"\A\p{L}"), "lower")
        .when(token.rlike(r"\A\p{Nd}"), "number")
        .otherwise("mark")
    )
    listed_tag = F.when(F.col("tag").isin(*PHRASE_TAGS), F.col("tag")).when(
        F.col("tag").isNotNull(), OTHER_TAG
    )
    tokens = tokens.withColumns({"shape": shape, "listed_tag": listed_tag}).drop("tag")

    neighbour_features = {
        "word": F.when(F.col("shape") == "number", "0").otherwise(F.col("word")),
        "tag": F.coalesce(
            "listed_tag", F.when(~_is_word(), F.col("shape")), F.lit("N")
        ),
    }
    text_window = Window.partitionBy("text_key").orderBy("position")
    lag_columns = {
        f"{name}_before": F.lag(value, 1, "edge").over(text_window)
        for name, value in neighbour_features.items()
    }
    lead_columns = {
        f"{name}_after": F.lead(value, 1, "edge").over(text_window)
        for name, value in neighbour_features.items()
    }
    return tokens.withColumns({**lag_columns, **lead_columns})


def _with_features(contexts: DataFrame) -> DataFrame:
    derived = {
        "ending_2": F.right("word", F.lit(2)),
        "ending_3": F.right("word", F.lit(3)),
        "tags_around": F.concat_ws(" ", "tag_before", "tag_after"),
        "shape_after_tag": F.concat_ws(" ", "tag_before", "shape"),
    }
    # Exclude the word itself so that the model learns patterns that generalize to OOV words.
    hasher = FeatureHasher(
        inputCols=[*CONTEXT_COLUMNS[1:], *derived],
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    return hasher.transform(contexts.withColumns(derived))


def _predict_tags(contexts: DataFrame, tags: list[str]) -> DataFrame:
    """Predict each context's ``tag`` by combining the model's probabilities with word-level evidence."""
    labelled = contexts.where(F.col("listed_tag").isNotNull())
    # Give every word the same total weight, regardless of its number of contexts.
    examples = skew_join(
        labelled,
        labelled.groupBy("word").agg((1 / F.count("*")).alias("weight")),
        "word",
    )
    examples = examples.withColumn(
        "label", F.array_position(F.lit(tags), F.col("listed_tag")) - 1
    )
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=0.003,
        standardization=False,
        maxIter=25,
    )
    model = estimator.fit(_with_features(examples))

    words_per_tag = dict(
        labelled.groupBy("listed_tag").agg(F.count_distinct("word")).collect()
    )
    probabilities = vector_to_array(F.col("probability")).alias("here")
    scored = materialize(
        model.transform(_with_features(contexts)).select(
            *contexts.columns, probabilities
        )
    )
    log_likelihoods = [
        F.log(F.col("here")[index] / words_per_tag[tag] + 1e-300)
        for index, tag in enumerate(tags)
    ]
    pooled = F.array(
        *(
            CONTEXTS_PER_WORD * F.avg(log_likelihood)
            for log_likelihood in log_likelihoods
        )
    ).alias("overall")
    by_word = scored.where(F.col("listed_tag").isNull()).groupBy("word")
    oov_words = by_word.agg(pooled, F.sum("count").alias("occurrences"))
    priors = _estimate_class_priors(
        oov_words.where(F.col("occurrences") >= MIN_OCCURRENCES), len(tags)
    )

    def score_tag(index: int, tag: str) -> Column:
        oov_score = (
            log_likelihoods[index]
            + F.col("overall")[index]
            + float(np.log(priors[index]))
        )
        lexicon_score = F.col("here")[index] * F.when(
            F.col("listed_tag") == tag, LEXICON_ODDS
        ).otherwise(1.0)
        return F.struct(
            F.coalesce(oov_score, lexicon_score).alias("score"), F.lit(tag).alias("tag")
        )

    best_tag = F.greatest(*(score_tag(index, tag) for index, tag in enumerate(tags)))[
        "tag"
    ]
    return skew_join(scored, oov_words, "word", "left").select(
        *CONTEXT_COLUMNS, best_tag.alias("tag")
    )


def _estimate_class_priors(words: DataFrame, num_classes: int) -> np.ndarray:
    """Estimate class priors from the words' ``overall`` log-likelihoods by expectation maximization (EM)."""
    # Quantize to 21 bins per class, so that the collected histogram stays small for any number of words.
    bins = F.transform(
        "overall",
        lambda score: F.least(
            F.round(2 * (F.array_max("overall") - score)), F.lit(20.0)
        ),
    )
    histogram = sorted(words.groupBy(bins).count().collect())
    likelihoods = np.exp(
        -np.reshape([bin_indices for bin_indices, _ in histogram], (-1, num_classes))
        / 2
    )
    counts = np.array([count for _, count in histogram])
    priors = np.full(num_classes, 1 / num_classes)
    for _ in range(100):
        priors = ((counts / (likelihoods @ priors)) @ likelihoods * priors + 1) / (
            counts.sum() + num_classes
        )
    return priors

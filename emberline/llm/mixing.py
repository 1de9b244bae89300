"""Source mixing to target weights with Pareto order sampling (Rosén, 1997).

Each source is first replicated as many whole times as fit in its target. For the remainder, each document
gets an inclusion probability that increases with its size, and those that reach 1 are always selected.
The rest are ranked by the ratio of random odds to inclusion odds, and a fixed number is selected. Sampling
is stratified into narrow size classes, so fixing the document count also closely fixes the word count.

Null is treated as a separate source. A null or empty text has size 0 and is never selected. Rows with
the same ``doc_id``, text and source are duplicates: each is counted, and they are interchangeable.
The sample depends only on the rows and the seed, so reruns are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.corpus import (
    wrap_rows,
    document_key,
    doc_id_from_key,
    unwrap_rows,
    word_count,
)
from emberline.operators.ordering import with_row_number, running, preceding_sum
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize, scratch_scope

# Sizes within a class differ by less than 20%, and a source has at most 252 classes.
_CLASSES_PER_DOUBLING = 4

# Unlike floating-point sums, decimal sums do not depend on row order.
_DECIMAL_TYPE = "decimal(38, 9)"

_STRATUM_KEYS = ["origin", "size_class"]


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_ratio: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    size_power: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return one row per input row, with the number of ``copies`` to include in the mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned round-robin
    to the sources in code point order, with null last. The total budget is ``total_ratio`` times the corpus
    size. Each ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is redistributed
    by weight. ``size`` defaults to the word count. The ``inclusion`` probability of an extra copy is
    proportional to ``size ** size_power``; a power of 0 samples documents uniformly.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    df = docs.select(
        document_key("source").alias("document"),
        _source_join_key(F.col("source")),
        size.alias("size"),
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        df = materialize(df)
        histogram_df = materialize(
            df.groupBy("origin", "size").agg(F.sum("size").alias("words"))
        )
        sources_df = materialize(
            _compute_target_sizes(histogram_df, weights, total_ratio, max_copies)
        )
        sources_df = materialize(
            _with_inclusion_rates(sources_df, histogram_df, size_power)
        )
        inclusion_prob = F.when(
            F.col("size") > 0,
            F.least(F.col("level") * F.pow("size", size_power), F.lit(1.0)),
        )
        size_class = F.floor(F.log2("size") * _CLASSES_PER_DOUBLING)
        df = skew_join(df, sources_df, "origin").withColumns(
            {
                "inclusion": inclusion_prob.otherwise(0.0),
                "size_class": F.coalesce(size_class, F.lit(-1)),
            }
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole_copies") + F.col("drawn").cast("int")
        ).otherwise(0)
        return materialize_result(
            _pareto_sample(df, seed).select(
                doc_id_from_key(F.col("document")).alias("doc_id"),
                F.when(~F.col("origin.unnamed"), F.col("origin.name")).alias("source"),
                *("size", "source_size", "target", "inclusion"),
                copies.alias("copies"),
                "document",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, as many times as :func:`plan_mix` specifies."""
    copies_df = (
        plan.where(F.col("copies") > 0)
        .groupBy("document")
        .agg(F.sum("copies").alias("copies"))
    )
    df = (
        wrap_rows(docs, document=document_key("source"))
        .join(copies_df, "document")
        .dropDuplicates(["document"])
    )
    return unwrap_rows(df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key from the source. Null sources sort last."""
    name = F.coalesce(source.cast("string"), F.lit(""))
    return F.struct(source.isNull().alias("unnamed"), name.alias("name")).alias(
        "origin"
    )


def _compute_target_sizes(
    histogram_df: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_ratio: float,
    max_copies: int,
) -> DataFrame:
    sources_df = histogram_df.groupBy("origin").agg(F.sum("words").alias("source_size"))
    if isinstance(weights, Mapping):
        entries = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = histogram_df.sparkSession.createDataFrame(
            entries, "source string, weight double"
        )
        weights_df = weights_df.select(_source_join_key(F.col("source")), "weight")
        sources_df = sources_df.join(weights_df, "origin", "left").fillna(0.0, "weight")
    else:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("place") % len(weights)).cast("int"),
        )
        sources_df = with_row_number(sources_df, ["origin"], "place").withColumn(
            "weight", weight
        )
    sources_df = materialize(
        sources_df.withColumns(
            {"pool": F.lit(0), "cap": F.col("source_size") * max_copies}
        )
    )
    budget_df = sources_df.groupBy("pool").agg(
        (F.sum("source_size") * float(total_ratio)).alias("budget")
    )
    # All sources share one pool, so the broadcast side is a single row.
    with_level_df = sources_df.join(
        F.broadcast(_solve_water_filling(sources_df, budget_df, "pool")), "pool"
    )
    return with_level_df.select(
        "origin",
        "source_size",
        F.least("cap", F.col("level") * F.col("weight")).alias("target"),
    )


def _with_inclusion_rates(
    sources_df: DataFrame, histogram_df: DataFrame, size_power: float
) -> DataFrame:
    """Add ``whole_copies`` and the scale factor ``level`` at which extra copies meet the target in expectation."""
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - whole_copies * F.col("source_size")
    demands_df = histogram_df.withColumns(
        {"cap": F.col("words"), "weight": F.col("words") * F.pow("size", size_power)}
    )
    return _solve_water_filling(
        demands_df,
        sources_df.withColumns({"whole_copies": whole_copies, "budget": remainder}),
        "origin",
    )


def _solve_water_filling(
    demands_df: DataFrame, budgets_df: DataFrame, key: str
) -> DataFrame:
    """Add to ``budgets_df`` the ``level`` at which ``min(cap, level * weight)`` sums to ``budget`` for each key.

    Demands saturate in order of ``cap / weight``. For each demand, assuming that only the preceding ones
    are saturated gives a lower bound on the level. The level is the maximum of these bounds.
    """
    demands_df = demands_df.select(
        key, "cap", F.col("weight").cast(_DECIMAL_TYPE)
    ).where(F.col("weight") > 0)
    cumulative_df = running(
        demands_df.withColumn("full_at", F.col("cap") / F.col("weight").cast("double")),
        [key],
        ["full_at", "cap"],
        caps_before=preceding_sum(F.col("cap")),
        weights_before=preceding_sum(F.col("weight")),
    )
    totals_df = (
        demands_df.groupBy(key)
        .agg(F.sum("weight").alias("weights"))
        .join(budgets_df.select(key, "budget"), key)
    )
    remaining_weight = F.greatest(
        F.col("weights") - F.col("weights_before"), "weight"
    ).cast("double")
    lower_bound = (F.col("budget") - F.col("caps_before")) / remaining_weight
    levels_df = (
        skew_join(cumulative_df, totals_df, key, skewed_like=demands_df)
        .groupBy(key)
        .agg(F.max(lower_bound).alias("level"))
    )
    return budgets_df.join(levels_df, key, "left").fillna(0.0, "level")


def _pareto_sample(df: DataFrame, seed: int) -> DataFrame:
    """Add a boolean ``drawn`` column marking the rows selected by stratified Pareto sampling."""
    inclusion_prob = F.col("inclusion")
    # Rounding the running total carries each class's rounding error into the next smaller class.
    expected_df = df.groupBy(*_STRATUM_KEYS).agg(
        F.sum(inclusion_prob.cast(_DECIMAL_TYPE)).alias("expected")
    )
    size_window = Window.partitionBy("origin").orderBy(F.desc("size_class"))
    cumulative_df = expected_df.withColumn(
        "reached", F.round(F.sum("expected").over(size_window)).cast("long")
    )
    sample_sizes_df = cumulative_df.select(
        *_STRATUM_KEYS,
        (F.col("reached") - F.lag("reached", 1, 0).over(size_window)).alias("wanted"),
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document"), 12) + 0.5
    ) / 2.0**52
    odds_ratio = F.when(
        inclusion_prob > 0,
        uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob,
    ).otherwise(float("inf"))
    ranked_df = running(
        df.withColumn("odds_ratio", odds_ratio),
        _STRATUM_KEYS,
        ["odds_ratio", "document"],
        rank=preceding_sum(F.lit(1)),
    )
    joined_df = skew_join(
        ranked_df, materialize(sample_sizes_df), _STRATUM_KEYS, skewed_like=df
    )
    return joined_df.withColumn("drawn", F.col("rank") < F.col("wanted"))

"""Token statistics from an exact histogram of the documents' encoded lengths.

The corpus is encoded once and aggregated to one row per length. Totals, quantiles and the tokens
retained under any context limit are derived from suffix sums over those rows.

Documents are not deduplicated. A null or empty text has length 0, a null in a grouping column
forms its own group, and an empty table produces no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, tokens
from emberline.operators.ordering import lead_value, running, preceding_sum
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize, scratch_scope


def token_count(encoder: tokens.Encoder, text: Column | str = "text") -> Column:
    """Return the number of tokens in the full text."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder.encode(texts)[1]))

    return arrays.map_texts(count_tokens, "long", text, tokens.BLOCK_BYTES)


def length_histogram(
    docs: DataFrame, encoder: tokens.Encoder, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct ``length`` in each ``group``, a struct of the ``by`` columns.

    ``n_docs`` counts the documents of that length. ``docs_longer`` and ``tokens_longer`` are sums over
    greater lengths, and ``total_docs`` and ``total_tokens`` are group totals. ``quantile`` is the fraction
    of documents no longer than this length, and ``truncated_tokens`` is the token count after truncating
    all documents to it. ``shorter_length`` is the next smaller length, if any.
    """
    group = F.struct(*by) if by else F.struct(F.lit(True).alias("whole_corpus"))
    lengths = docs.select(group.alias("group"), token_count(encoder).alias("length"))
    length, n_docs = F.col("length"), F.col("n_docs")
    with scratch_scope(docs.sparkSession) as keep:
        length_counts = materialize(
            lengths.groupBy("group", "length").agg(F.count("*").alias("n_docs"))
        )
        suffix_sums = running(
            length_counts.withColumn("descending", -length),
            ["group"],
            ["descending"],
            shorter_length=lead_value(length),
            docs_longer=preceding_sum(n_docs),
            tokens_longer=preceding_sum(n_docs * length),
        )
        totals = F.sum(n_docs).alias("total_docs"), F.sum(n_docs * length).alias(
            "total_tokens"
        )
        histogram = skew_join(
            suffix_sums.drop("descending"),
            length_counts.groupBy("group").agg(*totals),
            "group",
            skewed_like=length_counts,
        )
        quantile = (F.col("total_docs") - F.col("docs_longer")) / F.col("total_docs")
        return keep(
            histogram.withColumns(
                {"quantile": quantile, "truncated_tokens": _tokens_within_limit(length)}
            )
        )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return, per ``group`` and ``share``, the smallest ``length`` covering at least that fraction of documents."""
    decimal_shares = F.array(
        *(F.lit(Decimal(str(share))).cast("decimal(10, 9)") for share in shares)
    )
    exploded = histogram.withColumn("share", F.explode(decimal_shares))
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    cumulative_docs = F.col("total_docs") - F.col("docs_longer")
    quantile_rows = exploded.where(
        rank.between(cumulative_docs - F.col("n_docs") + 1, cumulative_docs)
    )
    return quantile_rows.select("group", F.col("share").cast("double"), "length")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_tokens`` (retained), ``total_tokens`` and ``docs_cut`` per ``group`` and context ``limit``."""
    exploded = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    limit, length = F.col("limit"), F.col("length")
    # Use the row with the smallest length at or above the limit, falling back to the maximum length.
    matches_limit = (limit > F.coalesce("shorter_length", F.lit(-1))) & (
        (limit <= length) | (F.col("docs_longer") == 0)
    )
    docs_cut = F.col("docs_longer") + F.when(limit < length, F.col("n_docs")).otherwise(
        0
    )
    return exploded.where(matches_limit).select(
        "group",
        "limit",
        _tokens_within_limit(limit).alias("truncated_tokens"),
        "total_tokens",
        docs_cut.alias("docs_cut"),
    )


def _tokens_within_limit(limit: Column) -> Column:
    """Count the tokens retained under a limit between the row's ``shorter_length`` and the next greater length."""
    excess_in_longer_docs = F.col("tokens_longer") - F.col("docs_longer") * limit
    return (
        F.col("total_tokens")
        - excess_in_longer_docs
        - F.col("n_docs") * F.greatest(F.col("length") - limit, F.lit(0))
    )

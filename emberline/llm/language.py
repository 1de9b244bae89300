"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Character n-grams are counted per language in Spark, and each model is stored as sorted hash arrays.
A text is assigned the language with the lowest cross-entropy per character. Held-out documents are
used to calibrate both the confidence score and the rejection threshold.

Letters and combining marks are lowercased; any run of other characters is collapsed to one space.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.corpus import wrap_rows, text_or_empty, unwrap_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# All models back off to a uniform distribution over this many characters, so their scores are comparable.
_ALPHABET_SIZE = 2**16

# The start-of-text padding symbol is not a letter, so it cannot occur in normalized text.
_START, _SPACE = ord("^"), ord(" ")

# One fold of the sample is held out for calibration, in languages that have enough documents.
_CALIBRATION_FOLDS = 8
_MIN_DOCUMENTS_FOR_HOLDOUT = 16
_MAX_CALIBRATION_DOCUMENTS = 20_000

_BLOCK_BYTES = 2 * 1024**2
_MAX_PENDING_COUNTS = 1_000_000


class HashLookup(NamedTuple):
    """A lookup table from hash ``keys``, sorted in ascending order, to ``values``."""

    keys: np.ndarray
    values: np.ndarray

    def look_up(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up ``hashes`` by binary search, returning ``default`` for missing keys."""
        indices = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], default)


class NgramTable(NamedTuple):
    """One order of a model: each n-gram's discounted probability ``mass`` and each context's ``backoff`` weight."""

    mass: HashLookup
    backoff: HashLookup


class LanguageModels(NamedTuple):
    """Per-language n-gram ``models`` (from order 1 up) and cross-entropy rejection thresholds (``limits``).

    ``sharpness`` is the inverse temperature used to convert cross-entropy differences to probabilities.
    """

    languages: list[str]
    models: list[list[NgramTable]]
    limits: np.ndarray
    sharpness: float


def train(
    docs: DataFrame,
    order: int = 4,
    max_documents: int = 50_000,
    max_ngrams: int = 1_000_000,
    reject_rate: float = 0.01,
) -> LanguageModels:
    """Train a model for each ``lang`` on full texts, ignoring rows with a null language or no letters.

    Languages with more than ``max_documents`` rows are downsampled to about that many by text hash.
    Duplicate rows are counted each time. At most ``max_ngrams`` highest-order n-grams are retained across
    all models, ranked by count relative to the language's sample size, which bounds the data sent to each
    task. About ``reject_rate`` of the texts in a known language will be rejected.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        F.col("lang").isNotNull()
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    doc_count_map = F.map_from_arrays(
        F.lit(list(doc_counts)).cast("array<string>"),
        F.lit(list(doc_counts.values())).cast("array<long>"),
    )
    hashed_df = labelled_df.withColumns(
        {
            "size": doc_count_map[F.col("lang")],
            "draw": F.pmod(F.xxhash64("text"), F.lit(2**40)),
        }
    )
    sample_df = hashed_df.where(
        _has_letter() & (F.col("draw") / 2**40 * F.col("size") < max_documents)
    )
    is_holdout = (F.col("draw") % _CALIBRATION_FOLDS == 0) & (
        F.col("size") >= _MIN_DOCUMENTS_FOR_HOLDOUT
    )

    texts_df = sample_df.select(
        "lang", F.make_valid_utf8("text").alias("text"), is_holdout.alias("spared")
    )
    counts_df = _count_ngrams(texts_df, order)
    frequency = F.col("count") / F.least(
        doc_count_map[F.col("lang")], F.lit(max_documents)
    )
    top_ngrams = (
        counts_df.orderBy(frequency.desc(), "lang", "gram").limit(max_ngrams).toArrow()
    )
    languages = sorted(top_ngrams["lang"].unique().to_pylist())
    models = [
        _fit_ngram_model(top_ngrams.filter(pc.field("lang") == lang))
        for lang in languages
    ]
    uncalibrated = LanguageModels(
        languages, models, np.full(len(languages), np.inf), 1.0
    )
    return _calibrate(
        uncalibrated,
        sample_df.where(is_holdout & F.col("lang").isin(languages)),
        reject_rate,
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, ``cross_entropy`` in bits and ``rejected`` to every row.

    ``rejected`` is true when the cross-entropy exceeds the predicted language's calibrated threshold.
    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as are all texts
    if no language was trained. Ties go to the first language in sorted order. Only ``text`` is read, and
    existing columns with the output names are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        entropies, lengths = compute_cross_entropies(texts, models.models)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        return arrays.to_struct_array(
            lang=pa.array(models.languages).take(best_idx),
            score=_posterior(entropies, lengths, models.sharpness).max(axis=1),
            entropy=min_entropy,
            rejected=min_entropy > models.limits[best_idx],
        )

    schema = "struct<lang: string, score: double, entropy: double, rejected: boolean>"
    prediction = (
        arrays.map_texts(predict, schema, max_bytes=_BLOCK_BYTES)
        if models.languages
        else F.lit(None).cast(schema)
    )
    return unwrap_rows(
        wrap_rows(docs, verdict=F.when(_has_letter(), prediction)),
        lang_pred=F.coalesce("verdict.lang", F.lit(UNDETERMINED)),
        score=F.coalesce("verdict.score", F.lit(0.0)),
        cross_entropy=F.col("verdict.entropy"),
        rejected=F.coalesce("verdict.rejected", F.lit(True)),
    )


def compute_cross_entropies(
    texts: pa.Array, models: list[list[NgramTable]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy (bits per symbol) under each model, and its length in symbols."""
    order = len(models[0])
    ngrams, codes, starts = _extract_ngrams(texts, order)
    hashes = [
        (_hash_ngrams(ngrams[:, -n:]), _hash_ngrams(ngrams[:, -n:-1]))
        for n in range(1, order + 1)
    ]
    queries = [
        [np.unique(keys, return_inverse=True) for keys in pair] for pair in hashes
    ]
    is_predicted = ngrams[:, -1] != _START
    bits = np.empty((len(texts), len(models)))
    for lang_idx, model in enumerate(models):
        probability = 1 / _ALPHABET_SIZE
        for table, ((ngram_keys, ngram_idx), (context_keys, context_idx)) in zip(
            model, queries
        ):
            backoff_prob = (
                table.backoff.look_up(context_keys, 1)[context_idx] * probability
            )
            probability = table.mass.look_up(ngram_keys, 0)[ngram_idx] + backoff_prob
        bits[:, lang_idx] = np.add.reduceat(
            (-np.log2(probability) * is_predicted).take(codes), starts
        )
    lengths = np.diff(starts, append=len(codes) + order - 1) - (order - 1)
    return bits / lengths[:, None], lengths


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams (one per row), the n-gram index at each position, and text start offsets.

    N-grams that end in padding span a text boundary and must be ignored.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    padded = [" " * (order - 1) + text + " " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    symbol_lookup[distinct_points] = [
        _normalize_character(chr(point)) for point in distinct_points
    ]
    symbols = symbol_lookup.take(code_points)
    symbols[
        arrays.counts_to_offsets(list(map(len, padded)))[:-1, None]
        + np.arange(order - 1)
    ] = _START
    symbols = symbols[(symbols != _SPACE) | arrays.mark_run_starts(symbols)]

    windows = sliding_window_view(symbols, order)
    encoded = pa.array(_hash_ngrams(windows)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    window_idx = np.empty(len(encoded.dictionary), np.intp)
    window_idx[codes] = np.arange(len(codes))
    return windows[window_idx], codes, np.flatnonzero(symbols == _START)[:: order - 1]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= arrays.HASH_MULTIPLIER
    return hashes


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams by ``lang`` and ``gram``: ``count`` covers the full sample, ``fitted`` excludes the holdout."""
    keys = ["lang", "spared", "gram"]

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"}).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(keys[:2], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                in_group = pc.and_(
                    pc.equal(batch["lang"], group["lang"]),
                    pc.equal(batch["spared"], group["spared"]),
                )
                texts = batch["text"].filter(in_group)
                for block in arrays.iter_blocks(texts, _BLOCK_BYTES):
                    ngrams, codes, _ = _extract_ngrams(texts[block], order)
                    group_cols = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    counts = pa.table(
                        {
                            **group_cols,
                            "gram": arrays.matrix_to_binary(ngrams),
                            "count": np.bincount(codes),
                        }
                    )
                    pending.append(counts.filter(ngrams[:, -1] != _START))
                    if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                        yield from merge_counts(pending)
                        pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "lang string, spared boolean, gram binary, count long"
    )
    train_count = F.sum(F.when(F.col("spared"), 0).otherwise(F.col("count")))
    return partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), train_count.alias("fitted")
    )


def _fit_ngram_model(ngram_counts: pa.Table) -> list[NgramTable]:
    """Fit one language's model from its highest-order n-gram counts."""
    counts = ngram_counts["fitted"].to_numpy()
    if not counts.any():
        # The language has so few distinct texts that all were held out, so fall back to the full counts.
        counts = ngram_counts["count"].to_numpy()
    ngrams = arrays.binary_to_matrix(ngram_counts["gram"].combine_chunks(), np.uint32)[
        counts > 0
    ]
    counts = counts[counts > 0]
    model = []
    while ngrams.shape[1]:
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
        context_keys, context_idx = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_idx, counts)
        keys = _hash_ngrams(ngrams)
        sort_idx = np.argsort(keys)
        mass = HashLookup(
            keys[sort_idx], ((counts - discount) / totals[context_idx])[sort_idx]
        )
        model.insert(
            0,
            NgramTable(
                mass,
                HashLookup(context_keys, discount * np.bincount(context_idx) / totals),
            ),
        )
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        _, first_idx, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_idx, 1:]
    return model


def _calibrate(
    models: LanguageModels, holdout_df: DataFrame, reject_rate: float
) -> LanguageModels:
    """Fit each language's rejection threshold (a conformal quantile) and the sharpness on the holdout set."""

    def score_texts(texts: pa.Array) -> pa.Array:
        entropies, lengths = compute_cross_entropies(texts, models.models)
        return arrays.to_struct_array(
            entropies=arrays.matrix_to_binary(entropies), length=lengths
        )

    scores = arrays.map_texts(
        score_texts, "struct<entropies: binary, length: long>", max_bytes=_BLOCK_BYTES
    )
    scored_df = holdout_df.select("draw", "lang", scores.alias("fit")).select(
        "draw", "lang", "fit.*"
    )
    rows = (
        scored_df.orderBy(*scored_df.columns)
        .limit(_MAX_CALIBRATION_DOCUMENTS)
        .toArrow()
    )
    if not len(rows):
        return models
    entropies = arrays.binary_to_matrix(rows["entropies"].combine_chunks(), np.float64)
    lengths = rows["length"].to_numpy()
    labels = pc.index_in(rows["lang"], pa.array(models.languages)).to_numpy()
    thresholds = models.limits.copy()
    for lang_idx in np.unique(labels):
        lang_entropies = np.sort(entropies[labels == lang_idx, lang_idx])
        thresholds[lang_idx] = lang_entropies[
            min(
                math.ceil((len(lang_entropies) + 1) * (1 - reject_rate)),
                len(lang_entropies),
            )
            - 1
        ]

    # Smooth the targets as in Platt scaling, to avoid overconfidence on a small holdout set.
    targets = (np.eye(len(thresholds))[labels] * len(labels) + 1) / (
        len(labels) + len(thresholds)
    )

    def loss(sharpness: float) -> float:
        return -np.sum(
            targets * np.log(_posterior(entropies, lengths, sharpness) + 1e-300)
        )

    return models._replace(
        limits=thresholds, sharpness=float(min(np.geomspace(0.01, 10, 31), key=loss))
    )


def _posterior(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return language probabilities. Logits scale with sqrt(length) because symbols are highly correlated."""
    odds = np.exp2(
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)

"""Text quality classifier: a linear support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by
its log-count ratio between good and bad texts. The hinge loss is minimised by dual coordinate descent
(Hsieh et al., 2008): each task optimises its own shard of the examples, and the shard updates are summed
after each pass (Ma et al., 2015). A held-out set is used to calibrate margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.corpus import wrap_rows, unwrap_rows
from emberline.sources.scratch import materialize, scratch_scope

HASH_BITS = 19
FEATURES = 2**HASH_BITS

_EXAMPLES_PER_SHARD = 5_000
_CALIBRATION_FOLDS = 5

# Additive smoothing: pseudo-documents added to every feature, in proportion to the class distribution.
# Without them, a rare n-gram would just memorise the label of the example it came from.
_PRIOR_DOCUMENTS = 20

_MAX_PASSES = 8
_EPOCHS_PER_PASS = 2
_MAX_DUALITY_GAP = 0.02

# Prior slope and intercept for Platt scaling, which dominate when there are few calibration examples.
_PRIOR_SCALING = np.array([3.0, 0.0])


class QualityModel(NamedTuple):
    """The log-count ``ratios``, the ``weights`` with the bias last, and the Platt ``slope`` and ``intercept``."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float


class _Shard(NamedTuple):
    number: int
    features: np.ndarray
    offsets: np.ndarray
    signs: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, cost: float = 1.0
) -> QualityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``quality``).

    Samples at most ``max_examples`` labelled documents by ID hash and uses their full text. Labels that
    are null, conflicting or have no matching document are ignored, and examples are deduplicated by ID.
    If either class has no examples, every text is scored with the smoothed fraction of positive
    examples, which is 0.5 when there are no examples at all.
    """
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.where(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_scope(docs.sparkSession):
        sampled = (
            valid_labels.withColumn("draw", F.xxhash64("doc_id"))
            .orderBy("draw", "doc_id")
            .limit(max_examples)
        )
        sampled = materialize(sampled)
        total, num_positive = sampled.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_positive in (0, total):
            log_odds = np.log((num_positive + 1) / (total - num_positive + 1))
            return QualityModel(
                np.zeros(FEATURES), np.zeros(FEATURES + 1), 0.0, log_odds
            )

        shards = -(-total // _EXAMPLES_PER_SHARD)
        features = arrays.map_texts(
            lambda texts: arrays.from_byte_buffer(*extract_ngram_features(texts)),
            "binary",
        )
        texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
        shard = F.pmod(F.hash("draw"), F.lit(shards)).alias("shard")
        examples = texts.select(
            shard, "draw", "label", features.alias("features")
        ).repartitionById(shards, "shard")
        examples = (
            examples.groupBy("shard", "draw", "label")
            .agg(F.min("features").alias("features"))
            .persist()
        )
        can_hold_out = min(num_positive, total - num_positive) >= 2 * _CALIBRATION_FOLDS
        is_held_out = F.lit(can_hold_out) & (F.col("draw") % _CALIBRATION_FOLDS == 0)
        try:
            ratios = _log_count_ratios(examples.where(~is_held_out))
            model = QualityModel(
                ratios,
                _fit_weights(examples.where(~is_held_out), shards, ratios, cost),
                *_PRIOR_SCALING,
            )
            return _calibrate(model, examples.where(is_held_out))
        finally:
            examples.unpersist()


def predict_quality(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is good. Null or empty text has no n-grams, so only the bias applies."""

    def score_batch(texts: pa.Array) -> pa.Array:
        margins = _compute_margins(
            *extract_ngram_features(texts), model.ratios, model.weights
        )
        return pa.array(_sigmoid(model.slope * margins + model.intercept))

    return arrays.map_texts(score_batch, "double", text)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving duplicates and all columns."""
    return unwrap_rows(
        wrap_rows(docs, score=predict_quality(model)).where(F.col("score") >= threshold)
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array, along with per-text offsets.

    Features are 1- and 2-grams of lowercased words and 1- to 3-grams of word shapes. A shape also encodes
    whether the word repeats the previous word, and whether it ends a 4-gram seen earlier in the text.
    """
    text_idx, word_ids, vocabulary = arrays.split_words(texts)
    words = arrays.hash_strings(pc.utf8_lower(vocabulary))[word_ids]
    is_repeated_word = ~arrays.mark_run_starts(words, text_idx)
    is_repeated_ngram = np.zeros(len(words), bool)
    four_grams, ends = arrays.ngram_hashes(words, text_idx, 4)
    is_repeated_ngram[ends] = pd.Index(
        four_grams + text_idx[ends].astype(np.uint64)
    ).duplicated()
    shapes = arrays.mix64(
        (
            _encode_word_shapes(vocabulary)[word_ids] * 4
            + is_repeated_word * 2
            + is_repeated_ngram
        ).astype(np.uint64)
    )

    keys = []
    for token_hashes, ngram_sizes in ((words, (1, 2)), (shapes, (1, 2, 3))):
        for size in ngram_sizes:
            hashes, ends = arrays.ngram_hashes(token_hashes, text_idx, size)
            keys.append(
                text_idx[ends] << HASH_BITS
                | (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.mark_run_starts(keys)]
    return (keys & (FEATURES - 1)).astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) << HASH_BITS
    )


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's first and last character, character classes and length bucket as an integer.

    Digits are normalised to ``0``, uppercase ASCII letters to ``A`` and all other letters to ``a``.
    """
    char_map = np.arange(256)
    char_class = np.full(256, 8)
    for (first, last), canonical, bit in (
        (b"09", "0", 1),
        (b"AZ", "A", 2),
        (b"az", "a", 4),
        (b"\x80\xff", "a", 4),
    ):
        char_map[first : last + 1], char_class[first : last + 1] = ord(canonical), bit
    data, offsets = arrays.to_byte_buffer(vocabulary)
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    class_mask = np.bitwise_or.reduceat(char_class[data] * (data > 0), starts)
    length_bucket = np.searchsorted([4, 20], np.diff(offsets))
    return (
        char_map[data[starts]] << 16
        | char_map[data[offsets[1:] - 1]] << 8
        | class_mask << 2
        | length_bucket
    )


def _normalize_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's text index and its log-count ratio, L2-normalised per text."""
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    values = ratios[features]
    return (
        text_idx,
        values / np.sqrt(np.bincount(text_idx, values * values) + 1e-12)[text_idx],
    )


def _compute_margins(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's signed margin from the decision boundary."""
    text_idx, values = _normalize_features(features, offsets, ratios)
    return (
        np.bincount(text_idx, values * weights[features], len(offsets) - 1)
        + weights[-1]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _map_shards(
    examples: DataFrame, func: Callable[..., tuple], *args: object
) -> dict[int, list[np.ndarray]]:
    """Run ``func(shard, *args)`` on the executors and collect the resulting vectors in shard order.

    The arguments are broadcast, and the broadcast is destroyed afterwards to free executor disk space.
    """
    broadcast_args = examples.sparkSession.sparkContext.broadcast(args)

    def process_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        data, offsets = arrays.to_byte_buffer(table["features"].combine_chunks())
        shard = _Shard(
            table["shard"][0].as_py(),
            data.view(np.int32),
            offsets // 4,
            2 * table["label"].to_numpy() - 1,
        )
        vectors = [
            np.asarray(vector, np.float32).tobytes()
            for vector in func(shard, *broadcast_args.value)
        ]
        return pa.table({"shard": [shard.number], "vectors": [vectors]})

    try:
        results = (
            examples.groupBy("shard")
            .applyInArrow(process_shard, "shard long, vectors array<binary>")
            .collect()
        )
    finally:
        broadcast_args.destroy()
    return {
        shard: [np.frombuffer(vector, np.float32) for vector in vectors]
        for shard, vectors in sorted(results)
    }


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    def count_features(shard: _Shard) -> tuple:
        signs = np.repeat(shard.signs, np.diff(shard.offsets))
        return tuple(
            np.bincount(shard.features[signs == sign], minlength=FEATURES)
            for sign in (1, -1)
        )

    counts = sum(
        _map_shards(examples, count_features).values(), np.zeros((2, FEATURES))
    )
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    positive, negative = counts / class_fractions + _PRIOR_DOCUMENTS
    return np.log(positive / negative)


def _fit_weights(
    examples: DataFrame, shards: int, ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Fit the SVM weights, stopping early once the duality gap (a bound on suboptimality) is small."""
    weights, duals = np.zeros(FEATURES + 1), {}
    for _ in range(_MAX_PASSES):
        updates = _map_shards(
            examples, _run_coordinate_descent, duals, weights, ratios, cost, shards
        )
        penalty = weights @ weights / 2
        primal = penalty + cost * sum(float(loss[0]) for _, _, loss in updates.values())
        dual = sum(float(shard_duals.sum()) for shard_duals in duals.values()) - penalty
        weights = weights + sum(delta for delta, _, _ in updates.values())
        duals = {
            shard_id: shard_duals for shard_id, (_, shard_duals, _) in updates.items()
        }
        if primal - dual <= _MAX_DUALITY_GAP * primal:
            break
    return weights


def _run_coordinate_descent(
    shard: _Shard,
    earlier: dict[int, np.ndarray],
    weights: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    shards: int,
) -> tuple:
    """Return a shard's weight update, its new dual variables, and its hinge loss before the update.

    Each shard assumes that all other shards take the same steps, so the summed updates cannot overshoot.
    """
    text_idx, values = _normalize_features(shard.features, shard.offsets, ratios)
    num_examples = len(shard.signs)
    margins = (
        np.bincount(text_idx, values * weights[shard.features], num_examples)
        + weights[-1]
    )
    curvature = shards * (np.bincount(text_idx, values * values, num_examples) + 1)
    duals = earlier.get(shard.number, np.zeros(num_examples)).astype(float)
    local_weights = weights.copy()
    rng = np.random.default_rng([shard.number, np.count_nonzero(duals)])
    for i in np.concatenate(
        [rng.permutation(num_examples) for _ in range(_EPOCHS_PER_PASS)]
    ):
        feature_slice = slice(*shard.offsets[i : i + 2])
        sign = shard.signs[i]
        gradient = (
            sign
            * (
                local_weights.take(shard.features[feature_slice])
                @ values[feature_slice]
                + local_weights[-1]
            )
            - 1
        )
        step = min(max(duals[i] - gradient / curvature[i], 0), cost) - duals[i]
        if step:
            duals[i] += step
            local_weights[shard.features[feature_slice]] += (
                shards * step * sign * values[feature_slice]
            )
            local_weights[-1] += shards * step * sign
    return (
        (local_weights - weights) / shards,
        duals,
        [np.maximum(1 - shard.signs * margins, 0).sum()],
    )


def _calibrate(model: QualityModel, held_out: DataFrame) -> QualityModel:
    """Apply Platt scaling by fitting a logistic regression of the held-out labels on their margins."""

    def score_shard(shard: _Shard, ratios: np.ndarray, weights: np.ndarray) -> tuple:
        return (
            _compute_margins(shard.features, shard.offsets, ratios, weights),
            shard.signs > 0,
        )

    shard_results = _map_shards(held_out, score_shard, model.ratios, model.weights)
    margins, labels = np.hstack([np.empty((2, 0)), *shard_results.values()])
    design = np.column_stack([margins, np.ones(len(margins))])
    scaling = _PRIOR_SCALING
    # Use a global upper bound on the Hessian so that every step reduces the loss.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    for _ in range(500):
        scaling = scaling - inv_hessian @ (
            design.T @ (_sigmoid(design @ scaling) - labels) + scaling - _PRIOR_SCALING
        )
    return model._replace(slope=float(scaling[0]), intercept=float(scaling[1]))

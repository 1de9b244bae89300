"""Remove long duplicate substrings using a sparse suffix array.

Only suffixes that start at *anchors* are ranked. Whether a position is an anchor depends on the bytes that
follow it (Kempa and Kociumaka, 2019), so equal substrings have the same anchors, and anchors are at most
``gap`` bytes apart. The text between consecutive anchors is one symbol for :mod:`emberline.llm.suffixes`.

Each *window* (a substring of the minimum length) is assigned to its first anchor. All windows of an anchor
contain its *core* and differ in how far they extend into the *flanks* on either side. Two windows are
therefore equal if and only if prefix doubling gives their cores the same rank and the corresponding flank
bytes match, which gives byte-exact boundaries for each repeat. Symbols and flanks are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.corpus import (
    wrap_rows,
    document_key,
    text_or_empty,
    unwrap_rows,
    hash128,
)
from emberline.llm.suffixes import rank_shared_prefixes
from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize, scratch_scope

# Size of the byte n-grams that are hashed to select anchors: one machine word.
_GRAM_BYTES = 8
MIN_WINDOW = 2 * _GRAM_BYTES

# An anchor's windows start at offsets ``low`` to ``high`` (inclusive) from ``origin``. Windows in the same
# ``group`` have equal cores. A null group marks windows that are confirmed duplicates.
_WINDOW_SCHEMA = (
    "sequence long, origin int, low int, high int, group long, flanks binary"
)

# Maximum number of flank bytes compared at once.
_COMPARE_BATCH_BYTES = 1024**2


class _WindowLayout(NamedTuple):
    """Byte lengths derived from the ``window`` size."""

    window: int

    @property
    def gap(self) -> int:
        return self.window // 4 - 4 or 1

    @property
    def core(self) -> int:
        return self.window - self.gap + 1

    @property
    def lookahead(self) -> int:
        """Number of bytes needed to determine whether a position is an anchor."""
        return self.gap + _GRAM_BYTES


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, null is treated as empty, and matches never span rows. All occurrences
    are removed, including overlapping ones and those within a single text. Each row is treated as a document,
    so duplicate rows match each other. Adds the maximal removed ``spans`` (``start``, ``end``; half-open) and
    the ``kept`` bytes, overwriting columns with those names. Removal may split a multi-byte character.
    """
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}")
    layout = _WindowLayout(min_bytes)
    keyed = wrap_rows(
        docs, document=document_key(), digest=hash128(text_or_empty())
    ).select("document", "digest", "row")
    text_bytes = text_or_empty("row.text").cast("binary")
    texts = keyed.select("document", "digest", text_bytes.alias("data")).where(
        F.length("data") >= min_bytes
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        sequences = materialize(_build_distinct_sequences(texts, layout))
        symbols = sequences.select(
            "sequence", F.posexplode("symbols").alias("index", "first")
        )
        ranks = rank_shared_prefixes(symbols.select("sequence", "index", "first.*"))
        repeats = _find_repeated_windows(
            _build_anchor_windows(ranks, sequences, texts, layout), layout.gap
        )
        with_spans = sequences.drop("symbols").join(
            _merge_spans(repeats, min_bytes), "sequence", "left"
        )
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.col("n_bytes").alias("end"))
        )
        spans = with_spans.select(
            "digest",
            F.when(F.col("copies") > 1, full_span)
            .otherwise(F.col("spans"))
            .alias("spans"),
        )
        spans = materialize_result(spans.dropna())
    joined = skew_join(keyed, spans, "digest", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return unwrap_rows(
        joined,
        spans=F.col("spans"),
        kept=F.arrow_udf(_remove_spans, "binary")(text_bytes, "spans"),
    )


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, layout: _WindowLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor positions in concatenated texts, their text indices, and the n-gram hash at every byte.

    A position is an anchor if the minimum of the next ``gap + 1`` n-gram hashes is the first or the last. Ties
    go to the earliest position, so text that repeats with a short period has one anchor per period.
    """
    gram_hashes = arrays.mix64(
        np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=(1,))
        + arrays.HASH_MULTIPLIER
    )
    hashes32 = gram_hashes.astype(np.uint32)
    rolling_min, min_width = hashes32, 1
    while step := min(min_width, layout.gap - min_width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        min_width = min_width + step
    anchors = np.flatnonzero(
        (hashes32[: -layout.gap] == rolling_min[:-1])
        | (hashes32[layout.gap :] < rolling_min[:-1])
    )
    text_idx = np.searchsorted(offsets, anchors, side="right") - 1
    in_bounds = anchors + layout.lookahead <= offsets[text_idx + 1]
    return anchors[in_bounds], text_idx[in_bounds], gram_hashes


def _build_distinct_sequences(texts: DataFrame, layout: _WindowLayout) -> DataFrame:
    """Deduplicate texts, returning each one's ``sequence`` ID, ``symbols``, ``copies`` count and one ``document`` key."""

    def encode_symbols(values: pa.Array) -> pa.Array:
        anchors, text_idx, gram_hashes = _find_anchors(
            *arrays.to_byte_buffer(values), layout
        )
        # A symbol includes the lookahead of its closing anchor, and a suffix is ranked up to the end of its core.
        padded_pos = anchors + text_idx * layout.window
        depth = (
            np.searchsorted(
                padded_pos, padded_pos + layout.core - layout.lookahead, side="right"
            )
            - np.arange(len(padded_pos))
            - 1
        )
        start_idx = np.flatnonzero(depth > 0)
        symbols = _range_hashes(
            gram_hashes, anchors[start_idx], anchors[start_idx + 1] + layout.gap + 1
        )
        symbol_structs = arrays.to_struct_array(
            symbol=symbols.view(np.int64), depth=depth[start_idx].astype(np.int32)
        )
        return arrays.lists(
            symbol_structs,
            np.searchsorted(text_idx[start_idx], np.arange(len(values) + 1)),
        )

    def encode_blocks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_symbols(values[block])
                for block in arrays.iter_blocks(values, arrays.BLOCK_BYTES // 8)
            ]
        )

    symbols = F.arrow_udf(encode_blocks, "array<struct<symbol: long, depth: int>>")(
        "data"
    )
    encoded = texts.select(
        "digest",
        "document",
        F.length("data").alias("n_bytes"),
        symbols.alias("symbols"),
    )
    grouped = encoded.groupBy("digest", "n_bytes", "symbols")
    distinct = grouped.agg(
        F.count("*").alias("copies"), F.min("document").alias("document")
    )
    return distinct.withColumn("sequence", F.monotonically_increasing_id())


def _range_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a position-independent polynomial hash of each slice ``values[start:stop]``."""
    powers = np.cumprod(np.full(len(values), arrays.HASH_MULTIPLIER))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return (
        (prefix_sums[stops] - prefix_sums[starts])
        * powers[-1 - starts]
        * np.uint64(pow(int(powers[-1]), -1, 2**64))
    )


def _build_anchor_windows(
    ranks: DataFrame, sequences: DataFrame, texts: DataFrame, layout: _WindowLayout
) -> DataFrame:
    """Build the windows of each ranked anchor, zeroing any flank bytes that they do not cover."""
    flank_len = layout.gap - 1

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = arrays.to_byte_buffer(batch["data"])
        anchors, text_idx, _ = _find_anchors(data, offsets, layout)
        ranked = batch["ranked"].flatten()
        row_idx = np.repeat(np.arange(len(batch)), batch["ranked"].value_lengths())
        anchor_idx = (
            np.searchsorted(text_idx, row_idx) + ranked.field("index").to_numpy()
        )
        origin = anchors[anchor_idx] - flank_len
        low = (
            np.maximum(np.append(anchors, -1)[anchor_idx - 1] + 1, offsets[row_idx])
            - origin
        )
        high = np.minimum(offsets[row_idx + 1] - layout.window - origin, flank_len)
        substrings = sliding_window_view(np.pad(data, layout.window), layout.gap)[
            layout.window - flank_len :
        ]
        for chunk in _iter_row_chunks(np.flatnonzero(low <= high), layout.gap):
            left_idx = anchors[anchor_idx[chunk]]
            right_idx = anchors[anchor_idx[chunk]] + flank_len + layout.core
            # The last symbol ends less than ``gap`` bytes before the end of the core.
            core_tail_hash = substrings[
                right_idx - layout.gap
            ] @ arrays.generate_odd_multipliers(layout.gap)
            group = (
                ranked.field("core").to_numpy()[chunk].view(np.uint64) + core_tail_hash
            )
            flanks = np.hstack(
                [substrings[left_idx, :flank_len], substrings[right_idx, :flank_len]]
            )
            sequence = batch["sequence"].to_numpy()[row_idx[chunk]]
            yield _to_window_batch(
                sequence,
                origin[chunk] - offsets[row_idx[chunk]],
                low[chunk],
                high[chunk],
                group,
                flanks,
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.iter_blocks(batch["data"]):
                yield from extract_windows(batch[block])

    anchor = F.struct("index", F.xxhash64("rank", "depth").alias("core"))
    anchors_per_text = ranks.groupBy("sequence").agg(
        F.collect_list(anchor).alias("ranked")
    )
    candidates = anchors_per_text.join(
        sequences.select("sequence", "document"), "sequence"
    ).join(texts, "document")
    return candidates.select("sequence", "ranked", "data").mapInArrow(
        process_batches, _WINDOW_SCHEMA
    )


def _find_repeated_windows(windows: DataFrame, width: int) -> DataFrame:
    """Return the windows that have a duplicate in their group. Each input row holds at most ``width`` windows.

    Rows are sorted by group and compared batch by batch, so no task has to hold a whole group in memory. A group
    at a batch boundary may span batches, so it is split into smaller groups with longer cores for another pass.
    """
    matches = []
    while width > 1:
        next_width = next(
            size for size in range(max(width // 8, 1), 0, -1) if width % size == 0
        )

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in map(
                    batch.take, _iter_row_chunks(np.arange(len(batch)), width)
                ):
                    group = chunk["group"].to_numpy()
                    yield _find_repeats_in_batch(chunk, width)
                    yield _split_window_rows(
                        chunk.filter((group == group[0]) | (group == group[-1])),
                        width,
                        next_width,
                    )

        ordered = windows.repartitionByRange(
            "group", "sequence", "origin"
        ).sortWithinPartitions("group")
        compared = materialize(ordered.mapInArrow(compare_batches, _WINDOW_SCHEMA))
        matches.append(compared.where(F.col("group").isNull()))
        windows, width = compared.where(F.col("group").isNotNull()), next_width
    duplicate_groups = windows.groupBy("group").count().where(F.col("count") > 1)
    return union_all([*matches, windows.join(duplicate_groups, "group", "left_semi")])


def _find_repeats_in_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the runs of consecutive windows that occur more than once in ``batch``."""
    sequence, origin, low, high, group, flanks = _unpack_window_batch(batch)
    window_offsets = np.arange(width)
    multipliers = arrays.generate_odd_multipliers(3 * width - 2)
    prefix_sums = np.pad(
        np.cumsum(flanks * multipliers[width:], axis=1), [(0, 0), (1, 0)]
    )
    hashes = (
        prefix_sums[:, width - 1 :]
        - prefix_sums[:, :width]
        + group[:, None]
        + multipliers[:width]
    )
    is_valid = (low[:, None] <= window_offsets) & (window_offsets <= high[:, None])
    is_duplicate = np.zeros((len(batch), width + 2), bool)
    is_duplicate[:, 1:-1][is_valid] = pd.Index(hashes[is_valid]).duplicated(keep=False)
    row_idx, run_bounds = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
    return _to_window_batch(
        sequence[row_idx[::2]],
        origin[row_idx[::2]],
        run_bounds[::2],
        run_bounds[1::2] - 1,
    )


def _split_window_rows(
    batch: pa.RecordBatch, width: int, next_width: int
) -> pa.RecordBatch:
    """Split each row into rows of ``next_width`` windows, moving the flank bytes they all share into the core.

    Identical rows are deduplicated, since their windows are already confirmed duplicates.
    """
    sequence, origin, low, high, group, flanks = _unpack_window_batch(batch)
    row_idx, split_idx = arrays.expand_counts(
        high // next_width - low // next_width + 1
    )
    start = (low[row_idx] // next_width + split_idx) * next_width
    covered_flanks = sliding_window_view(flanks, width + next_width - 2, axis=1)[
        row_idx, start
    ]
    shared_slice = np.s_[next_width - 1 : width - 1]
    group = arrays.mix64(group[row_idx] + start.astype(np.uint64))
    group += covered_flanks[:, shared_slice] @ arrays.generate_odd_multipliers(
        width - next_width
    )
    low = np.maximum(low[row_idx] - start, 0)
    high = np.minimum(high[row_idx] - start, next_width - 1)
    splits = _to_window_batch(
        sequence[row_idx],
        origin[row_idx] + start,
        low,
        high,
        group,
        np.delete(covered_flanks, shared_slice, axis=1),
    )
    return splits.filter(
        ~splits.select(["group", "low", "high", "flanks"])
        .to_pandas()
        .duplicated()
        .to_numpy()
    )


def _to_window_batch(
    sequence: np.ndarray,
    origin: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    group: np.ndarray | None = None,
    flanks: np.ndarray | None = None,
) -> pa.RecordBatch:
    columns = {
        "sequence": sequence,
        "origin": origin.astype("i4"),
        "low": low.astype("i4"),
        "high": high.astype("i4"),
    }
    if group is None:
        columns |= {
            "group": pa.nulls(len(low), pa.int64()),
            "flanks": pa.nulls(len(low), pa.binary()),
        }
    else:
        positions = np.arange(flanks.shape[1], dtype="i4")
        is_covered = (columns["low"][:, None] <= positions) & (
            positions < columns["high"][:, None] + len(positions) // 2
        )
        columns |= {
            "group": group.view(np.int64),
            "flanks": arrays.matrix_to_binary(flanks * is_covered),
        }
    return pa.record_batch(columns)


def _unpack_window_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    sequence, origin, low, high, group = (
        column.to_numpy() for column in batch.columns[:-1]
    )
    return (
        sequence,
        origin,
        low,
        high,
        group.view(np.uint64),
        arrays.binary_to_matrix(batch["flanks"], np.uint8),
    )


def _iter_row_chunks(row_indices: np.ndarray, width: int) -> Iterator[np.ndarray]:
    chunk_size = max(_COMPARE_BATCH_BYTES // (2 * width), 2)
    return (
        row_indices[start : start + chunk_size]
        for start in range(0, len(row_indices), chunk_size)
    )


def _merge_spans(repeats: DataFrame, window_bytes: int) -> DataFrame:
    """Merge overlapping or adjacent repeated windows into sorted byte ``spans`` per ``sequence``."""
    start = F.col("origin") + F.col("low")
    end = F.col("origin") + F.col("high") + window_bytes
    intervals = repeats.select("sequence", start.alias("start"), end.alias("end"))
    window_spec = Window.partitionBy("sequence").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = intervals.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    spans = numbered.groupBy("sequence", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("sequence").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(values: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_blocks = []
    for block in arrays.iter_blocks(values):
        data, offsets = arrays.to_byte_buffer(values[block])
        text_idx = np.repeat(np.arange(len(offsets) - 1), spans[block].value_lengths())
        starts, ends = (
            spans[block].flatten().field(name).to_numpy() + offsets[text_idx]
            for name in ("start", "end")
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        removed_bytes = np.bincount(text_idx, ends - starts, len(offsets) - 1)
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        cleaned_blocks.append(
            arrays.from_byte_buffer(
                data[keep_mask], offsets - arrays.counts_to_offsets(removed_bytes)
            )
        )
    return pa.concat_arrays(cleaned_blocks)

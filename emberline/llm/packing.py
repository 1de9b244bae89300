"""Pack documents into training sequences of a fixed capacity.

At most two chunks longer than a third of the capacity fit in a sequence, so these are paired first by
greedy matching. The remaining chunks are then packed with best-fit decreasing.

Chunks of equal length are interchangeable. The plan is therefore computed from the length histogram,
whose size depends only on the capacity, and each chunk is assigned by its rank among chunks of the same
length. The result is the same as packing the whole corpus at once, regardless of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, tokens
from emberline.llm.corpus import wrap_rows, text_or_empty, unwrap_rows
from emberline.operators.ordering import running, preceding_sum
from emberline.sources.scratch import materialize, release


class Placement(NamedTuple):
    """An assignment of ``count`` chunks of the same ``length`` to consecutive sequences.

    Chunk ranks start at ``first_rank`` and sequence IDs at ``first_sequence``. Each sequence holds
    ``per_sequence`` of the chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def encode_and_chunk(
    docs: DataFrame, encoder: tokens.Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity``; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 token IDs). Null or empty text yields the single token ``end_id``.
    Each row is treated as a document, so duplicate rows produce duplicate chunks. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.iter_blocks(batch["text"], tokens.BLOCK_BYTES):
                ids, offsets = encoder.encode(batch["text"][block])
                full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
                row_idx, chunk_idx = arrays.expand_counts(full_chunks + 1)
                length = np.where(chunk_idx == 0, remainder[row_idx] + 1, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block].take(row_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": remainder[row_idx] + 1 + chunk_idx * capacity - length,
                        "length": length,
                        "ids": arrays.from_byte_buffer(
                            np.insert(ids, offsets[1:], end_id),
                            arrays.counts_to_offsets(length),
                        ),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, overwriting columns with those names.

    Sequences are numbered from 0 and have no gaps. Chunks of equal ``length`` are assigned in a deterministic
    pseudorandom order, by the hash of ``doc_id`` and ``piece``. Duplicate chunks each get their own position.
    """
    spark = chunks.sparkSession
    wrapped = materialize(
        wrap_rows(
            chunks,
            length=F.col("length").cast("long"),
            draw=F.xxhash64("doc_id", "piece"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(wrapped.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    ranked = running(wrapped, ["length"], ["draw"], rank=preceding_sum(F.lit(1)))
    release(wrapped)

    placements = np.array(plan_sequences(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = spark.createDataFrame(pa.table(list(placements.T), names=Placement._fields))
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(plan), "length").where(
        relative_rank.between(0, F.col("count") - 1)
    )
    # Assign consecutive ranks round-robin so that duplicates of a document go to different sequences.
    assigned = assigned.withColumns(
        {"step": relative_rank, "sequences": F.expr("count div per_sequence")}
    )
    return unwrap_rows(
        assigned,
        sequence_id=F.col("first_sequence") + F.col("step") % F.col("sequences"),
        offset=F.col("first_offset") + F.expr("step div sequences") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the start ``offsets`` of its chunks."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of chunk lengths. The plan's size does not grow with the counts."""
    planner = _PackingPlanner(histogram, capacity)
    planner.match_large()
    for length in sorted(histogram, reverse=True):
        planner.fit_best(length)
    return planner.placements


class _SequenceRun(NamedTuple):
    """``count`` consecutive sequences starting at ``first``, each with room for ``gap`` more tokens."""

    gap: int
    first: int
    count: int


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match_large(self) -> None:
        """Greedily pair the longest large chunk with the longest other one that fits, until none remain."""
        large_lengths = sorted(
            length for length in self._left if 3 * length > self._capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            candidates = (
                large_lengths if self._left[longest] > 1 else large_lengths[:-1]
            )
            num_fitting = bisect_right(candidates, self._capacity - longest)
            lengths = (
                [longest, candidates[num_fitting - 1]] if num_fitting else [longest]
            )
            run = self._open(
                min(self._left[length] // lengths.count(length) for length in lengths)
            )
            for length in lengths:
                run = self._place(run, length, 1)
                if not self._left[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            insort(self._runs, run)

    def fit_best(self, length: int) -> None:
        """Pack the remaining chunks of ``length`` by best fit, opening new sequences when none has room."""
        while remaining := self._left[length]:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx < len(self._runs):
                run = self._runs.pop(best_fit_idx)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.count, remaining // per_sequence)
            insort(
                self._runs,
                self._place(run._replace(count=num_used), length, per_sequence),
            )
            if num_used < run.count:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + num_used, run.count - num_used),
                )

    def _open(self, count: int) -> _SequenceRun:
        self._opened += count
        return _SequenceRun(self._capacity, self._opened - count, count)

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        count = run.count * per_sequence
        self.placements.append(
            Placement(
                length, rank, count, run.first, per_sequence, self._capacity - run.gap
            )
        )
        self._left[length] -= count
        return run._replace(gap=run.gap - length * per_sequence)

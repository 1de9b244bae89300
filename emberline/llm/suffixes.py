"""Rank the suffixes of sequences by distributed prefix doubling (Manber and Myers, 1993).

A suffix's rank identifies a prefix of that suffix. Each pass pairs it with the rank of the suffix starting
where that prefix ends, sorts the pairs in Spark, and reranks them, doubling the prefix length. A suffix is
excluded from later passes once its rank is unique (Dementiev et al., 2008) or it reaches the requested depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.operators.shaping import union_all
from emberline.sources.scratch import materialize

_POSITION_COLUMNS = ["sequence", "index"]
_RANK_PAIR_COLUMNS = ["rank", "next_rank", "offset"]


def rank_shared_prefixes(suffixes: DataFrame) -> DataFrame:
    """Rank each suffix (``sequence``, ``index``) by its first ``depth`` symbols, given its first ``symbol``.

    Returns ``sequence``, ``index``, ``depth`` and ``rank``. Suffixes with the same depth have equal ranks if
    and only if those prefixes are equal. Suffixes with a unique prefix may be omitted. Within a sequence,
    ``index + depth`` must be non-decreasing in ``index``.
    """
    initial_columns = {
        "rank": F.col("symbol"),
        "next_rank": F.lit(0),
        "offset": F.lit(0),
    }
    ranks = materialize(_rerank(suffixes.withColumns(initial_columns).drop("symbol")))
    prefix_len = 1
    finished = [ranks.where(F.col("depth") == 1)]
    while not (pending := ranks.where(F.col("depth") > prefix_len)).isEmpty():
        # In a suffix's final pass, the two halves overlap so that the prefix ends exactly at its depth.
        with_offset = pending.withColumn(
            "offset", F.least(F.lit(prefix_len), F.col("depth") - prefix_len)
        )
        targets = ranks.select(
            "sequence", F.col("index").alias("target"), F.col("rank").alias("next_rank")
        )
        pairs = with_offset.withColumn("target", F.col("index") + F.col("offset")).join(
            targets, ["sequence", "target"]
        )
        ranks = materialize(_rerank(pairs.drop("target")))
        prefix_len = 2 * prefix_len
        finished.append(ranks.where(F.col("depth") <= prefix_len))
    return union_all(finished)


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank equal pairs by the position of their first occurrence in sorted order, and drop unique pairs.

    The suffix position is part of the partition key to avoid skew: a frequent pair is spread across tasks in
    proportion to its frequency. A run of equal pairs at a batch boundary may span batches, so it is always
    kept and ranked by a negative hash of the pair, which is consistent across batches without coordination.
    """

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_run_start = arrays.mark_run_starts(
                *(batch[key].to_numpy() for key in _RANK_PAIR_COLUMNS)
            )
            run_starts = np.flatnonzero(is_run_start)
            run_idx = np.cumsum(is_run_start) - 1
            ranks = batch["place"].to_numpy()[run_starts]
            keep_mask = np.diff(run_starts, append=len(batch)) > 1
            boundary_idx = [0, -1]
            ranks[boundary_idx], keep_mask[boundary_idx] = (
                batch["hashed"].to_numpy()[boundary_idx],
                True,
            )
            yield batch.select([*_POSITION_COLUMNS, "depth"]).append_column(
                "rank", ranks[run_idx]
            ).filter(keep_mask[run_idx])

    pair_hash = F.xxhash64(*_RANK_PAIR_COLUMNS).bitwiseOR(-(2**63))
    ordered = pairs.repartitionByRange(
        *_RANK_PAIR_COLUMNS, *_POSITION_COLUMNS
    ).sortWithinPartitions(*_RANK_PAIR_COLUMNS)
    numbered = ordered.withColumns(
        {"place": F.monotonically_increasing_id(), "hashed": pair_hash}
    )
    return numbered.mapInArrow(
        rerank_batches, "sequence long, index int, depth int, rank long"
    )

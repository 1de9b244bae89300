"""Pairwise comparison within buckets of any size, and grouping of matches into connected components.

Pairs are never materialized as DataFrame rows. Each bucket is split into blocks, and each *tile* (a block
paired with itself or another block) is compared as a matrix within a task. Task memory is therefore
bounded by the block size, and a skewed bucket can be spread over as many tasks as it has tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.operators.graph import connected_components
from emberline.operators.skew import skew_join, repartition_by_hash
from emberline.sources.scratch import materialize

BLOCK_ROWS = 512

TILE_KEYS = ["bucket", "first_block", "second_block"]

# Results from small tiles are buffered and emitted as one batch once they reach this many rows.
_OUTPUT_ROWS = 10_000


class Tile(NamedTuple):
    """The ``rows`` of a tile, with the ``left`` and ``right`` slices to compare against each other."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a left-by-right match matrix to unique row index pairs, excluding pairs with the same label."""
        labels = self.rows["label"].to_numpy()
        left_idx, right_idx = np.nonzero(
            matches & (labels[self.left, None] != labels[self.right])
        )
        right_idx += self.right.start
        return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def assign_tiles(members_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each member (``bucket``, ``node``, ``label``) to a ``block`` and replicate it to that block's tiles.

    Members with the same label need no comparison. A bucket's most frequent label gets dedicated blocks, which
    are paired only with the other blocks, so the tile count is linear in the size of a large duplicate group.
    """
    label_counts_df = members_df.groupBy("bucket", "label").count()
    top_label = F.max(F.struct("count", "label"))
    buckets_df = label_counts_df.groupBy("bucket").agg(
        top_label.alias("main"), (F.sum("count") - top_label["count"]).alias("others")
    )
    df = skew_join(
        members_df, materialize(buckets_df.where(F.col("others") > 0)), "bucket"
    )

    n_top_blocks, n_other_blocks = (
        F.ceil(F.col(size_col) / block_rows).cast("int")
        for size_col in ("main.count", "others")
    )
    is_top_label = F.col("label") == F.col("main.label")
    node_hash = F.hash("node")
    block = F.when(
        is_top_label, n_other_blocks + F.pmod(node_hash, n_top_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0), n_other_blocks - 1 + F.when(is_top_label, 0).otherwise(n_top_blocks)
    )
    df = df.select(
        *members_df.columns,
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile_cols = {
        "first_block": F.least("block", "partner"),
        "second_block": F.greatest("block", "partner"),
    }
    return df.withColumns(tile_cols).drop("partner")


def map_tiles(
    tiles_df: DataFrame,
    compare: Callable[[Tile], Mapping | pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile that contains at least one pair and return the combined results."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for result in map(compare, _iter_tiles(batches)):
            if result is not None:
                buffer.append(pa.record_batch(result))
                n_rows += len(buffer[-1])
            if n_rows >= _OUTPUT_ROWS:
                yield pa.concat_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        repartition_by_hash(tiles_df, *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "block", "node")
        .mapInArrow(process_partition, schema)
    )


def filter_candidate_members(
    tiles_df: DataFrame, find_candidates: Callable[[Tile], tuple]
) -> DataFrame:
    """Keep only the tile rows that appear in a candidate pair, since only these need their full data fetched."""

    def filter_tile(tile: Tile) -> pa.RecordBatch | None:
        is_candidate = np.zeros(len(tile.rows), bool)
        for indices in find_candidates(tile):
            is_candidate[indices] = True
        return tile.rows.filter(is_candidate) if is_candidate.any() else None

    return map_tiles(tiles_df, filter_tile, tiles_df.schema.simpleString())


def drop_already_compared_pairs(
    earlier_keys: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop row pairs that share any of their ``earlier_keys``, since another bucket already handles them."""
    for keys in earlier_keys.T:
        if not len(left_idx):
            break
        keys_differ = keys[left_idx] != keys[right_idx]
        left_idx = left_idx[keys_differ]
        right_idx = right_idx[keys_differ]
    return left_idx, right_idx


def find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the root of each node's connected component, given edges as row indices ``src`` and ``dst``."""
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes[parent]


def with_component_labels(
    df: DataFrame, edges_df: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Set ``label`` to the connected component of each row's ``node_col`` in ``edges_df`` (``_from``, ``_to``)."""
    joined_df = skew_join(
        df, connected_components(edges_df).toDF(node_col, "root"), node_col, "left"
    )
    return joined_df.withColumn("label", F.coalesce("root", node_col)).drop("root")


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for rows in _runs(batches):
        first_block = rows["first_block"][0].as_py()
        second_block = rows["second_block"][0].as_py()
        split = int(np.searchsorted(rows["block"].to_numpy(), second_block))
        if first_block == second_block and len(rows) > 1:
            yield Tile(rows, slice(0, len(rows)), slice(0, len(rows)))
        elif 0 < split < len(rows):
            yield Tile(rows, slice(0, split), slice(split, len(rows)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. The input batches must be sorted by tile key."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            arrays.mark_run_starts(*(rows[key].to_numpy() for key in TILE_KEYS))
        )
        yield from (rows[start:stop] for start, stop in zip(starts, starts[1:]))
        pending = [rows[start:] for start in starts[-1:]]
    yield from pending

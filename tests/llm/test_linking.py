"""Tests that tiling covers each candidate pair exactly once and scales linearly on a group of duplicates."""

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from emberline.llm.linking import TILE_KEYS, assign_tiles, map_tiles
from tests.llm.corpora import collect_multiset


def test_pairs_with_different_labels_are_compared_exactly_once(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    members = [
        (node % 3, node, node % 7 if node < 60 else 0) for node in range(120)
    ] + [(9, 0, 0), (9, 7, 0)]

    def get_all_pairs(tile):
        nodes = tile.rows["node"].to_numpy()
        left, right = tile.pairs(np.True_)
        return {
            "one": np.minimum(nodes[left], nodes[right]),
            "other": np.maximum(nodes[left], nodes[right]),
        }

    tiles_df = assign_tiles(
        spark.createDataFrame(members, "bucket long, node long, label long"),
        block_rows=5,
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert collect_multiset(
        map_tiles(tiles_df, get_all_pairs, "one long, other long"), "*"
    ) == Counter(expected)


def test_bucket_with_dominant_label_has_bounded_replication_and_tile_size(spark):
    label = F.when(F.col("id") < 10, F.col("id")).otherwise(-1)
    members_df = spark.range(200_000).select(
        F.lit(0).alias("bucket"), F.col("id").alias("node"), label.alias("label")
    )
    total_rows, max_tile_rows = (
        assign_tiles(members_df)
        .groupBy(*TILE_KEYS)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert total_rows < 205_000 and max_tile_rows < 700

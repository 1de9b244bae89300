"""Similarity joins implemented as equi-joins to avoid all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.ordering import last_preceding_value, running
from emberline.operators.skew import (
    hashed,
    skew_join,
    repartition_for_grouping,
    estimate_task_count,
)
from emberline.sources.scratch import materialize

PAIR_COLUMNS = ("one", "other")


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Join two single-column DataFrames into ``(probe, target)`` pairs with edit ``distance`` at most ``max_distance``.

    Each target is split into ``max_distance + 1`` segments. Any string within the threshold contains one of
    them unchanged and near its original position, so joining on the segments finds all such pairs
    (Li et al., "Pass-Join", VLDB 2011). If ``blocking_keys`` are given, they must precede the string column
    in both DataFrames, and only rows with equal keys are paired.
    """
    segment_index = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias(
        "piece_number"
    )
    allowed_deltas = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))

    def get_segment_boundary(offset: int) -> Column:
        return F.floor(
            (F.col("piece_number") + offset)
            * F.col("target_length")
            / (max_distance + 1)
        ).cast("int")

    def extract_segment(column: str, shift: Column) -> Column:
        return F.substring(
            column,
            get_segment_boundary(0) + shift + 1,
            get_segment_boundary(1) - get_segment_boundary(0),
        ).alias("piece")

    target_segments = (
        targets.toDF(*blocking_keys, "target")
        .distinct()
        .withColumn("target_length", F.length("target"))
    )
    target_segments = target_segments.select("*", segment_index).select(
        "*", extract_segment("target", F.lit(0))
    )

    alignments = (
        probes.toDF(*blocking_keys, "probe").distinct().select("*", segment_index)
    )
    alignments = alignments.withColumn("growth", allowed_deltas).withColumn(
        "shift", allowed_deltas
    )
    alignments = alignments.withColumn(
        "target_length", F.length("probe") - F.col("growth")
    )
    # Shifting a segment costs |shift| edits before it, and the remaining length difference costs edits after it.
    min_edits = F.abs("shift") + F.abs(F.col("growth") - F.col("shift"))
    alignments = alignments.where(
        (min_edits <= max_distance) & (get_segment_boundary(0) + F.col("shift") >= 0)
    )
    probe_segments = alignments.select(
        *blocking_keys,
        "probe",
        "target_length",
        "piece_number",
        extract_segment("probe", F.col("shift")),
    )

    candidates = skew_join(
        probe_segments,
        target_segments,
        [*blocking_keys, "target_length", "piece_number", "piece"],
    )
    distances = candidates.select(
        *blocking_keys,
        "probe",
        "target",
        F.levenshtein("probe", "target", max_distance).alias("distance"),
    )
    return distances.where(F.col("distance") >= 0).distinct()


def minhash_neighbours(
    members: DataFrame, orderings: int, hashes: int, seed: int
) -> DataFrame:
    """Return candidate pairs ``(one, other)`` of similar sets, given rows of ``set_id`` and ``item``.

    Sets are sorted by a MinHash signature of length ``hashes``, which places each next to the sets with the
    longest common prefix (Bawa et al., "LSH Forest", WWW 2005), and adjacent sets are paired. This is repeated
    ``orderings`` times. The number of pairs grows linearly, regardless of how many sets share a signature.
    """
    row_count = orderings * members.select("set_id").distinct().count()
    partitioned_members = repartition_for_grouping(
        members, "set_id", row_count=row_count
    )
    replicated_members = partitioned_members.withColumn(
        "ordering", F.explode(F.sequence(F.lit(1), F.lit(orderings)))
    )
    hash_columns = {
        f"hash_{index}": F.hash(F.lit(seed), "ordering", F.lit(index), "item")
        for index in range(hashes)
    }
    min_hashes = (F.min(value).alias(name) for name, value in hash_columns.items())
    signatures = materialize(
        replicated_members.groupBy("ordering", "set_id").agg(*min_hashes)
    )
    signatures = signatures.withColumn(
        "tie_break", F.hash(F.lit(seed), "ordering", "set_id")
    )

    sort_keys = [*hash_columns, "tie_break", "set_id"]
    num_blocks = estimate_task_count(signatures, row_count)
    with_neighbours = running(
        signatures,
        ["ordering"],
        sort_keys,
        num_blocks,
        neighbour=last_preceding_value(F.col("set_id")),
    )
    pairs = with_neighbours.where(F.col("neighbour").isNotNull())
    pairs = pairs.select(
        F.least("set_id", "neighbour"), F.greatest("set_id", "neighbour")
    ).toDF(*PAIR_COLUMNS)
    return repartition_for_grouping(pairs, row_count=row_count).distinct()


def jaccard(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of the ``pairs`` of sets that share at least one item.

    The smaller set's items are looked up in the larger set, so no set is ever collected into a single row.
    """
    set_sizes = materialize(members.groupBy("set_id").count())
    pairs_with_sizes = materialize(pairs)
    for side in PAIR_COLUMNS:
        pairs_with_sizes = skew_join(
            pairs_with_sizes, hashed(set_sizes.toDF(side, f"{side}_size")), side
        )
    set_structs = [
        F.struct(F.col(f"{side}_size").alias("size"), F.col(side).alias("id"))
        for side in PAIR_COLUMNS
    ]
    smaller_id = F.least(*set_structs)["id"].alias("one")
    larger_id = F.greatest(*set_structs)["id"].alias("other")
    ordered_pairs = materialize(
        pairs_with_sizes.select(
            smaller_id,
            larger_id,
            (F.col("one_size") + F.col("other_size")).alias("both_sizes"),
        )
    )

    smaller_set_items = skew_join(
        ordered_pairs, members.withColumnRenamed("set_id", "one"), "one"
    )
    intersection = smaller_set_items.join(
        hashed(members.withColumnRenamed("set_id", "other")),
        ["other", "item"],
        "left_semi",
    )
    intersection = repartition_for_grouping(
        intersection, *PAIR_COLUMNS, row_count=ordered_pairs.count()
    )
    similarity = F.count("*") / (F.col("both_sizes") - F.count("*"))
    return (
        intersection.groupBy("one", "other", "both_sizes")
        .agg(similarity.alias("similarity"))
        .drop("both_sizes")
    )

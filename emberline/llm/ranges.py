"""Range partitioning with precomputed boundaries.

``repartitionByRange`` does not expose its boundaries. With explicit boundaries, a job can tell which groups
span partitions and which rows are adjacent to the next range, and every task retry sees the same ranges.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from emberline.session import get_shuffle_partitions

_SAMPLED_KEYS_PER_RANGE = 200


class RangeBounds(NamedTuple):
    """Boundaries of ``count`` key ranges. ``cuts`` is the ascending array of their inclusive upper bounds."""

    cuts: Column
    count: int

    def index_of(self, key: Column) -> Column:
        """Return the zero-based index of the range containing ``key``, using binary search."""
        steps = F.lit([2**power for power in reversed(range(self.count.bit_length()))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda low, step: F.when(
                F.get(self.cuts, low + step - 1) < key, low + step
            ).otherwise(low),
        )


def sample_range_bounds(df: DataFrame, key: Column) -> RangeBounds:
    """Split the values of the struct ``key`` into similarly sized ranges, about one per shuffle partition.

    Boundaries are estimated from a sample, and each one is a key that occurs in ``df``.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    keys = df.select(key.alias("key"))
    max_key_json = F.to_json(F.max("key"))
    total, last_bound = keys.agg(F.count("*"), max_key_json).first()
    sample = keys.sample(
        min(1.0, num_partitions * _SAMPLED_KEYS_PER_RANGE / max(total, 1)), seed=1
    )
    max_keys = (
        sample.repartitionByRange(num_partitions, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.max("key"), max_key_json)
    )
    inner_bounds = [
        bound for _, _, bound in sorted(max_keys.collect(), key=lambda row: row[1])
    ][:-1]
    bounds = [*inner_bounds, last_bound] if total else []
    return RangeBounds(
        F.from_json(
            F.lit(f"[{','.join(bounds)}]"), ArrayType(keys.schema["key"].dataType)
        ),
        max(len(bounds), 1),
    )

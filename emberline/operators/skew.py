"""Salting and repartitioning helpers that keep skewed or high-cardinality keys from overloading a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import (
    broadcast_limit,
    estimate_size_bytes,
    get_input_bytes,
    count_input_rows,
    get_shuffle_partitions,
)

# Spark reads an input of this size in a single task anyway, so salting it is not worthwhile.
SMALL_INPUT_BYTES = 4 * 1024**2

# Hot keys are detected by sampling. Any key outside the 100 most frequent accounts for less than 1% of the
# rows, and is left to the skew handling of adaptive query execution (AQE).
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 50
MAX_HOT_KEYS = 100

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8
SALT_COLUMNS = 2

# This many rows use about 100 MB in a task's hash table.
ROWS_PER_TASK = 500_000

# Upper bound on the task count, unless the session is configured with more shuffle partitions.
MAX_TASKS = 20_000
_UNKNOWN_BYTES = 2**62

# A join's hash table cannot spill, so limit the stored size of the lookup data that each task builds it from.
HASHED_BYTES_PER_TASK = 16 * 1024**2

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts``, whose join keys may be heavily skewed, to ``lookup``.

    Spark broadcasts a lookup that fits within the session's broadcast threshold. Otherwise, each hot key's
    rows are salted across all tasks, and only the lookup rows for hot keys are replicated. In both cases
    the result matches a regular inner, left, semi or anti join.

    Detecting hot keys takes one scan of the key columns. If ``facts`` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as ``skewed_like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    keys = [keys] if isinstance(keys, str) else list(keys)
    broadcast_threshold = broadcast_limit(facts.sparkSession)
    hot_key_hashes = []
    if (
        get_input_bytes(facts) > min(SMALL_INPUT_BYTES, broadcast_threshold)
        and estimate_size_bytes(lookup) > broadcast_threshold
    ):
        hot_key_hashes = _get_cached_hot_keys(
            facts if skewed_like is None else skewed_like, tuple(keys)
        )
    joined = (
        salted_join(facts, lookup, keys, how, hot_key_hashes)
        if hot_key_hashes
        else facts.join(lookup, keys, how)
    )
    return joined.select(*dict.fromkeys([*facts.columns, *joined.columns]))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_key_hashes: Sequence[int],
) -> DataFrame:
    """Join on ``keys`` plus a salt, which varies only for keys whose hash is in ``hot_key_hashes``."""
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    # Both sides must agree on which keys are hot, so cast the keys to the same types before hashing. The fields
    # of a nested key become nullable once written to storage, and cannot be cast back to a non-nullable type.
    nullable_schema = facts.schema.toNullable()
    is_hot = F.xxhash64(
        *(F.col(key).try_cast(nullable_schema[key].dataType) for key in keys)
    ).isin(list(hot_key_hashes))
    # Salt on the leading columns, since tables start with their id. A deterministic salt is stable across task
    # retries and allows predicate pushdown. Exact duplicates get the same salt and are left to AQE skew handling.
    salt_columns = [
        name for name, dtype in facts.dtypes if name not in keys and "map<" not in dtype
    ][:SALT_COLUMNS]
    salt = F.pmod(F.hash(*keys, *salt_columns), F.lit(num_salts))
    salted_facts = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def find_hot_key_hashes(keys: DataFrame) -> list[int]:
    """Return the hashes of the keys estimated to fill more than half of an average shuffle partition."""
    sample = keys.sample(fraction=SAMPLE_FRACTION, seed=1).select(
        F.xxhash64(*keys.columns).alias("key_hash")
    )
    counts = sample.rollup("key_hash").count().where(F.col("count") >= MIN_SAMPLED_ROWS)
    top_key_counts = dict(
        counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    rows_per_task = top_key_counts.pop(None, 0) / get_shuffle_partitions(
        keys.sparkSession
    )
    return [
        key_hash
        for key_hash, row_count in top_key_counts.items()
        if row_count > rows_per_task / 2
    ]


def hashed(lookup: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a lookup with unique keys, so the other side is streamed instead of sorted.

    No hint is added if the lookup is small enough to broadcast or too large to fit in task memory.
    """
    spark = lookup.sparkSession
    use_shuffle_hash = (
        broadcast_limit(spark)
        < estimate_size_bytes(lookup)
        <= HASHED_BYTES_PER_TASK * get_shuffle_partitions(spark)
    )
    return lookup.hint("shuffle_hash") if use_shuffle_hash else lookup


def repartition_by_hash(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions, before work that is expensive for the input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)


def repartition_for_grouping(
    rows: DataFrame, *keys: str, row_count: int | None = None
) -> DataFrame:
    """Hash-partition ``rows`` by ``keys``, or by all columns, before a high-cardinality aggregation.

    Spark sizes tasks by compressed bytes, so partial aggregation would hold millions of groups in memory per
    task while barely reducing the data. This shuffle replaces that of any grouping whose columns include the keys.
    """
    return rows.repartition(
        estimate_task_count(rows, row_count), *(keys or rows.columns)
    )


def estimate_task_count(
    rows: DataFrame, row_count: int | None = None, min_tasks: int | None = None
) -> int:
    """Estimate the number of tasks needed to give each at most about ``ROWS_PER_TASK`` rows.

    The minimum is ``min_tasks``, or one task per core by default. ``row_count`` defaults to the row count of
    the source tables of ``rows``. A source of unknown size, such as a database, is not scanned and gets the
    session's number of shuffle partitions.
    """
    spark = rows.sparkSession
    if row_count is None:
        if get_input_bytes(rows) >= _UNKNOWN_BYTES:
            return get_shuffle_partitions(spark)
        row_count = count_input_rows(rows)
    required_tasks = max(
        math.ceil(row_count / ROWS_PER_TASK),
        min_tasks or spark.sparkContext.defaultParallelism,
    )
    return min(required_tasks, max(MAX_TASKS, get_shuffle_partitions(spark)))


def _get_cached_hot_keys(rows: DataFrame, keys: tuple[str, ...]) -> list[int]:
    """Return the hot key hashes, cached so that repeated joins of a DataFrame on the same keys sample it only once."""
    hashes_by_keys = _hot_key_cache.setdefault(rows, {})
    if keys not in hashes_by_keys:
        hashes_by_keys[keys] = find_hot_key_hashes(rows.select(*keys))
    return hashes_by_keys[keys]

"""A versioned Parquet table that supports upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join
from emberline.sources import files
from emberline.sources.versions import (
    BATCH_PREFIX,
    Version,
    add_version,
    validate_name,
    list_live_versions,
    iter_superseded_versions,
)

BUCKETS = 2**14
PAGE_ROWS = 2000

# Maximum number of bucket ranges pushed down to a scan.
_MAX_BUCKET_RANGES = 32


class KeyedTable:
    """A merge-on-read Parquet table in which each batch replaces all earlier rows for the keys it contains.

    A batch writes only its own rows and becomes visible once the write completes. Every ``compact_after``
    batches the table is compacted into a single snapshot to keep reads fast. Keys must not be null.

    Files are sorted by a hash bucket of the first key, then by the keys. Key lookups push a bucket filter
    down to the scan, which uses Parquet's indexes to skip all other row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: files.Location,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching``, a DataFrame of leading key columns."""
        version_dfs = [
            self._rows_of(version)
            for version in list_live_versions(self.spark, self.path)
        ]
        if not version_dfs:
            return self._typed(
                self.spark.range(0).select(
                    *(F.lit(None).alias(name) for name in self.schema.names)
                )
            )
        if matching is not None:
            bucket_filter = _bucket_range_filter(
                matching.agg(F.sort_array(F.collect_set(self._bucket()))).first()[0]
            )
            version_dfs = [df.where(bucket_filter) for df in version_dfs]
        stored_df = df = union_all(version_dfs)
        if matching is not None:
            df = skew_join(df, matching.distinct(), matching.columns)
        if len(version_dfs) > 1:
            # Find the latest version per key from later batches only, so the snapshot is never aggregated.
            latest_df = (
                union_all(version_dfs[1:])
                .groupBy(*self.keys)
                .agg(F.max("_version").alias("_newest"))
            )
            df = skew_join(df, latest_df, self.keys, "left", skewed_like=stored_df)
            df = df.where(F.col("_version") == F.coalesce("_newest", "_version"))
        return df.select(*self.schema.names)

    def upsert(self, rows: DataFrame, batch_name: str) -> DataFrame:
        """Upsert ``rows`` by key and return them as read back from storage.

        This operation is idempotent.
        """
        if len(list_live_versions(self.spark, self.path)) > self.compact_after:
            self.replace(self.read())
        return self._rows_of(
            self._add(self._typed(rows), BATCH_PREFIX + batch_name)
        ).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with a snapshot of ``rows``, range-partitioned by bucket."""
        # The versions being replaced may still have readers, so they are not deleted until the next snapshot.
        superseded = list(iter_superseded_versions(self.spark, self.path))
        self._add(
            self._typed(rows).repartitionByRange(self._bucket(), *self.keys), "snapshot"
        )
        for version in superseded:
            files.discard(self.spark, version.path)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the batch was written since the last snapshot or recorded by :meth:`remember`."""
        labels = [
            version.label for version in list_live_versions(self.spark, self.path)
        ]
        return BATCH_PREFIX + batch_name in labels or files.exists(
            self.spark, self._record_of(batch_name)
        )

    def remember(self, batch_name: str) -> None:
        """Write a marker for a stored batch so that :meth:`has_batch` still finds it after compaction."""
        files.mark(self.spark, self._record_of(batch_name))

    def _record_of(self, batch_name: str) -> str:
        return files.join(
            self.path, "_batches", validate_name(BATCH_PREFIX + batch_name)
        )

    def _add(self, rows: DataFrame, label: str) -> Version:
        sorted_df = rows.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket", *self.keys
        )
        writer = sorted_df.write.format("parquet").option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        return add_version(self.spark, self.path, writer, label)

    def _bucket(self) -> Column:
        first_key = self.schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(first_key.name).cast(first_key.dataType)), F.lit(BUCKETS)
        ).cast("int")

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _rows_of(self, version: Version) -> DataFrame:
        schema = StructType(list(self.schema)).add("_bucket", "integer")
        df = (
            self.spark.read.schema(schema)
            .options(**files.STRICT_READ)
            .parquet(version.path)
        )
        return df.withColumn("_version", F.lit(version.number))


def _bucket_range_filter(buckets: list[int]) -> Column:
    """Build a range predicate covering ``buckets`` (sorted ascending) that excludes the widest gaps between them."""
    widest_gaps = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[
        : _MAX_BUCKET_RANGES - 1
    ]
    bounds = sorted(
        [*buckets[:1], *(bound for gap in widest_gaps for bound in gap), *buckets[-1:]]
    )
    ranges = [
        f"(_bucket >= {low} AND _bucket <= {high})"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    # Files written without a bucket column are always read.
    return F.expr(" OR ".join(["_bucket IS NULL", *ranges]))

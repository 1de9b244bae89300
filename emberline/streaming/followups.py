"""Streaming join of inspections to their follow-up deficiency updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import calendar_date
from emberline.operators.filters import drop_nulls
from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join, repartition_by_hash
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables
from emberline.streaming.runner import StreamJob

FOLLOW_UP_DAYS = 7

MATCH_KEYS = ["inspection_id", "deficiency_id", "last_updated_at"]


def stream_inspection_followups(
    spark: SparkSession,
    source: Source,
    *,
    state_dir: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join inspections to their building's deficiency updates in the next seven days, in any arrival order.

    Both sides are stored by the join key ``slot``: a building and a seven-day time bucket. An inspection's
    follow-up window spans two buckets. Each micro-batch is joined to the stored rows with the same keys.
    Spark's stream-stream join would process each key in a single task, whereas this distributes the updates
    of a hot key across all tasks.
    """
    tables = Tables(spark, source)
    inspections = drop_nulls(
        tables.stream("inspections"), "building_id", "end_date"
    ).select(
        F.col("id").alias("inspection_id"),
        "building_id",
        "end_date",
        F.explode(
            F.array(_time_bucket_key("end_date"), _time_bucket_key("end_date", later=1))
        ).alias("slot"),
    )
    updates = drop_nulls(
        tables.stream("deficiencies"), "building_id", "last_updated_at"
    ).select(
        F.col("id").alias("deficiency_id"),
        "last_updated_at",
        _time_bucket_key("last_updated_at").alias("slot"),
    )
    events = union_all([inspections, updates])
    job = StreamJob(spark, "inspection_followups", state_dir, every)
    stored_inspections = job.table(
        "inspections", inspections.schema, ["slot", "inspection_id"]
    )
    stored_updates = job.table(
        "updates", updates.schema, ["slot", "deficiency_id", "last_updated_at"]
    )
    matches = job.table(
        "matches",
        events.select(*MATCH_KEYS, "building_id", "end_date").schema,
        MATCH_KEYS,
    )

    def upsert_matches(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = materialize(batch_df.distinct())
        new_inspections = stored_inspections.upsert(
            drop_nulls(batch_df, "inspection_id"), batch_name
        )
        new_updates = drop_nulls(batch_df, "deficiency_id").select(*updates.columns)
        new_update_pairs = _join_followups(
            new_updates, stored_inspections.read(matching=new_updates.select("slot"))
        )
        backfill_pairs = _join_followups(
            stored_updates.read(matching=new_inspections.select("slot")),
            new_inspections,
        )
        matches.upsert(
            new_update_pairs.unionByName(backfill_pairs).distinct(), batch_name
        )
        stored_updates.upsert(new_updates, batch_name)

    job.for_each_batch(events, upsert_matches)
    return matches.read()


def _join_followups(updates: DataFrame, inspections: DataFrame) -> DataFrame:
    updated_at = F.col("last_updated_at")
    end_date = F.col("end_date")
    pairs = skew_join(
        repartition_by_hash(updates, *MATCH_KEYS[1:]),
        inspections,
        "slot",
        skewed_like=updates,
    )
    return pairs.where(
        (updated_at >= end_date)
        & (updated_at < end_date + F.lit(timedelta(days=FOLLOW_UP_DAYS)))
    )


def _time_bucket_key(time_column: str, later: int = 0) -> Column:
    bucket = F.floor(F.unix_date(calendar_date(time_column)) / FOLLOW_UP_DAYS) + later
    return F.struct("building_id", bucket.alias("stretch"))

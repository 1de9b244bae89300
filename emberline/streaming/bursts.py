"""Detect bursts of deficiency activity per building by sessionizing updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import calendar_date
from emberline.operators.filters import in_key_range, drop_nulls
from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables
from emberline.streaming.runner import StreamJob

UPDATE_KEYS = ["building_id", "last_updated_at", "id"]
SESSION_KEYS = ["building_id", "first_update", "last_update"]

# Maximum inactivity gap within a session. It exceeds a day, so a building's same-day updates always share a session.
SESSION_GAP = timedelta(hours=72)


def stream_deficiency_bursts(
    spark: SparkSession,
    source: Source,
    *,
    min_deficiencies: int = 5,
    state_dir: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the sessions in which at least ``min_deficiencies`` deficiencies of a building were updated.

    Without a watermark, Spark's session windows would emit every session in every micro-batch and process each
    building in a single task. Instead, each batch is merged into the stored sessions, which late rows can bridge,
    and only the affected sessions are recounted, using the stored updates for their buildings and date range.
    """
    job = StreamJob(spark, "deficiency_bursts", state_dir, every)
    stream_df = drop_nulls(
        Tables(spark, source).stream("deficiencies").select(*UPDATE_KEYS)
    )
    updates = job.table("updates", stream_df.schema, UPDATE_KEYS)
    sessions = job.table(
        "episodes",
        "building_id bigint, first_update timestamp_ntz, last_update timestamp_ntz, deficiency_count bigint",
        ["building_id"],
    )

    def update_sessions(batch_df: DataFrame, batch_name: str) -> None:
        new_updates_df = updates.upsert(batch_df.distinct(), batch_name)
        merged_df = materialize(
            _merge_sessions(
                sessions.read(matching=new_updates_df.select("building_id")),
                new_updates_df,
            )
        )
        affected_df = merged_df.where(F.col("deficiency_count").isNull())
        time_filter = in_key_range(
            "last_updated_at",
            affected_df.select(F.explode(F.array("first_update", "last_update"))),
        )
        recounted_df = _recount_sessions(
            affected_df,
            updates.read(matching=affected_df.select("building_id")).where(time_filter),
        )
        sessions.upsert(
            drop_nulls(merged_df, "deficiency_count").unionByName(recounted_df),
            batch_name,
        )

    job.for_each_batch(stream_df, update_sessions)
    return sessions.read().where(F.col("deficiency_count") >= min_deficiencies)


def _merge_sessions(sessions_df: DataFrame, new_updates_df: DataFrame) -> DataFrame:
    """Merge new updates into existing sessions, leaving ``deficiency_count`` null for affected sessions.

    A building's window partition has one row per session and per day with new updates, so its size is
    bounded by the date range.
    """
    by_day = new_updates_df.groupBy("building_id", calendar_date("last_updated_at"))
    daily_df = by_day.agg(
        F.min("last_updated_at").alias("first_update"),
        F.max("last_updated_at").alias("last_update"),
    )
    intervals_df = union_all([sessions_df, daily_df.select(*SESSION_KEYS)])

    window = Window.partitionBy("building_id").orderBy("first_update")
    session_cutoff = F.max("last_update").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(SESSION_GAP)
    intervals_df = intervals_df.withColumn(
        "after_pause", F.col("first_update") > session_cutoff
    )
    by_session = intervals_df.withColumn(
        "episode", F.count_if("after_pause").over(window)
    ).groupBy("building_id", "episode")
    return by_session.agg(
        F.min("first_update").alias("first_update"),
        F.max("last_update").alias("last_update"),
        F.when(F.count("*") == 1, F.max("deficiency_count")).alias("deficiency_count"),
    ).drop("episode")


def _recount_sessions(sessions_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    day_range = F.sequence(calendar_date("first_update"), calendar_date("last_update"))
    session_days_df = sessions_df.select(
        *SESSION_KEYS, F.explode(day_range).alias("day")
    )
    joined_df = skew_join(
        updates_df.withColumn("day", calendar_date("last_updated_at")),
        session_days_df,
        ["building_id", "day"],
    )
    return joined_df.groupBy(*SESSION_KEYS).agg(
        F.count_distinct("id").alias("deficiency_count")
    )

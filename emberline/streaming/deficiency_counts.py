"""Streaming aggregations of deficiency counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import week_start
from emberline.functions.device_types import normalize_type_rate
from emberline.functions.rates import per_hundred
from emberline.functions.status import is_latest_status_closed, is_closed
from emberline.functions.text import text_key
from emberline.operators.filters import drop_nulls
from emberline.operators.skew import repartition_for_grouping
from emberline.plans.facts import sightings
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables
from emberline.streaming.runner import StreamJob

RATE_SCHEMA = (
    "tenant_id bigint, building_id bigint, device_type string, "
    "failure_count bigint, device_count bigint, failure_rate double"
)
DEVICE_COUNT_SCHEMA = (
    "building_id bigint, tenant_id bigint, device_type string, device_count bigint"
)
OPEN_COUNT_SCHEMA = "building_id bigint, open_count bigint, closed_count bigint, last_update timestamp_ntz"


def stream_failure_rate(
    spark: SparkSession,
    source: Source,
    *,
    state_dir: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update failure rates by site and device type as deficiencies arrive.

    At startup, if the device data has changed, device counts are recomputed and stored, and rates whose
    denominator changed are corrected. Each micro-batch reads only the device counts for its own buildings.
    """
    tables = Tables(spark, source)
    job = StreamJob(spark, "failure_rate", state_dir, every)
    keys = ["building_id", "tenant_id", "device_type"]
    rates = job.table("rates", RATE_SCHEMA, keys)
    device_counts = job.table("device_counts", DEVICE_COUNT_SCHEMA, keys)
    valid_df = drop_nulls(tables.stream("deficiencies").select(*keys, "id"))
    deficiencies = valid_df.withColumn(
        "device_type", normalize_type_rate("device_type")
    ).dropDuplicates()
    failure_counts = deficiencies.groupBy(*keys).agg(
        F.count("*").alias("failure_count")
    )

    def add_failure_rate(
        failures_df: DataFrame, device_counts_df: DataFrame
    ) -> DataFrame:
        counts = failures_df.join(device_counts_df, keys, "left").fillna(
            0, ["device_count"]
        )
        return counts.withColumn(
            "failure_rate", per_hundred("failure_count", "device_count")
        )

    def refresh_device_counts() -> None:
        devices = repartition_for_grouping(sightings(tables, *keys, "id")).groupBy(
            *keys
        )
        device_counts.replace(devices.agg(F.count_distinct("id").alias("device_count")))
        df = add_failure_rate(
            rates.read().withColumnRenamed("device_count", "old_device_count"),
            device_counts.read(),
        )
        changed_df = df.where(F.col("device_count") != F.col("old_device_count"))
        if not changed_df.isEmpty():
            rates.upsert(changed_df, "devices")

    def update_rates(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = materialize(batch_df)
        rates.upsert(
            add_failure_rate(
                batch_df, device_counts.read(matching=batch_df.select(*keys))
            ),
            batch_name,
        )

    job.when_changed(
        tables.fingerprint("devices", "inspections"), refresh_device_counts
    )
    job.for_each_batch(failure_counts, update_rates)
    return rates.read()


def stream_weekly_deficiencies(
    spark: SparkSession,
    source: Source,
    *,
    state_dir: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deficiency updates per customer and week as they arrive, deduplicating redelivered rows.

    Weeks start on Monday. ``closing_count`` counts the updates that resolve or dismiss a deficiency.
    """
    valid_df = drop_nulls(
        Tables(spark, source).stream("deficiencies"), "tenant_id", "last_updated_at"
    )
    # Deduplication keeps every update in the state store, so replace the free text with a hash.
    updates = valid_df.withColumn(
        "device_description", text_key("device_description")
    ).dropDuplicates()
    weekly_counts = updates.groupBy(
        "tenant_id", week_start("last_updated_at").alias("week_start")
    ).agg(
        F.count("*").alias("update_count"),
        F.count_if(is_closed()).alias("closing_count"),
    )
    job = StreamJob(spark, "weekly_deficiencies", state_dir, every)
    counts = job.table("counts", weekly_counts.schema, ["tenant_id", "week_start"])
    job.for_each_batch(weekly_counts, counts.upsert)
    return counts.read()


def stream_open_deficiencies(
    spark: SparkSession,
    source: Source,
    *,
    state_dir: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain open and closed deficiency counts per building, allowing for out-of-order updates.

    Streaming state is keyed by deficiency, so a large building is distributed across all tasks. Spark cannot
    chain a second aggregation onto that, so affected buildings are re-aggregated from the stored states.
    """
    valid_df = drop_nulls(
        Tables(spark, source).stream("deficiencies"), "building_id", "last_updated_at"
    )
    latest_states = valid_df.groupBy("building_id", "id").agg(
        is_latest_status_closed().alias("closed"),
        F.max("last_updated_at").alias("last_update"),
    )
    job = StreamJob(spark, "open_deficiencies", state_dir, every)
    states = job.table("states", latest_states.schema, ["building_id", "id"])
    counts = job.table("counts", OPEN_COUNT_SCHEMA, ["building_id"])

    def update_counts(batch_df: DataFrame, batch_name: str) -> None:
        affected_buildings = states.upsert(batch_df, batch_name).select("building_id")
        by_building = states.read(matching=affected_buildings).groupBy("building_id")
        updated_counts = by_building.agg(
            F.count_if(~F.col("closed")).alias("open_count"),
            F.count_if("closed").alias("closed_count"),
            F.max("last_update").alias("last_update"),
        )
        counts.upsert(updated_counts, batch_name)

    job.for_each_batch(latest_states, update_counts)
    return counts.read()

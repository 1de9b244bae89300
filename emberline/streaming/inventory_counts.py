"""Streaming aggregation of registered device counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import parse_creation_year
from emberline.operators.filters import (
    drop_unresolved,
    model_filter,
    vertex_type_filter,
)
from emberline.operators.ownership import BUILDING_VERTEX_TYPE, ancestor_lookup
from emberline.operators.summaries import group_count
from emberline.plans.reports.inventory import DEFAULT_MODELS
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables
from emberline.streaming.runner import StreamJob

GROUP_KEYS = ["building_id", "tenant_key", "model", "year"]
COUNT_SCHEMA = "tenant_key string, building_id string, model string, year int, device_count bigint, last_batch string"


def stream_inventory_counts(
    spark: SparkSession,
    source: Source,
    *,
    models: Sequence[str] = DEFAULT_MODELS,
    state_dir: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update device counts by customer, building, model and year as devices are registered.

    The ownership graph is traversed at startup if it has changed, and each micro-batch looks up only its own
    devices. Buildings are resolved from that snapshot, so a device's edges must exist before it arrives.
    """
    tables = Tables(spark, source)
    job = StreamJob(spark, "inventory_counts", state_dir, every)
    building_lookup = job.table("buildings", "_id string, building_id string", ["_id"])
    counts = job.table("counts", COUNT_SCHEMA, GROUP_KEYS)

    def refresh_building_lookup() -> None:
        nearest_buildings = ancestor_lookup(
            tables.owns, vertex_type_filter(tables.v_buildings, BUILDING_VERTEX_TYPE)
        )
        building_lookup.replace(
            nearest_buildings.withColumnRenamed("ancestor_key", "building_id")
        )

    def update_counts(batch_df: DataFrame, batch_name: str) -> None:
        joined = batch_df.join(
            building_lookup.read(matching=batch_df.select("_id")), "_id"
        )
        deltas = materialize(
            group_count(
                drop_unresolved(joined, GROUP_KEYS[:2]),
                GROUP_KEYS,
                "instance_id",
                "added",
            )
        )
        # Each count records the last batch that incremented it, so replaying a batch after a restart is idempotent.
        pending = deltas.join(
            counts.read(matching=deltas.select(*GROUP_KEYS)), GROUP_KEYS, "left"
        )
        pending = pending.where(~F.col("last_batch").eqNullSafe(batch_name))
        new_values = {
            "device_count": F.zeroifnull("device_count") + F.col("added"),
            "last_batch": F.lit(batch_name),
        }
        counts.upsert(pending.withColumns(new_values), batch_name)

    job.when_changed(tables.fingerprint("owns", "v_buildings"), refresh_building_lookup)
    devices = model_filter(tables.stream("v_devices"), models).withColumn(
        "year", parse_creation_year("created")
    )
    job.for_each_batch(
        devices.select("_id", *GROUP_KEYS[1:], "instance_id"), update_counts
    )
    return counts.read().drop("last_batch")

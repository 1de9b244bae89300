"""Joins between the input tables. Rows with an unmatched foreign key are dropped, except in left joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.ordering import with_row_number
from emberline.operators.shaping import select_and_rename
from emberline.operators.skew import hashed, skew_join
from emberline.session import get_shuffle_partitions
from emberline.sources.scratch import materialize

FAN_OUT_ROWS_PER_CHUNK = 20_000


def join_names(
    rows: DataFrame, customers: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Add ``customer_name`` and ``building_name`` to deficiencies, inspections or their aggregated counts."""
    customer_names = select_and_rename(
        customers, {"id": "tenant_id", "name": "customer_name"}
    )
    building_names = select_and_rename(
        buildings, {"id": "building_id", "name": "building_name"}
    )
    with_customer = skew_join(rows, customer_names, "tenant_id")
    return skew_join(with_customer, building_names, "building_id", skewed_like=rows)


def join_stages(deficiencies: DataFrame, stages: DataFrame) -> DataFrame:
    """Join each deficiency row to its deduplicated stages, producing one row per pair."""
    stages = stages.withColumnRenamed("deficiency_id", "id")
    return skew_join(stages.distinct(), deficiencies, "id", skewed_like=stages)


def join_inspections(devices: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add the customer, building and date of the corresponding inspection to each device row."""
    return skew_join(
        devices,
        hashed(inspections.withColumnRenamed("id", "inspection_id")),
        "inspection_id",
    )


def join_tenants(registered_devices: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add ``customer_name`` by joining on ``tenant_key``."""
    customer_names = select_and_rename(
        tenants, {"_key": "tenant_key", "name": "customer_name"}
    )
    return skew_join(registered_devices, customer_names, "tenant_key")


def join_counts(
    failures: DataFrame, devices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two summaries that include total rows. Total rows match only each other, never a regular group."""
    joined = failures.join(devices, [*keys, "is_total"], "left")
    return joined.select(*joined.drop("is_total").columns, "is_total")


def join_modes_to_models(
    modes: DataFrame, models: DataFrame, keys: Sequence[str], mode_order: Sequence[str]
) -> DataFrame:
    """Left-join each failure mode to every model with the same ``keys``.

    ``row_id`` numbers the pairs from 0, ordered by ``mode_order`` and then by the models' non-key columns.
    The result can be far larger than either input, so ids are computed before the join: each mode is
    weighted by its model count, and the prefix sum gives its first ``row_id``. That offset also splits
    the modes into chunks of similar output size, one per task. The result is therefore range-partitioned
    by ``row_id``, and sorting within partitions gives a global order without another shuffle.
    """
    keys = list(keys)
    model_window = Window.partitionBy(*keys).orderBy(
        *(column for column in models.columns if column not in keys)
    )
    numbered_models = models.withColumn(
        "_model_number", F.row_number().over(model_window) - 1
    )
    model_counts = models.groupBy(*keys).agg(F.count("*").alias("_models"))

    weighted_modes = skew_join(modes, model_counts, keys, "left")
    weight = F.coalesce("_models", F.lit(1))
    numbered_modes = materialize(
        with_row_number(weighted_modes, mode_order, weight=weight)
    )
    total_rows = numbered_modes.agg(F.sum(weight)).first()[0] or 1
    chunk_count = min(
        get_shuffle_partitions(modes.sparkSession),
        math.ceil(total_rows / FAN_OUT_ROWS_PER_CHUNK),
    )
    chunked_modes = numbered_modes.withColumn(
        "_chunk",
        F.expr(f"row_id div {math.ceil(total_rows / chunk_count)}").cast("int"),
    )
    chunk_keys = [*keys, "_chunk"]
    models_per_chunk = (
        chunked_modes.select(*chunk_keys).distinct().join(numbered_models, keys)
    )

    partitioned_modes, partitioned_models = (
        df.repartitionById(chunk_count, "_chunk")
        for df in (chunked_modes, models_per_chunk)
    )
    pairs = partitioned_modes.join(partitioned_models, chunk_keys, "left")
    row_id = F.col("row_id") + F.coalesce("_model_number", F.lit(0))
    return pairs.withColumn("row_id", row_id).drop("_models", "_model_number", "_chunk")

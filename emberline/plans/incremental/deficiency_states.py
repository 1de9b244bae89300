"""Latest state and status history of each deficiency, handling late-arriving and duplicate rows."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import normalize_text
from emberline.operators.filters import drop_nulls
from emberline.operators.ordering import (
    last_preceding_value,
    lead_value,
    running,
    preceding_sum,
)
from emberline.period import DEFAULT_PERIOD, DEFICIENCY_SLICE_MONTHS, Period
from emberline.plans.incremental.backfill import backfill
from emberline.sources import files
from emberline.sources.keyed_table import KeyedTable
from emberline.sources.schemas import SCHEMAS
from emberline.sources.scratch import new_scratch_path, scratch_scope
from emberline.sources.tables import Source, Tables

# Deduplication keeps the row that sorts highest on these columns for each deficiency. Nulls sort lowest.
PRECEDENCE_COLUMNS = [
    "last_updated_at",
    "summary_status",
    "device_type",
    "device_description",
    "building_id",
    "tenant_id",
]

PERIOD_SCHEMA = "id bigint, version int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


class CurrentDeficiencies:
    """A persisted table with the latest record for each deficiency."""

    def __init__(self, spark: SparkSession, state_dir: files.Location) -> None:
        self.table = KeyedTable(
            spark,
            files.join(state_dir, "current_deficiencies"),
            SCHEMAS["deficiencies"],
            ["id"],
        )

    def merge(self, batch: DataFrame, batch_name: str) -> None:
        """Upsert a batch of deficiency rows, keeping the latest record for each id."""
        candidates = batch.unionByName(self.table.read(matching=batch.select("id")))
        latest = candidates.groupBy("id").agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("newest")
        )
        self.table.upsert(latest.select("id", "newest.*"), batch_name)


class StatusHistory:
    """A persisted SCD Type 2 table with one row for each continuous period a deficiency spent in one status.

    A late-arriving row can split a period, turning previously redundant updates into the start of new periods.
    All updates are therefore stored alongside the periods.
    """

    def __init__(self, spark: SparkSession, state_dir: files.Location) -> None:
        self.updates = KeyedTable(
            spark,
            files.join(state_dir, "status_updates"),
            "id bigint, last_updated_at timestamp_ntz, status string",
            ["id", "last_updated_at", "status"],
        )
        self.table = KeyedTable(
            spark,
            files.join(state_dir, "status_history"),
            PERIOD_SCHEMA,
            ["id"],
        )

    def merge(self, batch: DataFrame, batch_name: str) -> None:
        """Merge a batch of deficiency rows and rebuild the validity periods of the affected deficiencies."""
        updates = drop_nulls(
            batch.select(
                "id",
                "last_updated_at",
                normalize_text("summary_status").alias("status"),
            )
        )
        affected_ids = self.updates.upsert(updates.distinct(), batch_name).select("id")
        with scratch_scope(batch.sparkSession):
            self.table.upsert(
                _build_validity_periods(self.updates.read(matching=affected_ids)),
                batch_name,
            )


def deficiency_current_upsert(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    state_dir: files.Location | None = None,
) -> DataFrame:
    """Upsert and return each deficiency's latest record. Late or duplicate rows never overwrite newer data.

    The source, either the full history or an incremental load, is merged in batches into ``state_dir``.
    """
    store = CurrentDeficiencies(spark, state_dir or new_scratch_path(spark, "state"))
    backfill(
        store,
        Tables(spark, source).deficiencies,
        "last_updated_at",
        _get_batch_boundaries(period),
    )
    return store.table.read()


def deficiency_status_history(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    state_dir: files.Location | None = None,
) -> DataFrame:
    """Update and return each deficiency's status history as validity periods, for point-in-time reporting.

    The source, either the full history or an incremental load, is merged in batches into ``state_dir``.
    """
    store = StatusHistory(spark, state_dir or new_scratch_path(spark, "state"))
    backfill(
        store,
        Tables(spark, source).deficiencies,
        "last_updated_at",
        _get_batch_boundaries(period),
    )
    return store.table.read()


def _get_batch_boundaries(period: Period) -> list[date]:
    """Return batch boundaries aligned with the period's slices. Rows outside the period go in the nearest batch."""
    return [
        period_slice.start
        for period_slice in period.slices(DEFICIENCY_SLICE_MONTHS)[1:]
    ]


def _build_validity_periods(updates: DataFrame) -> DataFrame:
    scan = partial(running, keys=["id"], order=["valid_from"])
    deduplicated = updates.groupBy(
        "id", F.col("last_updated_at").alias("valid_from")
    ).agg(F.max("status").alias("status"))
    with_previous_status = scan(
        deduplicated, status_before=last_preceding_value(F.col("status"))
    )
    status_changes = with_previous_status.where(
        ~F.col("status").eqNullSafe(F.col("status_before"))
    )
    periods = scan(
        status_changes,
        earlier=preceding_sum(F.lit(1)),
        valid_to=lead_value(F.col("valid_from")),
    )
    return periods.withColumns(
        {"version": F.col("earlier") + 1, "is_current": F.col("valid_to").isNull()}
    )

"""One row per inspected device, with first and last seen timestamps and its latest known attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.filters import drop_nulls
from emberline.operators.joins import join_inspections
from emberline.plans.incremental.backfill import backfill
from emberline.sources import files
from emberline.sources.keyed_table import KeyedTable
from emberline.sources.scratch import materialize, new_scratch_path, scratch_scope
from emberline.sources.tables import Source, Tables

ATTRIBUTES = {
    "building_id": "bigint",
    "type": "string",
    "manufacturer": "string",
    "model": "string",
}


class DeviceRegister:
    """A persisted register of the devices recorded by ``inspections``.

    Each attribute is stored with the time it was observed, so a late-arriving row can fill in a null
    without overwriting a newer value.
    """

    def __init__(
        self, spark: SparkSession, state_dir: files.Location, inspections: DataFrame
    ) -> None:
        attributes_ddl = ", ".join(
            f"{name} struct<seen: timestamp_ntz, value: {dtype}>"
            for name, dtype in ATTRIBUTES.items()
        )
        schema = f"id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, {attributes_ddl}"
        self.table = KeyedTable(
            spark, files.join(state_dir, "device_register"), schema, ["id"]
        )
        self.inspections = drop_nulls(inspections, "end_date")

    def merge(self, batch: DataFrame, batch_name: str) -> None:
        """Merge a batch of device rows, ignoring those whose inspection is missing or has no end date."""
        # Most rows for a device differ only by date, so pre-aggregate them with a fast hash aggregate.
        by_attributes = join_inspections(batch, self.inspections).groupBy(
            "id", *ATTRIBUTES
        )
        date_ranges = by_attributes.agg(
            F.min("end_date").alias("first_seen"), F.max("end_date").alias("last_seen")
        )
        with scratch_scope(batch.sparkSession):
            incoming = materialize(date_ranges).withColumns(
                {name: _timestamped_attribute(name) for name in ATTRIBUTES}
            )
            by_device = incoming.unionByName(
                self.table.read(matching=incoming.select("id"))
            ).groupBy("id")
            latest_values = (
                F.max(name).alias(name) for name in ["last_seen", *ATTRIBUTES]
            )
            self.table.upsert(
                by_device.agg(F.min("first_seen").alias("first_seen"), *latest_values),
                batch_name,
            )

    def cuts(self, batches: int) -> list[int]:
        """Return the inspection ids used as batch boundaries. Persisted boundaries never change.

        The last batch is open-ended. It is split into ``batches`` ranges on the first run, and again whenever
        it spans more ids than all preceding batches combined.
        """
        spark = self.table.spark
        path = files.join(self.table.path, "_cuts")
        boundaries = sorted(map(int, files.list_subfolders(spark, path)))
        min_id, max_id = self.inspections.agg(F.min("id"), F.max("id")).first()
        start = max(boundaries, default=min_id)
        if min_id is not None and max_id - start > max(start - min_id, 0):
            start = max(start, min_id)
            for step in range(1, batches):
                boundaries.append(start + (max_id + 1 - start) * step // batches)
                files.mark(spark, files.join(path, str(boundaries[-1])))
        return sorted(set(boundaries))

    def read(self) -> DataFrame:
        """Return the register with each attribute struct unwrapped to its value."""
        return self.table.read().withColumns(
            {name: F.col(name)["value"] for name in ATTRIBUTES}
        )


def device_register_merge(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = 3,
    state_dir: files.Location | None = None,
) -> DataFrame:
    """Update and return the register of each device's first and last seen times and latest known attributes.

    The source, either the full history or an incremental load, is merged in batches into ``state_dir``.
    Each batch is a range of inspection ids, so it reads and shuffles only the device rows in that range.
    The ranges are stable across runs, and only those whose data has changed are merged again.
    """
    tables = Tables(spark, source)
    register = DeviceRegister(
        spark, state_dir or new_scratch_path(spark, "state"), tables.inspections
    )
    inspections = tables.inspections.withColumnRenamed("id", "inspection_id")
    backfill(
        register,
        tables.devices,
        "inspection_id",
        register.cuts(batches),
        lookup=inspections,
    )
    return register.read()


def _timestamped_attribute(attribute: str) -> Column:
    value = F.col(attribute)
    return F.when(
        value.isNotNull(),
        F.struct(F.col("last_seen").alias("seen"), value.alias("value")),
    )

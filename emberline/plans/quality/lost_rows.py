"""Audits of rows silently dropped by the reports' joins and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.filters import in_period
from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join
from emberline.period import DEFAULT_PERIOD, Period
from emberline.sources.tables import Source, Tables

# Maps each foreign key column to the columns it references.
FOREIGN_KEYS = {
    "inspections.tenant_id": ["customers.id"],
    "inspections.building_id": ["buildings.id"],
    "deficiencies.tenant_id": ["customers.id"],
    "deficiencies.building_id": ["buildings.id"],
    "devices.inspection_id": ["inspections.id"],
    "deficiency_stages.deficiency_id": ["deficiencies.id"],
    "v_devices.tenant_key": ["tenants._key"],
    "owns._from": ["v_devices._id", "v_buildings._id"],
    "owns._to": ["v_devices._id", "v_buildings._id"],
}


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows where it is null or has no match.

    The reports' inner joins drop these rows. ``orphan_values`` counts the distinct keys among
    ``orphan_rows``, which distinguishes one missing parent from many.
    """
    tables = Tables(spark, source)
    return union_all(
        _audit_foreign_key(tables, foreign_key, targets)
        for foreign_key, targets in FOREIGN_KEYS.items()
    )


def deficiency_exclusions(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count each customer's deficiency rows as included in the failure-mode report or by exclusion reason.

    Each row gets the first ``outcome`` that applies, in the order the report applies its filters, so the
    row counts sum to the table's total.
    """
    tables = Tables(spark, source)
    listed_names = (
        tables.customer_filter.toDF("name").distinct().withColumn("listed", F.lit(True))
    )
    customers = tables.customers.join(listed_names, "name", "left")
    is_complete = F.col("failure_types").isNotNull() & F.col("note").isNotNull()
    stages = tables.deficiency_stages.withColumnRenamed("deficiency_id", "id")

    # Each lookup adds one flag column, which is null when the join key has no match.
    lookups = {
        "tenant_id": customers.select(
            "id", F.col("listed").isNotNull().alias("listed")
        ),
        "building_id": tables.buildings.select(
            "id", F.col("name").isNotNull().alias("building_named")
        ),
        "id": stages.groupBy("id").agg(F.bool_or(is_complete).alias("staged")),
    }
    deficiencies = tables.deficiencies
    for join_key, lookup in lookups.items():
        deficiencies = skew_join(
            deficiencies, lookup.withColumnRenamed("id", join_key), join_key, "left"
        )

    has_null_key = (
        ~F.col("building_named")
        | F.col("device_type").isNull()
        | F.col("device_description").isNull()
    )
    outcome = (
        F.when(F.col("listed").isNull(), "no_customer")
        .when(~F.col("listed"), "not_listed")
        .when(F.col("building_named").isNull(), "no_building")
        .when(F.col("last_updated_at").isNull(), "undated")
        .when(~in_period("last_updated_at", period), "out_of_range")
        .when(has_null_key, "null_key")
        .when(F.col("staged").isNull(), "no_stage")
        .when(~F.col("staged"), "incomplete_stages")
        .otherwise("reported")
    )
    return deficiencies.groupBy("tenant_id", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("deficiency_count"),
    )


def _audit_foreign_key(
    tables: Tables, foreign_key: str, targets: list[str]
) -> DataFrame:
    """Return the audit row for one foreign key. Unions both sides and groups by value to avoid a join."""

    def select_keys(qualified_column: str, is_target: bool) -> DataFrame:
        table, column = qualified_column.split(".")
        return tables.read(table).select(
            F.col(column).alias("value"), F.lit(is_target).alias("is_target")
        )

    all_keys = union_all(
        [
            select_keys(foreign_key, False),
            *(select_keys(target, True) for target in targets),
        ]
    )
    key_counts = all_keys.groupBy("value").agg(
        F.count_if(~F.col("is_target")).alias("rows"),
        F.bool_or("is_target").alias("found"),
    )
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & ~F.col("found")
    return key_counts.agg(
        F.lit(foreign_key).alias("link"),
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(is_null, F.col("rows")))).alias("null_rows"),
        F.zeroifnull(F.sum(F.when(is_orphan, F.col("rows")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )

"""Load the inspection history into deduplicated tables with referential integrity enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join, repartition_by_hash
from emberline.sources.files import Location
from emberline.sources.report_folder import ReportFolder
from emberline.sources.schemas import DATABASE_TABLES, DATE_COLUMNS, PARENT_REFERENCES
from emberline.sources.scratch import materialize, scratch_scope
from emberline.sources.tables import Source, Tables

LOADED = "loaded"

# A row's duplicates are written in batches of this size, to spread the work across tasks.
COPIES_PER_RUN = 10_000


def validated_source_load(
    spark: SparkSession, source: Source, *, report_dir: Location | None = None
) -> DataFrame:
    """Write the valid inspection history rows, quarantine the rest, and return row counts per ``outcome``.

    One copy of each distinct row is validated, and its duplicates are marked ``repeat``. An inspection or
    deficiency is rejected with ``no_customer``, ``no_building`` or ``undated``, whichever applies first.
    A device or stage is rejected with ``no_parent`` if its foreign key has no match, and with
    ``parent_rejected`` if none of the matching parent rows is ``loaded``.

    The six tables and the ``NAME_quarantine`` tables atomically replace those of the previous load.
    The reports return the same rows from :func:`read_validated_source` as from the raw tables.
    """
    tables = Tables(spark, source)
    folder = ReportFolder(spark, report_dir)
    tables.require(*DATABASE_TABLES)
    outcomes = []
    with folder.together() as save:
        save("customers", tables.customers)
        save("buildings", tables.buildings)
        for child, (parent, foreign_key) in PARENT_REFERENCES.items():
            with scratch_scope(spark):
                parents = materialize(_validate_parent_rows(tables, parent))
                children = materialize(
                    _validate_child_rows(tables.read(child), foreign_key, parents)
                )
                for name, validated in {parent: parents, child: children}.items():
                    loaded = save(
                        name,
                        validated.where(F.col("outcome") == LOADED).drop(
                            "copies", "outcome"
                        ),
                    )
                    quarantined = save(
                        f"{name}_quarantine", _get_rejected_rows(validated)
                    )
                    table_outcomes = quarantined.select("outcome").union(
                        loaded.select(F.lit(LOADED))
                    )
                    outcomes.append(
                        table_outcomes.select(
                            F.lit(name).alias("table_name"), "outcome"
                        )
                    )
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def read_validated_source(
    spark: SparkSession, folder: Location
) -> dict[str, DataFrame]:
    """Read the tables from the last completed :func:`validated_source_load`, for use in a job's ``source``."""
    return {name: ReportFolder(spark, folder).read(name) for name in DATABASE_TABLES}


def _validate_parent_rows(tables: Tables, name: str) -> DataFrame:
    raw = tables.read(name)
    rows = _deduplicate_with_counts(raw)
    for foreign_key, dimension in {
        "tenant_id": tables.customers,
        "building_id": tables.buildings,
    }.items():
        ids = dimension.select(
            F.col("id").alias(foreign_key), F.lit(True).alias(f"known_{foreign_key}")
        )
        rows = skew_join(rows, ids, foreign_key, "left", skewed_like=raw)
    outcome = (
        F.when(F.isnull("known_tenant_id"), "no_customer")
        .when(F.isnull("known_building_id"), "no_building")
        .when(F.isnull(DATE_COLUMNS[name]), "undated")
        .otherwise(LOADED)
    )
    return rows.select(*raw.columns, "copies", outcome.alias("outcome"))


def _validate_child_rows(
    raw: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    child_outcome = F.when(F.bool_or(F.col("outcome") == LOADED), LOADED).otherwise(
        "parent_rejected"
    )
    outcomes = parents.groupBy(F.col("id").alias(foreign_key)).agg(
        child_outcome.alias("outcome")
    )
    return skew_join(
        _deduplicate_with_counts(raw), outcomes, foreign_key, "left", skewed_like=raw
    ).fillna("no_parent", "outcome")


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def _get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation plus all duplicates beyond the first copy, each with its ``outcome``."""
    duplicated = validated.where(F.col("copies") > 1).withColumn(
        "outcome", F.lit("repeat")
    )
    batches = duplicated.withColumn(
        "start", F.explode(F.sequence(F.lit(2), "copies", F.lit(COPIES_PER_RUN)))
    )
    copy_indices = F.sequence(
        "start", F.least(F.col("start") + COPIES_PER_RUN - 1, "copies")
    )
    duplicate_rows = (
        repartition_by_hash(batches, *batches.columns)
        .withColumn("copy", F.explode(copy_indices))
        .select(*validated.columns)
    )
    return (
        validated.where(F.col("outcome") != LOADED).union(duplicate_rows).drop("copies")
    )

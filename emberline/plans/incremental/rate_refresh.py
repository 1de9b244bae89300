"""Incremental refresh of per-site failure rates, without recomputing completed date slices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import date_slice
from emberline.functions.rates import per_hundred
from emberline.operators.shaping import union_all
from emberline.period import (
    DEFAULT_PERIOD,
    DEFICIENCY_SLICE_MONTHS,
    DEVICE_SLICE_MONTHS,
    Period,
)
from emberline.plans.facts import SITE_KEYS, failures, sightings
from emberline.sources import files
from emberline.sources.scratch import new_scratch_path
from emberline.sources.tables import Source, Tables
from emberline.sources.versions import BATCH_PREFIX, add_version, list_live_versions

SLICE_MONTHS = {
    "failure_count": DEFICIENCY_SLICE_MONTHS,
    "device_count": DEVICE_SLICE_MONTHS,
}
MEASURE_SOURCES = {
    "failure_count": (failures, "last_updated_at"),
    "device_count": (sightings, "end_date"),
}

DEFAULT_FIRST_RUN_DATE = date(2023, 7, 1)


class SliceCounts:
    """Persisted distinct id counts per site and date slice, with the first slice beginning at ``start``.

    Each run adds one folder, named after its run date, with the slices that no earlier run covered.
    The table is append-only, so the counts for every past run date remain readable.
    """

    def __init__(
        self, spark: SparkSession, state_dir: files.Location, start: date
    ) -> None:
        self.spark = spark
        self.start = start
        self.path = files.join(state_dir, f"slice_counts_from_{start}")

    def run_dates(self) -> list[date]:
        """Return the dates of the completed runs, in order."""
        versions = list_live_versions(self.spark, self.path)
        return [
            date.fromisoformat(version.label.removeprefix(BATCH_PREFIX))
            for version in versions
        ]

    def refresh(self, source: Source, run_date: date) -> None:
        """Compute and store counts for the slices up to ``run_date`` that had not ended by the previous run."""
        previous_run_dates = self.run_dates()
        if run_date in previous_run_dates:
            return
        if previous_run_dates and run_date < max(previous_run_dates):
            raise ValueError(
                f"the counts already reach {max(previous_run_dates)} and cannot go back to {run_date}"
            )
        tables = Tables(self.spark, source)
        period = Period(self.start, run_date)
        watermark = max(previous_run_dates, default=self.start)
        counts = union_all(
            _count_open_slices(tables, measure, period, watermark)
            for measure in SLICE_MONTHS
        )
        add_version(
            self.spark,
            self.path,
            counts.write.format("parquet"),
            f"{BATCH_PREFIX}{run_date}",
        )

    def read(self, **run_dates: date) -> DataFrame:
        """Return one row per site, with a struct of both counts for each named run date."""
        paths = [version.path for version in list_live_versions(self.spark, self.path)]
        by_site = (
            self.spark.read.options(**files.STRICT_READ)
            .parquet(*paths)
            .groupBy(*SITE_KEYS)
        )

        def sum_measure(measure: str, run_date: date) -> Column:
            slice_ends = [
                period_slice.end
                for period_slice in Period(self.start, run_date).slices(
                    SLICE_MONTHS[measure]
                )
            ]
            is_included = (F.col("measure") == measure) & F.col("slice_end").isin(
                slice_ends
            )
            return F.sum(F.when(is_included, F.col("ids")).otherwise(0)).alias(measure)

        def build_totals(run_date: date) -> Column:
            return F.struct(
                *(sum_measure(measure, run_date) for measure in SLICE_MONTHS)
            )

        return by_site.agg(
            *(
                build_totals(run_date).alias(name)
                for name, run_date in run_dates.items()
            )
        )


def failure_rate_refresh(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    first_run_date: date = DEFAULT_FIRST_RUN_DATE,
    state_dir: files.Location | None = None,
) -> DataFrame:
    """Refresh the persisted counts to the period's run date and report per-site changes since the previous run.

    If ``state_dir`` holds no earlier run, it is first initialized with a run for ``first_run_date``.
    ``change`` is ``new`` for a site that had no deficiency before, and otherwise ``same`` or ``changed``.
    """
    counts = SliceCounts(
        spark, state_dir or new_scratch_path(spark, "state"), period.start
    )
    previous_run_date = max(
        (day for day in counts.run_dates() if day < period.run_date),
        default=first_run_date,
    )
    counts.refresh(source, previous_run_date)
    counts.refresh(source, period.run_date)

    sites = counts.read(old=previous_run_date, new=period.run_date).where(
        F.col("new.failure_count") > 0
    )
    change_type = (
        F.when(F.col("old.failure_count") == 0, "new")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    return sites.select(
        *SITE_KEYS,
        *(F.col("old")[measure].alias(f"old_{measure}") for measure in SLICE_MONTHS),
        "new.*",
        per_hundred("new.failure_count", "new.device_count").alias("failure_rate"),
        change_type.alias("change"),
    )


def _count_open_slices(
    tables: Tables, measure: str, period: Period, watermark: date
) -> DataFrame:
    months = SLICE_MONTHS[measure]
    load_rows, date_column = MEASURE_SOURCES[measure]
    first_open_start = min(
        period_slice.start
        for period_slice in period.slices(months)
        if period_slice.end > watermark
    )
    recent_rows = load_rows(
        tables,
        *SITE_KEYS,
        "id",
        date_column,
        period=Period(first_open_start, period.run_date),
    )
    by_slice = recent_rows.groupBy(
        date_slice(date_column, period, months)["slice_end"].alias("slice_end"),
        *SITE_KEYS,
    )
    return by_slice.agg(
        F.lit(measure).alias("measure"), F.count_distinct("id").alias("ids")
    )

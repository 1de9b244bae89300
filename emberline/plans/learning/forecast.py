"""One-year forecasts of new deficiencies per building."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import start_of_day
from emberline.operators.filters import in_period
from emberline.operators.shaping import union_all
from emberline.operators.skew import repartition_for_grouping
from emberline.period import DEFAULT_PERIOD, Period, add_months
from emberline.plans.facts import raised, sightings
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

# A building with no inspection for this many days has most likely left the service contract.
LAPSED_AFTER_DAYS = 730

# At this many deficiencies per year, a building's prior-year count and the fleet-wide model have equal weight.
MIN_CREDIBLE_COUNT = 200

# Model features and their prior weights, which the fit shrinks towards when there is little history.
PRIOR_WEIGHTS = {
    "active_average": 1.0,
    "lapsed_average": 0.0,
    "last_year": 0.0,
    "devices": 0.0,
    "active": 0.0,
}
PRIOR_STRENGTH = 10.0


def building_deficiency_forecast(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Backtest the forecast: return predicted and actual counts per building for the year before the run date.

    ``previous_count``, the count for the year before that, serves as the naive baseline.
    """
    return _build_forecast(Tables(spark, source), add_months(period.run_date, -12))


def building_deficiency_outlook(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Forecast each building's new deficiencies for the year starting on the run date."""
    return _build_forecast(Tables(spark, source), period.run_date).drop("actual_count")


def _build_forecast(tables: Tables, cutoff: date) -> DataFrame:
    """Forecast the year starting at ``cutoff``, using only earlier data for the prediction.

    A linear model is trained on building snapshots from one year before the cutoff, with the following
    year's count as the target, and is then applied to the snapshots as of the cutoff.
    """
    inspected_devices = sightings(tables, "building_id", "id", "end_date")
    by_device = repartition_for_grouping(
        inspected_devices, "building_id", "id"
    ).groupBy("building_id", "id")
    events = union_all(
        [
            raised(tables, "building_id").drop("id"),
            tables.inspections.select("building_id", "end_date"),
            by_device.agg(F.min("end_date").alias("first_seen")).drop("id"),
        ]
    )
    training_features = _snapshot_features(add_months(cutoff, -12))
    current_features = _snapshot_features(cutoff)
    by_building = events.groupBy("building_id").agg(
        training_features.alias("then"), current_features.alias("now")
    )
    snapshots = materialize(
        by_building.join(
            tables.buildings.select(F.col("id").alias("building_id")), "building_id"
        )
    )

    weights = _fit_ridge_regression(snapshots.where("then.inspected").select("then.*"))
    model_estimate = F.greatest(
        sum(F.col(feature) * weight for feature, weight in weights.items()), F.lit(0.0)
    )
    predicted = (
        F.col("credibility") * F.col("last_year")
        + (1 - F.col("credibility")) * model_estimate
    )
    current_snapshots = snapshots.where("now.inspected").select("building_id", "now.*")
    return current_snapshots.select(
        "building_id",
        F.col("last_year").alias("previous_count"),
        F.col("next_year").alias("actual_count"),
        predicted.alias("predicted_count"),
    )


def _snapshot_features(as_of: date) -> Column:
    """Aggregate a building's events into a struct of its features at ``as_of`` and the target ``next_year``."""
    past_inspection_date = F.when(
        F.col("end_date") < start_of_day(as_of), F.col("end_date").cast("date")
    )
    history_years = F.greatest(
        F.datediff(F.lit(as_of), F.min(past_inspection_date)) / 365.25, F.lit(1.0)
    )
    annual_average = (
        F.count_if(F.col("raised_at") < start_of_day(as_of)) / history_years
    )
    is_active = (
        F.datediff(F.lit(as_of), F.max(past_inspection_date)) <= LAPSED_AFTER_DAYS
    ).cast("int")
    return F.struct(
        (F.count(past_inspection_date) > 0).alias("inspected"),
        (annual_average / (annual_average + MIN_CREDIBLE_COUNT)).alias("credibility"),
        (annual_average * is_active).alias("active_average"),
        (annual_average * (1 - is_active)).alias("lapsed_average"),
        F.count_if(in_period("raised_at", Period(add_months(as_of, -12), as_of))).alias(
            "last_year"
        ),
        # The device count is most informative for buildings with a short history.
        (
            F.count_if(F.col("first_seen") < start_of_day(as_of))
            * is_active
            / history_years
        ).alias("devices"),
        is_active.alias("active"),
        F.count_if(in_period("raised_at", Period(as_of, add_months(as_of, 12)))).alias(
            "next_year"
        ),
    )


def _fit_ridge_regression(snapshots: DataFrame) -> dict[str, float]:
    """Fit a weighted ridge regression that shrinks towards the priors, assuming variance grows with the mean count.

    The normal equations are summed as decimals in Spark, so the weights are independent of row order.
    """
    features = list(PRIOR_WEIGHTS)
    sample_weight = (1 - F.col("credibility")) ** 2 / (
        1 + F.col("active_average") + F.col("lapsed_average")
    )
    products = [
        sample_weight * F.col(row) * F.col(column)
        for row in features
        for column in [*features, "next_year"]
    ]
    sums = snapshots.agg(
        *(F.sum(product.cast("decimal(28,8)")) for product in products)
    ).first()

    moments = np.array([float(value or 0) for value in sums]).reshape(len(features), -1)
    penalty = PRIOR_STRENGTH * np.eye(len(features))
    weights = np.linalg.solve(
        moments[:, :-1] + penalty,
        moments[:, -1] + penalty @ list(PRIOR_WEIGHTS.values()),
    )
    return dict(zip(features, weights.tolist()))

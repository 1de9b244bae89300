"""Imputation of missing device manufacturers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import normalize_text_or_null
from emberline.operators.filters import all_not_null, drop_nulls
from emberline.operators.skew import skew_join
from emberline.operators.summaries import most_common
from emberline.plans.learning.holdout import is_holdout
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

PROFILE_COLUMNS = ("tenant_id", "building_id", "type", "model")

# Devices that match on one of these column sets tend to have the same manufacturer.
PEER_GROUPS = [
    ("building_id", "type", "model"),
    ("building_id", "type"),
    ("tenant_id", "model"),
    ("model",),
    ("tenant_id", "type"),
    ("building_id",),
    ("type",),
]


def manufacturer_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Predict every inspected device's manufacturer, since the failure-mode report drops devices without one.

    Each peer group takes a plurality vote of its training devices. The group with the highest winning vote share
    is used, with smoothing to penalize small groups. A device without peers gets the most frequent manufacturer.
    """
    devices = materialize(
        _devices(Tables(spark, source)).withColumn(
            "profile", _group_key(PROFILE_COLUMNS)
        )
    )
    vote = F.when(~F.col("is_holdout"), F.col("known_manufacturer")).alias("vote")
    # Devices with the same profile have the same peers, so pre-aggregate to one row per profile and vote.
    profiles = materialize(
        devices.groupBy("profile", *PROFILE_COLUMNS, vote).agg(
            F.count("*").alias("voters")
        )
    )
    group_keys = [
        F.when(all_not_null(columns), _group_key(columns)) for columns in PEER_GROUPS
    ]
    memberships = drop_nulls(
        profiles.withColumn("peer_group", F.explode(F.array(*group_keys))), "peer_group"
    )

    winner = most_common("vote", "votes").alias("winner")
    vote_share = (F.max("votes") / (F.sum("votes") + 0.5)).alias("clarity")
    group_predictions = (
        _count_votes(memberships, "peer_group")
        .groupBy("peer_group")
        .agg(vote_share, winner)
    )
    by_profile = skew_join(
        memberships.select("profile", "peer_group"), group_predictions, "peer_group"
    ).groupBy("profile")
    profile_predictions = by_profile.agg(
        F.max(F.struct("clarity", "winner"))["winner"].alias("choice")
    )

    predicted = F.coalesce("choice", _count_votes(profiles).agg(winner).scalar()).alias(
        "predicted_manufacturer"
    )
    return skew_join(devices, profile_predictions, "profile", "left").select(
        "id", "known_manufacturer", "is_holdout", predicted
    )


def _devices(tables: Tables) -> DataFrame:
    """Return one row per device id, combining the attributes from all of its inspection records."""
    inspections = tables.inspections.withColumnRenamed("id", "inspection_id")
    device_records = skew_join(tables.devices, inspections, "inspection_id", "left")
    return device_records.groupBy("id").agg(
        F.min(normalize_text_or_null("manufacturer")).alias("known_manufacturer"),
        is_holdout("id").alias("is_holdout"),
        *(F.max(column).alias(column) for column in ("building_id", "tenant_id")),
        *(
            normalize_text_or_null(F.max(column)).alias(column)
            for column in ("type", "model")
        ),
    )


def _count_votes(profiles: DataFrame, *keys: str) -> DataFrame:
    return (
        drop_nulls(profiles, "vote")
        .groupBy(*keys, "vote")
        .agg(F.sum("voters").alias("votes"))
    )


def _group_key(columns: Sequence[str]) -> Column:
    """Hash column names and values into a compact key. Including the names distinguishes different column sets."""
    return F.xxhash64(
        *(part for column in columns for part in (F.lit(column), F.col(column)))
    )

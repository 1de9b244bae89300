"""Record linkage between inspected buildings and their vertices in the register, which share no ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import normalize_text_or_null
from emberline.operators.filters import vertex_type_filter, drop_nulls
from emberline.operators.joins import join_names, join_tenants
from emberline.operators.ownership import BUILDING_VERTEX_TYPE
from emberline.operators.similarity import PAIR_COLUMNS, edit_distance_join, jaccard
from emberline.operators.skew import skew_join
from emberline.plans.facts import SITE_KEYS, sightings
from emberline.plans.reports.scope import NAME_COLUMNS
from emberline.sources.scratch import materialize, scratch_scope
from emberline.sources.tables import Source, Tables


def building_crosswalk(
    spark: SparkSession, source: Source, *, max_distance: int = 2
) -> DataFrame:
    """Match each inspected building to its vertex in the ownership graph by names and installed models.

    A building and a vertex are a candidate pair if they share a customer name and their own names are at most
    ``max_distance`` edits apart, ignoring case and surrounding whitespace. Blank names never match. Each side
    ranks its candidates by lowest ``distance``, then highest Jaccard ``similarity`` of the models, then lowest
    id. Only mutual best matches are kept; unmatched buildings get nulls.
    """
    tables = Tables(spark, source)
    with scratch_scope(spark) as keep_result:
        sites = join_names(
            tables.inspections.select(*SITE_KEYS).distinct(),
            tables.customers,
            tables.buildings,
        )
        buildings, inspected_models = _prepare_match_side(
            sites, sightings(tables, "building_id", "model"), "building_id"
        )
        vertices = vertex_type_filter(tables.v_buildings, BUILDING_VERTEX_TYPE).select(
            "_id", "name"
        )
        vertices = vertices.toDF("building_vertex", "building_name")
        equipment = materialize(_get_building_equipment(vertices, tables))
        vertex_names = join_tenants(
            equipment.drop("model").distinct(), tables.tenants
        ).join(vertices, "building_vertex")
        vertices, registered_models = _prepare_match_side(
            vertex_names, drop_nulls(equipment, "model"), "building_vertex"
        )

        pairs = materialize(_find_candidate_pairs(buildings, vertices, max_distance))
        similarities = jaccard(
            pairs.select(*PAIR_COLUMNS), inspected_models.union(registered_models)
        )
        similarities = similarities.select(
            F.least(*PAIR_COLUMNS).alias("one"),
            F.greatest(*PAIR_COLUMNS).alias("other"),
            "similarity",
        )
        scored_pairs = materialize(
            pairs.join(similarities, list(PAIR_COLUMNS), "left")
            .drop(*PAIR_COLUMNS)
            .fillna(0.0, "similarity")
        )
        pair_keys = ["building_id", "building_vertex"]
        for group_key, candidate_key in (pair_keys, pair_keys[::-1]):
            sort_key = F.struct("distance", -F.col("similarity"), candidate_key)
            best_matches = scored_pairs.groupBy(group_key).agg(
                F.min_by(candidate_key, sort_key).alias(candidate_key)
            )
            pairs = pairs.join(best_matches, pair_keys, "left_semi")
        mutual_matches = scored_pairs.join(pairs, pair_keys, "left_semi").select(
            *pair_keys, "distance", "similarity"
        )
        return keep_result(
            tables.buildings.select(F.col("id").alias("building_id")).join(
                mutual_matches, "building_id", "left"
            )
        )


def _get_building_equipment(vertices: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct ``tenant_key`` and ``model`` of devices one or two hops below each ``building_vertex``."""

    def get_children(parents: DataFrame) -> DataFrame:
        child_edges = skew_join(
            tables.owns, parents.toDF("building_vertex", "_from"), "_from"
        )
        return child_edges.select("building_vertex", F.col("_to").alias("_id"))

    children = materialize(
        get_children(vertices.select("building_vertex", "building_vertex")).distinct()
    )
    devices = skew_join(
        children.union(get_children(children)),
        tables.v_devices,
        "_id",
        skewed_like=children,
    )
    return devices.select("building_vertex", "tenant_key", "model").distinct()


def _prepare_match_side(
    names: DataFrame, models: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return one side's records (``key``, normalized names, ``set_id``) and its models as (``set_id``, ``item``) rows.

    Records with the same name, customers and models tie for every candidate, and the lowest id always wins the
    tie. They are deduplicated to that record, so a chain of identical branches does not produce all possible pairs.
    """
    set_id = F.concat(F.lit(key), F.col(key).cast("string")).alias("set_id")
    names = names.select(
        key, *(normalize_text_or_null(name).alias(name) for name in NAME_COLUMNS)
    )
    names = materialize(drop_nulls(names).distinct())
    models = materialize(models.select(key, "model").distinct())

    attributes = names.unionByName(models, allowMissingColumns=True)
    # Two hash sums fingerprint a set of any size without collecting it.
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *NAME_COLUMNS, "model").cast("decimal(38,0)"))
        for seed in range(2)
    )
    fingerprints = attributes.groupBy(key).agg(F.struct(*hash_sums).alias("profile"))
    canonical_ids = fingerprints.groupBy("profile").agg(F.min(key).alias(key))
    deduplicated = materialize(
        names.join(canonical_ids, key, "left_semi").select(key, *NAME_COLUMNS, set_id)
    )
    return deduplicated, models.select(set_id, F.col("model").alias("item"))


def _find_candidate_pairs(
    buildings: DataFrame, vertices: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs whose name edit distance is the minimum for the building or for the vertex."""
    fuzzy_matches = edit_distance_join(
        buildings.select(*NAME_COLUMNS),
        vertices.select(*NAME_COLUMNS),
        max_distance,
        ["customer_name"],
    )
    name_pairs = fuzzy_matches = materialize(fuzzy_matches)
    for side in ("probe", "target"):
        min_distances = fuzzy_matches.groupBy("customer_name", side).agg(
            F.min("distance").alias(f"{side}_distance")
        )
        name_pairs = name_pairs.join(min_distances, ["customer_name", side])
    name_pairs = name_pairs.where(
        F.col("distance") == F.greatest("probe_distance", "target_distance")
    )

    buildings = buildings.toDF("building_id", "customer_name", "probe", "one")
    vertices = vertices.toDF("building_vertex", "customer_name", "target", "other")
    matched_buildings = materialize(
        skew_join(buildings, name_pairs, ["customer_name", "probe"])
    )
    pairs = skew_join(matched_buildings, vertices, ["customer_name", "target"])
    return pairs.select(
        "building_id", "building_vertex", "distance", *PAIR_COLUMNS
    ).distinct()

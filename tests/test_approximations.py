"""Tests that sketches, samples and approximate searches stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from emberline.plans.equipment.installed_base import approx_device_age_quantiles
from emberline.plans.inspections.coverage import (
    approx_distinct_devices,
    estimate_distinct_devices,
    reinspection_sample,
)
from emberline.plans.learning.peer_groups import similar_buildings
from emberline.plans.notes.vocabulary import approx_frequent_word_pairs
from emberline.plans.sql import CREATED_DATE, RUN_DATE, INSPECTED_DEVICES_CTE
from emberline.sources.report_folder import ReportFolder
from emberline.sources.tables import Tables
from tests.comparison import assert_same_rows, query, collect_rows


@pytest.fixture(params=["awkward", "sample"])
def tables(request, awkward, sample_data):
    return awkward if request.param == "awkward" else sample_data / "sf0.1"


def test_distinct_devices(spark, tables, tmp_path):
    estimates = collect_rows(
        approx_distinct_devices(spark, tables, report_dir=tmp_path)
    )
    counts_sql = f"""WITH {INSPECTED_DEVICES_CTE} SELECT tenant_id, year(end_date), count(DISTINCT id) FROM sightings
        WHERE tenant_id IS NOT NULL AND end_date IS NOT NULL GROUP BY CUBE (1, 2)"""
    exact = {row[:2]: row[2] for row in query(tables, counts_sql)}
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    errors = np.array(
        [
            abs(row[2] - exact[row[:2]]) / max(0.05 * exact[row[:2]], 2)
            for row in estimates
        ]
    )
    assert (errors <= 1).mean() >= 0.95
    assert errors.max() <= 3

    sketches_df = ReportFolder(spark, tmp_path).read("device_sketches")
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    assert estimate_distinct_devices(sketches_df.union(sketches_df)).count() == len(
        exact
    )


def test_age_quantiles(spark, tables):
    ages_sql = f"""SELECT type, model, list(age ORDER BY age) FROM (SELECT type, model, {RUN_DATE} - {CREATED_DATE} AS age
        FROM v_devices) WHERE COLUMNS(*) IS NOT NULL AND age > 0 GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in query(tables, ages_sql)}
    rows = collect_rows(approx_device_age_quantiles(spark, tables))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(ages)) for key, ages in exact.items()]
    )
    for device_type, model, count, *estimates in rows:
        ages = exact[device_type, model]
        assert estimates == sorted(estimates)
        for quantile, age in zip((0.5, 0.9, 0.99), estimates):
            assert age in ages
            assert bisect_left(ages, age) / count <= quantile + 0.005
            assert bisect_right(ages, age) / count >= quantile - 0.005


def test_frequent_word_pairs(spark, tables, configure):
    # Disable partition coalescing so that some tasks have no sketch to merge.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    notes = query(
        tables,
        r"SELECT regexp_extract_all(lower(note), '\p{L}+') FROM deficiency_stages WHERE note IS NOT NULL",
    )
    exact = Counter(" ".join(pair) for (words,) in notes for pair in pairwise(words))
    assert_frequent_pairs(
        dict(collect_rows(approx_frequent_word_pairs(spark, tables))), exact
    )


def test_frequent_word_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    common_expr = "concat('common ', repeat('x', int(sqrt(id % 4001))))"
    rare_expr = "concat('rare ', translate(string(id), '0123456789', 'abcdefghij'))"
    notes_df = spark.range(400_000).selectExpr(
        "id AS deficiency_id",
        "'' AS failure_types",
        f"if(id % 9 = 0, {common_expr}, {rare_expr}) AS note",
    )
    counts_df = notes_df.where("note != 'common '").groupBy("note").count()
    exact = Counter(
        dict(collect_rows(counts_df.where("count > 1"))),
        others=counts_df.where("count = 1").count(),
    )
    estimates = dict(
        collect_rows(approx_frequent_word_pairs(spark, {"deficiency_stages": notes_df}))
    )
    assert_frequent_pairs(estimates | {"others": exact["others"]}, exact)


def assert_frequent_pairs(estimates, exact):
    total = exact.total()
    assert estimates.keys() >= {
        pair for pair, count in exact.items() if count >= 0.002 * total
    }
    for pair, estimate in estimates.items():
        assert exact[pair] >= 0.0015 * total
        assert abs(estimate - exact[pair]) <= 0.0005 * total


def test_reinspection_sample(spark, tables):
    population_sql = f"""WITH {INSPECTED_DEVICES_CTE} SELECT building_id, list_sort(list(DISTINCT id)) FROM sightings
        WHERE building_id IS NOT NULL GROUP BY ALL"""
    population = dict(query(tables, population_sql))
    sampled = defaultdict(list)
    for building, device, size in collect_rows(reinspection_sample(spark, tables)):
        assert size == len(population[building])
        sampled[building].append((population[building].index(device) + 0.5) / size)
    for building, devices in population.items():
        assert (
            len(sampled[building])
            == len(set(sampled[building]))
            == math.ceil(len(devices) / 10)
        )
    positions = np.concatenate(list(sampled.values()))
    assert abs(positions.mean() - 0.5) <= 1.2 / math.sqrt(len(positions))


def test_reinspection_sample_depends_only_on_seed(spark, awkward):
    source_tables = Tables(spark, awkward)
    reordered = {
        "inspections": source_tables.inspections,
        "devices": source_tables.devices.union(source_tables.devices).repartition(5),
    }
    baseline = sorted(collect_rows(reinspection_sample(spark, awkward)))
    assert sorted(collect_rows(reinspection_sample(spark, reordered))) == baseline
    assert sorted(collect_rows(reinspection_sample(spark, awkward, seed=1))) != baseline


def test_similar_buildings(spark, tables):
    products_sql = f"""WITH {INSPECTED_DEVICES_CTE} SELECT building_id, list(DISTINCT product) AS products FROM (
        SELECT building_id, dense_rank() OVER (ORDER BY manufacturer, model) AS product FROM sightings
        WHERE building_id IS NOT NULL AND manufacturer IS NOT NULL AND model IS NOT NULL
        ) GROUP BY ALL HAVING len(products) >= 5"""
    equipment = dict(query(tables, products_sql))
    row_index = {building: index for index, building in enumerate(equipment)}
    has_product = np.zeros((len(equipment), 1 + max(map(max, equipment.values()))))
    for building, products in equipment.items():
        has_product[row_index[building], products] = 1
    intersections = has_product @ has_product.T
    sizes = has_product.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    np.fill_diagonal(jaccard, 0)

    peer_similarity = np.zeros(len(equipment))
    for building, peer, similarity in collect_rows(similar_buildings(spark, tables)):
        assert peer_similarity[row_index[building]] == 0
        assert similarity == jaccard[row_index[building], row_index[peer]] >= 0.4
        peer_similarity[row_index[building]] = similarity
    max_similarity = jaccard.max(axis=1)
    assert (peer_similarity >= max_similarity - 0.1)[
        max_similarity >= 0.5
    ].mean() >= 0.9

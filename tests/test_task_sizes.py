"""Tests that jobs grouping by device scale the number of tasks with the input, keeping task size bounded."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from emberline import catalog
from emberline.operators import skew
from emberline.operators.joins import join_inspections
from emberline.plans.learning.peer_groups import similar_buildings
from emberline.plans.reports.failure_rates import failure_rate
from emberline.sources.tables import Tables
from tests.comparison import get_physical_plan
from tests.fleets import write_tables
from tests.workload import groups_per_task, collect_plan_metrics, sorted_per_task

NUM_DEVICES = 20_000
ROWS_PER_TASK = 2_000

JOBS = [
    "inspection_device_changes",
    "inspection_yield",
    "building_segments",
    "model_failure_attribution",
    "device_service_survival",
    "failure_rate_rollup",
    "building_deficiency_forecast",
    "building_deficiency_outlook",
    "device_raw",
    "devices_once_per_slice",
    "failure_rate",
    "devices_per_group",
    "failure_and_device_counts",
    "labelled_failure_rates",
    "numeric_failure_rates",
    "building_excess_failures",
    "worst_buildings",
    "customer_source_reconciliation",
    "misfiled_devices",
    "reinspection_sample",
    "failure_rate_trend",
    "slice_double_counts",
]


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    inspections = [(i, 1, i % 10, datetime(2020 + i // 10, 3, 1)) for i in range(20)]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        customer_filter=[("Acme",)],
        customers=[(1, "Acme")],
        buildings=[(building_id, f"Hall {building_id}") for building_id in range(10)],
        inspections=inspections,
        devices=[
            (device_id, inspection[0], "horns", "Acme", "H1")
            for inspection in inspections
            for device_id in range(inspection[2], NUM_DEVICES, 10)
        ],
        deficiencies=[(1, 1, 1, "Horn", "lobby", "open", datetime(2020, 3, 2))],
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.mark.parametrize("name", JOBS)
def test_device_groups_per_task_are_bounded(spark, fleet, name):
    assert (
        0
        < max(
            collect_plan_metrics(
                lambda: catalog.jobs()[name](spark, fleet), groups_per_task
            )
        )
        <= 1.2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "name",
    [
        "failure_rate",
        "devices_per_group",
        "failure_and_device_counts",
        "labelled_failure_rates",
        "numeric_failure_rates",
    ],
)
def test_devices_sorted_per_task_are_bounded(spark, fleet, name):
    assert (
        0
        < max(
            collect_plan_metrics(
                lambda: catalog.jobs()[name](spark, fleet), sorted_per_task
            )
        )
        <= ROWS_PER_TASK
    )


def test_saved_extract_is_globally_sorted_across_part_files(spark, fleet, tmp_path):
    failure_rate(spark, fleet, report_dir=tmp_path)
    part_files = sorted((tmp_path / "device_raw").rglob("part-*.parquet"))
    assert len(part_files) >= NUM_DEVICES / ROWS_PER_TASK
    assert [
        device_id
        for path in part_files
        for device_id in pq.read_table(path)["id"].to_pylist()
    ] == list(range(NUM_DEVICES))


def test_deficiency_groups_per_task_are_bounded(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        buildings=[(1, "Hall")],
        inspections=[(1, 1, 1, datetime(2020, 3, 1))],
        deficiencies=[
            (i, 1, 1, "Horn", "lobby", "open", datetime(2020, 3, 2))
            for i in range(20_000)
        ],
    )
    outlook_job = catalog.jobs()["building_deficiency_outlook"]
    assert (
        0
        < max(collect_plan_metrics(lambda: outlook_job(spark, tables), groups_per_task))
        <= ROWS_PER_TASK
    )


def test_join_inspections_prefers_hash_join_over_sort_merge(
    spark, fleet, configure, monkeypatch
):
    tables = Tables(spark, fleet)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_inspections(tables.devices, tables.inspections)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Sort" not in get_physical_plan(
        join_inspections(tables.devices, tables.inspections)
    )
    monkeypatch.setattr(skew, "HASHED_BYTES_PER_TASK", 1)
    assert "SortMergeJoin" in get_physical_plan(
        join_inspections(tables.devices, tables.inspections)
    )


def test_signatures_and_pairs_per_task_are_bounded(spark, tmp_path):
    rng = random.Random(0)
    building_models = [
        (building_id, f"M{model}")
        for building_id in range(600)
        for model in rng.sample(range(30), 8)
    ]
    tables = write_tables(
        tmp_path,
        inspections=[(building_id, 1, building_id, None) for building_id in range(600)],
        devices=[
            (device_id, building_id, "horns", "Acme", model)
            for device_id, (building_id, model) in enumerate(building_models)
        ],
    )
    assert (
        0
        < max(
            collect_plan_metrics(
                lambda: similar_buildings(spark, tables), groups_per_task
            )
        )
        <= ROWS_PER_TASK
    )

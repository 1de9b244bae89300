"""Tests for the standard reports and their saved tables, using a fleet with hand-computed results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from emberline.operators import joins
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.quality.values import created_text_check
from emberline.plans.reports import failure_modes, inventory, sql
from emberline.plans.reports.failure_modes import failure_mode
from emberline.plans.reports.failure_rates import device_extract, failure_rate
from emberline.plans.reports.inventory import inventory_pivot, inventory_raw
from emberline.plans.steps.counting import ordered_mode_counts
from emberline.plans.steps.sql import ORDERED_MODE_COUNTS
from emberline.sources.report_folder import ReportFolder
from emberline.sources.schemas import SCHEMAS
from emberline.sources.tables import Tables
from tests.comparison import assert_matches_sql, get_physical_plan, query, collect_rows
from tests.fleets import add_file, make_example_fleet, write_tables


@pytest.fixture
def example(tmp_path):
    return write_tables(tmp_path / "input", **make_example_fleet())


@pytest.fixture
def folder(spark, tmp_path):
    return ReportFolder(spark, tmp_path / "reports")


def read_saved_columns(folder, table_name, *columns):
    """Read columns of a saved table in file order with PyArrow, as a non-Spark consumer would."""
    table = pq.read_table(
        folder.current(table_name).path, columns=list(columns) or None
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_failure_rate(spark, example, folder):
    failure_rate(spark, example, report_dir=folder.path)
    assert read_saved_columns(folder, "deficiency_raw", "id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (3,),
    ]
    assert read_saved_columns(folder, "device_raw", "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (1,),
    ]
    assert read_saved_columns(folder, "failure_rate") == [
        ("Acme", "HQ", "battery", 1, 3, "33.33%", False),
        ("Acme", "HQ", "firedeptconnection", 1, None, "nan%", False),
        ("Acme", "HQ", "hornstrobe", 2, 1, "200.0%", False),
        ("Grand Total", "", "", 4, 5, "80.0%", True),
    ]


def test_failure_mode(spark, example, folder):
    failure_mode(spark, example, report_dir=folder.path)
    assert read_saved_columns(folder, "failure_mode") == [
        (
            0,
            "Acme",
            "HQ",
            "battery",
            "Expired",
            "M1",
            "A",
            "low voltage",
            ["low voltage"],
        ),
        (
            1,
            "Acme",
            "HQ",
            "battery",
            "Expired",
            "M2",
            "B",
            "low voltage",
            ["low voltage"],
        ),
        (2, "Acme", "HQ", "horn/strobe", "Damaged", None, None, "replaced", None),
        (3, "Acme", "HQ", "horn/strobe", "Damaged", None, None, "replaced", None),
        (4, "Grand Total", "", "", "", "", "", "", None),
    ]


def test_inventory(spark, example, folder):
    pivot_df = inventory_pivot(spark, example, report_dir=folder.path)
    assert read_saved_columns(
        folder,
        "inventory_raw",
        "device_id",
        "parent_device_id",
        "parent_device_make",
        "year",
    ) == [
        ("a", "p", None, 2020),
        ("e", "unknown", "unknown", 2021),
        ("p", "unknown", "unknown", 2019),
    ]
    assert folder.read("inventory_pivot").columns[5:] == ["model_4100", "model_p"]
    assert read_saved_columns(folder, "inventory_pivot") == [
        ("Acme", "HQ", "panels", "M1", 2019, "1", ""),
        ("Acme", "HQ", "smoke", "M1", 2020, "", "1"),
    ]
    assert len(pivot_df.columns) == 25


def test_period_and_models_are_configurable(spark, example):
    rates_df = failure_rate(
        spark, example, period=Period(date(2018, 1, 1), date(2020, 2, 1))
    )
    assert collect_rows(rates_df.where("not is_total")) == [
        ("Acme", "HQ", "battery", 2, 2, "100.0%", False)
    ]
    assert collect_rows(
        inventory_raw(spark, example, models=["duct"]).select("device_id")
    ) == [("d",)]


def test_rejects_case_insensitive_duplicate_models_before_saving(
    spark, example, folder
):
    with pytest.raises(ValueError, match="distinct column names"):
        inventory_pivot(spark, example, models=["Duct", "duct"], report_dir=folder.path)
    assert folder.table_names() == []


def test_accepts_dataframes_as_source(spark, example):
    source = {
        name: spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in make_example_fleet().items()
    }
    assert_matches_sql(failure_rate(spark, source), example, sql.FAILURE_RATE)


def test_group_named_grand_total_is_not_merged_with_total_row(spark, tmp_path):
    timestamp = datetime(2020, 1, 1)
    tables = write_tables(
        tmp_path,
        customer_filter=[("Grand Total",)],
        customers=[(1, "Grand Total")],
        buildings=[(1, "")],
        inspections=[(1, 1, 1, timestamp)],
        devices=[(1, 1, "", "M", "A"), (2, 1, "horns", "M", "B")],
        deficiencies=[(1, 1, 1, ".", "", "open", timestamp)],
        deficiency_stages=[(1, "", "")],
    )
    rates_df = failure_rate(spark, tables).select("is_total", "failure_rate")
    assert sorted(collect_rows(rates_df)) == [(False, "100.0%"), (True, "50.0%")]
    assert sorted(
        collect_rows(failure_mode(spark, tables).select("row_id", "model"))
    ) == [(0, "A"), (1, "")]


def test_mode_counts_match_sql_row_order(spark, awkward):
    assert collect_rows(ordered_mode_counts(spark, awkward)) == query(
        awkward, ORDERED_MODE_COUNTS
    )


def test_rerun_overwrites_only_its_own_tables(spark, example, folder):
    folder.save("remarks", spark.range(3))
    failure_rate(spark, example, report_dir=folder.path)
    add_file(
        example,
        "deficiencies",
        [(8, 1, 10, "Battery", "d8", "open", datetime(2020, 1, 1))],
    )
    failure_rate(spark, example, report_dir=folder.path)
    assert folder.table_names() == [
        "deficiency_raw",
        "device_raw",
        "failure_rate",
        "remarks",
    ]
    assert [len(read_saved_columns(folder, name)) for name in folder.table_names()] == [
        6,
        5,
        4,
        3,
    ]


def test_corrupt_source_file_fails_without_saving_report(
    spark, example, folder, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    # Simulate a corrupt source file.
    add_file(example, "devices", []).write_bytes(b"not a Parquet file")
    with pytest.raises((Py4JJavaError, PySparkException)):
        failure_rate(spark, example, report_dir=folder.path)
    assert folder.current("device_raw") is None
    assert folder.current("failure_rate") is None


def test_failed_rerun_preserves_all_previous_tables(spark, example, folder):
    failure_rate(spark, example, report_dir=folder.path)
    snapshot = {name: read_saved_columns(folder, name) for name in folder.table_names()}
    add_file(
        example,
        "deficiencies",
        [(8, 1, 10, "Battery", "d8", "open", datetime(2020, 1, 1))],
    )
    # Simulate a corrupt source file.
    add_file(example, "devices", []).write_bytes(b"not a Parquet file")
    with pytest.raises((Py4JJavaError, PySparkException)):
        failure_rate(spark, example, report_dir=folder.path)
    assert {
        name: read_saved_columns(folder, name) for name in folder.table_names()
    } == snapshot


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_failure_modes_are_not_shuffled_after_fan_out_join(
    spark, awkward, configure, monkeypatch, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(joins, "FAN_OUT_ROWS_PER_CHUNK", 5)
    report_df = failure_modes.build_failure_mode_report(
        Tables(spark, awkward), DEFAULT_PERIOD
    )
    assert "Exchange" not in get_physical_plan(report_df).partition("Join")[0]
    row_ids = [row.row_id for row in report_df.collect()]
    assert len(row_ids) > 20 and row_ids == list(range(len(row_ids)))


def test_short_period_pushes_range_filter_to_device_scan(spark, example, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        device_extract(
            Tables(spark, example), Period(date(2020, 6, 1), date(2020, 7, 1))
        )
    )
    assert (
        "GreaterThanOrEqual(inspection_id,101), LessThanOrEqual(inspection_id,101)"
        in plan
    )


def test_inventory_looks_up_ancestors_only_for_selected_devices(
    spark, example, monkeypatch
):
    results = []
    original_lookup = inventory.ancestor_lookup
    monkeypatch.setattr(
        inventory,
        "ancestor_lookup",
        lambda *args, **kwargs: results.append(original_lookup(*args, **kwargs))
        or results[0],
    )
    inventory.build_device_list(Tables(spark, example), ["P"])
    assert collect_rows(results[0].select("_id")) == [("d/a",)]


def test_unparseable_creation_timestamps_are_quarantined(spark, awkward, folder):
    checked_df = created_text_check(spark, awkward, report_dir=folder.path)
    invalid_rows = collect_rows(
        checked_df.where("verdict = 'bad'").select("_id", "created")
    )
    assert invalid_rows
    assert sorted(
        read_saved_columns(folder, "created_quarantine", "_id", "created")
    ) == sorted(invalid_rows)

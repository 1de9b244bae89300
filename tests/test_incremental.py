"""Test that incremental loads produce the same tables regardless of batching, replays or interruptions."""

import random
from datetime import date, datetime

import pytest

from emberline.period import Period
from emberline.plans.incremental import sql
from emberline.plans.incremental.deficiency_states import (
    CurrentDeficiencies,
    StatusHistory,
    deficiency_current_upsert,
)
from emberline.plans.incremental.device_register import (
    DeviceRegister,
    device_register_merge,
)
from emberline.plans.incremental.rate_refresh import SliceCounts, failure_rate_refresh
from emberline.sources.schemas import SCHEMAS
from emberline.sources.scratch import materialize
from emberline.sources.tables import Tables
from tests.comparison import assert_matches_sql, collect_rows
from tests.fleets import add_file, write_tables


def merge_shuffled_batches(store, df):
    """Merge shuffled rows in four batches, then replay the first batch to exercise idempotency."""
    rows = df.collect()
    random.Random(0).shuffle(rows)
    for batch_id, offset in enumerate([0, 1, 2, 3, 0]):
        store.merge(
            materialize(df.sparkSession.createDataFrame(rows[offset::4], df.schema)),
            str(batch_id),
        )
    return store


def test_current_deficiencies(spark, awkward, tmp_path):
    store = merge_shuffled_batches(
        CurrentDeficiencies(spark, tmp_path), Tables(spark, awkward).deficiencies
    )
    assert_matches_sql(store.table.read(), awkward, sql.DEFICIENCY_CURRENT_UPSERT)


def test_status_history(spark, awkward, tmp_path):
    store = merge_shuffled_batches(
        StatusHistory(spark, tmp_path), Tables(spark, awkward).deficiencies
    )
    assert_matches_sql(store.table.read(), awkward, sql.DEFICIENCY_STATUS_HISTORY)


def test_device_register(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    store = merge_shuffled_batches(
        DeviceRegister(spark, tmp_path, tables.inspections), tables.devices
    )
    assert_matches_sql(store.read(), awkward, sql.DEVICE_REGISTER_MERGE)


def test_late_arriving_row_splits_validity_interval(spark, tmp_path):
    january, february, march = (datetime(2020, month, 1) for month in (1, 2, 3))
    history = StatusHistory(spark, tmp_path)
    for batch_name, updates in {
        "early": [("open", january), ("Open ", march)],
        "late": [("resolved", february)],
    }.items():
        rows = [(1, None, None, None, None, *update) for update in updates]
        history.merge(spark.createDataFrame(rows, SCHEMAS["deficiencies"]), batch_name)
    assert sorted(collect_rows(history.table.read())) == [
        (1, 1, "open", january, february, False),
        (1, 2, "resolved", february, march, False),
        (1, 3, "open", march, None, True),
    ]


def test_restarted_load_skips_completed_batches(spark, awkward, tmp_path, monkeypatch):
    attempted_batches = []
    original_merge = CurrentDeficiencies.merge

    def fail_on_second_merge(store, batch, batch_name):
        attempted_batches.append(batch_name.rpartition("_")[0])
        if len(attempted_batches) == 2:
            raise InterruptedError
        original_merge(store, batch, batch_name)

    monkeypatch.setattr(CurrentDeficiencies, "merge", fail_on_second_merge)
    with pytest.raises(InterruptedError):
        deficiency_current_upsert(spark, awkward, state_dir=tmp_path)
    first_batch_sql = f"FROM ({sql.DEFICIENCY_CURRENT_UPSERT}) WHERE last_updated_at >= DATE '2023-01-01'"
    assert_matches_sql(
        CurrentDeficiencies(spark, tmp_path).table.read(), awkward, first_batch_sql
    )

    assert_matches_sql(
        deficiency_current_upsert(spark, awkward, state_dir=tmp_path),
        awkward,
        sql.DEFICIENCY_CURRENT_UPSERT,
    )
    assert attempted_batches == [
        "2023-01-01_end",
        "2021-01-01_2023-01-01",
        "2021-01-01_2023-01-01",
        "start_2021-01-01",
    ]


def test_rerun_merges_new_source_rows(spark, tmp_path):
    inspected_at = datetime(2020, 1, 1)
    input_dir = write_tables(
        tmp_path / "input",
        inspections=[(1, 1, 10, inspected_at), (9, 1, 10, inspected_at)],
        devices=[(1, 1, "horns", None, None), (2, 5, "horns", None, None)],
    )

    def merge_and_collect():
        return sorted(
            collect_rows(
                device_register_merge(
                    spark, input_dir, state_dir=tmp_path / "state"
                ).select("id", "model")
            )
        )

    assert merge_and_collect() == [(1, None)]
    add_file(input_dir, "devices", [(1, 9, "horns", None, "AO")])
    assert merge_and_collect() == [(1, "AO")]
    add_file(input_dir, "inspections", [(5, 1, 10, inspected_at)])
    assert merge_and_collect() == [(1, "AO"), (2, None)]


def test_small_increment_merges_only_affected_batch(spark, tmp_path, monkeypatch):
    inspected_at = datetime(2020, 1, 1)
    state_dir = tmp_path / "state"
    batch_sizes = []
    original_merge = DeviceRegister.merge
    input_dir = write_tables(
        tmp_path / "input",
        inspections=[
            (inspection_id, 1, 10, inspected_at) for inspection_id in range(90)
        ],
        devices=[
            (device_id, device_id // 10, "horns", None, None)
            for device_id in range(900)
        ],
    )
    monkeypatch.setattr(
        DeviceRegister,
        "merge",
        lambda *args: batch_sizes.append(args[1].count()) or original_merge(*args),
    )

    def merge_and_get_batch_sizes():
        batch_sizes.clear()
        device_register_merge(spark, input_dir, state_dir=state_dir)
        return batch_sizes

    assert merge_and_get_batch_sizes() == [300, 300, 300]
    state_table = DeviceRegister(
        spark, state_dir, Tables(spark, input_dir).inspections
    ).table
    state_table.replace(state_table.read())
    add_file(input_dir, "inspections", [(95, 1, 10, inspected_at)])
    assert merge_and_get_batch_sizes() == []
    add_file(input_dir, "devices", [(900, 95, "horns", None, None)])
    assert merge_and_get_batch_sizes() == [301]


def test_refresh_recomputes_only_open_slices_and_is_idempotent(spark, tmp_path):
    def make_deficiency(deficiency_id, year):
        return deficiency_id, 1, 10, None, None, None, datetime(year, 2, 1)

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in state_dir.rglob("*.parquet")}

    state_dir = tmp_path / "state"
    input_dir = write_tables(
        tmp_path / "input",
        deficiencies=[make_deficiency(1, 2019), make_deficiency(2, 2023)],
    )
    slice_counts = SliceCounts(spark, state_dir, date(2019, 1, 1))
    slice_counts.refresh(input_dir, date(2023, 7, 1))
    initial_mtimes = get_file_mtimes()

    # Deficiency 3 would only be counted if the closed 2019 slice were reprocessed.
    add_file(
        input_dir,
        "deficiencies",
        [make_deficiency(3, 2019), make_deficiency(4, 2023), make_deficiency(5, 2024)],
    )
    expected = [(1, 10, 2, 0, 4, 0, None, "changed")]
    assert (
        collect_rows(failure_rate_refresh(spark, input_dir, state_dir=state_dir))
        == expected
    )
    refreshed_mtimes = get_file_mtimes()
    assert initial_mtimes.items() < refreshed_mtimes.items()

    assert (
        collect_rows(failure_rate_refresh(spark, input_dir, state_dir=state_dir))
        == expected
    )
    assert get_file_mtimes() == refreshed_mtimes
    with pytest.raises(ValueError, match="cannot go back"):
        slice_counts.refresh(input_dir, date(2024, 1, 1))

    extended_period = Period(date(2019, 1, 1), date(2025, 6, 1))
    comparison_df = failure_rate_refresh(
        spark, input_dir, period=extended_period, state_dir=state_dir
    )
    assert collect_rows(comparison_df) == [(1, 10, 4, 0, 4, 0, None, "same")]

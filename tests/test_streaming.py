"""Tests for streaming jobs with out-of-order input, incremental runs and failures before commit."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberline import catalog
from emberline.sources import keyed_table
from emberline.sources.keyed_table import KeyedTable
from emberline.sources.tables import Tables
from emberline.streaming.deficiency_counts import stream_weekly_deficiencies
from emberline.streaming.runner import STATE_STORE_SETTINGS
from tests.comparison import assert_matches_sql, count_scanned_rows, get_reference_sql
from tests.fleets import add_file, make_edge_case_fleet, write_tables

STREAMED_TABLES = {
    "stream_failure_rate": ["deficiencies"],
    "stream_weekly_deficiencies": ["deficiencies"],
    "stream_open_deficiencies": ["deficiencies"],
    "stream_deficiency_bursts": ["deficiencies"],
    "stream_inventory_counts": ["v_devices"],
    "stream_inspection_followups": ["inspections", "deficiencies"],
}


class StreamHarness:
    """Runs a streaming job against an input folder that receives the streamed tables in three batches."""

    def __init__(self, spark, tmp_path, name):
        fleet = make_edge_case_fleet(seed=2)
        self.streamed = {table: fleet.pop(table) for table in STREAMED_TABLES[name]}
        for rows in self.streamed.values():
            random.Random(0).shuffle(rows)
        self.spark = spark
        self.job = catalog.jobs()[name]
        self.state = tmp_path / "state"
        self.folder = write_tables(tmp_path / "input", **fleet)

    def deliver(self, batch_index):
        for table, rows in self.streamed.items():
            add_file(self.folder, table, rows[batch_index::3])

    def run_and_check(self):
        result_df = self.job(self.spark, self.folder, state_dir=self.state)
        assert_matches_sql(result_df, self.folder, get_reference_sql(self.job))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch, name
):
    harness = StreamHarness(spark, tmp_path, name)
    original_upsert = KeyedTable.upsert
    harness.deliver(0)
    harness.run_and_check()

    def upsert_then_fail(table, rows, batch_name):
        original_upsert(table, rows, batch_name)
        raise InterruptedError("stop")

    harness.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stop"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        harness.run_and_check()

    harness.deliver(2)
    harness.run_and_check()


def test_followups_join_across_runs_and_deduplicate_redeliveries(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_inspection_followups")
    for batch_indices in ([0], [1, 0], [2]):
        for batch_index in batch_indices:
            harness.deliver(batch_index)
        harness.run_and_check()


def test_followup_writes_are_balanced_for_skewed_building(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    inspected_at = datetime(2020, 1, 2)
    updated_at = datetime(2020, 1, 3)
    building_ids = [i % 190 + 1 if i % 3 else 0 for i in range(30_000)]
    tables = write_tables(
        tmp_path,
        inspections=[(i, 1, max(i - 9, 0), inspected_at) for i in range(200)],
        deficiencies=[
            (i, 1, building_id, None, None, None, updated_at)
            for i, building_id in enumerate(building_ids)
        ],
    )
    followups_df = catalog.jobs()["stream_inspection_followups"](spark, tables)
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in followups_df.inputFiles()
    ]
    assert sum(rows_per_task) == 120_000
    assert max(rows_per_task) <= 2 * sum(rows_per_task) / 8


@pytest.mark.parametrize(
    "name",
    ["stream_deficiency_bursts", "stream_failure_rate", "stream_inventory_counts"],
)
def test_single_row_batch_scans_small_fraction_of_state(
    spark, tmp_path, configure, monkeypatch, name
):
    num_rows, timestamp = 40_000, datetime(2020, 1, 1)
    fleet = {
        "inspections": [(i, 1, i, timestamp) for i in range(num_rows)],
        "devices": [(i, i, "horns", None, None) for i in range(num_rows)],
        "deficiencies": [
            (i, 1, i // 5, "Horn", None, None, timestamp) for i in range(num_rows)
        ],
        "v_buildings": [
            (f"b/{i}", str(i), "buildings", None) for i in range(num_rows // 5)
        ],
        "owns": [(f"b/{i // 5}", f"d/{i}") for i in range(num_rows)],
        "v_devices": [
            (f"d/{i}", "1", "i", None, None, None, "P", None, "2020-01-01")
            for i in range(num_rows)
        ],
    }
    (streamed_table,), job = STREAMED_TABLES[name], catalog.jobs()[name]
    late_row = fleet[streamed_table].pop()
    tables = write_tables(tmp_path / "input", **fleet)
    monkeypatch.setattr(keyed_table, "PAGE_ROWS", 200)
    job(spark, tables, state_dir=tmp_path / "state")

    scanned_row_counts = []
    original_read = KeyedTable.read

    def read_and_count(table, matching=None):
        scanned_row_counts.append(count_scanned_rows(original_read(table, matching)))
        return original_read(table, matching)

    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(KeyedTable, "read", read_and_count)
    monkeypatch.delattr(KeyedTable, "replace")
    add_file(tables, streamed_table, [late_row])
    assert_matches_sql(
        job(spark, tables, state_dir=tmp_path / "state"), tables, get_reference_sql(job)
    )
    *batch_row_counts, _ = scanned_row_counts
    assert 0 < sum(batch_row_counts) < num_rows / 20


def test_failure_rates_include_devices_added_between_runs(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_failure_rate")
    harness.deliver(0)
    harness.run_and_check()
    add_file(
        harness.folder,
        "devices",
        [(1000 + i, i, "batteries", None, None) for i in range(80)],
    )
    harness.run_and_check()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_open_deficiencies")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            harness.job,
            spark,
            harness.folder,
            state_dir=harness.state,
            every="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (active_query,) = spark.streams.active
        try:
            for batch_index in range(3):
                harness.deliver(batch_index)
                active_query.processAllAvailable()
            # The previous call may have returned based on a file listing taken just before the last delivery.
            active_query.processAllAvailable()
        finally:
            active_query.stop()
    assert_matches_sql(future.result(), harness.folder, get_reference_sql(harness.job))


def test_stream_restores_session_and_uses_rocksdb_state_store(spark, awkward, tmp_path):
    for _ in range(2):
        counts_df = stream_weekly_deficiencies(spark, awkward, state_dir=tmp_path)
    assert_matches_sql(
        counts_df, awkward, get_reference_sql(stream_weekly_deficiencies)
    )
    assert list(tmp_path.rglob("*.changelog"))
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_extra_partition_columns_do_not_break_deduplication(spark, awkward, tmp_path):
    deficiencies_df = Tables(spark, awkward).deficiencies
    duplicated_df = deficiencies_df.withColumn("delivery", F.explode(F.lit([1, 2])))
    duplicated_df.write.partitionBy("delivery").parquet(
        str(tmp_path / "deficiencies.parquet")
    )
    assert Tables(spark, tmp_path).deficiencies.columns == deficiencies_df.columns
    assert_matches_sql(
        stream_weekly_deficiencies(spark, tmp_path),
        awkward,
        get_reference_sql(stream_weekly_deficiencies),
    )

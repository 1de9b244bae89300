"""Tests for report folders, keyed tables and scratch tables."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emberline.sources import files
from emberline.sources.keyed_table import KeyedTable
from emberline.sources.report_folder import ReportFolder
from emberline.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.comparison import assert_same_rows, collect_rows


def inject_failure(df):
    """Return a DataFrame that fails partway through evaluation."""
    return df.where(F.assert_true(F.col("id") < 5, "stop").isNull())


def test_overwriting_table_preserves_other_tables(spark, tmp_path):
    folder = ReportFolder(spark, tmp_path / "new" / "reports")
    folder.save("kept", spark.range(2))
    folder.save("replaced", spark.range(5))
    folder.save("replaced", spark.range(7, 8).toDF("other"))
    assert folder.table_names() == ["kept", "replaced"]
    assert sorted(collect_rows(folder.read("kept"))) == [(0,), (1,)]
    assert folder.read("replaced").collect()[0].asDict() == {"other": 7}
    assert len(list(Path(folder.path, "replaced").iterdir())) == 1


def test_failed_save_preserves_previous_version(spark, tmp_path):
    folder = ReportFolder(spark, tmp_path)
    folder.save("numbers", spark.range(1))
    for name in ("numbers", "never_finished"):
        with pytest.raises((Py4JJavaError, PySparkException), match="stop"):
            folder.save(name, inject_failure(spark.range(10)))
    assert collect_rows(folder.read("numbers")) == [(0,)]
    assert folder.table_names() == ["numbers"]
    with pytest.raises(FileNotFoundError):
        folder.read("never_finished")
    assert collect_rows(folder.save("numbers", spark.range(3, 4))) == [(3,)]


def test_version_from_another_run_is_superseded_but_not_deleted(spark, tmp_path):
    previous_version_dir = tmp_path / "numbers" / "000001.run"
    previous_version_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [1]}), previous_version_dir / "part-0.parquet")
    (previous_version_dir / "_SUCCESS").touch()
    folder = ReportFolder(spark, tmp_path)
    assert collect_rows(folder.read("numbers")) == [(1,)]

    folder.save("numbers", spark.range(2, 3))
    files.discard(spark, str(tmp_path))
    assert collect_rows(folder.read("numbers")) == [(2,)]
    assert (previous_version_dir / "part-0.parquet").exists()


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="must start with"):
        ReportFolder(spark, tmp_path).save(name, spark.range(1))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic notes built from characters that commonly break CSV parsing.
    rng = random.Random(0)
    fragments = [
        ",",
        '"',
        '""',
        "\\",
        "\t",
        "\n",
        "\r\n",
        "\r",
        " ",
        "#",
        "'",
        "é",
        "🔥",
        "\ufeff",
        "\x00",
        "NULL",
        "a",
    ]
    notes = [
        None,
        "",
        "x" * 200_000,
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2000)),
    ]
    rows = [
        (None, None, None),
        *((row_id, rng.choice(notes), note) for row_id, note in enumerate(notes)),
    ]
    df = spark.createDataFrame(rows, "id long, label string, note string")
    assert_same_rows(
        collect_rows(ReportFolder(spark, tmp_path).save("notes", df, "csv")), rows
    )


def test_csv_output_is_spreadsheet_compatible(spark, tmp_path):
    folder = ReportFolder(spark, tmp_path)
    df = spark.createDataFrame(
        [(' say "hi",\r\nthen \\ go', ["a", "b"])], "note string, comment array<string>"
    )
    folder.save("notes", df.coalesce(1), "csv")
    (path,) = Path(folder.current("notes").path).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["note", "comment"],
            [' say "hi",\r\nthen \\ go', '["a","b"]'],
        ]


def test_keyed_table_upserts_match_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id long, value int", ["id"], compact_after=2)
    assert collect_rows(table.read()) == []
    rng, expected = random.Random(0), {}
    for batch_id in range(9):
        updates = {
            key: rng.sample(range(100), rng.randrange(1, 4))
            for key in rng.sample(range(12), 4)
        }
        expected |= updates
        rows = [(key, value) for key, values in updates.items() for value in values]
        table.upsert(spark.createDataFrame(rows, table.schema), str(batch_id))
        assert_same_rows(
            collect_rows(table.read()),
            [(key, value) for key, values in expected.items() for value in values],
        )

    matched_df = table.read(matching=spark.range(3).union(spark.range(3)))
    assert_same_rows(
        collect_rows(matched_df),
        [(key, value) for key in range(3) for value in expected.get(key, [])],
    )
    assert len(list(tmp_path.iterdir())) <= 6


def test_failed_upsert_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id long", ["id"])
    table.upsert(spark.range(20, 21), "first")
    with pytest.raises((Py4JJavaError, PySparkException), match="stop"):
        table.upsert(inject_failure(spark.range(10)), "second")
    assert collect_rows(table.read()) == [(20,)]
    assert (table.has_batch("first"), table.has_batch("second")) == (True, False)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_only_local_mode_falls_back_to_temp_dir():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert new_scratch_path(make_fake_session("local[2]"), "test").startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn"), "test")

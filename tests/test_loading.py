"""Test that validated loads neither drop nor duplicate rows and leave report results unchanged."""

import pytest

from emberline import cli
from emberline.plans.quality import loading
from emberline.plans.quality.loading import read_validated_source, validated_source_load
from emberline.plans.reports import sql
from emberline.sources.report_folder import ReportFolder
from emberline.sources.schemas import DATE_COLUMNS, PARENT_REFERENCES, SCHEMAS
from emberline.sources.tables import MissingColumnsError, Tables
from tests.comparison import assert_matches_sql, query, collect_rows
from tests.fleets import LEXICON, make_example_fleet, write_tables


@pytest.fixture(scope="module")
def store(spark, awkward, tmp_path_factory):
    """Return a store directory in which the edge-case tables have overwritten an earlier load."""
    store_dir = tmp_path_factory.mktemp("store")
    validated_source_load(
        spark,
        write_tables(tmp_path_factory.mktemp("raw"), **make_example_fleet()),
        report_dir=store_dir,
    )
    validated_source_load(spark, awkward, report_dir=store_dir)
    return store_dir


@pytest.mark.parametrize("name", [*DATE_COLUMNS, *PARENT_REFERENCES])
def test_latest_load_stores_or_quarantines_every_row_unchanged(
    spark, awkward, store, name
):
    valid_df = read_validated_source(spark, store)[name]
    quarantine_df = ReportFolder(spark, store).read(f"{name}_quarantine")
    assert_matches_sql(
        valid_df.union(quarantine_df.drop("outcome")), awkward, f"FROM {name}"
    )
    assert valid_df.count() == valid_df.distinct().count() > 0


def test_reports_from_validated_tables_match_raw_input(spark, awkward, store, tmp_path):
    lookup_dir = write_tables(
        tmp_path / "lists",
        lexicon=LEXICON,
        customer_filter=query(awkward, "FROM customer_filter"),
    )
    path_args = (
        f"--input {lookup_dir} --validated {store} --output {tmp_path / 'reports'}"
    )
    cli.main(
        f"reports {path_args} --run-date 2024-06-01 --only failure_rate failure_mode".split()
    )
    reports = ReportFolder(spark, tmp_path / "reports")
    assert_matches_sql(reports.read("failure_rate"), awkward, sql.FAILURE_RATE)
    assert_matches_sql(reports.read("failure_mode"), awkward, sql.FAILURE_MODE)


def test_duplicates_of_one_row_are_spread_across_write_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "COPIES_PER_RUN", 7)
    input_dir = write_tables(
        tmp_path / "raw", deficiency_stages=[(None, None, None)] * 1000
    )
    counts_df = validated_source_load(spark, input_dir, report_dir=tmp_path / "store")
    assert sorted(collect_rows(counts_df)) == [
        ("deficiency_stages", "no_parent", 1),
        ("deficiency_stages", "repeat", 999),
    ]
    quarantine_df = ReportFolder(spark, tmp_path / "store").read(
        "deficiency_stages_quarantine"
    )
    assert (
        max(
            count
            for _, count in collect_rows(
                quarantine_df.groupBy("_metadata.file_name").count()
            )
        )
        < 300
    )


def test_missing_column_fails_load_before_writing(spark, awkward, tmp_path):
    stages_df = Tables(spark, awkward).deficiency_stages.drop("note")
    source = dict.fromkeys(SCHEMAS, awkward) | {"deficiency_stages": stages_df}
    with pytest.raises(MissingColumnsError, match="deficiency_stages.note"):
        validated_source_load(spark, source, report_dir=tmp_path)
    assert list(tmp_path.iterdir()) == []

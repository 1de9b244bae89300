import csv
from pathlib import Path

import pytest

from emberline import catalog, cli
from emberline.plans.reliability.sql import WORST_BUILDINGS
from emberline.plans.reports.sql import FAILURE_RATE
from emberline.sources.report_folder import ReportFolder
from tests.comparison import assert_matches_sql, query


@pytest.fixture
def run(spark, awkward, tmp_path):
    return lambda args: cli.main(
        f"run {args} --input {awkward} --output {tmp_path} --run-date 2024-06-01".split()
    )


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.jobs().keys()


def test_run_applies_options_and_saves_result(spark, awkward, tmp_path, run):
    run("worst_buildings --option top 1")
    saved_df = ReportFolder(spark, tmp_path).read("worst_buildings")
    assert_matches_sql(saved_df, awkward, f"FROM ({WORST_BUILDINGS}) WHERE rank = 1")


def test_run_rejects_unknown_option(run):
    with pytest.raises(SystemExit, match="no option 'bottom'"):
        run("worst_buildings --option bottom 1")


def test_report_is_saved_once_and_exported_in_sort_order(
    spark, awkward, tmp_path, run, configure, capsys
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    run("failure_rate")
    assert ReportFolder(spark, tmp_path).current("failure_rate").number == 1

    cli.main(["export", "failure_rate", "--output", str(tmp_path)])
    exported = []
    for path in sorted(Path(capsys.readouterr().out.splitlines()[-1]).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            exported += [
                (row["device_type"], row["failure_rate"])
                for row in csv.DictReader(csv_file)
            ]
    order_by = "ORDER BY is_total, customer_name, building_name, device_type"
    assert exported == query(
        awkward, f"SELECT device_type, failure_rate FROM ({FAILURE_RATE}) {order_by}"
    )


def test_superseded_versions_are_listed_but_not_deleted(spark, tmp_path, capsys):
    superseded = [
        "report/000001.run",
        "state/counts/000001.batch-0",
        "state/counts/000002.snapshot",
    ]
    active = [
        "report/000002.run",
        "state/counts/000003.snapshot",
        "state/counts/000004.batch-1",
        "log/000001.batch-0",
    ]
    for name in superseded + active:
        (tmp_path / name).mkdir(parents=True)
        (tmp_path / name / "_SUCCESS").touch()
    (tmp_path / "report" / "000003.still-writing").mkdir()

    cli.main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        str(tmp_path / name) for name in superseded
    ]
    assert all((tmp_path / name).exists() for name in superseded)

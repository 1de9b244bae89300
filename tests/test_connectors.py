"""Round-trip tests for the JDBC, document export and CSV allowlist sources."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from emberline import cli
from emberline.plans.reports import sql
from emberline.session import get_jvm_time_zone
from emberline.sources.allowlist import allowlist_source
from emberline.sources.documents import COLLECTIONS, EXPORT_FIELD_NAMES, load_collection
from emberline.sources.report_folder import ReportFolder
from emberline.sources.schemas import DATABASE_TABLES, DATE_COLUMNS, SCHEMAS
from emberline.sources.scratch import materialize
from emberline.sources.tables import Tables
from tests.comparison import assert_matches_sql, assert_same_rows, query, collect_rows
from tests.fleets import LEXICON, add_file

DATABASE_TABLE_NAMES = {name: f"source_{name}" for name in DATABASE_TABLES}


@pytest.fixture(scope="module")
def connection(spark, awkward):
    """Load the edge-case tables into Spark's bundled Derby database, which runs in-process and needs no server."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = "jdbc:derby:memory:inspections"
    for name in DATABASE_TABLES:
        df = Tables(spark, awkward).read(name)
        if name in DATE_COLUMNS:
            # Compensate for Spark's JDBC writer shifting timestamps from UTC to the JVM time zone.
            adjusted_timestamp = F.convert_timezone(
                F.lit(get_jvm_time_zone(spark)), F.lit("UTC"), DATE_COLUMNS[name]
            )
            df = df.withColumn(DATE_COLUMNS[name], adjusted_timestamp)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(
            f"{url};create=true", f"source_{name}"
        )
    return {"url": url}


def export(name, rows):
    """Serialize rows as JSON lines in the document export format."""
    field_names = [
        EXPORT_FIELD_NAMES.get(column, column) for column in SCHEMAS[name].names
    ]
    documents = (
        {key: value for key, value in zip(field_names, row) if value is not None}
        for row in rows
    )
    return [
        json.dumps({**document, "_rev": "1"}, ensure_ascii=False)
        for document in documents
    ]


def test_malformed_documents_are_quarantined_verbatim(spark, awkward, tmp_path):
    devices = query(awkward, "FROM v_devices")
    # Synthetic corrupt records: a truncated line, an unterminated string and a non-JSON line.
    malformed = [
        '{"_id": "d/cut", "model": "4004"',
        '  {"_id": "d/é',
        "export finished ",
    ]
    path = tmp_path / "devices.jsonl"
    path.write_text(
        "\n".join([malformed[0], *export("v_devices", devices), *malformed[1:]]),
        encoding="utf-8",
    )

    assert_same_rows(
        collect_rows(load_collection(spark, path, "v_devices", report_dir=tmp_path)),
        devices,
    )
    quarantine_df = ReportFolder(spark, tmp_path).read("v_devices_quarantine", "text")
    assert_same_rows(collect_rows(quarantine_df), [(line,) for line in malformed])


def test_allowlist_reads_spreadsheet_csv_export(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_bytes(
        '\ufeffCustomer_name,Region\r\nAcme,1\r\nAcme,2\r\n,3\r\n"Bolt, ""B"" & Co",4\r\n'.encode()
    )
    assert sorted(collect_rows(allowlist_source(spark, path, "csv"))) == [
        ("Acme",),
        ('Bolt, "B" & Co',),
    ]


def test_builds_reports_from_database_and_document_exports(
    spark, awkward, connection, tmp_path
):
    input_dir = tmp_path / "lists"
    output_dir = tmp_path / "reports"
    config_path = tmp_path / "database.json"
    add_file(input_dir, "lexicon", LEXICON)
    add_file(input_dir, "customer_filter", query(awkward, "FROM customer_filter"))
    config_path.write_text(
        json.dumps(
            {
                "connection": connection,
                "tables": {name: f"source_{name}" for name in DATABASE_TABLES},
            }
        )
    )
    for name in COLLECTIONS:
        (tmp_path / f"{name}.jsonl").write_text(
            "\n".join(export(name, query(awkward, f"FROM {name}"))), encoding="utf-8"
        )

    source_args = f"--input {input_dir} --database {config_path} --documents {tmp_path}"
    cli.main(
        f"reports {source_args} --run-date 2024-06-01 --output {output_dir}".split()
    )
    folder = ReportFolder(spark, output_dir)
    assert_matches_sql(folder.read("failure_rate"), awkward, sql.FAILURE_RATE)
    assert_matches_sql(folder.read("failure_mode"), awkward, sql.FAILURE_MODE)
    assert_matches_sql(folder.read("inventory_raw"), awkward, sql.INVENTORY_RAW)

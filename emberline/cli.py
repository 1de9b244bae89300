"""Command-line interface: ``python -m emberline reports | run | export | superseded | list``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from emberline import catalog
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.quality.loading import read_validated_source
from emberline.plans.reports.bundle import JOB_TABLES, run_reports
from emberline.plans.reports.database import fetch_listed
from emberline.plans.reports.inventory import DEFAULT_MODELS
from emberline.session import build_session
from emberline.sources.allowlist import allowlist_source
from emberline.sources.documents import document_source
from emberline.sources.report_folder import ReportFolder
from emberline.sources.schemas import SCHEMAS
from emberline.sources.scratch import scratch_scope
from emberline.sources.tables import Source, folder_source
from emberline.sources.versions import iter_superseded_versions


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _run_reports(arguments: argparse.Namespace) -> None:
    """Run the standard reports, or resume an interrupted run."""
    spark = _create_session(arguments)
    period = Period(arguments.start, arguments.run_date)
    with scratch_scope(spark):
        source = _build_source(spark, arguments, fetch_period=period)
        options = {
            "period": period,
            "models": arguments.models,
            "jobs": arguments.only,
            "resume": not arguments.afresh,
        }
        if arguments.register_customer_list:
            options["register_customers"] = allowlist_source(
                spark, arguments.register_customer_list, "csv"
            )
        run_reports(spark, source, arguments.output, **options).show(truncate=False)


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job and save its result under the job's name."""
    spark = _create_session(arguments)
    job = catalog.jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    common_options = {
        "period": Period(arguments.start, arguments.run_date),
        "models": arguments.models,
        "report_dir": arguments.output,
        "state_dir": arguments.state,
        "every": arguments.every,
    }
    options = {
        name: value for name, value in common_options.items() if name in parameters
    }
    for name, raw_value in arguments.option:
        if name in common_options or name not in parameters:
            raise SystemExit(f"{arguments.job} has no option {name!r}")
        default = parameters[name].default
        options[name] = (
            date.fromisoformat(raw_value)
            if isinstance(default, date)
            else type(default)(raw_value)
        )

    folder = ReportFolder(spark, arguments.output)
    previous_version = folder.current(arguments.job)
    with scratch_scope(spark):
        result_df = job(spark, _build_source(spark, arguments), **options)
        already_saved = folder.current(arguments.job) != previous_version
        if not already_saved:
            folder.save(arguments.job, result_df)
    print(folder.current(arguments.job).path)


def _export_csv(arguments: argparse.Namespace) -> None:
    """Export a saved table to CSV files for spreadsheets, as the table NAME_csv."""
    folder = ReportFolder(_create_session(arguments), arguments.output)
    name = f"{arguments.table}_csv"
    folder.save(name, folder.read_in_order(arguments.table), "csv")
    print(folder.current(name).path)


def _list_superseded_versions(arguments: argparse.Namespace) -> None:
    """List the superseded table versions in a report or state folder that are safe to delete."""
    for version in iter_superseded_versions(
        _create_session(arguments), arguments.folder
    ):
        print(version.path)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name:38}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        arguments.master, dict(setting.split("=", 1) for setting in arguments.conf)
    )


def _build_source(
    spark: SparkSession,
    arguments: argparse.Namespace,
    fetch_period: Period | None = None,
) -> Source:
    """Build a source from the schema-validated input folder, overriding tables that other sources provide."""
    tables = dict.fromkeys(folder_source(spark, arguments.input), arguments.input)
    if arguments.customer_list:
        tables["customer_filter"] = allowlist_source(
            spark, arguments.customer_list, "csv"
        )
    if arguments.validated:
        tables |= read_validated_source(spark, arguments.validated)
    if arguments.database:
        settings = json.loads(Path(arguments.database).read_text(encoding="utf-8"))
        tables |= fetch_listed(spark, tables, fetch_period, **settings)
    if arguments.documents:
        tables |= document_source(
            spark, arguments.documents, report_dir=arguments.output
        )
    return dict.fromkeys(SCHEMAS, arguments.input) | tables


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )

    output = argparse.ArgumentParser(add_help=False, parents=[session])
    output.add_argument(
        "--output", required=True, metavar="FOLDER", help="the report folder"
    )

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds the tables as NAME.parquet",
    )
    inputs.add_argument(
        "--customer-list", metavar="CSV", help="take the customer list from this file"
    )
    inputs.add_argument(
        "--validated",
        metavar="FOLDER",
        help="take the tables that validated_source_load stored",
    )
    inputs.add_argument(
        "--database",
        metavar="JSON",
        help="take the tables that this file names from a database",
    )
    inputs.add_argument(
        "--documents",
        metavar="FOLDER",
        help="take the device register from NAME.jsonl exports",
    )
    inputs.add_argument(
        "--start",
        type=date.fromisoformat,
        default=DEFAULT_PERIOD.start,
        help="first day covered",
    )
    inputs.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="first day not covered",
    )
    inputs.add_argument(
        "--models",
        nargs="+",
        default=DEFAULT_MODELS,
        metavar="CODE",
        help="the inventory's models",
    )

    parser = argparse.ArgumentParser(
        prog="emberline", description="Reliability and inventory analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            parents=list(parents),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    reports = add_command("reports", _run_reports, inputs, output)
    reports.add_argument(
        "--only",
        nargs="+",
        choices=JOB_TABLES,
        default=tuple(JOB_TABLES),
        help="run just these",
    )
    reports.add_argument(
        "--register-customer-list",
        metavar="CSV",
        help="a customer list of the inventory's own",
    )
    reports.add_argument(
        "--afresh", action="store_true", help="keep nothing of an unfinished run"
    )

    run = add_command("run", _run_job, inputs, output)
    run.add_argument(
        "job",
        choices=catalog.jobs(),
        metavar="JOB",
        help="a name that the list command shows",
    )
    run.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a job's option",
    )
    run.add_argument(
        "--state",
        metavar="FOLDER",
        help="where a stored table or a stream keeps its state",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example every '1 minute'",
    )

    add_command("export", _export_csv, output).add_argument("table", metavar="NAME")
    add_command("superseded", _list_superseded_versions, session).add_argument(
        "folder", metavar="FOLDER"
    )
    add_command("list", _list_jobs)
    return parser

"""Command-line interface: ``python -m holdback list | run | step | package | deliver | stream``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from holdback.catalog import BATCH_JOBS, STEPS, STREAM_JOBS
from holdback.errors import HoldbackError
from holdback.maintenance.detail_store import create_multi_period_store
from holdback.plans.package import FORMATS, close_package
from holdback.session import build_session
from holdback.settings import Settings
from holdback.sinks.datasets import read_report, write_reports
from holdback.sources.database import database_tables
from holdback.sources.inbox import read_folder
from holdback.sources.ledger import Ledger, read_table
from holdback.sources.rules import standard_rules
from holdback.storage.tables import Step
from holdback.streaming.base import watch_folder, watch_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("holdback").setLevel(logging.INFO)
    try:
        options.command(options)
    except HoldbackError as error:
        print(f"holdback: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--ledger", help="folder of the ledger's Parquet tables")
    common.add_argument(
        "--database", help="TOML file of tables to fetch from a database instead"
    )
    common.add_argument(
        "--output", required=True, help="folder to store the results under"
    )
    common.add_argument("--settings", required=True, help="TOML file of settings")
    common.add_argument("--period", type=int, help="month to close, as yyyymm")
    common.add_argument("--filer", dest="filer_tax_id", help="tax id of the filer")
    common.add_argument(
        "--standard-rules",
        action="store_true",
        help="use the built-in rules as tax_rules",
    )

    parser = argparse.ArgumentParser(
        prog="holdback", description="Withholding-tax jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    for name, jobs, description in (
        ("run", BATCH_JOBS, "a batch job"),
        ("step", STEPS, "one step alone"),
    ):
        batch = subparsers.add_parser(name, parents=[common], help=f"run {description}")
        batch.add_argument("name", choices=jobs, metavar="NAME")
        batch.add_argument(
            "--inbox", help="folder of payables workbooks, in place of inbox_files"
        )
        batch.set_defaults(command=_run_batch_job, jobs=jobs)

    package = subparsers.add_parser(
        "package", parents=[common], help="save a close in all formats"
    )
    package.add_argument(
        "--from", dest="package_from", type=int, help="first period of the detail"
    )
    package.add_argument("--formats", nargs="+", choices=FORMATS, default=FORMATS)
    package.set_defaults(command=_build_close_package, name="package")

    deliver = subparsers.add_parser(
        "deliver", parents=[common], help="refresh the stored detail"
    )
    deliver.add_argument(
        "name", metavar="NAME", help="a delivery of this name counts only once"
    )
    deliver.add_argument(
        "--lines", required=True, help="Parquet file or folder of new movements"
    )
    deliver.set_defaults(command=_apply_delivery)

    stream = subparsers.add_parser(
        "stream", parents=[common], help="run a streaming job"
    )
    stream.add_argument("name", choices=STREAM_JOBS, metavar="NAME")
    stream.add_argument(
        "--watch", required=True, help="folder that the input arrives in"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, as in '1 minute'"
    )
    stream.set_defaults(command=_run_stream_job)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    for command, jobs in (
        ("run", BATCH_JOBS),
        ("stream", STREAM_JOBS),
        ("step", STEPS),
    ):
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _load_context(options: argparse.Namespace) -> tuple[SparkSession, Ledger, Settings]:
    cli_values = {
        key: vars(options).get(key)
        for key in ("period", "filer_tax_id", "package_from")
    }
    overrides = {key: value for key, value in cli_values.items() if value}
    settings = replace(Settings.from_toml(options.settings), **overrides)
    spark = build_session(f"holdback {options.name}")
    db_tables = database_tables(spark, options.database) if options.database else {}
    ledger = Ledger(spark, options.ledger, **db_tables)
    if options.standard_rules:
        ledger = ledger.replace(tax_rules=standard_rules(spark))
    return spark, ledger, settings


def _run_batch_job(options: argparse.Namespace) -> None:
    """Run a batch job and write its result, unless the job takes ``output`` and writes its own."""
    spark, ledger, settings = _load_context(options)
    if options.inbox:
        ledger = ledger.replace(inbox_files=read_folder(spark, options.inbox))
    job = options.jobs[options.name]
    job_params = inspect.signature(job).parameters
    kwargs = {"settings": settings, "output": options.output}
    result = job(
        spark, ledger, **{name: kwargs[name] for name in kwargs.keys() & job_params}
    )
    if "output" not in job_params:
        write_reports({options.name: result}, options.output, settings.period)
        result = read_report(
            spark, options.output, options.name, settings.period, result.schema
        )
    result.show()


def _build_close_package(options: argparse.Namespace) -> None:
    close_package(*_load_context(options), options.output, options.formats).show()


def _apply_delivery(options: argparse.Namespace) -> None:
    spark, ledger, settings = _load_context(options)
    store = create_multi_period_store(ledger, settings, options.output)
    store.apply(read_table(spark, options.lines, "movements"), Step(options.name))
    store.read().show()


def _run_stream_job(options: argparse.Namespace) -> None:
    spark, ledger, settings = _load_context(options)
    job = STREAM_JOBS[options.name](ledger, options.output, settings)
    if job.input_table == "inbox_files":
        input_stream = watch_folder(spark, options.watch)
    else:
        input_stream = watch_table(spark, options.watch, job.input_table)
    job.start(input_stream, options.every).awaitTermination()
    job.read().show()

"""CLI entry point: run ``python -m deskclock --help``, or pass this file to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType

from pyspark.sql import DataFrame, SparkSession

from deskclock.errors import DeskclockError
from deskclock.jobs import PACKAGES, get_all_jobs, get_package_jobs
from deskclock.plans import layers, views
from deskclock.session import build_session
from deskclock.sources import ingest
from deskclock.storage.warehouse import Warehouse

LAYER_BUILDS = {layer.name: layer.build for layer in layers.LAYERS}
# Parsers for job parameter strings, keyed by the type of the parameter's default value.
PARAMETER_PARSERS = {
    NoneType: str,
    str: str,
    bool: {"true": True, "false": False}.__getitem__,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(
        "deskclock", description="Support-desk service times."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", help="a name from 'deskclock jobs'")
    run.add_argument("data_dir")
    run.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="such as output=PATH"
    )

    load = subparsers.add_parser(
        "ingest", help="load a folder of files as a warehouse's raw layer"
    )
    load.add_argument("folder")
    load.add_argument("warehouse")
    bool_action = argparse.BooleanOptionalAction
    load.add_argument(
        "--header", action=bool_action, help="of CSV files (default: detect it)"
    )

    build = subparsers.add_parser(
        "build", help="rebuild one layer from those before it"
    )
    build.add_argument("layer", choices=LAYER_BUILDS)
    build.add_argument("warehouse")

    query = subparsers.add_parser(
        "sql", help="query a warehouse's raw, staging and analytics tables"
    )
    query.add_argument("warehouse")
    query.add_argument(
        "statement", help="such as 'SELECT * FROM analytics.report_kpis'"
    )

    for command in (run, load, build, query):
        command.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet files"
        )
        command.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )
    return parser


def parse_job_parameters(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict:
    """Parse ``NAME=VALUE`` strings into keyword arguments for the job."""
    signature = inspect.signature(job)
    parameters = {}
    for assignment in assignments:
        try:
            name, raw_value = assignment.split("=", 1)
            signature.bind(None, None, **{name: raw_value})
            default = (
                signature.parameters[name].default
                if name in signature.parameters
                else None
            )
            parameters[name] = PARAMETER_PARSERS[type(default)](raw_value)
        except (KeyError, TypeError, ValueError) as exc:
            valid_names = ", ".join(list(signature.parameters)[2:]) or "no parameters"
            message = f"cannot use '{assignment}': {job.__name__} takes {valid_names}"
            raise ValueError(message) from exc
    return parameters


def list_jobs() -> None:
    """Print each package's jobs with the first line of their docstrings."""
    for package in PACKAGES:
        print(package)
        for name, job in get_package_jobs(package).items():
            print(f"  {name:36}{inspect.getdoc(job).splitlines()[0]}")


def ingest_and_show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a folder, print each table's schema and sample rows, and return the load report."""
    loaded_tables = ingest.ingest_folder(
        spark, args.folder, args.warehouse, args.header
    )
    for table in loaded_tables:
        print(
            f"{table.table_name}: {table.row_count} rows of {table.rows.schema.simpleString()}"
        )
        table.sample().show(truncate=False)
    return ingest.build_load_report(spark, loaded_tables)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        list_jobs()
        return 0
    if args.command == "run":
        job = get_all_jobs().get(args.job) or parser.error(f"unknown job '{args.job}'")
        try:
            parameters = parse_job_parameters(job, args.parameters)
        except ValueError as exc:
            parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("deskclock").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.command == "run":
            result = job(spark, args.data_dir, **parameters)
        elif args.command == "ingest":
            result = ingest_and_show(spark, args)
        elif args.command == "sql":
            views.register_views(Warehouse(spark, args.warehouse))
            result = spark.sql(args.statement)
        else:
            result = LAYER_BUILDS[args.layer](Warehouse(spark, args.warehouse))
    except DeskclockError as exc:
        causes = [exc.__cause__] if exc.__cause__ else []
        print(f"deskclock: {exc}", *causes, sep="\n", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

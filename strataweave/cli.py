"""Run a job from the command line: `python -m strataweave JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strataweave.jobs import Job, all_jobs, get_job_summary
from strataweave.plans.appstore.store import import_store_files
from strataweave.plans.films.mapped import load_mapped_files
from strataweave.plans.handover import export_stored_tables
from strataweave.plans.relational.imports import import_tables
from strataweave.session import build_session
from strataweave.sources.jdbc import Database


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key.strip(), value.strip()


class _AsMapping(argparse.Action):
    """Argparse action that collects KEY=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, pairs, option_string=None) -> None:
        setattr(namespace, self.dest, dict(pairs))


def import_database(
    spark: SparkSession,
    url: str,
    tables: Sequence[str],
    output_dir: str | None = None,
    *,
    properties_file: str | None = None,
    quote: str = '"',
    partition_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import database tables into the warehouse over JDBC and reconcile them with the source.

    The properties file (KEY=VALUE lines) keeps `user` and `password` off the command line. To read
    a large table in parallel, specify its range partition column as TABLE=COLUMN.
    """
    lines = Path(properties_file).read_text().splitlines() if properties_file else []
    properties = dict(_key_and_value(line) for line in lines if line.strip())
    database = Database(url, properties, quote, partition_columns or {})
    return import_tables(spark, database, tables, output_dir)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's required parameters as positional arguments and the rest as options."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = {"nargs": "+"} if parameter.annotation == Sequence[str] else {}
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.annotation in (Mapping[str, str], Mapping[str, str] | None):
            name = parameter.name if default is parameter.empty else option
            parser.add_argument(name, nargs="+", type=_key_and_value, action=_AsMapping)
        elif default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            arg_type = type(default) if isinstance(default, int | float) else str
            parser.add_argument(
                option, type=arg_type, default=default, help="[%(default)s]", **kwargs
            )


def _get_modelling_jobs() -> list[Job]:
    transfer_jobs = (
        import_database,
        import_store_files,
        load_mapped_files,
        export_stored_tables,
    )
    return [*all_jobs().values(), *transfer_jobs]


def build_parser(
    jobs: Sequence[Job] = (), package: str = "strataweave"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the modelling jobs."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    common.add_argument(
        "--conf", action="append", type=_key_and_value, default=[], metavar="KEY=VALUE"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print [20]"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        prog=f"python -m {package}", description="Run one job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in sorted(jobs or _get_modelling_jobs(), key=lambda job: job.__name__):
        subparser = subparsers.add_parser(
            job.__name__,
            parents=[common],
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the selected job, log its published outputs, and print or save the result."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    save_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strataweave").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    result = job(spark, **options)
    if save_dir:
        result.write.parquet(save_dir)
        result = spark.read.parquet(save_dir)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)

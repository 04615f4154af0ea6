"""Command-line interface: ``python -m plantilla COMMAND``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from plantilla import models, plans, streaming
from plantilla.plans.bulk import stage_exports
from plantilla.plans.drift import crawl_drift
from plantilla.plans.ingest import publish_landing_folders
from plantilla.plans.publish import (
    MART_TABLE,
    MartJob,
    mart_table,
    query_mart,
    register_location,
    run_mart_job,
)
from plantilla.plans.synthetic import DEFAULT_SEED, write_sample_sources
from plantilla.rules import Rules
from plantilla.session import build_session
from plantilla.sources import catalog
from plantilla.sources.partitioned import PartitionedTable

Job = Callable[..., DataFrame]

_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: text.lower() in ("true", "yes", "1"),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def find_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name: public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: function for name, function in functions if _is_job(function)
            }
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plantilla", description="Workforce data jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        return command

    publish = add_command("publish", _publish)
    for field in fields(MartJob):
        publish.add_argument(_to_cli_flag(field.name), required=True)
    for source in ("employees", "assignments"):
        publish.add_argument(
            f"--{source}-from",
            metavar="LOCATION",
            help="first register this CSV folder or JDBC URL",
        )
    publish.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="read JDBC tables in equal ranges of this column",
    )
    publish.add_argument(
        "--csv-separator",
        default=",",
        metavar="CHARACTER",
        help="between the fields of CSV files",
    )
    publish.add_argument(
        "--csv-encoding",
        default="UTF-8",
        metavar="NAME",
        help="of CSV files, such as ISO-8859-1",
    )
    _add_publishing_options(publish)

    publish_files = add_command("publish-files", _publish_files)
    for folder in ("employees", "assignments", "reviews", "output"):
        publish_files.add_argument(f"--{folder}", required=True, metavar="FOLDER")
    _add_publishing_options(publish_files)

    stage = add_command("stage", _stage)
    stage.add_argument("--employees", required=True, metavar="CSV_FILE")
    stage.add_argument("--reviews", required=True, metavar="JSON_FILE")
    stage.add_argument("--output", required=True, metavar="FOLDER")
    stage.add_argument(
        "--readers",
        type=int,
        metavar="N",
        help="the least number of tasks for each file",
    )

    crawl = add_command("crawl", _crawl)
    crawl.add_argument("folder", help="a folder of Parquet files, partitioned or not")
    crawl.add_argument("--register-in", metavar="DATABASE", help="by default a new one")
    crawl.add_argument("--table", default=MART_TABLE)
    _add_save_option(crawl)

    sql = add_command("sql", _sql)
    sql.add_argument("mart", help="the folder of the published mart")
    sql.add_argument("statement", help=f"Spark SQL that reads the table {MART_TABLE}")
    _add_save_option(sql)

    query = add_command("query", _query)
    query.add_argument(
        "registry", help="the folder given to --registry when the mart was published"
    )
    query.add_argument("database", help="the database given to --register-in")
    query.add_argument(
        "statement", help=f"Spark SQL that reads the table DATABASE.{MART_TABLE}"
    )
    _add_save_option(query)

    generate = add_command("generate", _generate)
    generate.add_argument("output", help="the folder that receives the three sources")
    generate.add_argument("--employees", type=int, required=True, metavar="N")
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)

    job_parsers = add_command("run", _run).add_subparsers(
        dest="job_name", required=True, metavar="JOB"
    )
    for name, job in find_jobs().items():
        command = job_parsers.add_parser(name, description=inspect.getdoc(job))
        command.add_argument(
            "data_dir",
            help="the folder that holds empleados.parquet and the other tables",
        )
        _add_save_option(command)
        for option, (option_parser, default) in _get_job_options(job).items():
            command.add_argument(
                _to_cli_flag(option), type=option_parser, default=default
            )

    commands.add_parser("list", help="List the jobs that `run` can start.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("plantilla").setLevel(logging.INFO)
    arguments.handler(
        build_session(vars(arguments).get("job_name", arguments.command)), arguments
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the mart from its three source systems and replace the output."""
    job = MartJob(
        **{field.name: vars(arguments)[field.name] for field in fields(MartJob)}
    )
    for location, database, table in (
        (arguments.employees_from, job.employees_database, job.employees_table),
        (arguments.assignments_from, job.assignments_database, job.assignments_table),
    ):
        if location:
            csv_options = {
                "sep": arguments.csv_separator,
                "encoding": arguments.csv_encoding,
            }
            register_location(
                spark, location, database, table, arguments.split_by, **csv_options
            )
    rules = _build_rules(arguments)
    mart = run_mart_job(spark, job, rules, arguments.register_in, arguments.min_share)
    if arguments.register_in:
        _persist_registration(
            mart_table(spark, job.output_path, arguments.register_in, rules),
            arguments.registry,
        )
    print(f"{mart.count()} employees published to {job.output_path}")


def _publish_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the mart from folders of uploaded CSV files and JSON arrays, quarantining invalid lines."""
    folders = arguments.employees, arguments.assignments, arguments.reviews
    table = publish_landing_folders(
        spark,
        folders,
        arguments.output,
        arguments.register_in,
        _build_rules(arguments),
        arguments.min_share,
    )
    if arguments.register_in:
        _persist_registration(table, arguments.registry)
    print(f"{table.read().count()} employees published to {table.path}")


def _stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Convert one large employee CSV file and one large review JSON array to numbered records in Parquet."""
    staged = stage_exports(
        spark,
        arguments.employees,
        arguments.reviews,
        arguments.output,
        arguments.readers,
    )
    print(f"{staged.count()} records staged in {arguments.output}")


def _crawl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Register a Parquet folder with the merged schema of its files and report schema drift."""
    database = arguments.register_in or catalog.create_unique_database(spark)
    _write_or_show(
        crawl_drift(spark, arguments.folder, database, arguments.table), arguments.save
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Query a published mart."""
    _write_or_show(
        query_mart(spark, arguments.mart, arguments.statement), arguments.save
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Query a mart by name, using the registry entry saved by an earlier run."""
    PartitionedTable.restore(spark, arguments.registry, arguments.database, MART_TABLE)
    _write_or_show(spark.sql(arguments.statement), arguments.save)


def _generate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Generate synthetic source data of any size for a trial run or a load test."""
    write_sample_sources(spark, arguments.employees, arguments.output, arguments.seed)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables."""
    job = find_jobs()[arguments.job_name]
    options = {option: vars(arguments)[option] for option in _get_job_options(job)}
    _write_or_show(job(spark, arguments.data_dir, **options), arguments.save)


def _add_publishing_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--register-in",
        metavar="DATABASE",
        help=f"also register the output as {MART_TABLE} there",
    )
    command.add_argument(
        "--registry",
        metavar="FOLDER",
        help="keep that registration here for later runs",
    )
    command.add_argument(
        "--drop-rating", action="store_true", help="keep only nivel_rendimiento"
    )
    command.add_argument(
        "--accented-tenure", action="store_true", help="spell antiguedad as antigüedad"
    )
    command.add_argument(
        "--min-share",
        type=float,
        default=0.0,
        help="fail below this share of the earlier rows",
    )


def _build_rules(arguments: argparse.Namespace) -> Rules:
    if arguments.registry and not arguments.register_in:
        raise ValueError(
            "--registry needs --register-in, which names the table's database"
        )
    return Rules(
        drop_rating=arguments.drop_rating, accented_tenure=arguments.accented_tenure
    )


def _persist_registration(table: PartitionedTable, registry: str | None) -> None:
    if registry:
        table.record(registry)
    else:
        catalog.warn_if_temporary(table.spark, table.name)


def _add_save_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder and do not show it",
    )


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=60)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _get_job_options(job: Job) -> dict[str, tuple[Callable[[str], object], object]]:
    """Return the parser and default for each extra job parameter that can be parsed from a string."""
    options = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        param_type = (
            param_type.__args__[0]
            if isinstance(param_type, types.UnionType)
            else param_type
        )
        if param_type in _OPTION_PARSERS:
            options[parameter.name] = _OPTION_PARSERS[param_type], parameter.default
    return options


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")

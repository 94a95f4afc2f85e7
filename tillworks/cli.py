"""Command-line interface. Scalar and collection parameters of each job or query are exposed as options."""

import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from inspect import Parameter, getdoc, signature
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import BATCH_JOBS, STREAMING_JOBS
from tillworks.queries import QUERIES
from tillworks.session import get_session
from tillworks.sinks.exports import export_rows
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_LANDING_HELP = "the folder of landed tables"

type Action = Callable[[SparkSession, Namespace], None]


def _unwrap_optional_type(parameter: Parameter) -> type:
    """Return the parameter's annotated type without `| None`."""
    annotation = parameter.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _add_option(parser: ArgumentParser, parameter: Parameter) -> None:
    param_type = _unwrap_optional_type(parameter)
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is Parameter.empty
    add_argument = partial(
        parser.add_argument,
        dest=parameter.name,
        required=required,
        default=parameter.default,
    )
    help_text = None if required else "default: %(default)s"
    if parameter.name == "secret":
        # Read the secret from a file: as an argument it would be exposed in process lists and Spark's event log.
        add_argument(
            "--secret-file",
            type=Path,
            metavar="FILE",
            help="the file that holds the signing key",
        )
    elif parameter.name == "data_dir":
        add_argument("--landing", metavar="LANDING", help=_LANDING_HELP)
    elif param_type is bool:
        add_argument(flag, action=BooleanOptionalAction, help=help_text)
    elif get_origin(param_type) is Collection:
        add_argument(
            flag,
            type=_ARGUMENT_PARSERS[get_args(param_type)[0]],
            nargs="*",
            help=help_text,
        )
    elif param_type in _ARGUMENT_PARSERS:
        add_argument(flag, type=_ARGUMENT_PARSERS[param_type], help=help_text)


def _resolve_arguments(
    function: Callable, spark: SparkSession, given: Namespace
) -> dict[str, object]:
    """Build keyword arguments from the parsed options for every function parameter except the first."""

    def resolve_value(parameter: Parameter) -> object:
        if parameter.annotation is Landing:
            return Landing(spark, given.landing, given.pages, given.fetched_since)
        if parameter.annotation is DataFrame:
            return Landing(spark, given.landing).stream(
                STREAMING_JOBS[function], given.files_per_batch
            )
        value = getattr(given, parameter.name)
        return value.read_text().strip() if isinstance(value, Path) else value

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(function)
    }


def _get_parameters(function: Callable) -> list[Parameter]:
    return list(signature(function).parameters.values())[1:]


def _export_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output or given.option:
        export_rows(
            df,
            given.output,
            given.format,
            dict(option.split("=", 1) for option in given.option),
        )
    else:
        df.show(given.show, truncate=40)


def run_job(spark: SparkSession, given: Namespace) -> None:
    """Run a batch job on a warehouse, and print its row counts and report folders."""
    with Warehouse(spark, given.warehouse).run(given.function.__name__) as run:
        given.function(run, **_resolve_arguments(given.function, spark, given))
    print(
        json.dumps(
            {"counts": run.counts, "reports": run.reports}, indent=2, sort_keys=True
        )
    )


def run_stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job on a warehouse. Without --every, stop after processing all available data."""
    given.function(
        Warehouse(spark, given.warehouse),
        **_resolve_arguments(given.function, spark, given),
    ).awaitTermination()


def run_query(spark: SparkSession, given: Namespace) -> None:
    """Run a built-in query against a landing folder."""
    _export_or_show(
        given.function(spark, **_resolve_arguments(given.function, spark, given)), given
    )


def run_sql(spark: SparkSession, given: Namespace) -> None:
    """Run a SQL statement that references warehouse tables in braces, such as {orders} or {run_log}."""
    _export_or_show(Warehouse(spark, given.warehouse).sql(given.statement), given)


def list_tables(spark: SparkSession, given: Namespace) -> None:
    """Print the tables of a warehouse with their columns."""
    for name, table in sorted(
        Warehouse(spark, given.warehouse).version().tables.items()
    ):
        print(f"{name}: {', '.join(table.schema.names)}")


def compact_tables(spark: SparkSession, given: Namespace) -> None:
    """Compact small folders in warehouse tables, and print the folders that are no longer referenced."""
    warehouse = Warehouse(spark, given.warehouse)
    with warehouse.run("compact") as run:
        for name in given.tables or run.start.tables:
            run.compact(name)
    print(*warehouse.unused_folders(), sep="\n")


def _add_command(
    subparsers, name: str, function: Callable, *parents: ArgumentParser
) -> ArgumentParser:
    description = getdoc(function)
    return subparsers.add_parser(
        name,
        parents=parents,
        description=description,
        help=description.partition("\n")[0],
    )


def _add_landing_options(
    parser: ArgumentParser, parameters: Sequence[Parameter]
) -> None:
    param_types = {parameter.annotation for parameter in parameters}
    parser.set_defaults(fetched_since=None)
    if param_types & {Landing, DataFrame}:
        parser.add_argument("--landing", required=True, help=_LANDING_HELP)
    if Landing in param_types:
        parser.add_argument(
            "--pages",
            help="a folder of JSON pages to take the shop's documents from instead",
        )
    if any(parameter.name == "pull" for parameter in parameters):
        parser.add_argument(
            "--since",
            dest="fetched_since",
            type=datetime.fromisoformat,
            metavar="TIME",
            help="when the pull began",
        )


def _add_command_group(
    subparsers,
    name: str,
    action: Action,
    functions: Iterable[Callable],
    *parents: ArgumentParser,
) -> None:
    """Add a command with one subcommand per function."""
    group = _add_command(subparsers, name, action).add_subparsers(
        required=True, metavar="NAME"
    )
    for function in functions:
        parser = _add_command(group, function.__name__, function, *parents)
        parser.set_defaults(action=action, function=function)
        _add_landing_options(parser, _get_parameters(function))
        for parameter in _get_parameters(function):
            _add_option(parser, parameter)


def build_parser() -> ArgumentParser:
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables that jobs write"
    )

    streaming_parser = ArgumentParser(add_help=False)
    streaming_parser.add_argument(
        "--files-per-batch", type=int, help="the most landed files in one micro-batch"
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print (default: 20)"
    )
    output_parser.add_argument(
        "--output", help="a new folder to write all rows to, instead of printing some"
    )
    output_parser.add_argument(
        "--format",
        default="parquet",
        help="any format that Spark writes (default: parquet)",
    )
    output_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a writer option",
    )

    main_parser = ArgumentParser(
        prog="tillworks", description="Spark jobs for the back office of a web shop."
    )
    subparsers = main_parser.add_subparsers(required=True, metavar="COMMAND")
    _add_command_group(subparsers, "job", run_job, BATCH_JOBS, warehouse_parser)
    _add_command_group(
        subparsers,
        "stream",
        run_stream,
        STREAMING_JOBS,
        warehouse_parser,
        streaming_parser,
    )
    _add_command_group(subparsers, "query", run_query, QUERIES.values(), output_parser)

    sql_parser = _add_command(
        subparsers, "sql", run_sql, warehouse_parser, output_parser
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=run_sql)
    _add_command(subparsers, "tables", list_tables, warehouse_parser).set_defaults(
        action=list_tables
    )
    compact_parser = _add_command(
        subparsers, "compact", compact_tables, warehouse_parser
    )
    compact_parser.add_argument("tables", nargs="*", help="default: all")
    compact_parser.set_defaults(action=compact_tables)
    return main_parser


def main(argv: Sequence[str] | None = None) -> None:
    given = build_parser().parse_args(argv)
    given.action(get_session(), given)

"""The command line: inspect a database, or run one of the ready-made jobs."""

import argparse
import importlib
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from veilframe import limits
from veilframe.inspector import Inspector, StatementFailed, summarize_error
from veilframe.operators.publishing import publish_redacted
from veilframe.operators.redaction import is_enabled
from veilframe.session import build_session
from veilframe.sources.databases import (
    Database,
    ForeignKey,
    ParquetFolder,
    SparkCatalog,
    UnknownTable,
)
from veilframe.sources.jdbc import JdbcDatabase
from veilframe.sources.json_lines import to_json_rows, write_json_lines

_JOB_MODULES = "inspection user_queries redaction delivery sampling profiling catalog exposure statements streams learning"
_PREVIEW_ROWS = 20


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    modules = [
        importlib.import_module(f"veilframe.jobs.{name}")
        for name in _JOB_MODULES.split()
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, or 2 if the request is rejected or fails."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        ValueError,
        UnknownTable,
        OSError,
        StatementFailed,
        PySparkException,
        Py4JJavaError,
    ) as error:
        print(
            f"veilframe: {summarize_error(error, _redacts(arguments))}", file=sys.stderr
        )
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="veilframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "database",
        help="a folder of Parquet tables, 'catalog' for Spark's own, or 'url' for the one in DATABASE_URL",
    )
    source.add_argument(
        "--split",
        action="append",
        default=[],
        metavar="TABLE:COLUMN",
        help="instead of its key",
    )
    source.add_argument("--connections", type=int, default=limits.CONNECTIONS)
    source.add_argument(
        "--timeout-ms",
        type=int,
        help="per statement; by default an hour, and 5 s at a URL",
    )
    source.add_argument(
        "--json",
        action="append",
        default=[],
        metavar="TABLE:COLUMN",
        help="a column of JSON text",
    )
    policy = argparse.ArgumentParser(add_help=False, parents=[source])
    policy.add_argument(
        "--redact", nargs="?", const="on", metavar="on|off", help="redact what is shown"
    )
    policy.add_argument(
        "--redacted-views",
        action="store_true",
        help="let statements see only redacted tables",
    )
    policy.add_argument(
        "--strict",
        action="store_true",
        help="also apply the keyword check to statements",
    )
    policy.add_argument("--max-rows", type=int, default=limits.MAX_ROWS)

    def add_command(
        name: str,
        command: Callable,
        parent: argparse.ArgumentParser | None,
        *positional: str,
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[parent] if parent else []
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_command("tables", _tables, policy).add_argument("--schema")
    add_command("columns", _columns, policy, "table")
    add_command("indexes", _indexes, policy, "table")
    describe = add_command("describe", _describe, policy, "table")
    describe.add_argument(
        "--primary-key", type=lambda text: text.split(","), metavar="A,B"
    )
    describe.add_argument(
        "--foreign-key", type=_foreign_key, action="append", metavar="A,B:TABLE:C,D"
    )
    describe.add_argument("--sample-size", type=int, default=limits.HEAD_SIZE)
    add_command("sample", _sample, policy, "table").add_argument(
        "--limit", type=int, default=limits.SAMPLE_LIMIT
    )
    add_command("select", _select, policy, "sql")
    add_command("explain", _explain, policy, "sql")
    add_command("export", _export, policy, "table", "target")
    add_command("publish", _publish, source, "target").add_argument(
        "tables", nargs="*", help="by default all"
    )
    add_command("jobs", _jobs, None)
    run = add_command("run", _run, None, "job", "data_dir")
    run.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="the job's own arguments, such as target",
    )
    run.add_argument(
        "--output",
        help="write the whole result as Parquet to this new folder instead of a preview",
    )
    return parser


def _tables(arguments: argparse.Namespace) -> None:
    """List the tables with their rows and sizes."""
    _print_rows(_create_inspector(arguments).list_tables(arguments.schema))


def _columns(arguments: argparse.Namespace) -> None:
    """Show what a table declares about its columns."""
    _print_rows(_create_inspector(arguments).list_columns(arguments.table))


def _indexes(arguments: argparse.Namespace) -> None:
    """List a table's indexes."""
    _print_rows(_create_inspector(arguments).list_indexes(arguments.table))


def _describe(arguments: argparse.Namespace) -> None:
    """Describe a table and check its keys."""
    keys = arguments.primary_key, arguments.foreign_key
    _print_rows(
        _create_inspector(arguments).describe_table(
            arguments.table, *keys, arguments.sample_size
        )
    )


def _sample(arguments: argparse.Namespace) -> None:
    """Draw a random sample of a table."""
    inspector = _create_inspector(arguments)
    print(
        inspector.fetch(
            inspector.sample_rows(arguments.table, arguments.limit)
        ).to_json(),
        end="",
    )


def _select(arguments: argparse.Namespace) -> None:
    """Run one read-only query under the row cap."""
    print(_create_inspector(arguments).answer(arguments.sql).to_json(), end="")


def _explain(arguments: argparse.Namespace) -> None:
    """Show how a read-only query would run."""
    _print_rows(_create_inspector(arguments).explain(arguments.sql))


def _export(arguments: argparse.Namespace) -> None:
    """Export a whole table as JSON Lines."""
    print(
        write_json_lines(
            _create_inspector(arguments).scan(arguments.table), arguments.target
        )
    )


def _publish(arguments: argparse.Namespace) -> None:
    """Publish redacted Parquet copies of tables, with a manifest."""
    database = _open_database(_create_spark_session(arguments), arguments)
    names = [str(name) for name in map(database.resolve, arguments.tables)] or map(
        str, database.table_names()
    )
    _print_rows(
        publish_redacted(
            database.tables(*names),
            arguments.target,
            _resolve_json_columns(database, arguments),
        )
    )


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a ready-made job."""
    job = jobs().get(arguments.job)
    if job is None:
        raise ValueError(
            f"There is no job {arguments.job}; 'veilframe jobs' lists them"
        )
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    options = {}
    for name, _, text in (option.partition("=") for option in arguments.options):
        if name not in defaults:
            raise ValueError(
                f"{arguments.job} takes {list(defaults) or 'no options'}, not {name}"
            )
        convert = {int: int, date: date.fromisoformat, tuple: str.splitlines}.get(
            type(defaults[name]), str
        )
        options[name] = convert(text)
    result_df = job(_create_spark_session(arguments), arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(_PREVIEW_ROWS)


def _foreign_key(text: str) -> ForeignKey:
    columns, referenced_table, referenced_columns = text.split(":")
    return ForeignKey(
        columns.split(","), referenced_table, referenced_columns.split(",")
    )


def _redacts(arguments: argparse.Namespace) -> bool:
    """Return whether redaction is enabled. Commands that have no ``--redact`` option always redact."""
    return is_enabled(getattr(arguments, "redact", True)) or arguments.redacted_views


def _create_spark_session(arguments: argparse.Namespace) -> SparkSession:
    """Create a Spark session. Logging is disabled when redacting, because Spark's error logs can leak cell values."""
    spark = build_session()
    if _redacts(arguments):
        spark.sparkContext.setLogLevel("OFF")
        for name in ("SQLQueryContextLogger", "DataFrameQueryContextLogger"):
            PySparkLogger.getLogger(name).disabled = True
    return spark


def _open_database(spark: SparkSession, arguments: argparse.Namespace) -> Database:
    if arguments.database == "catalog":
        return SparkCatalog(spark)
    if arguments.database != "url":
        return ParquetFolder(spark, arguments.database)
    # Read the URL from the environment: it may contain a password, and command lines are visible to all local users.
    return JdbcDatabase(
        spark,
        os.environ.get("DATABASE_URL"),
        split_columns=dict(pair.split(":") for pair in arguments.split),
        connections=arguments.connections,
        timeout_ms=(
            limits.STATEMENT_TIMEOUT_MS
            if arguments.timeout_ms is None
            else arguments.timeout_ms
        ),
    )


def _resolve_json_columns(
    database: Database, arguments: argparse.Namespace
) -> dict[str, list[str]]:
    columns_by_table: dict[str, list[str]] = {}
    for table, column_name in (pair.split(":") for pair in arguments.json):
        columns_by_table.setdefault(str(database.resolve(table)), []).append(
            column_name
        )
    return columns_by_table


def _create_inspector(arguments: argparse.Namespace) -> Inspector:
    database = _open_database(_create_spark_session(arguments), arguments)
    return Inspector(
        database,
        redact=arguments.redact,
        max_rows=arguments.max_rows,
        redacted_views=arguments.redacted_views,
        strict=arguments.strict,
        # Default to the batch timeout: even a simple statement takes seconds on a cold Spark session.
        timeout_ms=(
            limits.BATCH_TIMEOUT_MS
            if arguments.timeout_ms is None
            else arguments.timeout_ms
        ),
        json_columns=_resolve_json_columns(database, arguments),
    )


def _print_rows(df: DataFrame) -> None:
    for row in to_json_rows(df).toLocalIterator():
        print(row.json)

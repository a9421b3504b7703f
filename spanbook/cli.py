"""The ``spanbook`` CLI. Pass Spark configuration through spark-submit or with ``--conf``."""

import argparse
import dataclasses
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spanbook import streaming
from spanbook.jobs.csv_ingest import ingest_csv_exports
from spanbook.jobs.inbox_load import consuming
from spanbook.jobs.load import BALANCES, load_batch, open_balances, saved_by
from spanbook.jobs.maintenance import (
    rebuild_from_uploads,
    deduplicate_periods,
    withdraw_periods,
)
from spanbook.jobs.mending import replay_rejects
from spanbook.jobs.orders import (
    ORDER_SCHEMA,
    append_to_order_table,
    fetch_nutrition,
    open_order_store,
    take_orders,
)
from spanbook.jobs.parameters import optional_text, parse_run_time
from spanbook.jobs.table_load import load_into_table
from spanbook.jobs.workbook_export import export_workbooks
from spanbook.plans.leave.reconcile import LOSSLESS, STANDARD
from spanbook.plans.orders.catalog import Catalog
from spanbook.queries import discover_queries
from spanbook.schemas import LANDED_TABLES, MissingHeaderError
from spanbook.session import build_session
from spanbook.sources.catalog_table import CatalogTable, UnsupportedTableError
from spanbook.sources.database import DatabaseTable
from spanbook.sources.inbox import Inbox
from spanbook.sources.landed import read_with_schema
from spanbook.sources.nutrition_service import NutritionService
from spanbook.sources.store import ConcurrentWriteError, TableStore
from spanbook.sources.templates import (
    TEMPLATE_FORMATS,
    UnreadableTemplateError,
    read_template,
)
from spanbook.sources.workbooks import TEMPLATE_KEYWORDS
from spanbook.streaming.drops import load_drops

# Read the password from the environment to keep it out of process lists and shell history.
PASSWORD_ENV_VAR = "SPANBOOK_DB_PASSWORD"

# Errors the user can fix, which are reported without a traceback.
_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    MissingHeaderError,
    UnreadableTemplateError,
    UnsupportedTableError,
    ConcurrentWriteError,
)

Command = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]
_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _parse_non_blank(value: str) -> str:
    if text := optional_text(value):
        return text
    raise argparse.ArgumentTypeError("must not be blank")


def _parse_key_value(value: str) -> tuple[str, str]:
    key, separator, raw_value = value.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must have the form NAME=VALUE")
    return key.strip(), raw_value.strip()


def _required_option(flag: str, description: str) -> Option:
    return flag, {"required": True, "type": _parse_non_blank, "help": description}


def _optional_option(flag: str, description: str, **kwargs: object) -> Option:
    return flag, {"type": optional_text, "help": description, **kwargs}


def _column_map_option(flag: str, table_label: str) -> Option:
    description = f"OURS=THEIRS, for a column that {table_label} names otherwise"
    return _optional_option(
        flag, description, type=_parse_key_value, action="append", default=[]
    )


_SOURCE_OPTIONS = (
    _required_option("--source", "the file or folder of template rows"),
    ("--source-format", {"choices": TEMPLATE_FORMATS, "default": "parquet"}),
)
_EMPLOYEE_OPTIONS = (
    _required_option("--employees", "a Parquet path or table:NAME"),
    _column_map_option("--employee-column", "the employee table"),
)
_TARGET_OPTION = _required_option("--target", "the folder of the job's tables")
_START_FROM_OPTION = _optional_option(
    "--start-from", "the Parquet table that a new target starts with"
)
_RUN_TIME_OPTION = _optional_option(
    "--run-time",
    "the ISO time of the new rows; default now",
    type=parse_run_time,
    default="",
)
_RULES_OPTION = (
    "--lossless",
    {
        "dest": "rules",
        "action": "store_const",
        "const": LOSSLESS,
        "default": STANDARD,
        "help": "see clashes behind padded emails, and let refused periods delete nothing",
    },
)
_RUN_NO_OPTION = _optional_option(
    "--run-no", "record the load in the journal under this number, once", type=int
)
_SHARED_TABLE_OPTIONS = (
    _optional_option(
        "--table", "a catalog or database table to change instead of the target's own"
    ),
    _column_map_option("--column", "that table"),
)
_DATABASE_OPTIONS = (
    _optional_option(
        "--database", "a JDBC URL, if the table lives there instead of in the catalog"
    ),
    _optional_option(
        "--user", f"the database user; the password is read from ${PASSWORD_ENV_VAR}"
    ),
    _optional_option(
        "--jdbc-class", "the JDBC class, if its jar was given with --jars"
    ),
)
_FOLDER_OPTION = _required_option("--folder", "the folder in which the files arrive")
_ARCHIVE_OPTION = _required_option("--archive", "where consumed files are moved")
_KEYWORDS_OPTION = _optional_option(
    "--keywords",
    "words in the file names",
    type=_parse_non_blank,
    nargs="+",
    default=TEMPLATE_KEYWORDS,
)
_INTERVAL_OPTION = _optional_option(
    "--every", "keep running and look this often, such as '1 minute'"
)
_FORM_OPTIONS = (
    _required_option("--forms", "the log of form runs: a Parquet path or table:NAME"),
    _required_option("--catalog", "the fruit options: a Parquet path or table:NAME"),
)
_STORED_TABLE_OPTION = _required_option(
    "--table", "the name of one of the target's tables"
)
_DATA_DIR_OPTION = _required_option("--data-dir", "the folder of the landed tables")
_OUTPUT_OPTION = _optional_option(
    "--output", "write all rows to this new Parquet folder instead of showing some"
)
_LOAD_OPTIONS = (
    *_EMPLOYEE_OPTIONS,
    _TARGET_OPTION,
    _START_FROM_OPTION,
    _RUN_TIME_OPTION,
    _RUN_NO_OPTION,
    _RULES_OPTION,
    *_SHARED_TABLE_OPTIONS,
    *_DATABASE_OPTIONS,
)


@_register_command("load", *_SOURCE_OPTIONS, *_LOAD_OPTIONS)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of template rows into the stored balances."""
    template = read_template(spark, args.source, args.source_format)
    employees = _employees(spark, args)
    _apply_batch(template, employees, _open_target_store(spark, args), args)


@_register_command(
    "load-inbox", _FOLDER_OPTION, _ARCHIVE_OPTION, _KEYWORDS_OPTION, *_LOAD_OPTIONS
)
def _load_inbox(spark: SparkSession, args: Namespace) -> None:
    """Load template workbooks from a drop folder and archive them."""
    employees = _employees(spark, args)
    store = _open_target_store(spark, args)
    with consuming(
        Inbox(spark, args.folder, args.archive, args.keywords), store
    ) as template:
        _apply_batch(template, employees, store, args)


def _employees(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_with_schema(
        spark, "employees", args.employees, dict(args.employee_column)
    )


def _open_target_store(spark: SparkSession, args: Namespace) -> TableStore:
    if not (args.database or args.table):
        return open_balances(spark, args.target, args.start_from)
    if args.start_from or args.run_no is not None:
        raise SystemExit(
            "spanbook: --start-from and --run-no are for balances kept in the target"
        )
    return TableStore(spark, args.target)


def _apply_batch(
    template: DataFrame, employees: DataFrame, store: TableStore, args: Namespace
) -> None:
    if args.database or args.table:
        table = _open_balance_table(store.spark, args)
        counts = load_into_table(
            template, employees, table, store, args.run_time, args.rules
        )
    else:
        counts = load_batch(
            template, employees, store, args.run_time, args.rules, args.run_no
        )
    print(json.dumps(dataclasses.asdict(counts)))


def _open_balance_table(
    spark: SparkSession, args: Namespace
) -> DatabaseTable | CatalogTable:
    if not args.database:
        return CatalogTable(
            spark, args.table, LANDED_TABLES[BALANCES], dict(args.column)
        )
    jdbc_options = {
        "user": args.user,
        "password": os.getenv(PASSWORD_ENV_VAR),
        "driver": args.jdbc_class,
    }
    properties = {name: value for name, value in jdbc_options.items() if value}
    return DatabaseTable(
        spark, args.database, args.table or BALANCES, properties, dict(args.column)
    )


@_register_command(
    "saved",
    _TARGET_OPTION,
    ("--run-no", {"required": True, "type": int}),
    _OUTPUT_OPTION,
)
def _show_saved_rows(spark: SparkSession, args: Namespace) -> None:
    """Show the rows saved by the load with the given run number."""
    _write_or_show(saved_by(TableStore(spark, args.target), args.run_no), args.output)


@_register_command(
    "replay-rejects",
    *_SOURCE_OPTIONS,
    *_EMPLOYEE_OPTIONS,
    _TARGET_OPTION,
    _RUN_TIME_OPTION,
    _RULES_OPTION,
    _OUTPUT_OPTION,
)
def _replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Reprocess periods that the last load rejected only because of email case or padding."""
    template = read_template(spark, args.source, args.source_format)
    employees = _employees(spark, args)
    store = open_balances(spark, args.target)
    _write_or_show(
        replay_rejects(template, employees, store, args.run_time, args.rules),
        args.output,
    )


@_register_command(
    "export",
    _required_option("--folder", "a new folder"),
    *_EMPLOYEE_OPTIONS,
    _TARGET_OPTION,
    _START_FROM_OPTION,
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored balances as template workbooks."""
    employees = _employees(spark, args)
    store = open_balances(spark, args.target, args.start_from)
    counts = export_workbooks(store.read(BALANCES), employees, args.folder, store)
    print(json.dumps(dataclasses.asdict(counts)))


@_register_command(
    "load-drops",
    _FOLDER_OPTION,
    _ARCHIVE_OPTION,
    *_EMPLOYEE_OPTIONS,
    _TARGET_OPTION,
    _START_FROM_OPTION,
    _RULES_OPTION,
    _INTERVAL_OPTION,
)
def _load_drops(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and load each file drop exactly once."""
    employees = _employees(spark, args)
    store = open_balances(spark, args.target, args.start_from)
    query = load_drops(
        args.folder, args.archive, employees, store, args.rules, args.every
    )
    query.awaitTermination()


@_register_command(
    "withdraw", *_SOURCE_OPTIONS, *_EMPLOYEE_OPTIONS, _TARGET_OPTION, _START_FROM_OPTION
)
def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Delete every stored period listed in a template."""
    template = read_template(spark, args.source, args.source_format)
    store = open_balances(spark, args.target, args.start_from)
    withdraw_periods(store, template, _employees(spark, args))


@_register_command("repair", _TARGET_OPTION, _START_FROM_OPTION)
def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the stored balances, keeping the latest row for each period."""
    deduplicate_periods(open_balances(spark, args.target, args.start_from))


@_register_command(
    "rebuild",
    _required_option("--uploads", "the landed uploads"),
    *_EMPLOYEE_OPTIONS,
    _TARGET_OPTION,
    _START_FROM_OPTION,
)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the balances in a separate table by replaying the landed uploads in order."""
    template = read_with_schema(spark, "leave_template_rows", args.uploads)
    store = open_balances(spark, args.target, args.start_from)
    rebuild_from_uploads(store, template, _employees(spark, args))


@_register_command(
    "ingest-csv", _FOLDER_OPTION, _required_option("--target", "the new raw table")
)
def _ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Ingest monthly folders of CSV exports into a single raw table."""
    ingest_csv_exports(spark, args.folder, args.target)


@_register_command(
    "take-orders",
    *_FORM_OPTIONS,
    _TARGET_OPTION,
    _START_FROM_OPTION,
    *_SHARED_TABLE_OPTIONS,
)
def _ingest_orders(spark: SparkSession, args: Namespace) -> None:
    """Append valid form submissions to the order table."""
    catalog = Catalog(read_with_schema(spark, "fruit_options", args.catalog))
    form_runs = read_with_schema(spark, "form_runs", args.forms)
    if args.table:
        table = CatalogTable(spark, args.table, ORDER_SCHEMA, dict(args.column))
        append_to_order_table(form_runs, catalog, table, TableStore(spark, args.target))
    else:
        take_orders(
            form_runs, catalog, open_order_store(spark, args.target, args.start_from)
        )


@_register_command(
    "fetch-nutrition",
    *_FORM_OPTIONS,
    _required_option("--url", "the service's base address"),
    _TARGET_OPTION,
)
def _fetch_nutrition(spark: SparkSession, args: Namespace) -> None:
    """Query the nutrition service for the selected fruits and store the responses."""
    catalog = Catalog(read_with_schema(spark, "fruit_options", args.catalog))
    form_runs = read_with_schema(spark, "form_runs", args.forms)
    fetch_nutrition(
        form_runs, catalog, NutritionService(args.url), TableStore(spark, args.target)
    )


@_register_command(
    "stream",
    ("name", {"choices": discover_queries(streaming)}),
    _DATA_DIR_OPTION,
    _TARGET_OPTION,
    _INTERVAL_OPTION,
    _optional_option(
        "--files-per-batch", "work off a backlog in steps of this many files", type=int
    ),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query to update its table, resuming from its checkpoint."""
    run_stream = discover_queries(streaming)[args.name]
    run_stream(spark, args.data_dir, args.target, args.every, args.files_per_batch)


@_register_command(
    "query",
    ("name", {"choices": discover_queries(), "metavar": "NAME"}),
    _DATA_DIR_OPTION,
    _OUTPUT_OPTION,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the landed tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


@_register_command(
    "show",
    _TARGET_OPTION,
    _STORED_TABLE_OPTION,
    _optional_option("--version", "an older one", type=int),
    _OUTPUT_OPTION,
)
def _show(spark: SparkSession, args: Namespace) -> None:
    """Show one of a target's tables, or export it as plain Parquet."""
    _write_or_show(
        TableStore(spark, args.target, args.version).read(args.table), args.output
    )


@_register_command("compact", _TARGET_OPTION, _STORED_TABLE_OPTION)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files. Stop the stream that writes to it first."""
    TableStore(spark, args.target).compact(args.table)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spanbook", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Batch loads print their counts as a single line of JSON."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("spanbook").setLevel(logging.INFO)
    try:
        args.run(build_session(dict(args.conf)), args)
    except _USER_ERRORS as error:
        raise SystemExit(f"spanbook: {error}") from error

"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import ast
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.catalog import REPORT_GROUPS, REPORTS
from lapsewatch.ingest.append import append_batch
from lapsewatch.ingest.database import SOURCE_NAMES, import_database
from lapsewatch.ingest.load import LOADED, copy_from_base, load_warehouse
from lapsewatch.ingest.records import CsvBatch
from lapsewatch.plans.analyst import sql_query
from lapsewatch.plans.closed_loop import run_loop
from lapsewatch.plans.feature_table import apply_order_updates, publish_features
from lapsewatch.plans.publishing import DATABASE, publish_catalog, refresh_catalogs
from lapsewatch.plans.scoring import score_warehouse
from lapsewatch.plans.training import TRAINING_REPORTS, train_models
from lapsewatch.schemas import CSV_RECORDS, ORDER_UPDATES, PREDICTIONS, TABLES_BY_NAME
from lapsewatch.session import build_session
from lapsewatch.sources.csv_files import (
    WrongHeader,
    read_batch_records,
    read_folder_records,
    write_csv,
)
from lapsewatch.sources.csv_lines import RecordTooLarge
from lapsewatch.sources.files import Location
from lapsewatch.sources.jdbc import Database
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.jobs import STREAM_NAMES, get_stream_job
from lapsewatch.streaming.runner import NotStreamable

Arguments = argparse.Namespace

EXPORTABLE_TABLES = {**TABLES_BY_NAME, PREDICTIONS.name: PREDICTIONS}


class JobFailed(Exception):
    """The job ran but could not do what was asked; the process exits with status 1."""


def load(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the warehouse from a folder of nine CSV files."""
    report = load_warehouse(warehouse.spark, args.csv, args.warehouse)
    _show_or_write(report, args)
    if not report.filter(col("outcome") != LOADED).isEmpty():
        raise JobFailed("a table was refused; the log gives the reasons")


def seed(warehouse: Warehouse, args: Arguments) -> None:
    """Fill the warehouse from a folder of nine Parquet tables."""
    copy_from_base(Warehouse.over(warehouse.spark, args.tables, args.warehouse))


def import_(warehouse: Warehouse, args: Arguments) -> None:
    """Fill the warehouse from the database that the LAPSEWATCH_JDBC_* variables describe."""
    database = Database.from_environment(warehouse.spark)
    _show_or_write(
        import_database(database, warehouse, SOURCE_NAMES | dict(args.set)), args
    )


def stage(warehouse: Warehouse, args: Arguments) -> None:
    """Store a folder of CSV files as the next batch, for the batch checks, append and loop."""
    read = read_folder_records if args.unchecked else read_batch_records
    warehouse.replace(CSV_RECORDS, read(warehouse.spark, args.csv))


def append(warehouse: Warehouse, args: Arguments) -> None:
    """Append the staged batch and quarantine its bad records."""
    outcomes = append_batch(warehouse, CsvBatch(warehouse.read(CSV_RECORDS)))
    _show_or_write(
        outcomes.groupBy("table_name", "outcome").count().sort("table_name", "outcome"),
        args,
    )


def merge(warehouse: Warehouse, args: Arguments) -> None:
    """Merge an order change log and refresh the published features."""
    updates = warehouse.spark.read.schema(ORDER_UPDATES.schema).parquet(args.updates)
    apply_order_updates(warehouse, updates, args.compact)


def features(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the feature view, replacing the earlier one."""
    _show_or_write(publish_features(warehouse, rebuild=True), args)


def train(warehouse: Warehouse, args: Arguments) -> None:
    """Train, evaluate and save both churn models."""
    models = _resolve_models_location(warehouse, args)
    if not train_models(warehouse, models, **dict(args.set)):
        raise JobFailed("training needs both churned and active buyers")
    for table in TRAINING_REPORTS:
        print(table.name)
        Warehouse(warehouse.spark, models.path).read(table).show(truncate=False)


def score(warehouse: Warehouse, args: Arguments) -> None:
    """Score every buyer with the saved forest and replace the predictions table."""
    _show_or_write(
        score_warehouse(
            warehouse, _resolve_models_location(warehouse, args), args.scored_at
        ),
        args,
    )


def loop(warehouse: Warehouse, args: Arguments) -> None:
    """Append the staged batch, publish features, train, score and list the highest risks."""
    batch = CsvBatch(warehouse.read(CSV_RECORDS))
    _show_or_write(
        run_loop(
            warehouse, batch, _resolve_models_location(warehouse, args), args.scored_at
        ),
        args,
    )


def publish(warehouse: Warehouse, args: Arguments) -> None:
    """Name the tables, features and predictions in a catalog database, for other SQL sessions."""
    publish_catalog(warehouse, args.database)


def sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run Spark SQL over the tables, feature_view, predictions and cohort_matrix_wide."""
    statement = args.file.read_text(encoding="utf-8") if args.file else args.statement
    _show_or_write(sql_query(warehouse.spark, args.warehouse, statement), args)


def report(warehouse: Warehouse, args: Arguments) -> None:
    """Run a report by name."""
    _show_or_write(
        REPORTS[args.name](warehouse.spark, args.warehouse, **dict(args.set)), args
    )


def stream(warehouse: Warehouse, args: Arguments) -> None:
    """Keep a table current from Parquet files that arrive in a folder, or from a stored table."""
    job = get_stream_job(args.name, _resolve_models_location(warehouse, args))
    if args.landing:
        job.start(warehouse, args.landing, args.every).awaitTermination()
    elif args.every:
        raise JobFailed("a stream that keeps running needs --landing")
    else:
        job.catch_up(warehouse.spark, args.warehouse, args.warehouse)
    _show_or_write(job.result(warehouse), args)


def export(warehouse: Warehouse, args: Arguments) -> None:
    """Copy a table to the database that the LAPSEWATCH_JDBC_* variables describe."""
    database = Database.from_environment(warehouse.spark)
    table = EXPORTABLE_TABLES[args.table]
    (database.append if args.append else database.replace)(table, warehouse.read(table))


def superseded(warehouse: Warehouse, args: Arguments) -> None:
    """List the folders that no table or model needs any more."""
    models = Warehouse(warehouse.spark, _resolve_models_location(warehouse, args).path)
    for path in warehouse.superseded() + models.superseded():
        print(path)


# After these commands, the names in a catalog have to be pointed at the new files.
WRITE_COMMANDS = (load, seed, import_, append, merge, score, loop)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands."""
    rows = argparse.ArgumentParser(add_help=False)
    rows.add_argument("--output", help="write the whole result to this new folder")
    rows.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    rows.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    rows.add_argument(
        "--explain", action="store_true", help="print the result's physical plan"
    )
    models = argparse.ArgumentParser(add_help=False)
    models.add_argument("--models", help="the model folder (default: WAREHOUSE/models)")
    stamp = argparse.ArgumentParser(add_help=False)
    stamp.add_argument("--scored-at", type=datetime.fromisoformat, help="default: now")

    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Churn and retention jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.rstrip("_"),
            parents=shared,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.add_argument("warehouse", help="the folder of tables")
        sub.set_defaults(run=run)
        return sub

    command(load, rows).add_argument(
        "--csv", required=True, help="the folder of CSV files"
    )
    command(seed).add_argument(
        "--tables", required=True, help="the folder of Parquet tables"
    )
    _add_set_option(
        command(import_, rows), "the database's name for a table, as sellers=vendors"
    )
    command(append, rows)
    command(features, rows)
    _add_set_option(
        command(train, models), "a setting of the forest, such as maxDepth=10"
    )
    command(score, rows, models, stamp)
    command(loop, rows, models, stamp)

    sub = command(stage)
    sub.add_argument("--csv", required=True, help="the folder of CSV files")
    sub.add_argument(
        "--unchecked", action="store_true", help="take all files, with any header"
    )

    command(publish).add_argument(
        "--database", default=DATABASE, help="default: %(default)s"
    )

    sub = command(merge)
    sub.add_argument("--updates", required=True, help="the change log, as Parquet")
    sub.add_argument(
        "--compact", action="store_true", help="fold all merges into the tables"
    )

    statement = command(sql, rows).add_mutually_exclusive_group(required=True)
    statement.add_argument("--statement", help="the statement's text")
    statement.add_argument(
        "--file", type=Path, help="a local file that holds the statement"
    )

    sub = command(report, rows)
    sub.epilog = _format_report_list()
    sub.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    _add_set_option(sub, "a parameter of the report, such as days=90")

    sub = command(stream, rows, models)
    sub.add_argument("name", choices=STREAM_NAMES)
    sub.add_argument(
        "--landing", help="the folder in which files arrive (default: the table)"
    )
    sub.add_argument(
        "--every", help='keep running with this interval, such as "5 minutes"'
    )

    sub = command(export)
    sub.add_argument("table", choices=EXPORTABLE_TABLES)
    sub.add_argument(
        "--append", action="store_true", help="add rows instead of replacing them"
    )

    command(superseded, models)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process's exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("lapsewatch")
    log.setLevel(logging.INFO)
    warehouse = Warehouse(build_session(args.master), args.warehouse)
    try:
        args.run(warehouse, args)
    except (
        JobFailed,
        FileNotFoundError,
        NotStreamable,
        RecordTooLarge,
        WrongHeader,
    ) as error:
        log.error("%s", error)
        return 1
    finally:
        if args.run in WRITE_COMMANDS:
            refresh_catalogs(warehouse)
    return 0


def _show_or_write(rows: DataFrame, args: Arguments) -> None:
    if args.explain:
        rows.explain("formatted")
    if not args.output:
        rows.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(rows, args.output)
    else:
        rows.write.format(args.format).save(args.output)


def _resolve_models_location(warehouse: Warehouse, args: Arguments) -> Location:
    return Location(warehouse.spark, args.models) if args.models else warehouse.models


def _add_set_option(parser: argparse.ArgumentParser, meaning: str) -> None:
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _format_report_list() -> str:
    lines = []
    for title, group in REPORT_GROUPS.items():
        lines.append(f"\n{title}:")
        lines += (f"  {run.__name__:26}{run.__doc__.splitlines()[0]}" for run in group)
    return "\n".join(lines).replace("%", "%%")

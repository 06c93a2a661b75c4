"""Command-line interface for the daily run, month-end close, streaming ingestion and table maintenance."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from billsieve.plans import compaction
from billsieve.plans.ledger import update_ledger
from billsieve.plans.run import Inboxes, run
from billsieve.plans.sync import sync_tables
from billsieve.rules import DEFAULT_RULES, INVOICE_GLOB, MONTH_END_FLAG, Rules
from billsieve.session import build_session
from billsieve.sources.database import SETTINGS_PREFIX, Database, with_database_tables
from billsieve.sources.store import Store
from billsieve.sources.tables import ParquetTable
from billsieve.streaming.loads import watch_inbox


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--store", required=True, help="root folder of the tables, logs and reports"
    )
    common.add_argument(
        "--invoice-history",
        help="existing Parquet invoice lines that the store starts out with",
    )
    common.add_argument(
        "--receipt-history",
        help="existing Parquet receipts that the store starts out with",
    )
    common.add_argument(
        "--invoice-table",
        default="invoice_lines",
        help="table name if a database is configured",
    )
    common.add_argument(
        "--receipt-table",
        default="po_receipts",
        help="table name if a database is configured",
    )
    common.add_argument(
        "--date-column",
        help="what both database tables call their date, if not as declared",
    )
    common.add_argument(
        "--glob",
        default=INVOICE_GLOB,
        help="names of invoice files (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="billsieve", description="Reconcile supplier invoices with receipts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[common],
        help="load both inboxes, reconcile and write the report",
    )
    run_parser.set_defaults(action=_run_command)
    run_parser.add_argument(
        "--invoices",
        help="Parquet table of deliveries or, with --archive, a folder of invoice files",
    )
    run_parser.add_argument(
        "--archive",
        help="folder to which invoice files are moved once they are dealt with",
    )
    run_parser.add_argument("--receipts", help="Parquet table of receipt export rows")
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day of the run (default: today in UTC)",
    )
    run_parser.add_argument(
        "--month-end",
        choices=[MONTH_END_FLAG, "N"],
        default="N",
        help="Y for the month-end close",
    )
    run_parser.add_argument(
        "--tolerance",
        type=float,
        default=DEFAULT_RULES.price_tolerance,
        help="as a fraction",
    )
    run_parser.add_argument(
        "--fold-keys",
        action="store_true",
        help="ignore letter case and trailing spaces in keys",
    )
    run_parser.add_argument(
        "--separate-file-lists",
        action="store_true",
        help="list each order's files beside the report",
    )
    run_parser.add_argument(
        "--ledger",
        action="store_true",
        help="also merge the month-end findings into the ledger",
    )

    watch_parser = subparsers.add_parser(
        "watch", parents=[common], help="load and archive invoice files as they land"
    )
    watch_parser.set_defaults(action=_watch_command)
    watch_parser.add_argument(
        "--invoices", required=True, help="folder of invoice files"
    )
    watch_parser.add_argument(
        "--archive", required=True, help="folder to which they are moved"
    )
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; without it, load what is there and stop"
    )

    compact_parser = subparsers.add_parser(
        "compact", parents=[common], help="merge small files and drop replaced rows"
    )
    compact_parser.set_defaults(action=_compact_command)
    compact_parser.add_argument(
        "--small-bytes",
        type=int,
        default=compaction.SMALL_FILE_BYTES,
        help="larger files are left alone",
    )

    sync_parser = subparsers.add_parser(
        "sync",
        parents=[common],
        help="bring copies of the database's tables up to date",
    )
    sync_parser.set_defaults(action=_sync_command)
    sync_parser.add_argument(
        "--copies",
        required=True,
        help="root folder of another store, which holds the copies",
    )
    return parser


def _run_command(
    spark: SparkSession, store: Store, options: argparse.Namespace
) -> None:
    rules = Rules(price_tolerance=options.tolerance)
    result = run(
        spark,
        Inboxes(options.invoices, options.receipts, options.archive, options.glob),
        store,
        options.as_of,
        options.month_end == MONTH_END_FLAG,
        rules,
        fold_keys=options.fold_keys,
        list_files=not options.separate_file_lists,
    )
    if options.ledger:
        update_ledger(store, result.run_date, rules, fold_keys=options.fold_keys)
    print(json.dumps(asdict(result), default=str))


def _watch_command(
    spark: SparkSession, store: Store, options: argparse.Namespace
) -> None:
    checkpoint_path = f"{store.root}/checkpoints/watch"
    query = watch_inbox(
        spark,
        options.invoices,
        options.archive,
        store,
        checkpoint_path,
        options.every,
        options.glob,
    )
    query.awaitTermination()


def _compact_command(
    spark: SparkSession, store: Store, options: argparse.Namespace
) -> None:
    for name, table in vars(store).items():
        if isinstance(table, ParquetTable) and table.exists():
            summary = asdict(compaction.compact(table, options.small_bytes))
            print(
                json.dumps(
                    {
                        "table": name,
                        **summary,
                        "superseded": compaction.list_superseded_paths(table),
                    }
                )
            )


def _sync_command(
    spark: SparkSession, store: Store, options: argparse.Namespace
) -> None:
    if isinstance(store.invoice_lines, ParquetTable):
        raise SystemExit(f"there is no database to copy from: set {SETTINGS_PREFIX}url")
    for name, summary in sync_tables(spark, store, options.copies).items():
        print(json.dumps({"table": name, **asdict(summary)}))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    store = Store.open(
        spark, options.store, options.invoice_history, options.receipt_history
    )
    if database := Database.from_settings(spark):
        db_identifiers = (
            options.invoice_table,
            options.receipt_table,
            options.date_column,
        )
        store = with_database_tables(store, spark, database, *db_identifiers)
    options.action(spark, store, options)

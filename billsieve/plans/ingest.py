"""Ingest the invoice and receipt inboxes into the stored tables.

The target table is the single source of truth for what has been loaded, and each load updates it in one atomic write.
Loads are idempotent: rerunning after an interruption at any point neither loses nor duplicates a file.

Load metrics are observed during the write, so they need no extra Spark job or scan.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from billsieve.functions.sql import aliased_columns
from billsieve.operators import documents, exports, loading
from billsieve.operators.skew import (
    Lookup,
    looks_small,
    build_row_size_expr,
    compute_task_count,
    ensure_parallelism,
)
from billsieve.plans.journal import Journal
from billsieve.rules import INVOICE_GLOB
from billsieve.schemas import DELIVERY_KEY
from billsieve.sources.inbox import archive_files, read_inbox
from billsieve.sources.store import Store
from billsieve.sources.tables import ParquetTable, Table
from billsieve.storage import (
    materialize,
    materialize_with_metrics,
    write_with_metrics,
    get_shared_folder,
)

# Target size of the input text that each task parses and writes.
_TEXT_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class LoadSummary:
    """Metrics for one load. `files_seen` includes skipped, rejected and empty files."""

    files_seen: int = 0
    files_with_rejects: int = 0
    files_loaded: int = 0
    rows_loaded: int = 0


class _Screened(NamedTuple):
    """Materialized inbox validation results: the deliveries, each with a `usable_rows` count, and their filenames."""

    deliveries: DataFrame
    names: Lookup
    files_with_rejects: int

    @classmethod
    def of(cls, deliveries_df: DataFrame) -> "_Screened":
        size_expr = (
            f"nvl(sum({build_row_size_expr(deliveries_df.select('filename'))}), 0)"
        )
        deliveries_df, metrics = materialize_with_metrics(
            deliveries_df, files="count(*)", size=size_expr, bad="count_if(has_rejects)"
        )
        return cls(
            deliveries_df,
            Lookup(deliveries_df.select("filename"), metrics["files"], metrics["size"]),
            metrics["bad"],
        )

    def taken_in(self, table: Table) -> DataFrame:
        """Return this inbox's filenames that are already loaded into `table`, possibly with a few other loaded ones."""
        filenames_df = table.file_names(self.names)
        return (
            filenames_df
            if looks_small(filenames_df)
            else materialize(self.names.restrict(filenames_df))
        )

    def carry_out(
        self,
        load: Callable[[], dict],
        rejects_df: DataFrame,
        quarantine_table: ParquetTable,
        log_table: ParquetTable,
    ) -> LoadSummary:
        """Run `load` and quarantine the rejects concurrently, then log a summary with the metrics `load` returns.

        The quarantine table is not read if there are no rejects.
        """
        quarantine_tasks = (
            [partial(quarantine_table.append_missing, rejects_df, self.names)]
            if self.files_with_rejects
            else []
        )
        metrics = run_concurrently(rejects_df.sparkSession, load, *quarantine_tasks)[0]
        summary = LoadSummary(
            self.names.count,
            self.files_with_rejects,
            metrics["files"],
            metrics["rows"] or 0,
        )
        log_table.append_record(**asdict(summary), finished_at=datetime.now(UTC))
        return summary


def _require_replaceable(table: Table) -> ParquetTable:
    if not isinstance(table, ParquetTable):
        raise TypeError("only Parquet tables can have rows replaced")
    return table


def _load_invoices(
    files_df: DataFrame, store: Store, glob: str, load: Callable[[_Screened], dict]
) -> LoadSummary:
    """Parse each invoice file once, pass the deliveries to `load` and quarantine the rejected ones."""
    parsed_df = documents.parse(
        ensure_parallelism(documents.filter_invoice_files(files_df, glob))
    ).drop("document", "sections")
    validation_cols = aliased_columns(
        has_rejects="reject_reason IS NOT NULL",
        usable_rows=f"IF({loading.IS_LOADABLE}, size(items), 0)",
    )
    inbox = run_with_register_update(
        store.invoice_lines,
        partial(_Screened.of, parsed_df.select("*", *validation_cols)),
    )
    rejects_df = documents.get_rejects(inbox.deliveries.filter("has_rejects"))
    return inbox.carry_out(
        partial(load, inbox), rejects_df, store.invoice_quarantine, store.invoice_loads
    )


def _write_lines(
    deliveries_df: DataFrame, write: Callable[[DataFrame], object]
) -> dict:
    return write_with_metrics(
        deliveries_df,
        lambda df: write(documents.extract_lines(df)),
        files="count(*)",
        rows="sum(size(items))",
    )[1]


def ingest_invoices(
    files_df: DataFrame,
    store: Store,
    glob: str = INVOICE_GLOB,
    journal: Journal | None = None,
) -> LoadSummary:
    """Append the lines of each invoice file whose name is not yet loaded, and quarantine rejected files."""

    def load(inbox: _Screened) -> dict:
        loaded_filenames_df = inbox.taken_in(store.invoice_lines)
        if journal:
            journal.enter(
                inbox.deliveries,
                inbox.names.count,
                loading.get_first_usable_deliveries(
                    inbox.deliveries, loaded_filenames_df
                ),
            )
        return _write_lines(
            loading.get_new_deliveries(inbox.deliveries, loaded_filenames_df),
            store.invoice_lines.append,
        )

    return _load_invoices(files_df, store, glob, load)


def reload_invoices(
    files_df: DataFrame, store: Store, glob: str = INVOICE_GLOB
) -> LoadSummary:
    """Like `ingest_invoices`, but upsert by filename: the latest valid delivery replaces the file's stored lines."""
    table = _require_replaceable(store.invoice_lines)

    def load(inbox: _Screened) -> dict:
        upsert = partial(table.replace, keys=inbox.deliveries.filter("usable_rows > 0"))
        return _write_lines(loading.get_latest_deliveries(inbox.deliveries), upsert)

    return _load_invoices(files_df, store, glob, load)


def _load_exports(
    exports_df: DataFrame, store: Store, load: Callable[[_Screened, DataFrame], dict]
) -> LoadSummary:
    """Validate each export row once, pass the deliveries and rows to `load` and quarantine the invalid rows."""
    validated_df = materialize(exports.validate(exports_df))
    validation_cols = aliased_columns(
        has_rejects="count(reason) > 0", usable_rows="count_if(reason IS NULL)"
    )
    inbox = _Screened.of(validated_df.groupBy(*DELIVERY_KEY).agg(*validation_cols))
    rejects_df = exports.rejects(validated_df)
    return inbox.carry_out(
        partial(load, inbox, validated_df),
        rejects_df,
        store.receipt_quarantine,
        store.receipt_loads,
    )


def load_receipts(
    exports_df: DataFrame, store: Store, journal: Journal | None = None
) -> LoadSummary:
    """Append the valid rows of each export whose filename is not yet loaded, and quarantine invalid rows."""

    def load(inbox: _Screened, validated_df: DataFrame) -> dict:
        new_deliveries_df = loading.get_first_usable_deliveries(
            inbox.deliveries, inbox.taken_in(store.po_receipts)
        )
        size_expr = f"nvl(sum({build_row_size_expr(new_deliveries_df)}), 0)"
        new_deliveries_df, metrics = materialize_with_metrics(
            new_deliveries_df, files="count(*)", rows="sum(rows_loaded)", size=size_expr
        )
        if journal:
            journal.enter(inbox.deliveries, inbox.names.count, new_deliveries_df)
        delivery_lookup = Lookup(
            new_deliveries_df.select(*DELIVERY_KEY), metrics["files"], metrics["size"]
        )
        store.po_receipts.append(
            delivery_lookup.restrict(exports.filter_valid(validated_df))
        )
        return metrics

    return _load_exports(exports_df, store, load)


def upsert_receipts(exports_df: DataFrame, store: Store) -> LoadSummary:
    """Upsert exports into the receipts table, replacing each order line's stored rows with its latest version."""
    table = _require_replaceable(store.po_receipts)

    def load(_: _Screened, validated_df: DataFrame) -> dict:
        written_df = table.replace(
            exports.get_latest_receipts(validated_df),
            keys=exports.filter_valid(validated_df),
        )
        # Any subset of a file's rows may survive deduplication, and Spark cannot observe a distinct count.
        return (
            written_df.agg(
                *aliased_columns(files="count(DISTINCT filename)", rows="count(*)")
            )
            .first()
            .asDict()
        )

    return _load_exports(exports_df, store, load)


def ingest_and_archive(
    files_df: DataFrame,
    store: Store,
    inbox_path: str,
    archive_path: str,
    glob: str = INVOICE_GLOB,
    journal: Journal | None = None,
) -> LoadSummary:
    """Load files read from `inbox_path`, and move all of them to `archive_path` only after the load succeeds."""
    # The inbox can change at any time, so the load and the move must use the same snapshot.
    files_df, metrics = materialize_with_metrics(
        files_df, size="nvl(sum(size_bytes), 0)"
    )
    # Small inputs are read by many tasks. Coalesce so that each does not write its own tiny output file.
    files_df = files_df.coalesce(
        compute_task_count(files_df.sparkSession, metrics["size"], _TEXT_BYTES_PER_TASK)
    )
    summary = ingest_invoices(files_df, store, glob, journal)
    archive_files(files_df, inbox_path, archive_path)
    return summary


def drain_inbox(
    spark: SparkSession,
    inbox_path: str,
    archive_path: str,
    store: Store,
    glob: str = INVOICE_GLOB,
) -> LoadSummary:
    """Load the invoice files in a folder and archive each, whether it was loaded, skipped, rejected or empty."""
    return ingest_and_archive(
        read_inbox(spark, inbox_path, glob), store, inbox_path, archive_path, glob
    )


def run_concurrently[T](spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run tasks that write to different tables in parallel threads to improve cluster utilization."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def run_with_register_update[T](table: Table, task: Callable[[], T]) -> T:
    """Run `task` while concurrently refreshing the table's register, if it has one."""
    return (
        run_concurrently(table.spark, task, table.register)[0]
        if isinstance(table, ParquetTable)
        else task()
    )

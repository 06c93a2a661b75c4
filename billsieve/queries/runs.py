"""Queries that run the pipeline end to end, write its report and record its results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsieve.operators import documents, schedule
from billsieve.operators.reconcile import find_discrepancies
from billsieve.plans import journal, ledger, run
from billsieve.queries import INBOX_AS_OF, STORED_AS_OF, create_scratch_store
from billsieve.sources import report_files
from billsieve.sources.dataset import Dataset
from billsieve.storage import create_scratch_folder


def _get_inboxes(dataset: Dataset) -> run.Inboxes:
    return run.Inboxes(
        invoices=dataset.path("edi_files"), receipts=dataset.path("receipt_exports")
    )


def _run_and_read_report(
    spark: SparkSession, folder: str, as_of: date, month_end: bool
) -> DataFrame:
    dataset = Dataset(spark, folder)
    outcome = run.run(
        spark, _get_inboxes(dataset), create_scratch_store(dataset), as_of, month_end
    )
    return report_files.read_report(spark, outcome.report)


def daily_run(spark: SparkSession, folder: str, as_of: date = INBOX_AS_OF) -> DataFrame:
    """Load both inboxes, reconcile the latest day, record the outcome and return the written report."""
    return _run_and_read_report(spark, folder, as_of, month_end=False)


def month_end_run(
    spark: SparkSession, folder: str, as_of: date = INBOX_AS_OF
) -> DataFrame:
    """Load both inboxes, reconcile since the first of last month, record the outcome and return the report."""
    return _run_and_read_report(spark, folder, as_of, month_end=True)


def findings_report(
    spark: SparkSession,
    folder: str,
    as_of: date = STORED_AS_OF,
    save_to: str | None = None,
) -> DataFrame:
    """Write the month-end findings report for accounts payable and return it with row numbers."""
    dataset = Dataset(spark, folder)
    path = save_to or f"{create_scratch_folder(spark, 'report')}/findings"
    report_files.write_report(
        find_discrepancies(
            dataset.invoice_lines, dataset.po_receipts, as_of, month_end=True
        ),
        path,
    )
    return report_files.read_numbered_report(spark, path)


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file counts, finding count and status of each scheduled run."""
    dataset = Dataset(spark, folder)
    files = documents.filter_invoice_files(dataset.edi_files)
    return schedule.replay_runs(
        dataset.run_schedule,
        files,
        dataset.receipt_exports,
        dataset.invoice_lines,
        dataset.po_receipts,
    )


def findings_ledger_merge(
    spark: SparkSession,
    folder: str,
    before: date = STORED_AS_OF,
    after: date = INBOX_AS_OF,
) -> DataFrame:
    """Load both inboxes and return the ledger with each finding marked new, changed, unchanged or resolved."""
    dataset = Dataset(spark, folder)
    store = create_scratch_store(dataset)
    ledger.update_ledger(store, before)
    run.load_inboxes(spark, _get_inboxes(dataset), store, journal.open_journals(store))
    return ledger.update_ledger(store, after).drop("as_of")

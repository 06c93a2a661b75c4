"""Queries that load the inboxes into the stored tables or preview a load as a dry run."""

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions import money
from billsieve.operators import audit, documents, exports, loading, patterns
from billsieve.plans import history, ingest
from billsieve.queries import create_scratch_store
from billsieve.sources.dataset import Dataset
from billsieve.storage import create_scratch_folder


def ingest_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the invoice inbox, deduplicating files by name, and read back the appended lines."""
    dataset = Dataset(spark, folder)
    store = create_scratch_store(dataset)
    ingest.ingest_invoices(dataset.edi_files, store)
    return store.invoice_lines.read_written()


def load_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the receipts inbox, deduplicating files by name, and read back the appended rows."""
    dataset = Dataset(spark, folder)
    store = create_scratch_store(dataset)
    ingest.load_receipts(dataset.receipt_exports, store)
    return store.po_receipts.read_written()


def receipt_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected export row with its first unparseable field and that field's value."""
    return exports.rejects(exports.validate(Dataset(spark, folder).receipt_exports))


def reload_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each file's stored lines with its latest valid delivery and return the full invoice table."""
    dataset = Dataset(spark, folder)
    store = create_scratch_store(dataset)
    ingest.reload_invoices(dataset.edi_files, store)
    return store.invoice_lines.read()


def receipts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert restated order lines and return the full receipts table."""
    dataset = Dataset(spark, folder)
    store = create_scratch_store(dataset)
    ingest.upsert_receipts(dataset.receipt_exports, store)
    return store.po_receipts.read()


def partition_invoice_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the invoice history partitioned by month and return monthly control totals from the written data."""
    partitioned_df = history.partition_by_month(
        Dataset(spark, folder).invoice_lines, create_scratch_folder(spark, "history")
    )
    return money.cast_amounts_to_double(audit.compute_monthly_totals(partitioned_df))


def file_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invoice files in the inbox, including those that ingestion would skip or reject."""
    return loading.count_files(
        documents.filter_invoice_files(Dataset(spark, folder).edi_files)
    )


def new_files_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered invoice files whose exact name has not been loaded yet."""
    dataset = Dataset(spark, folder)
    return loading.filter_new_files(
        documents.filter_invoice_files(dataset.edi_files), dataset.invoice_lines
    )


def new_files_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored lines matching each delivered file name, treating `_` and `%` as LIKE wildcards."""
    dataset = Dataset(spark, folder)
    return patterns.match_files_by_pattern(
        documents.filter_invoice_files(dataset.edi_files), dataset.invoice_lines
    )


def lines_for_file_pattern(
    spark: SparkSession, folder: str, pattern: str = "810_%_r.txt"
) -> DataFrame:
    """Count the stored lines whose file name is LIKE `pattern`. The default matches re-sent files."""
    return patterns.count_lines_matching_pattern(
        Dataset(spark, folder).invoice_lines, pattern
    )


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the load and report whether each delivery would be loaded, skipped, rejected or ignored."""
    dataset = Dataset(spark, folder)
    return loading.classify_deliveries(dataset.edi_files, dataset.invoice_lines)


def resent_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare re-sent files with their stored lines and classify each as unchanged, partially loaded or changed."""
    dataset = Dataset(spark, folder)
    return loading.compare_resent_files(
        documents.filter_invoice_files(dataset.edi_files), dataset.invoice_lines
    )

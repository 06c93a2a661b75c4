"""Streaming ingestion of invoices and receipts, with incremental updates to the findings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billsieve import schemas
from billsieve.functions.sql import union_by_name
from billsieve.operators import documents
from billsieve.operators.skew import Lookup
from billsieve.plans import ingest
from billsieve.plans.order_sums import compute_month_end_findings
from billsieve.rules import DEFAULT_RULES, INVOICE_GLOB, Rules
from billsieve.sources.inbox import stream_inbox
from billsieve.sources.store import Store
from billsieve.storage import materialize, read_text_file, write_text_file
from billsieve.streaming.feeds import start, was_interrupted


def start_ingest(
    files: DataFrame,
    store: Store,
    checkpoint: str,
    trigger_interval: str | None = None,
    glob: str = INVOICE_GLOB,
) -> StreamingQuery:
    """Ingest a stream of deliveries, deduplicating by filename against the invoice table, not streaming state."""
    return start(
        files,
        lambda batch_df: ingest.ingest_invoices(batch_df, store, glob),
        checkpoint,
        trigger_interval,
    )


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    archive: str,
    store: Store,
    checkpoint: str,
    trigger_interval: str | None = None,
    glob: str = INVOICE_GLOB,
) -> StreamingQuery:
    """Ingest files as they arrive in `inbox` and move them to `archive`, including those with duplicate filenames."""
    files = stream_inbox(spark, inbox, f"{checkpoint}/listings", glob)

    def process_batch(batch_df: DataFrame) -> None:
        ingest.ingest_and_archive(batch_df, store, inbox, archive, glob)

    # Without `trigger_interval` Spark runs a single batch. Replay any interrupted one first so new files still load.
    if not trigger_interval and was_interrupted(spark, checkpoint):
        start(files, process_batch, checkpoint).awaitTermination()
    return start(files, process_batch, checkpoint, trigger_interval)


def start_reconcile(
    files: DataFrame,
    export_rows: DataFrame,
    store: Store,
    as_of: date,
    checkpoint: str,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Ingest both streams and keep `store.findings` equal to the month-end findings over all ingested rows.

    A finding depends only on the rows of its own order, so each batch recomputes just the orders it references, from
    their stored aggregates (see `plans.order_sums`). The orders come from the batch rather than the appended rows: a
    batch replayed after an interruption appends nothing, but its findings may not have been written yet.

    All findings are computed on the first run, and recomputed when the job restarts with a different date or rules.
    """
    spark = files.sparkSession

    def process_batch(batch_df: DataFrame) -> None:
        # Filters are not pushed down to the sources, so each use of the batch would rescan all columns of both streams.
        batch_df = materialize(batch_df)
        new_files = batch_df.filter("row_no IS NULL").select(*schemas.EDI_FILES.names)
        new_exports = batch_df.filter("row_no IS NOT NULL").select(
            *schemas.RECEIPT_EXPORTS.names
        )
        ingest.run_concurrently(
            spark,
            lambda: ingest.ingest_invoices(new_files, store),
            lambda: ingest.load_receipts(new_exports, store),
        )
        invoiced_orders = (
            documents.extract_headers(new_files).filter("is_last").select("po_number")
        )
        orders = Lookup.of(
            invoiced_orders.union(new_exports.select("po_number")).dropna().distinct()
        )
        store.findings.replace(
            compute_month_end_findings(spark, store, as_of, rules, orders),
            keys=orders.stored,
        )

    run_config = f"{as_of} {rules}"
    run_config_path = f"{store.findings.path}/basis.txt"
    if read_text_file(spark, run_config_path) != run_config:
        write_text_file(spark, run_config_path, "")
        store.findings.overwrite(compute_month_end_findings(spark, store, as_of, rules))
        # Register the stored receipts up front so that no batch has to scan them.
        store.po_receipts.file_names()
        write_text_file(spark, run_config_path, run_config)

    return start(
        union_by_name(documents.filter_invoice_files(files), export_rows),
        process_batch,
        checkpoint,
        trigger_interval,
    )

"""Queries for the intermediate steps and final results of reconciling the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions import money
from billsieve.functions.sql import literal
from billsieve.operators import discrepancies, matching, reconcile, rollups
from billsieve.queries import STORED_AS_OF
from billsieve.rules import Label
from billsieve.schemas import PAIR_KEY
from billsieve.sources import pruning
from billsieve.sources.dataset import Dataset


def read_stored_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored invoice lines and receipts."""
    return invoice_table_scan(spark, folder), receipts_table_scan(spark, folder)


def month_end_pairs(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Return the invoice-receipt pairs in the month-end window, with exact amounts."""
    return reconcile.build_month_end_pairs(*read_stored_tables(spark, folder), as_of)


def month_end_discrepancies(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Return the pairs reported as discrepancies in the month-end window, with exact amounts."""
    return reconcile.find_month_end_discrepancies(
        *read_stored_tables(spark, folder), as_of
    )


def invoice_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored invoice lines with their declared schema."""
    return Dataset(spark, folder).invoice_lines


def receipts_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored receipts with their declared schema."""
    return Dataset(spark, folder).po_receipts


def eligible_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice lines eligible for reconciliation, regardless of date."""
    return rollups.filter_eligible_invoices(invoice_table_scan(spark, folder))


def eligible_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipts eligible for reconciliation."""
    return rollups.filter_eligible_receipts(receipts_table_scan(spark, folder))


def month_end_window(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the eligible invoice lines since the first day of the previous month."""
    return rollups.filter_month_end_window(eligible_invoices(spark, folder), as_of)


def daily_window(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the eligible invoice lines in the daily lookback window."""
    return rollups.filter_daily_window(eligible_invoices(spark, folder), as_of)


def _get_latest_receipt_date(spark: SparkSession, folder: str) -> pruning.ColumnMax:
    dataset = Dataset(spark, folder)
    return pruning.get_column_max(
        dataset.po_receipts, "receipt_date", [dataset.path("po_receipts")]
    )


def latest_receipt_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest receipt date, using file footer statistics."""
    return _get_latest_receipt_date(spark, folder).query


def latest_day_only(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the lines for the daily check: those in the lookback window invoiced on the latest receipt date."""
    return rollups.filter_by_day(
        daily_window(spark, folder, as_of),
        _get_latest_receipt_date(spark, folder).value,
    )


def invoice_rollup(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Aggregate the invoice lines in the month-end window by order, SKU, date and unit."""
    return money.cast_amounts_to_double(
        rollups.with_mean_price(
            rollups.aggregate_invoices(month_end_window(spark, folder, as_of))
        )
    )


def receipts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the receipts by order, status, SKU, date and unit."""
    return money.cast_amounts_to_double(
        rollups.with_mean_price(
            rollups.aggregate_receipts(receipts_table_scan(spark, folder))
        )
    )


def order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order and source file across the full invoice history."""
    return reconcile.order_files(invoice_table_scan(spark, folder))


def files_per_po(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each order's source files across the full invoice history into a list."""
    return reconcile.files_per_order(order_files(spark, folder))


def match_receipts(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Join each invoice group to its order's receipt groups with the same SKU or a deleted SKU."""
    invoice_cols = ("edi_qty", "edi_unit_price", "edi_total", "edi_lines")
    receipt_cols = (
        "po_uom_quantity",
        "po_qty",
        "po_received",
        "po_remaining",
        "po_rev_qty",
        "po_unit_price",
    )
    pairs_df = money.cast_amounts_to_double(
        matching.with_variance(month_end_pairs(spark, folder, as_of))
    )
    return pairs_df.select(
        *PAIR_KEY,
        "matched",
        *invoice_cols,
        *receipt_cols,
        "po_real_total",
        "diff",
        "diff_pct",
    )


def amount_variance(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return both amounts and their difference for each matched pair, whether or not it is reported."""
    matched_df = match_receipts(spark, folder, as_of).filter("matched")
    return matched_df.select(
        *PAIR_KEY, "edi_total", "po_real_total", "diff", "diff_pct"
    )


def discrepancy_gate(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the pairs with a quantity, price, presence or status mismatch, and the checks they fail."""
    flagged_df = discrepancies.apply_gate(month_end_pairs(spark, folder, as_of), as_of)
    return flagged_df.select(
        *PAIR_KEY, *discrepancies.build_gate_conditions(literal(as_of))
    )


def classify_findings(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Assign each pair its first matching label, or an empty string, before filtering for discrepancies."""
    return discrepancies.classify(month_end_pairs(spark, folder, as_of)).select(
        *PAIR_KEY, "finding"
    )


def labelled_findings(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the labelled pairs that match the discrepancy filter, identified by their full key."""
    return month_end_discrepancies(spark, folder, as_of).select(*PAIR_KEY, "finding")


def attach_source_files(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Join `labelled_findings` to each order's source files for traceability."""
    return reconcile.attach_source_files(
        labelled_findings(spark, folder, as_of), files_per_po(spark, folder)
    )


def recon_zero_denominators(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the matched pairs whose ratios have a zero denominator, and whether they are still reported."""
    zero_denominator_df = money.cast_amounts_to_double(
        discrepancies.find_zero_denominators(
            month_end_pairs(spark, folder, as_of), as_of
        )
    )
    return zero_denominator_df.select(
        *PAIR_KEY,
        "edi_total",
        "po_real_total",
        "zero_invoice",
        "zero_receipt",
        "reported",
    )


def reconcile_month_end(
    spark: SparkSession, folder: str, as_of: date | None = STORED_AS_OF
) -> DataFrame:
    """Return findings for invoices since the first day of the previous month. If `as_of` is None, use today."""
    return reconcile.find_discrepancies(
        *read_stored_tables(spark, folder), as_of, month_end=True
    ).ordered()


def reconcile_daily(
    spark: SparkSession, folder: str, as_of: date | None = STORED_AS_OF
) -> DataFrame:
    """Return findings for invoices dated on the latest receipt day. If `as_of` is None, use today."""
    latest_day = _get_latest_receipt_date(spark, folder).value
    return reconcile.find_discrepancies(
        *read_stored_tables(spark, folder), as_of, latest_day=latest_day
    ).ordered()


def reconcile_fold_keys(
    spark: SparkSession, folder: str, as_of: date | None = STORED_AS_OF
) -> DataFrame:
    """Return month-end findings, ignoring case and trailing spaces in keys and codes."""
    return reconcile.find_discrepancies(
        *read_stored_tables(spark, folder), as_of, month_end=True, fold_keys=True
    ).ordered()


def daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill daily findings for each past receipt date, using only the receipts up to that date."""
    findings_df = money.cast_amounts_to_double(
        reconcile.backfill_daily(*read_stored_tables(spark, folder))
    )
    return findings_df.select(
        *PAIR_KEY, "finding", "edi_total", "po_real_total", "diff"
    )


def get_findings_by_label(
    spark: SparkSession, folder: str, label: Label, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return month-end findings with the given label."""
    return reconcile_month_end(spark, folder, as_of).filter(
        f"finding = {literal(label)}"
    )


def finding_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end invoices that have no receipt after the grace period."""
    return get_findings_by_label(spark, folder, Label.NOT_FOUND)


def finding_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end invoices for cancelled order lines."""
    return get_findings_by_label(spark, folder, Label.CANCELLED)


def finding_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end discrepancies where an order line was billed on multiple lines on the same day."""
    return get_findings_by_label(spark, folder, Label.DUPLICATE)


def finding_shortage(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end invoices for fewer units than were ordered."""
    return get_findings_by_label(spark, folder, Label.SHORTAGE)


def finding_overage(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end invoices for more units than were ordered."""
    return get_findings_by_label(spark, folder, Label.OVERAGE)


def finding_price_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end invoices whose amount differs from the ordered amount by at least the tolerance."""
    return get_findings_by_label(spark, folder, Label.PRICE_DIFFERENCE)


def finding_negative_remaining(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end invoices for order lines whose received quantity exceeds the ordered quantity."""
    return get_findings_by_label(spark, folder, Label.NEGATIVE_REMAINING)


def finding_deleted_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end invoices matched to an order line whose SKU was deleted from the catalogue."""
    return get_findings_by_label(spark, folder, Label.DELETED_SKU)

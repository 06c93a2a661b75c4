"""Control queries over the full stored history that detect issues the per-date reconciliation cannot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions import money
from billsieve.operators import (
    audit,
    balances,
    duplicates,
    graphs,
    prices,
    rollups,
    settlement,
    similarity,
)
from billsieve.queries import STORED_AS_OF
from billsieve.queries.reconciliation import month_end_window, read_stored_tables
from billsieve.sources.dataset import Dataset

CLOSING_DATES = (date(2019, 11, 30), date(2019, 12, 31), date(2020, 1, 31))


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a summary of the files loaded into each stored table."""
    return audit.summarize_loaded_files(*read_stored_tables(spark, folder))


def stored_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values, duplicates and inconsistencies in the stored tables."""
    return audit.count_quality_violations(*read_stored_tables(spark, folder))


def audit_sample(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Draw a deterministic sample of the month's invoice groups, with probability proportional to amount."""
    return money.cast_amounts_to_double(
        audit.sample_monetary_units(
            rollups.aggregate_invoices(month_end_window(spark, folder, as_of))
        )
    )


def three_way_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ordered, received and billed units per order and SKU."""
    return money.cast_amounts_to_double(
        balances.compute_three_way_balance(*read_stored_tables(spark, folder))
    )


def received_not_invoiced(
    spark: SparkSession, folder: str, closing_dates: Sequence[date] = CLOSING_DATES
) -> DataFrame:
    """Compute the goods received not invoiced (GRNI) accrual at each closing date."""
    return money.cast_amounts_to_double(
        balances.find_uninvoiced_receipts(
            *read_stored_tables(spark, folder), closing_dates
        )
    )


def double_billing_across_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines billed again on another date in excess of the ordered quantity."""
    return balances.find_double_billing(*read_stored_tables(spark, folder))


def fifo_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate billed units to received units in FIFO order."""
    return balances.allocate_fifo(*read_stored_tables(spark, folder))


def split_billing_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match sets of invoices and credit memos to the sets of receipts they settle, including standing orders."""
    dataset = Dataset(spark, folder)
    lines_df = dataset.invoice_lines.union(dataset.instalment_lines)
    receipts_df = dataset.po_receipts.union(dataset.instalment_receipts)
    return settlement.match_split_billing(lines_df, receipts_df)


def duplicate_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored invoice files whose lines exactly duplicate those of another file."""
    return duplicates.find_identical_files(Dataset(spark, folder).invoice_lines)


def near_duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stored invoice files that bill nearly the same items."""
    return similarity.find_near_duplicates(Dataset(spark, folder).invoice_lines)


def linked_order_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of orders linked by shared invoice numbers."""
    return graphs.cluster_linked_orders(Dataset(spark, folder).invoice_lines)


def sku_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's prevailing billed prices with their effective date ranges."""
    return money.cast_amounts_to_double(
        prices.build_price_history(Dataset(spark, folder).invoice_lines)
    )


def price_against_last_receipt(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Compare the month's invoice prices with each SKU's latest receipt price across all orders."""
    invoice_groups_df = rollups.aggregate_invoices(
        month_end_window(spark, folder, as_of)
    )
    return prices.compare_to_latest_receipt(
        invoice_groups_df, Dataset(spark, folder).po_receipts
    )


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines whose unit price is at least twice, or at most half, the median for their SKU."""
    return prices.find_outliers(Dataset(spark, folder).invoice_lines)

"""Queries that summarise and explain the month-end findings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions import money
from billsieve.operators import analysis, assignment, typos
from billsieve.queries import STORED_AS_OF
from billsieve.queries.reconciliation import (
    month_end_discrepancies,
    month_end_pairs,
    read_stored_tables,
)
from billsieve.schemas import PAIR_KEY
from billsieve.sources.dataset import Dataset


def findings_summary(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Aggregate finding counts and amounts by date and label, with subtotals and a grand total."""
    return money.cast_amounts_to_double(
        analysis.summarize_findings(month_end_discrepancies(spark, folder, as_of))
    )


def top_variance_orders(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the top 20 orders to review for each label, ranked by financial exposure."""
    return money.cast_amounts_to_double(
        analysis.get_top_orders(month_end_discrepancies(spark, folder, as_of))
    )


def tolerance_sweep(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Compare findings across a range of price tolerances."""
    return money.cast_amounts_to_double(
        analysis.sweep_price_tolerances(month_end_pairs(spark, folder, as_of), as_of)
    )


def not_found_causes(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return unmatched invoices with their root cause and age."""
    receipts_df = Dataset(spark, folder).po_receipts
    return money.cast_amounts_to_double(
        analysis.diagnose_unmatched_invoices(
            month_end_pairs(spark, folder, as_of), receipts_df, as_of
        )
    )


def match_fanout(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return invoice groups that join to multiple receipt groups, with the amount duplicated in the report."""
    return money.cast_amounts_to_double(
        analysis.measure_join_fanout(month_end_pairs(spark, folder, as_of), as_of)
    )


def variance_split(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Split each matched finding's difference into quantity variance and price variance."""
    variance_df = money.cast_amounts_to_double(
        analysis.split_variance(month_end_discrepancies(spark, folder, as_of))
    )
    return variance_df.select(
        *PAIR_KEY,
        "finding",
        "diff",
        "excess_units",
        "quantity_variance",
        "price_variance"
    )


def credit_memo_netting(
    spark: SparkSession, folder: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Compute overbilling per order and SKU, net of credit memos."""
    lines_df = Dataset(spark, folder).invoice_lines
    return money.cast_amounts_to_double(
        analysis.compute_net_overbilling(
            month_end_discrepancies(spark, folder, as_of), lines_df, as_of
        )
    )


def po_typo_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest likely typo corrections for order numbers that have no match in the receipts."""
    return typos.find_order_candidates(*read_stored_tables(spark, folder))


def deleted_sku_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Match deleted receipt lines to billed SKUs one-to-one by closest amount."""
    return money.cast_amounts_to_double(
        assignment.assign_deleted_skus(*read_stored_tables(spark, folder))
    )

"""Daily and month-end reconciliation of the invoice and receipt tables into sorted findings.

Only invoices have a date window. Receipts and file lists span the full history, so both are filtered to the due
orders at scan time, either by the order numbers directly or by a Bloom filter when there are many.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.functions import money
from billsieve.functions.sql import aliased_columns
from billsieve.operators import discrepancies, rollups
from billsieve.operators.matching import match_receipts
from billsieve.operators.skew import (
    Lookup,
    restrict,
    build_row_size_expr,
    salted_join,
    adaptive_skew_join,
)
from billsieve.rules import DEFAULT_RULES, Rules, today
from billsieve.schemas import FINDINGS
from billsieve.storage import materialize_with_metrics

# Date and order number are the primary sort keys. The rest break ties and let the sort spread a blanket order across tasks.
REPORT_ORDER = (
    "edi_date",
    "po_number",
    "sku",
    "edi_measure_unit",
    "po_date",
    "status",
    "po_measure_unit",
)

# File lists with at least this many files are attached to the findings only after sorting.
LONG_FILE_LIST_THRESHOLD = 200

# Long lists are sent to every task up to this total size. Above it, they are joined to the findings before the sort.
_LONG_LIST_BYTES = 64 * 2**20


class Findings(NamedTuple):
    """Findings that are cheap to store and sort: `rows` omits the long file lists, which `file_list` fills in."""

    rows: DataFrame
    file_list: Column

    def whole(self) -> DataFrame:
        """Return the findings in the `FINDINGS` schema, unsorted."""
        return self.rows.withColumn("filename", self.file_list)

    def ordered(self) -> DataFrame:
        """Return the findings in the `FINDINGS` schema, sorted in report order."""
        return sort_for_report(self.rows).withColumn("filename", self.file_list)


def get_due_orders(due_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> Lookup:
    """Return the distinct order numbers of the eligible lines in `due_lines`."""
    return Lookup.of(
        rollups.filter_eligible_invoices(due_lines, rules)
        .select("po_number")
        .dropna()
        .distinct()
    )


def build_month_end_pairs(
    lines: DataFrame, receipts: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the invoice-receipt pairs for the month-end check."""
    due_lines = rollups.filter_month_end_window(lines, as_of)
    return match_receipts(
        due_lines, get_due_orders(due_lines, rules).narrow(receipts), rules
    )


def find_month_end_discrepancies(
    lines: DataFrame, receipts: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return unsorted month-end findings for downstream analysis, with exact amounts and no file lists."""
    return discrepancies.get_reported_pairs(
        build_month_end_pairs(lines, receipts, as_of, rules), as_of, rules
    )


def find_discrepancies(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: date | None = None,
    month_end: bool = False,
    rules: Rules = DEFAULT_RULES,
    *,
    fold_keys: bool = False,
    list_files: bool = True,
    latest_day: str | None = None,
) -> Findings:
    """Find discrepancies between invoices and receipts. `as_of` defaults to today in UTC.

    The month-end check covers invoices since the first of the previous month. The daily check covers invoices
    dated on the latest receipt date, if that date is within the lookback window.

    - `fold_keys` ignores case and trailing spaces in keys and codes, as many databases do by default.
    - `list_files=False` leaves `filename` null, for histories in which an order has too many files to repeat
      on every row. `order_files` returns the same filenames as separate rows.
    - `latest_day` is the latest receipt date as an ISO string, if known without scanning the receipts.
    """
    as_of = as_of or today()
    if fold_keys:
        lines = rollups.fold_keys(lines)
        receipts = rollups.fold_keys(receipts)
        rules = rules.folded()
    if month_end:
        due_lines = rollups.filter_month_end_window(lines, as_of)
    elif latest_day:
        due_lines = rollups.filter_by_day(
            rollups.filter_daily_window(lines, as_of, rules), latest_day
        )
    else:
        due_lines = rollups.filter_latest_receipt_day(
            rollups.filter_daily_window(lines, as_of, rules), receipts
        )
    due_orders = get_due_orders(due_lines, rules)
    pairs = match_receipts(due_lines, due_orders.narrow(receipts), rules)
    return build_findings(
        pairs,
        due_orders.restrict(lines, order_files) if list_files else None,
        as_of,
        rules,
    )


def build_findings(
    pairs: DataFrame, files: DataFrame | None, as_of: date, rules: Rules = DEFAULT_RULES
) -> Findings:
    """Build findings from the reported pairs. `files` is the `order_files` output for their orders, or None to omit file lists."""
    reported = money.cast_amounts_to_double(
        discrepancies.get_reported_pairs(pairs, as_of, rules)
    )
    if files is not None:
        rows, file_list = _with_file_lists(reported, files_per_order(files))
    else:
        rows = reported.select("*", *aliased_columns(filename="string(NULL)"))
        file_list = F.col("filename")
    output_cols = (
        f"string({name}) AS {name}" if "_date" in name else name
        for name in FINDINGS.names
    )
    return Findings(rows.selectExpr(*output_cols), file_list)


def reconcile(lines: DataFrame, receipts: DataFrame, *args, **kwargs) -> DataFrame:
    """Run `find_discrepancies` and return a single unsorted DataFrame in the `FINDINGS` schema."""
    return find_discrepancies(lines, receipts, *args, **kwargs).whole()


def order_files(lines: DataFrame) -> DataFrame:
    """Return one row per order and invoice file across the full history."""
    return (
        lines.filter("po_number IS NOT NULL").select("po_number", "filename").distinct()
    )


def files_per_order(names: DataFrame) -> DataFrame:
    """Aggregate `order_files` rows into one sorted, comma-separated string per order.

    The report shows the full list in one cell, so this is the only place where an order's rows are collected.
    Its lines have already been reduced to distinct filenames, partitioned by order and filename.
    """
    agg_cols = aliased_columns(
        filename="array_join(sort_array(collect_list(filename)), ', ')",
        files="count(*)",
    )
    return names.groupBy("po_number").agg(*agg_cols)


def _with_file_lists(pairs: DataFrame, file_lists: DataFrame) -> Findings:
    is_long = f"files >= {LONG_FILE_LIST_THRESHOLD}"
    lists, metrics = materialize_with_metrics(
        file_lists, long=f"sum(IF({is_long}, {build_row_size_expr(file_lists)}, 0))"
    )
    long_list_bytes = metrics["long"] or 0
    file_list = F.col("filename")
    if long_list_bytes > _LONG_LIST_BYTES:
        return Findings(
            salted_join(pairs, lists, ["po_number"], is_long, ["sku", "edi_date"]).drop(
                "files"
            ),
            file_list,
        )
    if long_list_bytes:
        long_list_map = lists.filter(is_long).agg(
            F.map_from_entries(F.collect_list(F.struct("po_number", "filename")))
        )
        file_list = F.coalesce(
            file_list, F.try_element_at(long_list_map.scalar(), F.col("po_number"))
        )
    short_lists = lists.selectExpr(
        "po_number", f"IF({is_long}, NULL, filename) AS filename"
    )
    return Findings(adaptive_skew_join(pairs, short_lists, ["po_number"]), file_list)


def attach_source_files(pairs: DataFrame, file_lists: DataFrame) -> DataFrame:
    """Add each order's file list to its pairs as `filename`. Both inputs must come from the same invoice lines."""
    return _with_file_lists(pairs, file_lists).whole()


def sort_for_report(findings: DataFrame) -> DataFrame:
    """Sort findings by invoice date, then order number, ascending."""
    return findings.orderBy(*REPORT_ORDER)


def backfill_daily(
    lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill the daily findings for every receipt date, each as of the day after its grace period ended.

    An invoice group belongs to exactly one date, so all dates are processed in a single matching pass.
    """
    # Safe to broadcast: there is at most one row per calendar date.
    receipt_dates = F.broadcast(
        receipts.selectExpr("receipt_date AS invoice_date").distinct()
    )
    pairs = match_receipts(
        restrict(lines, receipt_dates), receipts, rules, hide_later_receipts=True
    )
    return discrepancies.get_reported_pairs(
        pairs, f"date_add(edi_date, {rules.grace_days + 1})", rules
    )

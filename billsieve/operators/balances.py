"""Cumulative ordered, received and billed units per order line, which the per-date rules do not cover.

Invoice lines and receipts are pre-aggregated per order line or per day before they are matched, so the size of a
window partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from billsieve.functions import money
from billsieve.functions.sql import case_when, literal, aliased_columns, union_by_name
from billsieve.operators.rollups import (
    filter_eligible_invoices,
    filter_eligible_receipts,
    with_exact_price,
)
from billsieve.operators.skew import build_key_set, restrict, adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import ORDER_LINE_KEY
from billsieve.storage import materialize

# Pack count times pack size. Cast to decimal because a few extreme rows would overflow a 64-bit sum and fail the job.
ORDERED_UNITS = "CAST(bigint(quantity) * uom_quantity AS DECIMAL(19, 0))"
RECEIVED_UNITS = "CAST(bigint(received) * uom_quantity AS DECIMAL(19, 0))"


def compute_three_way_balance(
    lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ordered, received and billed units, received and billed amounts, and billing state per order and SKU."""
    billed = with_exact_price(filter_eligible_invoices(lines, rules)).select(
        *ORDER_LINE_KEY,
        *aliased_columns(
            is_billed="true",
            billed_units="bigint(quantity)",
            billed_amount="quantity * price",
        ),
    )
    received = with_exact_price(
        filter_eligible_receipts(receipts, rules).filter("po_number IS NOT NULL")
    ).select(
        *ORDER_LINE_KEY,
        *aliased_columns(
            is_billed="false",
            ordered_units=f"IF(status = {literal(rules.cancelled_status)}, 0, {ORDERED_UNITS})",
            received_units=RECEIVED_UNITS,
            received_amount="received * price",
        ),
    )
    units = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("ordered_units", "received_units", "billed_units")
    }
    amounts = {
        name: money.round_to_cents(f"coalesce(sum({name}), 0)")
        for name in ("received_amount", "billed_amount")
    }
    state = case_when(
        [
            ("NO_RECEIPT", "bool_and(is_billed)"),
            ("NOT_BILLED", "NOT bool_or(is_billed)"),
            ("OVERBILLED", f"{units['billed_units']} > {units['received_units']}"),
            ("UNDERBILLED", f"{units['billed_units']} < {units['received_units']}"),
        ],
        otherwise="BALANCED",
    )
    bigint_units = {
        name: f"try_cast({total} AS BIGINT)" for name, total in units.items()
    }
    return (
        union_by_name(billed, received)
        .groupBy(*ORDER_LINE_KEY)
        .agg(*aliased_columns(**bigint_units, **amounts, state=state))
    )


def find_uninvoiced_receipts(
    lines: DataFrame,
    receipts: DataFrame,
    closing_dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return accruals for order lines that were received but not yet invoiced as of each closing date."""
    closing_dates_expr = f"array({', '.join(map(literal, closing_dates))})"
    first_invoice_dates = (
        filter_eligible_invoices(lines, rules)
        .groupBy(*ORDER_LINE_KEY)
        .agg(*aliased_columns(billed_on="min(invoice_date)"))
    )
    received_goods = filter_eligible_receipts(receipts, rules).filter(
        f"received > 0 AND po_number IS NOT NULL AND sku <> {literal(rules.deleted_sku)} "
        f"AND receipt_date <= {literal(max(closing_dates))}"
    )
    accrual_aggregates = aliased_columns(
        received="sum(received)",
        accrued_amount=f"coalesce({money.total('received')}, 0)",
        age_days="datediff(closing_date, min(receipt_date))",
    )
    return (
        adaptive_skew_join(received_goods, first_invoice_dates, ORDER_LINE_KEY, "left")
        .select("*", *aliased_columns(closing_date=f"explode({closing_dates_expr})"))
        .filter(
            "receipt_date <= closing_date AND (billed_on IS NULL OR billed_on > closing_date)"
        )
        .groupBy("closing_date", *ORDER_LINE_KEY)
        .agg(*accrual_aggregates)
    )


def find_double_billing(
    lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find order lines billed at the same quantity and price on multiple dates, with more billed than ordered."""
    billed_lines = (
        filter_eligible_invoices(lines, rules)
        .select(
            *ORDER_LINE_KEY,
            "invoice_date",
            "quantity",
            *aliased_columns(unit_price=money.to_price("unit_price")),
        )
        .filter("invoice_date IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL")
    )
    aggregates = aliased_columns(
        dates="count(DISTINCT invoice_date)",
        first_date="min(invoice_date)",
        last_date="max(invoice_date)",
        lines="count(*)",
    )
    duplicates = materialize(
        billed_lines.groupBy(*ORDER_LINE_KEY, "quantity", "unit_price")
        .agg(*aggregates)
        .filter("dates > 1")
    )
    billed = billed_lines.selectExpr(
        *ORDER_LINE_KEY, "quantity AS billed", "0L AS ordered"
    )
    ordered = receipts.selectExpr(
        *ORDER_LINE_KEY, "0 AS billed", f"{ORDERED_UNITS} AS ordered"
    )
    overbilled = (
        restrict(billed.union(ordered), build_key_set(duplicates, "po_number"))
        .groupBy(*ORDER_LINE_KEY)
        .agg(*aliased_columns(billed_units="sum(billed)", ordered_units="sum(ordered)"))
        .filter("billed_units > ordered_units")
        .select(
            *ORDER_LINE_KEY,
            "billed_units",
            *aliased_columns(ordered_units="try_cast(ordered_units AS BIGINT)"),
        )
    )
    return adaptive_skew_join(duplicates, overbilled, ORDER_LINE_KEY)


def allocate_fifo(
    lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each day's received units to each day's billed units in FIFO order.

    The daily running totals of both sides define interval boundaries. All units between two adjacent boundaries
    share an invoice date and a receipt date, so one sort replaces a cross join of the dates.
    Billed units with no matching receipt have a null `receipt_date`.
    """
    billed = filter_eligible_invoices(lines, rules).filter(
        "invoice_date IS NOT NULL AND quantity > 0"
    )
    received = receipts.filter(
        "receipt_date IS NOT NULL AND received > 0 AND uom_quantity > 0"
    )
    partition_clause = f"PARTITION BY {', '.join(ORDER_LINE_KEY)}"
    cumulative_window = (
        f"OVER ({partition_clause} ORDER BY day ROWS UNBOUNDED PRECEDING)"
    )
    lookahead_window = (
        f"OVER ({partition_clause} ORDER BY last_unit DESC RANGE UNBOUNDED PRECEDING)"
    )
    boundaries = (
        billed.select(
            *ORDER_LINE_KEY,
            *aliased_columns(day="invoice_date", billed="quantity", received="0"),
        )
        .unionByName(
            received.select(
                *ORDER_LINE_KEY,
                *aliased_columns(
                    day="receipt_date", billed="0", received=RECEIVED_UNITS
                ),
            )
        )
        .groupBy(*ORDER_LINE_KEY, "day")
        .agg(*aliased_columns(billed="sum(billed)", received="sum(received)"))
        .select(
            "*",
            *aliased_columns(
                billed_end=f"sum(billed) {cumulative_window}",
                received_end=f"sum(received) {cumulative_window}",
            ),
        )
        .selectExpr("*", "explode(array(true, false)) AS is_billed")
        .filter("IF(is_billed, billed, received) > 0")
        .selectExpr(
            *ORDER_LINE_KEY,
            "day",
            "is_billed",
            "IF(is_billed, billed_end, received_end) AS last_unit",
        )
    )
    interval_columns = aliased_columns(
        invoice_date=f"min(IF(is_billed, day, NULL)) {lookahead_window}",
        receipt_date=f"min(IF(is_billed, NULL, day)) {lookahead_window}",
        units=f"last_unit - lead(last_unit, 1, 0) OVER ({partition_clause} ORDER BY last_unit DESC)",
    )
    lag_days = "datediff(invoice_date, receipt_date)"
    return (
        boundaries.select(*ORDER_LINE_KEY, *interval_columns)
        .filter("invoice_date IS NOT NULL AND units > 0")
        .select(
            *ORDER_LINE_KEY,
            "invoice_date",
            "receipt_date",
            *aliased_columns(units="bigint(units)", lag_days=lag_days),
        )
    )

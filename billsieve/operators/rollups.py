"""Filters that select stored rows for reconciliation, and their per-group aggregations."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions import money, text
from billsieve.functions.sql import literal, aliased_columns
from billsieve.rules import DEFAULT_RULES, Rules, month_end_start
from billsieve.schemas import INVOICE_GROUP_KEY, RECEIPT_GROUP_KEY

_FOLDED_COLUMNS = ("po_number", "sku", "measure_unit", "doc_type", "status")

_MEAN_PRICE_PARTS = {
    "price_sum": money.to_amount("sum(price)"),
    "price_count": "count(price)",
}
_TOTAL_COLUMNS = ("total", "real_total")


def filter_eligible_invoices(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep regular invoice lines, except for the uncoded SKU, the excluded order and nulls in these columns."""
    return lines.filter(
        f"doc_type = {literal(rules.invoice_type)} AND sku <> {literal(rules.uncoded_sku)} "
        f"AND NOT {text.equals_ignore_case('po_number', rules.excluded_order)}"
    )


def filter_eligible_credits(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep credit memo lines that meet the same eligibility rules as invoices."""
    return filter_eligible_invoices(
        lines, replace(rules, invoice_type=rules.credit_type)
    )


def filter_eligible_receipts(
    receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep receipts with a coded SKU, regardless of date."""
    return receipts.filter(f"sku <> {literal(rules.uncoded_sku)}")


def filter_month_end_window(lines: DataFrame, as_of: date) -> DataFrame:
    """Keep lines dated on or after the first day of the month before `as_of`, including post-dated lines."""
    return lines.filter(f"invoice_date >= {literal(month_end_start(as_of))}")


def filter_daily_window(
    lines: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep lines dated within the daily lookback window, including post-dated lines."""
    return lines.filter(f"invoice_date >= {literal(rules.daily_start(as_of))}")


def get_latest_receipt_date(receipts: DataFrame) -> DataFrame:
    """Return a single row with the latest date of any receipt, eligible or not."""
    return receipts.agg(*aliased_columns(receipt_date="max(receipt_date)"))


def filter_latest_receipt_day(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Keep lines whose invoice date equals the latest receipt date."""
    return lines.filter(
        F.col("invoice_date") == get_latest_receipt_date(receipts).scalar()
    )


def filter_by_day(lines: DataFrame, day: str | None) -> DataFrame:
    """Keep lines dated on `day`, an ISO date string. Return no rows if `day` is None."""
    return lines.filter(f"invoice_date = date({literal(day)})")


def fold_keys(df: DataFrame) -> DataFrame:
    """Normalize case and trim trailing spaces in the key and code columns of invoice lines or receipts."""
    return df.selectExpr(
        *(
            f"{text.normalize_key(c)} AS {c}" if c in _FOLDED_COLUMNS else c
            for c in df.columns
        )
    )


def with_exact_price(df: DataFrame) -> DataFrame:
    """Add `price`, the unit price as an exact decimal, to invoice lines or receipts."""
    return df.select("*", *aliased_columns(price=money.to_price("unit_price")))


def sum_invoice_lines(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate like `aggregate_invoices`, but leave the total unrounded so `merge_sums` can re-aggregate it."""
    agg_exprs = aliased_columns(
        quantity="sum(quantity)",
        **_MEAN_PRICE_PARTS,
        total="sum(quantity * price)",
        lines="count(*)",
    )
    return (
        with_exact_price(filter_eligible_invoices(lines, rules))
        .groupBy(*scope, *INVOICE_GROUP_KEY)
        .agg(*agg_exprs)
    )


def receipt_sums(
    receipts: DataFrame, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate like `aggregate_receipts`, but leave the totals unrounded so `merge_sums` can re-aggregate them."""
    revised_quantity = "(bigint(received) + remaining)"
    agg_exprs = aliased_columns(
        uom_quantity="max(uom_quantity)",
        quantity="sum(quantity)",
        received="sum(received)",
        remaining="sum(remaining)",
        rev_quantity=f"sum({revised_quantity})",
        **_MEAN_PRICE_PARTS,
        total="sum(quantity * price)",
        real_total=f"sum({revised_quantity} * price)",
    )
    return (
        with_exact_price(filter_eligible_receipts(receipts, rules))
        .groupBy(*scope, *RECEIPT_GROUP_KEY)
        .agg(*agg_exprs)
    )


def _round_totals_to_cents(sums: DataFrame) -> DataFrame:
    return sums.selectExpr(
        *(
            f"{money.round_to_cents(c)} AS {c}" if c in _TOTAL_COLUMNS else c
            for c in sums.columns
        )
    )


def merge_sums(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from `sum_invoice_lines` or `receipt_sums` by `keys` and round the totals.

    All non-key columns are summed, except `uom_quantity`, which takes the maximum.
    """
    agg_exprs = {
        c: f"{'max' if c == 'uom_quantity' else 'sum'}({c})"
        for c in parts.columns
        if c not in keys
    }
    return _round_totals_to_cents(
        parts.groupBy(*keys).agg(*aliased_columns(**agg_exprs))
    )


def aggregate_invoices(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate eligible lines by order, SKU, date and unit.

    Totals are recomputed because the stored line total is not trusted. `scope` lists additional grouping columns
    that separate independent reconciliations.
    """
    return _round_totals_to_cents(sum_invoice_lines(lines, rules, scope))


def aggregate_receipts(
    receipts: DataFrame, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate eligible receipts by order, status, SKU, date and unit.

    The revised quantity is the received plus the remaining quantity; `real_total` is its value.
    """
    return _round_totals_to_cents(receipt_sums(receipts, rules, scope))


def with_mean_price(groups: DataFrame) -> DataFrame:
    """Replace the price sum and count of invoice or receipt groups with the unweighted mean `unit_price`."""
    mean_expr = f"{money.safe_divide('price_sum', 'price_count')} AS unit_price"
    return groups.selectExpr(
        *(
            mean_expr if c == "price_sum" else c
            for c in groups.columns
            if c != "price_count"
        )
    )

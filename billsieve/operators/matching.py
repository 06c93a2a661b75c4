"""Match invoice groups to the receipt groups of the same order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsieve.functions import money
from billsieve.functions.sql import holds, literal, aliased_columns
from billsieve.operators import rollups
from billsieve.operators.skew import (
    broadcast_if_small,
    looks_small,
    get_salt_count,
    adaptive_skew_join,
)
from billsieve.rules import DEFAULT_RULES, Rules

_INVOICE_COLUMNS = (
    "po_number",
    "sku",
    "invoice_date AS edi_date",
    "measure_unit AS edi_measure_unit",
    "quantity AS edi_qty",
    "price_sum AS edi_price_sum",
    "price_count AS edi_price_count",
    "total AS edi_total",
    "lines AS edi_lines",
)

_RECEIPT_COLUMNS = (
    "po_number",
    "status",
    "sku AS po_sku",
    "receipt_date AS po_date",
    "measure_unit AS po_measure_unit",
    "uom_quantity AS po_uom_quantity",
    "quantity AS po_qty",
    "received AS po_received",
    "remaining AS po_remaining",
    "rev_quantity AS po_rev_qty",
    "price_sum AS po_price_sum",
    "price_count AS po_price_count",
    "real_total AS po_real_total",
)


def match_receipts(
    lines: DataFrame,
    receipts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_keys: Sequence[str] = (),
    hide_later_receipts: bool = False,
) -> DataFrame:
    """Return one row per pair of invoice group and receipt group with the same order and SKU.

    A receipt group whose SKU was deleted from the catalogue could refer to any item, so it matches every
    invoice group of its order. An unmatched invoice group produces one row with `matched` set to false.
    With `hide_later_receipts`, only receipts that are undated or not dated after the invoice can match.
    """
    billed = rollups.aggregate_invoices(lines, rules, extra_keys)
    received = rollups.aggregate_receipts(receipts, rules, extra_keys)
    return match_groups(
        billed,
        received,
        rules,
        extra_keys,
        hide_later_receipts,
        few_receipts=looks_small(receipts),
    )


def match_groups(
    invoice_groups: DataFrame,
    receipt_groups: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_keys: Sequence[str] = (),
    hide_later_receipts: bool = False,
    few_receipts: bool = False,
) -> DataFrame:
    """Match pre-aggregated groups as in `match_receipts`. `few_receipts` skips the job that measures the lookup size.

    Joining on the order alone and filtering by SKU afterwards would cross join all groups of a blanket
    order. Instead, each invoice group joins on its own SKU and, if its order has deleted-SKU lines, on a
    salted replica of those lines, so the join only produces actual matches.
    """
    order_keys = [*extra_keys, "po_number"]
    salt_count = get_salt_count(invoice_groups)
    deleted_sku = literal(rules.deleted_sku)
    invoices = invoice_groups.selectExpr(*extra_keys, *_INVOICE_COLUMNS)
    receipts = receipt_groups.selectExpr(*extra_keys, *_RECEIPT_COLUMNS)

    def as_of_condition(date_col: str) -> str:
        return (
            f"coalesce({date_col} <= edi_date, true)" if hide_later_receipts else "true"
        )

    orders_with_deleted = (
        receipts.filter(f"po_sku = {deleted_sku}")
        .groupBy(*order_keys)
        .agg(
            *aliased_columns(
                has_deleted="true",
                deleted_since="IF(bool_or(po_date IS NULL), NULL, min(po_date))",
            )
        )
    )
    if not few_receipts:
        orders_with_deleted = broadcast_if_small(orders_with_deleted)
    join_skus = f"IF(sees_deleted AND sku <> {deleted_sku}, array(sku, {deleted_sku}), array(sku))"
    salted_invoices = (
        adaptive_skew_join(invoices, orders_with_deleted, order_keys, "left")
        .select(
            "*",
            *aliased_columns(
                sees_deleted=holds(
                    f"has_deleted AND {as_of_condition('deleted_since')}"
                )
            ),
        )
        .select("*", *aliased_columns(wanted_sku=f"explode({join_skus})"))
        .select(
            "*",
            *aliased_columns(
                salt=f"IF(wanted_sku = {deleted_sku}, pmod(hash(sku, edi_date), {salt_count}), 0)"
            ),
        )
    )
    salt_values = f"sequence(0, IF(po_sku = {deleted_sku}, {salt_count - 1}, 0))"
    salted_receipts = receipts.select(
        "*", *aliased_columns(wanted_sku="po_sku", salt=f"explode({salt_values})")
    )
    return (
        adaptive_skew_join(
            salted_invoices,
            salted_receipts,
            [*order_keys, "wanted_sku", "salt"],
            "left",
            where=as_of_condition("po_date"),
        )
        .filter("po_sku IS NOT NULL OR NOT sees_deleted")
        .drop("has_deleted", "deleted_since", "sees_deleted", "wanted_sku", "salt")
        .select("*", *aliased_columns(matched="po_sku IS NOT NULL"))
    )


def with_variance(pairs: DataFrame) -> DataFrame:
    """Add both mean unit prices, the overbilled amount and its absolute value as a fraction of `po_real_total`."""
    return pairs.select(
        "*",
        *aliased_columns(
            edi_unit_price=money.safe_divide("edi_price_sum", "edi_price_count"),
            po_unit_price=money.safe_divide("po_price_sum", "po_price_count"),
            diff=money.to_amount("edi_total - po_real_total"),
        ),
    ).select(
        "*",
        *aliased_columns(
            diff_pct=money.divide_and_round("abs(diff)", "po_real_total", 3)
        ),
    )

"""Summaries and root-cause analysis to help reviewers resolve findings."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from billsieve.functions import money, text
from billsieve.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    evaluate_once,
    union_by_name,
)
from billsieve.operators import discrepancies, rollups
from billsieve.operators.skew import build_key_set, restrict, adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Label, Rules
from billsieve.schemas import INVOICE_GROUP_KEY, ORDER_LINE_KEY
from billsieve.storage import materialize

_INVOICE_GROUP_COLUMNS = (
    *ORDER_LINE_KEY,
    "edi_date AS invoice_date",
    "edi_measure_unit AS measure_unit",
    "edi_total AS total",
)


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Aggregate finding counts and amounts by date and label. A null in either column marks a total across it."""
    amount_exprs = {
        "overbilled": "greatest(diff, 0)",
        "underbilled": "least(diff, 0)",
        "unmatched_amount": f"IF(finding = {literal(Label.NOT_FOUND)}, edi_total, 0)",
    }
    # A cube over empty input returns no rows. An all-null row preserves the grand total without affecting aggregates.
    placeholder_row = findings.sparkSession.range(1, numPartitions=1).select()
    finding_amounts = findings.select(
        "edi_date", "finding", "po_number", *aliased_columns(**amount_exprs)
    )
    return (
        union_by_name(finding_amounts, placeholder_row)
        .cube("edi_date", "finding")
        .agg(
            *aliased_columns(
                level="grouping_id()",
                findings="count(po_number)",
                order_count="count(DISTINCT po_number)",
            ),
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in amount_exprs}
            ),
        )
        .filter("findings > 0 OR level = 3")
        .drop("level")
    )


def get_top_orders(findings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` orders by financial exposure for each label.

    Exposure is the full amount for unmatched or cancelled invoices, and only the difference otherwise. Spark
    applies the limit within each task before shuffling by label.
    """
    is_fully_exposed = (
        f"finding IN ({literal(Label.NOT_FOUND)}, {literal(Label.CANCELLED)})"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY finding ORDER BY exposure DESC, po_number)"
    )
    return (
        findings.groupBy("finding", "po_number")
        .agg(
            *aliased_columns(
                exposure=f"sum(coalesce(abs(IF({is_fully_exposed}, edi_total, diff)), 0))",
                findings="count(*)",
            )
        )
        .select(
            "finding",
            *aliased_columns(place=rank_expr),
            "po_number",
            "exposure",
            "findings",
        )
        .filter(f"place <= {literal(top_n)}")
    )


def sweep_price_tolerances(
    pairs: DataFrame,
    as_of: date,
    percentages: Sequence[int] = (1, 2, 3, 5, 10),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate findings by label for each price tolerance in a single pass over the pairs."""

    def with_tolerance(percent: int) -> Rules:
        return replace(rules, price_tolerance=percent / 100)

    as_of_expr = literal(as_of)
    finding_entries = ", ".join(
        f"{literal(pct)}, {discrepancies.build_finding_expr(as_of_expr, with_tolerance(pct))}"
        for pct in percentages
    )
    # Prefilter with the strictest tolerance: a pair that passes it also passes every looser one.
    return (
        discrepancies.get_reported_pairs(pairs, as_of, with_tolerance(min(percentages)))
        .select(
            *aliased_columns(
                gap="abs(diff)", verdicts=evaluate_once(f"map({finding_entries})")
            )
        )
        .selectExpr("gap", "explode(verdicts) AS (tolerance_pct, finding)")
        .filter("finding <> ''")
        .groupBy("tolerance_pct", "finding")
        .agg(*aliased_columns(findings="count(*)", abs_diff="coalesce(sum(gap), 0)"))
    )


def diagnose_unmatched_invoices(
    pairs: DataFrame, receipts: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each unmatched invoice group with the reason it has no receipt and its age in days.

    The cause is 'SPELLING' if the join keys differ only in case or trailing spaces, 'SKU_MISSING' if the order
    exists without that SKU, and 'ORDER_MISSING' if the order is unknown.
    """
    normalized_keys = aliased_columns(
        folded_order=text.normalize_key("po_number"),
        folded_sku=text.normalize_key("sku"),
    )
    unmatched = materialize(
        pairs.filter("NOT matched")
        .selectExpr(*_INVOICE_GROUP_COLUMNS)
        .select("*", *normalized_keys)
    )
    receipt_keys = restrict(
        receipts.select(*normalized_keys), build_key_set(unmatched, "folded_order")
    )
    has_deleted = f"bool_or(folded_sku <=> {literal(rules.folded().deleted_sku)})"
    orders = receipt_keys.groupBy("folded_order").agg(
        *aliased_columns(has_deleted=has_deleted)
    )
    order_lines = receipt_keys.distinct().select("*", *aliased_columns(has_sku="true"))
    with_sku_flag = adaptive_skew_join(
        unmatched, order_lines, ["folded_order", "folded_sku"], "left"
    )
    cause_expr = case_when(
        [
            ("SPELLING", "has_sku OR has_deleted"),
            ("SKU_MISSING", "has_deleted IS NOT NULL"),
        ],
        "ORDER_MISSING",
    )
    return adaptive_skew_join(with_sku_flag, orders, ["folded_order"], "left").select(
        *INVOICE_GROUP_KEY,
        "total",
        *aliased_columns(
            cause=cause_expr, age_days=f"datediff({literal(as_of)}, invoice_date)"
        ),
    )


def measure_join_fanout(
    pairs: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return invoice groups with multiple matches and the amount that summing the report would double-count."""
    count_aggs = aliased_columns(
        partners="count(*)",
        deleted_partners=f"count_if(po_sku = {literal(rules.deleted_sku)})",
        receipt_dates="count(DISTINCT po_date)",
        findings="count_if(finding <> '')",
    )
    return (
        discrepancies.with_finding(pairs.filter("matched"), as_of, rules)
        .selectExpr(*_INVOICE_GROUP_COLUMNS, "po_sku", "po_date", "finding")
        .groupBy(*INVOICE_GROUP_KEY, "total")
        .agg(*count_aggs)
        .filter("partners > 1")
        .select(
            "*",
            *aliased_columns(
                repeated_amount="coalesce(total * greatest(findings - 1, 0), 0)"
            ),
        )
    )


def split_variance(findings: DataFrame) -> DataFrame:
    """Split each matched finding's difference into quantity variance and price variance.

    Quantity variance is the excess billed units valued at the order price; price variance is the remainder.
    """
    excess_value_expr = money.divide_and_round(
        "try_multiply(excess, po_price_sum)", "po_price_count * po_uom_quantity", 2
    )
    return (
        findings.filter("matched")
        .select(
            "*", *aliased_columns(excess=f"edi_qty - {discrepancies.REVISED_UNITS}")
        )
        .select(
            "*",
            *aliased_columns(
                quantity_variance=f"IF(po_uom_quantity > 0 AND diff IS NOT NULL, {excess_value_expr}, NULL)"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                excess_units="try_cast(excess AS BIGINT)",
                price_variance="diff - quantity_variance",
            ),
        )
        .drop("excess")
    )


def compute_net_overbilling(
    findings: DataFrame, lines: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the overbilled, credited and outstanding amounts per order and SKU.

    An invoice group with multiple findings is counted once, using its largest difference. Credit memos are summed
    by absolute value because suppliers use either sign.
    """
    overbilled = (
        findings.filter("diff > 0")
        .groupBy(*ORDER_LINE_KEY, "edi_date", "edi_measure_unit")
        .agg(*aliased_columns(diff="max(diff)"))
        .groupBy(*ORDER_LINE_KEY)
        .agg(*aliased_columns(overbilled="sum(diff)"))
    )
    credited_expr = money.round_to_cents(
        f"sum(abs(quantity * {money.to_price('unit_price')}))"
    )
    credits = (
        rollups.filter_month_end_window(lines, as_of)
        .filter(f"doc_type = {literal(rules.credit_type)}")
        .groupBy(*ORDER_LINE_KEY)
        .agg(*aliased_columns(credit_lines="count(*)", credited=credited_expr))
    )
    balance_cols = aliased_columns(
        credit_lines="coalesce(credit_lines, 0)",
        credited="coalesce(credited, 0)",
        outstanding="greatest(overbilled - coalesce(credited, 0), 0)",
    )
    return overbilled.join(credits, list(ORDER_LINE_KEY), "left").select(
        *ORDER_LINE_KEY, "overbilled", *balance_cols
    )

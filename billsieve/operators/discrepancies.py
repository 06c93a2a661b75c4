"""Rules for detecting and classifying discrepancies between paired invoice and receipt groups.

A pair is reported as a finding only if it meets at least one gate condition and a label applies. Comparisons
involving a null or a zero divisor evaluate to false.
"""

from datetime import date

from pyspark.sql import DataFrame

from billsieve.functions import money
from billsieve.functions.sql import (
    case_when,
    holds,
    literal,
    aliased_columns,
    evaluate_once,
    named_struct,
)
from billsieve.operators.matching import with_variance
from billsieve.rules import DEFAULT_RULES, Label, Rules

# Order quantities are in packs, while invoice quantities are in single units.
ORDERED_UNITS = "CAST(po_qty AS DECIMAL(19, 0)) * po_uom_quantity"
REVISED_UNITS = "CAST(po_rev_qty AS DECIMAL(19, 0)) * po_uom_quantity"

# Numerator factors of the two mean prices, cross-multiplied to a common denominator.
_BILLED_PRICE = ("edi_price_sum", "po_price_count")
_ORDERED_PRICE = ("po_price_sum", "edi_price_count")


def _cancelled_but_billed(rules: Rules) -> str:
    return f"status = {literal(rules.cancelled_status)} AND edi_total <> 0"


def build_gate_conditions(as_of: str, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Build the five gate conditions, keyed by name. `as_of` is a SQL date expression."""
    pack_price_mismatch = money.deviates_by_tolerance(
        _ORDERED_PRICE,
        [*_BILLED_PRICE, "po_uom_quantity"],
        _BILLED_PRICE,
        rules.price_tolerance,
    )
    return {
        "differs_from_receipts": f"edi_qty <> {REVISED_UNITS}",
        "differs_from_order": f"edi_qty = {REVISED_UNITS} AND edi_qty <> {ORDERED_UNITS}",
        "price_off": f"edi_qty = {REVISED_UNITS} AND {pack_price_mismatch}",
        "overdue_unmatched": f"NOT matched AND edi_date < date_sub({as_of}, {literal(rules.grace_days)})",
        "cancelled_billed": _cancelled_but_billed(rules),
    }


def passes_gate(as_of: str, rules: Rules = DEFAULT_RULES) -> str:
    """Build a predicate that is true if a pair meets any gate condition."""
    return holds(
        " OR ".join(
            f"({condition})"
            for condition in build_gate_conditions(as_of, rules).values()
        )
    )


def build_label_expr(rules: Rules = DEFAULT_RULES) -> str:
    """Build an expression for the first label that applies to a pair, or an empty string if none does."""
    amount_differs = money.products_differ(
        ["po_price_sum", "po_rev_qty"], ["edi_total", "po_price_count"]
    )
    billed_value = [*_BILLED_PRICE, "edi_qty"]
    value_mismatch = money.deviates_by_tolerance(
        [*_ORDERED_PRICE, "po_qty"], billed_value, billed_value, rules.price_tolerance
    )
    return case_when(
        [
            (Label.NOT_FOUND, "NOT matched"),
            (Label.CANCELLED, _cancelled_but_billed(rules)),
            (Label.DUPLICATE, "edi_lines > 1"),
            (Label.SHORTAGE, f"edi_qty < {ORDERED_UNITS} AND {amount_differs}"),
            (Label.OVERAGE, f"edi_qty > {ORDERED_UNITS} AND {amount_differs}"),
            (Label.PRICE_DIFFERENCE, value_mismatch),
            (
                Label.NEGATIVE_REMAINING,
                "po_remaining < 0 AND po_qty = po_rev_qty AND po_qty = edi_qty",
            ),
            (Label.DELETED_SKU, f"po_sku = {literal(rules.deleted_sku)}"),
        ],
        otherwise="",
    )


def build_finding_expr(as_of: str, rules: Rules = DEFAULT_RULES) -> str:
    """Build an expression for a pair's label if it meets a gate condition, or an empty string otherwise."""
    return f"IF({passes_gate(as_of, rules)}, {build_label_expr(rules)}, '')"


def apply_gate(
    pairs: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pairs that meet any gate condition, with one flag column per condition."""
    flags = {
        name: holds(condition)
        for name, condition in build_gate_conditions(literal(as_of), rules).items()
    }
    flagged = pairs.select(
        "*", *aliased_columns(flags=evaluate_once(named_struct(**flags)))
    )
    return flagged.select(*pairs.columns, "flags.*").filter(" OR ".join(flags))


def classify(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each pair's label as `finding`, regardless of the gate conditions."""
    return pairs.select(
        "*", *aliased_columns(finding=evaluate_once(build_label_expr(rules)))
    )


def with_finding(
    pairs: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a `finding` column, which is empty unless the pair is reported."""
    return pairs.select(
        "*",
        *aliased_columns(
            finding=evaluate_once(build_finding_expr(literal(as_of), rules))
        ),
    )


def get_reported_pairs(
    pairs: DataFrame, as_of: date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pairs reported as findings, with their label and variance.

    `as_of` is a date, or a SQL expression if it varies by row.
    """
    candidates = pairs.filter(
        passes_gate(literal(as_of) if isinstance(as_of, date) else as_of, rules)
    )
    return with_variance(classify(candidates, rules).filter("finding <> ''"))


def find_zero_denominators(
    pairs: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find matched pairs whose ratios have a zero denominator, such as free goods and zeroed-out orders."""
    flags = aliased_columns(
        zero_invoice=holds("sign(edi_price_sum) * sign(edi_qty) = 0"),
        zero_receipt=holds("po_real_total = 0"),
    )
    zero_value_pairs = pairs.select("*", *flags).filter(
        "matched AND (zero_invoice OR zero_receipt)"
    )
    return with_finding(zero_value_pairs, as_of, rules).select(
        "*", *aliased_columns(reported="finding <> ''")
    )

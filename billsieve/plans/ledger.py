"""Maintain a ledger that tracks the state of each finding across runs.

A finding is resolved once it is no longer reported, which also happens when it ages out of the month-end window.
"""

from datetime import date

from pyspark.sql import DataFrame

from billsieve.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    named_struct,
    union_by_name,
)
from billsieve.operators import rollups
from billsieve.operators.reconcile import find_month_end_discrepancies
from billsieve.rules import DEFAULT_RULES, Rules, today
from billsieve.schemas import LEDGER, PAIR_KEY
from billsieve.sources.store import Store

_STATE = case_when(
    [
        ("NEW", "old_finding IS NULL"),
        ("RESOLVED", "new_finding IS NULL"),
        ("UNCHANGED", "old_finding = new_finding AND old_diff <=> new_diff"),
    ],
    otherwise="CHANGED",
)


def merge_findings(
    ledger_df: DataFrame, findings_df: DataFrame, as_of: date
) -> DataFrame:
    """Merge the findings for `as_of` into the ledger, recording each one's values before that date and now.

    The merge is idempotent, because rerunning a date compares against the same baseline. A previously resolved
    finding keeps its last label and amount, and is marked as new if it reappears on a later date.
    """
    as_of_literal = literal(as_of)
    old_struct, new_struct = (
        named_struct(finding=f"{prefix}_finding", diff=f"{prefix}_diff")
        for prefix in ("old", "new")
    )
    baseline_cols = aliased_columns(
        was=f"IF(as_of = {as_of_literal} OR state = 'RESOLVED', {old_struct}, {new_struct})",
        resolved_on=f"IF(as_of <> {as_of_literal} AND state = 'RESOLVED', as_of, NULL)",
    )
    baseline_df = ledger_df.select(*PAIR_KEY, *baseline_cols)
    current_df = findings_df.selectExpr(
        *PAIR_KEY, "struct(finding, double(diff) AS diff) AS now"
    )
    is_reopened = "resolved_on IS NOT NULL AND now IS NOT NULL"
    comparison_cols = aliased_columns(
        old_finding=f"IF({is_reopened}, NULL, was.finding)",
        new_finding="now.finding",
        old_diff=f"IF({is_reopened}, NULL, was.diff)",
        new_diff="now.diff",
        as_of=f"IF({is_reopened}, {as_of_literal}, coalesce(resolved_on, {as_of_literal}))",
    )
    return (
        union_by_name(baseline_df, current_df)
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_columns(
                was="max(was)", now="max(now)", resolved_on="max(resolved_on)"
            )
        )
        .select(*PAIR_KEY, *comparison_cols)
        .filter("old_finding IS NOT NULL OR new_finding IS NOT NULL")
        .select("*", *aliased_columns(state=_STATE))
        .select(*LEDGER.names)
    )


def update_ledger(
    store: Store,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    fold_keys: bool = False,
) -> DataFrame:
    """Merge the stored tables' month-end findings into the store's ledger and return the persisted result."""
    as_of = as_of or today()
    lines_df = store.invoice_lines.snapshot()
    receipts_df = store.po_receipts.snapshot()
    if fold_keys:
        lines_df = rollups.fold_keys(lines_df)
        receipts_df = rollups.fold_keys(receipts_df)
        rules = rules.folded()
    findings_df = find_month_end_discrepancies(lines_df, receipts_df, as_of, rules)
    return store.ledger.overwrite(
        merge_findings(store.ledger.read(), findings_df, as_of)
    )

"""Suggest corrections for invoice PO numbers that do not appear in any receipt."""

from pyspark.sql import DataFrame

from billsieve.functions.sql import aliased_columns
from billsieve.operators.rollups import filter_eligible_invoices
from billsieve.operators.skew import (
    build_key_set,
    prevent_broadcast,
    restrict,
    adaptive_skew_join,
)
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.storage import materialize


def _split_at_each_position(po_numbers: DataFrame, column: str) -> DataFrame:
    """Split each PO number at every position, including the end.

    `before` is the prefix, `rest` is the suffix, and `after` is the suffix without its first character.
    """
    substrings = aliased_columns(
        before=f"left({column}, place)",
        rest=f"substr({column}, place + 1)",
        after=f"substr({column}, place + 2)",
    )
    return po_numbers.selectExpr(
        column, f"explode(sequence(0, length({column}))) AS place"
    ).select(column, *substrings)


def find_single_edit_pairs(
    unknown_orders: DataFrame, known_orders: DataFrame
) -> DataFrame:
    """Return all pairs of an unknown `po_number` and a known `candidate` with a Levenshtein distance of 1.

    Each known number is indexed by its exact value and by every variant with one character replaced by a
    wildcard. Each unknown number probes that index with its substitution, insertion and deletion variants. Only
    numbers within one edit share a join key, so the cost scales with the matches rather than the cross product.
    """
    index_keys = _split_at_each_position(known_orders, "candidate").select(
        "candidate",
        *aliased_columns(
            entry="IF(rest = '', xxhash64(candidate), xxhash64(before, 0, after))"
        ),
    )
    variant_hashes = "array(xxhash64(before, 0, after), xxhash64(before, 0, rest), xxhash64(before || after))"
    probe_keys = _split_at_each_position(unknown_orders, "po_number").select(
        "po_number", *aliased_columns(entry=f"explode({variant_hashes})")
    )
    pairs = adaptive_skew_join(
        index_keys,
        prevent_broadcast(probe_keys),
        ["entry"],
        where="levenshtein(po_number, candidate) = 1",
    )
    return pairs.select("po_number", "candidate").distinct()


def find_order_candidates(
    lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each unknown order, return known orders one edit away that share SKUs with it, ranked by shared SKU count."""
    known_orders = (
        receipts.selectExpr("po_number AS candidate")
        .filter("candidate IS NOT NULL")
        .distinct()
    )
    billed_skus = filter_eligible_invoices(lines, rules).select("po_number", "sku")
    unknown_orders = (
        billed_skus.select("po_number")
        .distinct()
        .join(known_orders.toDF("po_number"), "po_number", "left_anti")
    )
    pairs = materialize(find_single_edit_pairs(unknown_orders, known_orders))

    candidate_skus = adaptive_skew_join(
        restrict(billed_skus, build_key_set(pairs, "po_number")).distinct(),
        pairs,
        ["po_number"],
    )
    receipt_skus = restrict(
        receipts.selectExpr("po_number AS candidate", "sku"),
        build_key_set(pairs, "candidate"),
    ).distinct()
    return (
        restrict(candidate_skus, receipt_skus)
        .groupBy("po_number", "candidate")
        .agg(*aliased_columns(shared_skus="count(*)"))
        .select(
            "*",
            *aliased_columns(
                place="row_number() OVER (PARTITION BY po_number ORDER BY shared_skus DESC, candidate)"
            ),
        )
    )

"""Match sets of partial invoices and credit memos to the sets of receipts they settle.

A *settlement* is a set of documents for one order and SKU whose units sum to zero: billed units minus credited units
equal received units. Documents are processed in date order, and each is greedily settled against open documents
where possible. Ties go to the subset with the earliest last document, then the earliest second-to-last, and so on.
The same rule applies to order lines of any size.

This is the subset-sum problem. Reachable totals are stored as bitsets, so time and memory scale with the range of
totals that can still balance, not with the number of subsets.
"""

from collections.abc import Sequence
from math import gcd

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns, union_by_name
from billsieve.operators.rollups import (
    filter_eligible_credits,
    filter_eligible_invoices,
    filter_eligible_receipts,
)
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import ORDER_LINE_KEY

# Totals are stored in a sparse bitset that maps each chunk index to this many bits. Empty chunks are omitted.
_CHUNK_BITS = 2**13
_FULL_CHUNK_MASK = 2**_CHUNK_BITS - 1


def _contains_total(totals: dict[int, int], total: int) -> bool:
    chunk, bit = divmod(total, _CHUNK_BITS)
    return bool(totals.get(chunk, 0) >> bit & 1)


def _get_new_reachable_totals(
    totals: dict[int, int], units: int, feasible_chunks: range
) -> dict[int, int]:
    """Return the totals in `feasible_chunks` that become reachable by adding a document with `units` units."""
    (chunk_shift, bit_shift), new_totals = divmod(units, _CHUNK_BITS), {}
    for chunk, bits in totals.items():
        shifted = bits << bit_shift
        for dest_chunk, new_bits in (chunk + chunk_shift, shifted & _FULL_CHUNK_MASK), (
            chunk + chunk_shift + 1,
            shifted >> _CHUNK_BITS,
        ):
            if dest_chunk in feasible_chunks and (
                new_bits := new_bits & ~totals.get(dest_chunk, 0)
            ):
                new_totals[dest_chunk] = new_totals.get(dest_chunk, 0) | new_bits
    return new_totals


def _find_earliest_subset(units: Sequence[int], target: int) -> list[int]:
    """Return the indices of the earliest subset of `units` that sums to a nonzero `target`, or [] if none does."""
    divisor = gcd(*units)
    if target % divisor:
        return []
    units, target = [qty // divisor for qty in units], target // divisor
    remaining_positive = sum(qty for qty in units if qty > 0)
    remaining_negative = sum(qty for qty in units if qty < 0)
    totals, new_totals_by_step = {0: 1}, []
    for qty in units:
        remaining_positive = remaining_positive - max(qty, 0)
        remaining_negative = remaining_negative - min(qty, 0)
        feasible_chunks = range(
            (target - remaining_positive) // _CHUNK_BITS,
            (target - remaining_negative) // _CHUNK_BITS + 1,
        )
        new_totals_by_step.append(
            new_totals := _get_new_reachable_totals(totals, qty, feasible_chunks)
        )
        if _contains_total(new_totals, target):
            break
        totals = {
            chunk: totals.get(chunk, 0) | new_totals.get(chunk, 0)
            for chunk in totals | new_totals
            if chunk in feasible_chunks
        }
    indices = []
    for index in reversed(range(len(new_totals_by_step))):
        if _contains_total(new_totals_by_step[index], target):
            indices.append(index)
            target -= units[index]
    return indices


def settle(units: Sequence[int]) -> list[int | None]:
    """Return the settlement number for each of an order line's sorted documents, or None for those left open."""
    settlement_numbers = [None] * len(units)
    open_docs = {}
    settlement_count = 0
    open_units_by_sign = {True: 0, False: 0}
    for index, qty in enumerate(units):
        subset = (
            _find_earliest_subset(list(open_docs.values()), -qty)
            if 0 < abs(qty) <= open_units_by_sign[qty < 0]
            else []
        )
        if subset:
            settlement_count = settlement_count + 1
            open_indices = list(open_docs)
            settlement_numbers[index] = settlement_count
            for matched_index in map(open_indices.__getitem__, subset):
                settlement_numbers[matched_index] = settlement_count
                open_units_by_sign[units[matched_index] > 0] -= abs(
                    open_docs.pop(matched_index)
                )
        elif qty:
            open_docs[index] = qty
            open_units_by_sign[qty > 0] += abs(qty)
    return settlement_numbers


def _settle_lines(lines: pa.Array) -> pa.Array:
    return pa.array(
        [units and settle(list(map(int, units))) for units in lines.to_pylist()],
        pa.list_(pa.int32()),
    )


def _aggregate_documents(
    lines: DataFrame, receipts: DataFrame, rules: Rules
) -> DataFrame:
    """Sum signed units by order line, date, kind and file. Billed units are positive."""
    billing_exprs = ("invoice_date AS doc_date", "doc_type AS kind", "filename")
    receipt_exprs = (
        "receipt_date AS doc_date",
        "'RECEIPT' AS kind",
        "filename",
        "-bigint(received) * uom_quantity AS units",
    )
    movements = union_by_name(
        filter_eligible_invoices(lines, rules).selectExpr(
            *ORDER_LINE_KEY, *billing_exprs, "bigint(quantity) AS units"
        ),
        filter_eligible_credits(lines, rules).selectExpr(
            *ORDER_LINE_KEY, *billing_exprs, "-abs(bigint(quantity)) AS units"
        ),
        filter_eligible_receipts(receipts, rules)
        .filter("po_number IS NOT NULL")
        .selectExpr(*ORDER_LINE_KEY, *receipt_exprs),
    )
    agg_exprs = aliased_columns(units="nvl(sum(CAST(units AS DECIMAL(19, 0))), 0)")
    return movements.groupBy(*ORDER_LINE_KEY, "doc_date", "kind", "filename").agg(
        *agg_exprs
    )


def match_split_billing(
    lines: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per document with its signed `units` and `settlement_no` within the order line (null if open).

    A document groups an order line's rows by date, `kind` (the document type, or 'RECEIPT') and file. Documents are
    sorted by the same columns, nulls last. Each settlement depends on all earlier ones, so each order line is
    processed sequentially in one task. Units that overflow 64 bits are settled exactly but returned as null.
    """
    sortable_doc = "struct(isnull(doc_date) AS undated, doc_date, kind, isnull(filename) AS unnamed, filename, units)"
    agg_exprs = aliased_columns(
        documents=f"sort_array(collect_list({sortable_doc}))",
        two_sided="min(units) < 0 AND max(units) > 0",
    )
    order_lines = (
        _aggregate_documents(lines, receipts, rules)
        .groupBy(*ORDER_LINE_KEY)
        .agg(*agg_exprs)
    )
    # Fast path: most order lines have one invoice and one receipt, which need no subset-sum search.
    is_balanced_pair = "two_sided AND size(documents) = 2 AND documents[0].units + documents[1].units = 0"
    udf_input = F.expr("IF(two_sided AND size(documents) > 2, documents.units, NULL)")
    numbered_docs = f"arrays_zip(documents, IF({is_balanced_pair}, array(1, 1), nvl(searched, array())))"
    output_exprs = (
        "doc.doc_date",
        "doc.kind",
        "doc.filename",
        "try_cast(doc.units AS BIGINT) AS units",
        "settlement_no",
    )
    return (
        order_lines.withColumn(
            "searched", F.arrow_udf(_settle_lines, "array<int>")(udf_input)
        )
        .selectExpr(*ORDER_LINE_KEY, f"inline({numbered_docs}) AS (doc, settlement_no)")
        .selectExpr(*ORDER_LINE_KEY, *output_exprs)
    )

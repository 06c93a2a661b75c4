import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from billsieve.functions import money
from billsieve.operators.assignment import assign_deleted_skus, pair_closest
from billsieve.queries import analysis
from billsieve.queries.documents_sql import to_cents, to_micros
from billsieve.queries.reconciliation_sql import ELIGIBLE_INVOICES
from tests.helpers import assert_rows_equal, make_invoice_lines, receipts, run_sql

AMOUNTS = st.integers(0, 12)


def reference_greedy_assignment(
    unmatched: dict[str, int], slots: list[int]
) -> list[tuple[str, int, int]]:
    """Greedily assign unmatched SKUs to slots (deleted receipt amounts) one-to-one, smallest difference first."""
    candidates = sorted(
        (abs(unmatched[sku] - slot), sku, slot, i)
        for sku in unmatched
        for i, slot in enumerate(slots)
    )
    assigned, pairs = set(), []
    for _, sku, slot, slot_index in candidates:
        if assigned.isdisjoint((sku, slot_index)):
            assigned.update((sku, slot_index))
            pairs.append((sku, unmatched[sku], slot))
    return pairs


@given(st.dictionaries(st.text("abc", max_size=3), AMOUNTS), st.lists(AMOUNTS))
def test_pair_closest_matches_greedy_reference(unmatched, slots):
    entries = [(billed, sku, 1) for sku, billed in unmatched.items()]
    entries += [(slot, None, count) for slot, count in Counter(slots).items()]
    pairs = [
        (entries[i][1], entries[i][0], entries[j][0]) for i, j in pair_closest(entries)
    ]
    assert sorted(pairs) == sorted(reference_greedy_assignment(unmatched, slots))


def test_orders_exceeding_block_size_match_greedy_reference(spark):
    rng = random.Random(1)
    orders = {
        "interleaved": (
            [rng.randrange(300) for _ in range(70)],
            [rng.randrange(300) for _ in range(60)],
        ),
        "many ties": (
            [rng.randrange(12) for _ in range(70)],
            [rng.randrange(12) for _ in range(70)],
        ),
        "one amount": ([50] * 40 + [10, 90], [49] * 12 + [52] * 12 + [11]),
        "far apart": (list(range(25)), list(range(1000, 1025))),
        "one slot": (list(range(100)), [500]),
        "small": ([1, 5], [3]),
    }
    invoice_rows, receipt_rows, expected = [], [], []
    for order, (amounts, slots) in orders.items():
        unmatched = {f"S{rng.random():.8f}": amount for amount in amounts}
        base_row = {"po_number": order, "quantity": 1}
        invoice_rows += [
            base_row | {"sku": sku, "unit_price": amount}
            for sku, amount in unmatched.items()
        ]
        receipt_rows += [
            base_row | {"sku": "Deleted", "unit_price": slot} for slot in slots
        ]
        expected += [
            (order, sku, amount, slot, abs(amount - slot))
            for sku, amount, slot in reference_greedy_assignment(unmatched, slots)
        ]
    pairs_df = assign_deleted_skus(
        make_invoice_lines(spark, *invoice_rows),
        receipts(spark, *receipt_rows),
        block_size=32,
    )
    assert_rows_equal(money.cast_amounts_to_double(pairs_df), expected)


def test_rejects_block_size_too_small_to_make_progress(spark):
    with pytest.raises(ValueError, match="block_size"):
        assign_deleted_skus(make_invoice_lines(spark), receipts(spark), block_size=4)


def test_query_matches_greedy_reference_per_order(spark, folders):
    amount_expr = f"quantity * {to_micros('unit_price')}"
    amounts_sql = f"""
        SELECT po_number, sku, {to_cents(f"sum({amount_expr})")}
        FROM ({ELIGIBLE_INVOICES}) ANTI JOIN po_receipts USING (po_number, sku) GROUP BY 1, 2
        UNION ALL SELECT po_number, NULL, {to_cents(amount_expr)} FROM po_receipts WHERE sku = 'Deleted'"""
    for folder in folders:
        unmatched, slots = defaultdict(dict), defaultdict(list)
        for order, sku, cents in run_sql(folder, amounts_sql)[1]:
            if cents is not None and sku is None:
                slots[order].append(cents)
            elif cents is not None:
                unmatched[order][sku] = cents
        expected = [
            (order, sku, billed / 100, slot / 100, abs(billed - slot) / 100)
            for order in unmatched
            for sku, billed, slot in reference_greedy_assignment(
                unmatched[order], slots[order]
            )
        ]
        assert_rows_equal(analysis.deleted_sku_assignment(spark, folder), expected)

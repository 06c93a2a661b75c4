import time
from collections import defaultdict
from datetime import date
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from billsieve.operators.settlement import match_split_billing, settle
from billsieve.queries import controls, controls_sql
from tests.helpers import (
    assert_rows_equal,
    make_invoice_lines,
    receipts,
    collect_rows,
    run_sql,
)


def has_balancing_subset(signed_units: list[int]) -> bool:
    subset_sums = set()
    for units in signed_units:
        subset_sums |= {units, *(total + units for total in subset_sums)}
    return 0 in subset_sums


def compute_settlements(signed_units: list[int]) -> dict[int | None, list[int]]:
    settlements = defaultdict(list)
    for units, settlement_id in zip(signed_units, settle(signed_units), strict=True):
        settlements[settlement_id].append(units)
    return settlements


def settle_by_brute_force(signed_units: list[int]) -> list[int | None]:
    """Settle zero-sum subsets in ascending bitmask order: by last document, then second-to-last, and so on."""
    settlement_ids, settlement_count = [None] * len(signed_units), 0
    for mask in range(1, 2 ** len(signed_units)):
        indices = [i for i in range(len(signed_units)) if mask >> i & 1]
        if all(signed_units[i] and not settlement_ids[i] for i in indices) and not sum(
            signed_units[j] for j in indices
        ):
            settlement_count += 1
            settlement_ids = [
                settlement_count if i in indices else current_id
                for i, current_id in enumerate(settlement_ids)
            ]
    return settlement_ids


def settle_by_subset_sums(signed_units: list[int]) -> list[int | None]:
    settlement_ids = [None] * len(signed_units)
    settlement_count = 0
    for last_index, units in enumerate(signed_units):
        earliest_by_sum = {0: ()}
        for i in range(last_index):
            if not settlement_ids[i] and -units not in earliest_by_sum:
                earliest_by_sum = {
                    total + signed_units[i]: (*indices, i)
                    for total, indices in earliest_by_sum.items()
                } | earliest_by_sum
        if earliest_by_sum.get(-units):
            settlement_count += 1
            for i in (*earliest_by_sum[-units], last_index):
                settlement_ids[i] = settlement_count
    return settlement_ids


@given(
    st.lists(
        st.tuples(st.integers(-6, 9), st.sampled_from([1, 1, 3000, 8192, 2**40 + 1])),
        max_size=9,
    )
)
def test_earliest_ending_subset_is_settled_first(factors):
    signed_units = [units * scale for units, scale in factors]
    assert (
        settle(signed_units)
        == settle_by_brute_force(signed_units)
        == settle_by_subset_sums(signed_units)
    )


@given(
    st.integers(0, 40).flatmap(
        lambda n: st.lists(st.integers(-60, 90).filter(bool), min_size=n, max_size=n)
    )
)
def test_settlements_are_balanced_minimal_and_exhaustive(signed):
    settlements = compute_settlements(signed)
    assert not has_balancing_subset(settlements.pop(None, []))
    for members in settlements.values():
        assert sum(members) == 0
        assert not has_balancing_subset(members[1:])


@pytest.mark.parametrize("bills", [12, 13, 200])
def test_settlement_is_found_among_unrelated_invoices(bills):
    assert compute_settlements([3, *range(100, 98 + bills), 4, -7])[1] == [3, 4, -7]


@pytest.mark.parametrize("share", [1, 2])
@pytest.mark.parametrize(
    ("bills", "least", "most"), [(40, 1000, 50_000), (200, 1, 5000), (2000, 1, 500)]
)
def test_many_invoices_settle_against_one_large_receipt_within_time_limit(
    bills, least, most, share
):
    billed_units = Random(1).choices(range(least, most), k=bills)
    start_time = time.process_time()
    assert sum(
        compute_settlements([*billed_units, -sum(billed_units[::share])])[1][:-1]
    ) == sum(billed_units[::share])
    assert time.process_time() - start_time < 2


def test_same_day_invoices_settle_individually_and_oldest_takes_priority(spark):
    later_invoice = {"filename": "again", "invoice_date": date(2020, 2, 1)}
    invoices_df = make_invoice_lines(
        spark, later_invoice, {"filename": "ten"}, {"filename": "seven", "quantity": 7}
    )
    settlement_ids = dict(
        collect_rows(
            match_split_billing(invoices_df, receipts(spark, {})),
            "filename",
            "settlement_no",
        )
    )
    assert settlement_ids == {"ten": 1, "r1.csv": 1, "seven": None, "again": None}


def test_large_standing_orders_leave_no_balancing_subset_unsettled(spark, sample_root):
    tables = (
        spark.read.parquet(f"{sample_root}/sf0.1/instalment_{name}.parquet")
        for name in ("lines", "receipts")
    )
    nonzero_df = match_split_billing(*tables).filter("units <> 0")
    settlements = defaultdict(list)
    for *key, units in collect_rows(
        nonzero_df, "po_number", "sku", "settlement_no", "units"
    ):
        settlements[*key].append(units)
    assert max(settlement_id or 0 for _, _, settlement_id in settlements) > 500
    for (_, _, settlement_id), members in settlements.items():
        assert sum(members) == 0 if settlement_id else not has_balancing_subset(members)


def test_invoices_and_credits_settle_receipts_many_to_many(spark):
    def make_invoice_row(order, name, day, quantity, **overrides):
        return {
            "po_number": order,
            "filename": name,
            "invoice_date": day,
            "quantity": quantity,
            **overrides,
        }

    def make_receipt_row(order, name, day, received, **overrides):
        return {
            "po_number": order,
            "filename": name,
            "receipt_date": day,
            "received": received,
            **overrides,
        }

    jan_1, jan_2, jan_3 = (date(2020, 1, day) for day in (1, 2, 3))
    invoices_df = make_invoice_lines(
        spark,
        make_invoice_row("split", "a", jan_1, 7),
        make_invoice_row("split", "stray", jan_2, 50),
        make_invoice_row("split", "b", None, 9),
        make_invoice_row("split", "credit", jan_3, 1, doc_type="CR"),
        make_invoice_row("split", "blank", jan_1, None),
        make_invoice_row("void", "c", jan_1, 4),
        make_invoice_row("void", "d", jan_2, -4, doc_type="CR"),
        make_invoice_row("packs", "e", jan_1, 24),
        make_invoice_row("short", "f", jan_1, 9),
    )
    receipts_df = receipts(
        spark,
        make_receipt_row("split", "x", jan_1, 10),
        make_receipt_row("split", None, jan_2, 5),
        make_receipt_row("packs", "z", jan_2, 2, uom_quantity=12),
        make_receipt_row("short", "w", jan_1, 10),
    )
    settled = {
        "a": 7,
        "b": 9,
        "credit": -1,
        "x": -10,
        None: -5,
        "c": 4,
        "d": -4,
        "e": 24,
        "z": -24,
    }
    unsettled = {"stray": 50, "blank": 0, "f": 9, "w": -10}
    assert_rows_equal(
        match_split_billing(invoices_df, receipts_df).select(
            "filename", "units", "settlement_no"
        ),
        [
            *((*item, 1) for item in settled.items()),
            *((*item, None) for item in unsettled.items()),
        ],
    )


def test_query_matches_reference_settlement_of_sql_documents(spark, folders):
    for folder in folders:
        documents_by_order_line = defaultdict(list)
        expected = []
        for document in run_sql(folder, controls_sql.SETTLEMENT_DOCUMENTS)[1]:
            documents_by_order_line[document[:2]].append(document)
        for documents in documents_by_order_line.values():
            settlement_ids = settle_by_subset_sums([units for *_, units in documents])
            for (*key, units), settlement_id in zip(
                documents, settlement_ids, strict=True
            ):
                expected.append(
                    (*key, units if -(2**63) <= units < 2**63 else None, settlement_id)
                )
        assert_rows_equal(controls.split_billing_match(spark, folder), expected)

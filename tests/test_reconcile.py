"""Tests for the reconciliation rules using hand-calculated cases. Each case's name is its PO number."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from billsieve.operators import bloom, discrepancies
from billsieve.operators import reconcile as reconcile_module
from billsieve.operators.reconcile import (
    LONG_FILE_LIST_THRESHOLD,
    find_discrepancies,
    sort_for_report,
    build_month_end_pairs,
    reconcile,
)
from billsieve.queries import reconciliation
from billsieve.rules import Label, Rules, today
from billsieve.schemas import FINDINGS
from tests.helpers import (
    AS_OF,
    DAY,
    assert_rows_equal,
    executed_plan,
    make_invoice_lines,
    receipts,
    collect_rows,
    count_shuffled_rows,
)

PART_RECEIVED = {"received": 8, "remaining": 2}
OVER_RECEIVED = {"received": 12, "remaining": -2}
TWO_CASES = {"measure_unit": "CA", "uom_quantity": 12, "quantity": 2, "received": 2}

# Invoice line and receipt overrides for each case. Both sides default to 10 units at a unit price of 2.5.
CASES = {
    "exact": ([{}], [{}]),
    "unknown order": ([{}], []),
    "within grace": ([{"invoice_date": date(2020, 2, 1)}], []),
    "cancelled": ([{}], [{"status": "Cancelled", "received": 0, "remaining": 10}]),
    "sent twice": ([{}, {"filename": "810_2.txt"}], [{}]),
    "split lines": ([{"quantity": 4}, {"quantity": 6}], [{}]),
    "short": (
        [{"quantity": 8}, {"filename": "810_0.txt", "doc_type": "CR"}],
        [PART_RECEIVED],
    ),
    "over": ([{"quantity": 12}], [{}]),
    "reduced order": ([{"quantity": 8}], [{"received": 8}]),
    "three percent": ([{"unit_price": 3.0}], [{"unit_price": 3.09}]),
    "two percent": ([{"unit_price": 100.0}], [{"unit_price": 102.0}]),
    "cases": ([{"quantity": 24}], [TWO_CASES | {"unit_price": 30.0}]),
    "cases a little dearer": ([{"quantity": 24}], [TWO_CASES | {"unit_price": 30.25}]),
    "packs over-received": ([{}], [OVER_RECEIVED | {"uom_quantity": 6}]),
    "units over-received": ([{}], [OVER_RECEIVED]),
    "deleted": ([{}], [{"sku": "Deleted", "received": 8}]),
    "deleted beside a match": (
        [{}],
        [{}, {"sku": "Deleted", "quantity": 4, "received": 4, "unit_price": 1.0}],
    ),
    "billed as deleted": ([{"sku": "Deleted"}], [{"sku": "Deleted", "received": 8}]),
    "free goods": ([{"unit_price": 0.0}], [{}]),
    "emptied": ([{}], [{"status": "Cancelled", "received": 0}]),
    "credit memo": ([{"doc_type": "CR"}], []),
    "ChRistmas": ([{}], []),
    "uncoded": ([{"sku": "0"}], [{"sku": "0", "quantity": 5, "received": 5}]),
    "first of last month": ([{"invoice_date": date(2020, 1, 1)}], []),
    "before the window": ([{"invoice_date": date(2019, 12, 31)}], []),
    "mixed prices": (
        [{"quantity": 1, "unit_price": 1.0}, {"quantity": 9, "unit_price": 3.0}],
        [{"unit_price": 2.75}],
    ),
    "other sku": ([{}], [{"sku": "B"}]),
    "short earlier": (
        [{"quantity": 8, "invoice_date": date(2020, 1, 29)}],
        [PART_RECEIVED],
    ),
    "twice on two days": ([{}, {"invoice_date": date(2020, 1, 30)}], [{}]),
    "other spelling": ([{"doc_type": "di", "sku": "a "}], [{"status": "CANCELLED"}]),
}

EXPECTED_DAILY = [
    ("unknown order", Label.NOT_FOUND, 25.0, None, None),
    ("cancelled", Label.CANCELLED, 25.0, 0.0, 0.0),
    ("sent twice", Label.DUPLICATE, 50.0, 25.0, 1.0),
    ("short", Label.SHORTAGE, 20.0, -5.0, 0.2),
    ("over", Label.OVERAGE, 30.0, 5.0, 0.2),
    ("reduced order", Label.PRICE_DIFFERENCE, 20.0, 0.0, 0.0),
    ("three percent", Label.PRICE_DIFFERENCE, 30.0, -0.9, 0.029),
    ("packs over-received", Label.NEGATIVE_REMAINING, 25.0, 0.0, 0.0),
    ("deleted", Label.DELETED_SKU, 25.0, 5.0, 0.25),
    ("deleted beside a match", Label.OVERAGE, 25.0, 21.0, 5.25),
    ("billed as deleted", Label.DELETED_SKU, 25.0, 5.0, 0.25),
    ("emptied", Label.CANCELLED, 25.0, 25.0, None),
    ("mixed prices", Label.DUPLICATE, 28.0, 0.5, 0.018),
    ("other sku", Label.NOT_FOUND, 25.0, None, None),
]

EXPECTED_MONTH_END = [
    *EXPECTED_DAILY,
    ("first of last month", Label.NOT_FOUND, 25.0, None, None),
    ("short earlier", Label.SHORTAGE, 20.0, -5.0, 0.2),
]

COMPARED_COLUMNS = ("po_number", "finding", "edi_total", "diff", "diff_pct")


@pytest.fixture(scope="module")
def tables(spark):
    def build_rows(side_index: int) -> list[dict]:
        return [
            overrides | {"po_number": name}
            for name, case in CASES.items()
            for overrides in case[side_index]
        ]

    return make_invoice_lines(spark, *build_rows(0)), receipts(spark, *build_rows(1))


def test_month_end_findings_in_report_order(tables):
    findings = sort_for_report(reconcile(*tables, AS_OF, month_end=True))
    assert findings.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FINDINGS
    ]
    assert collect_rows(findings, *COMPARED_COLUMNS) == EXPECTED_MONTH_END[
        -2:
    ] + sorted(EXPECTED_DAILY)


def test_daily_findings_use_latest_receipt_date(tables):
    assert_rows_equal(
        reconcile(*tables, AS_OF).select(*COMPARED_COLUMNS), EXPECTED_DAILY
    )


@pytest.mark.parametrize(
    ("days_later", "expected"),
    [(1, len(EXPECTED_DAILY) - 2), (5, len(EXPECTED_DAILY)), (6, 0)],
)
def test_daily_check_applies_grace_period_and_lookback_window(
    tables, days_later, expected
):
    assert reconcile(*tables, DAY + timedelta(days=days_later)).count() == expected


def test_as_of_defaults_to_today(spark):
    recent_line, old_line = (
        {"invoice_date": today() - timedelta(days=days)} for days in (3, 100)
    )
    assert (
        reconcile(
            make_invoice_lines(spark, recent_line, old_line),
            receipts(spark),
            month_end=True,
        ).count()
        == 1
    )


def test_file_lists_cover_full_history(tables):
    files_by_order = dict(
        collect_rows(reconcile(*tables, AS_OF), "po_number", "filename")
    )
    assert files_by_order["sent twice"] == "810_1.txt, 810_2.txt"
    assert files_by_order["short"] == "810_0.txt, 810_1.txt"


def test_long_file_list_is_joined_without_truncation_or_duplicates(spark):
    filenames = [
        f"810_{number:04}.txt" for number in range(LONG_FILE_LIST_THRESHOLD + 1)
    ]
    invoices_df = make_invoice_lines(
        spark, *({"filename": name, "sku": name} for name in filenames)
    )
    findings = reconcile(invoices_df, receipts(spark), AS_OF, month_end=True)
    assert_rows_equal(
        findings.select("sku", "filename"),
        [(name, ", ".join(filenames)) for name in filenames],
    )


def test_key_normalization_matches_case_and_whitespace_variants(tables):
    expected = [(name.upper(), label) for name, label, *_ in EXPECTED_DAILY] + [
        ("OTHER SPELLING", Label.CANCELLED)
    ]
    assert_rows_equal(
        reconcile(*tables, AS_OF, fold_keys=True).select("po_number", "finding"),
        expected,
    )


def test_price_tolerance_is_configurable(tables):
    strict_findings = reconcile(*tables, AS_OF, rules=Rules(price_tolerance=0.02))
    assert ("two percent", Label.PRICE_DIFFERENCE) in collect_rows(
        strict_findings, "po_number", "finding"
    )


def test_zero_denominators_are_listed_instead_of_raising(tables):
    zero_denominators_df = discrepancies.find_zero_denominators(
        build_month_end_pairs(*tables, AS_OF), AS_OF
    )
    assert_rows_equal(
        zero_denominators_df.select(
            "po_number", "zero_invoice", "zero_receipt", "reported"
        ),
        [("free goods", True, False, False), ("emptied", False, True, True)],
    )


def test_findings_are_independent_of_partitioning(odd):
    baseline_df = reconcile(odd.invoice_lines, odd.po_receipts, AS_OF, month_end=True)
    shuffled_df = reconcile(
        odd.invoice_lines.repartition(7),
        odd.po_receipts.repartition(5),
        AS_OF,
        month_end=True,
    )
    assert sorted(map(repr, shuffled_df.collect())) == sorted(
        map(repr, baseline_df.collect())
    )


def test_plan_for_large_tables_pushes_filters_and_has_only_equi_joins(
    spark, odd_folder, like_a_cluster, configure
):
    # Simulate a set of due orders that is too large even for a Bloom filter.
    configure(
        {"spark.sql.maxMetadataStringLength": "2000", bloom.MAX_BYTES_CONFIG_KEY: "0"}
    )
    plan = executed_plan(reconciliation.reconcile_month_end(spark, odd_folder))
    assert "GreaterThanOrEqual(invoice_date,2020-01-01)" in plan
    assert "EqualTo(doc_type,DI)" in plan
    for unwanted in (
        "Broadcast",
        "CartesianProduct",
        "Python",
        "SinglePartition",
        "description",
    ):
        assert unwanted not in plan
    assert "LeftSemi" not in plan and " _salt#" not in plan
    assert plan.count("Exchange ") <= 12


def test_long_file_list_is_excluded_from_sort(spark):
    due_df = make_invoice_lines(spark, {}, {"sku": "B"}, {"po_number": "PO2"})
    old_df = spark.range(50_000).selectExpr(
        "'PO1' AS po_number", "concat('old_', id) AS filename"
    )
    findings = find_discrepancies(
        due_df.unionByName(old_df, allowMissingColumns=True),
        receipts(spark),
        AS_OF,
        True,
    )
    assert_rows_equal(
        findings.rows.select("filename"), [(None,), (None,), ("810_1.txt",)]
    )
    separator_counts = [
        (row.po_number, row.sku, row.filename.count(", "))
        for row in findings.ordered().collect()
    ]
    assert separator_counts == [
        ("PO1", "A", 50_000),
        ("PO1", "B", 50_000),
        ("PO2", "A", 0),
    ]


def test_unrelated_receipts_are_filtered_before_shuffle_without_broadcast_join(
    spark, like_a_cluster
):
    def replicate_across_orders(df, count: int):
        return df.withColumn(
            "po_number", F.expr(f"explode(CAST(sequence(1, {count}) AS array<string>))")
        )

    pairs = build_month_end_pairs(
        replicate_across_orders(make_invoice_lines(spark, {}), 500),
        replicate_across_orders(receipts(spark, {}), 50_000),
        AS_OF,
    )
    assert pairs.filter("matched").count() == pairs.count() == 500
    assert count_shuffled_rows(pairs) < 5000


@pytest.mark.parametrize("filter_bytes", ["0", "64"])
def test_file_lists_are_built_only_for_due_orders(
    odd, configure, monkeypatch, filter_bytes
):
    old_df = odd.spark.range(5000).selectExpr(
        "concat('old', id) AS po_number", "'810_old.txt' AS filename"
    )
    history_df = odd.invoice_lines.unionByName(old_df, allowMissingColumns=True)
    expected = collect_rows(
        reconcile(history_df, odd.po_receipts, AS_OF, month_end=True)
    )

    captured_dfs = []
    original_fn = reconcile_module.files_per_order
    monkeypatch.setattr(
        reconcile_module,
        "files_per_order",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            bloom.MAX_BYTES_CONFIG_KEY: filter_bytes,
        }
    )
    assert_rows_equal(
        reconcile(history_df, odd.po_receipts, AS_OF, month_end=True), expected
    )
    assert captured_dfs[0].filter("po_number LIKE 'old%'").isEmpty()

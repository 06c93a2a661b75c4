"""Ingestion tests. All invoices and export rows, including the malformed ones, are synthetic."""

import pytest

from billsieve.operators import documents, loading
from billsieve.plans import ingest
from billsieve.plans.ingest import LoadSummary
from billsieve.storage import materialize
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    deliveries,
    executed_plan,
    make_export_rows,
    timestamp_at_hour,
    make_invoice_text,
    make_invoice_lines,
    receipts,
    count_shuffled_rows,
)

INBOX = [
    ("810_stored.txt", 1, make_invoice_text(1)),
    ("810_fixed.txt", 1, make_invoice_text(2, "x")),
    ("810_fixed.txt", 2, make_invoice_text()),
    ("810_fixed.txt", 3, make_invoice_text(3, 3)),
    ("810_fixed.txt", 4, make_invoice_text(4)),
    ("810_sto_ed.txt", 1, make_invoice_text(5)),
    ("810_empty.txt", 1, ""),
    ("850_other.txt", 1, make_invoice_text(6)),
]

LOADED = [
    ("810_stored.txt", 10),
    ("810_fixed.txt", 3),
    ("810_fixed.txt", 3),
    ("810_sto_ed.txt", 5),
]
EXPECTED_QUARANTINED = [
    ("810_fixed.txt", "BAD_QUANTITY"),
    ("810_empty.txt", "NO_HEADER"),
]


@pytest.fixture
def files(spark, store):
    store.invoice_lines.append(
        make_invoice_lines(spark, {"filename": "810_stored.txt"})
    )
    return deliveries(spark, *INBOX)


def assert_loaded_once(store):
    assert_rows_equal(store.invoice_lines.read().select("filename", "quantity"), LOADED)
    assert_rows_equal(
        store.invoice_quarantine.read().select("filename", "reason"),
        EXPECTED_QUARANTINED,
    )


def test_each_filename_loads_once_from_first_valid_delivery(files, store):
    assert ingest.ingest_invoices(files, store) == LoadSummary(7, 2, 2, 3)
    assert ingest.ingest_invoices(files, store) == LoadSummary(7, 2, 0, 0)
    assert_loaded_once(store)
    assert_rows_equal(
        store.invoice_loads.read().select("files_seen", "rows_loaded"), [(7, 3), (7, 0)]
    )


def test_large_load_shuffles_only_items_of_resent_files(
    spark, files, store, monkeypatch
):
    monkeypatch.setattr(loading, "looks_small", lambda df: False)
    loaded_filenames_df = store.invoice_lines.file_names()
    ingest.ingest_invoices(files, store)
    assert_loaded_once(store)

    def shuffles_items(deliveries_df) -> bool:
        return "min_by" in executed_plan(
            loading.get_new_lines(
                materialize(documents.parse(deliveries_df)), loaded_filenames_df
            )
        )

    assert shuffles_items(files)
    assert not shuffles_items(files.filter("filename <> '810_fixed.txt'"))
    latest_df = documents.extract_lines(
        loading.get_latest_deliveries(documents.parse(files.union(files)))
    ).select("quantity")
    assert_rows_equal(latest_df, [(1,), (4,), (5,), (6,)])


def test_load_handles_too_many_duplicate_filenames_to_broadcast(
    files, store, like_a_cluster
):
    assert ingest.ingest_invoices(files, store) == LoadSummary(7, 2, 2, 3)
    assert ingest.ingest_invoices(files, store) == LoadSummary(7, 2, 0, 0)
    assert_loaded_once(store)


def test_dry_run_reports_outcome_of_each_delivery(files, store):
    outcomes_df = loading.classify_deliveries(files, store.invoice_lines.read()).select(
        "filename", "arrived_at", "outcome"
    )
    expected = [
        "ALREADY_LOADED",
        "REJECTED",
        "NO_ITEMS",
        "LOADED",
        "ALREADY_LOADED",
        "LOADED",
        "REJECTED",
        "IGNORED",
    ]
    assert_rows_equal(
        outcomes_df,
        [
            (name, timestamp_at_hour(hour), outcome)
            for (name, hour, _), outcome in zip(INBOX, expected, strict=True)
        ],
    )


@pytest.mark.parametrize(
    "failing", ["invoice_quarantine", "invoice_lines", "invoice_loads"]
)
def test_load_can_be_retried_after_any_failed_write(
    files, store, stop_before_writing, failing
):
    with stop_before_writing(getattr(store, failing)), pytest.raises(Stopped):
        ingest.ingest_invoices(files, store)
    ingest.ingest_invoices(files, store)
    assert_loaded_once(store)


def test_loads_without_rejects_do_not_create_quarantine_tables(spark, store):
    ingest.ingest_invoices(
        deliveries(spark, ("810_good.txt", 1, make_invoice_text(1))), store
    )
    ingest.load_receipts(make_export_rows(spark, {}), store)
    assert (
        not store.invoice_quarantine.exists() and not store.receipt_quarantine.exists()
    )
    assert_rows_equal(store.invoice_quarantine.read(), [])


def test_reload_replaces_whole_files_and_is_idempotent(spark, files, store):
    store.invoice_lines.append(make_invoice_lines(spark, {"filename": "810_empty.txt"}))
    expected = [
        ("810_stored.txt", 1),
        ("810_fixed.txt", 4),
        ("810_sto_ed.txt", 5),
        ("810_empty.txt", 10),
    ]
    for _ in range(2):
        assert ingest.reload_invoices(files, store) == LoadSummary(7, 2, 3, 3)
        assert_rows_equal(
            store.invoice_lines.read().select("filename", "quantity"), expected
        )


def test_load_receipts_validates_per_row_and_loads_each_filename_once(spark, store):
    store.po_receipts.append(
        receipts(spark, {"filename": "stored.csv"}, {"filename": None})
    )
    exports_df = make_export_rows(
        spark,
        {"filename": "stored.csv", "quantity": "1"},
        {"quantity": "n/a"},
        {"arrived_at": timestamp_at_hour(1), "quantity": " +2 "},
        {"arrived_at": timestamp_at_hour(1), "quantity": ""},
        {
            "arrived_at": timestamp_at_hour(1),
            "receipt_date": "2020-02-30",
            "unit_price": "NaN",
        },
        {"arrived_at": timestamp_at_hour(2), "quantity": "3"},
    )
    assert ingest.load_receipts(exports_df, store) == LoadSummary(4, 2, 1, 2)
    assert ingest.load_receipts(exports_df, store) == LoadSummary(4, 2, 0, 0)
    assert_rows_equal(
        store.po_receipts.read().select("quantity"), [(10,), (10,), (2,), (None,)]
    )
    quarantined_df = store.receipt_quarantine.read().select("row_no", "reason", "value")
    assert_rows_equal(
        quarantined_df,
        [(2, "BAD_QUANTITY", "n/a"), (5, "BAD_RECEIPT_DATE", "2020-02-30")],
    )


def test_upsert_receipts_replaces_existing_order_lines(spark, store):
    store.po_receipts.append(receipts(spark, {}, {}, {"sku": None}, {"sku": "B"}))
    exports_df = make_export_rows(
        spark,
        {"received": "1"},
        {"received": "2", "arrived_at": timestamp_at_hour(1)},
        {"received": "3", "sku": None},
        {"received": "x", "sku": "B"},
    )
    for _ in range(2):
        assert ingest.upsert_receipts(exports_df, store) == LoadSummary(2, 1, 1, 2)
        assert_rows_equal(
            store.po_receipts.read().select("sku", "received"),
            [("A", 2), (None, 3), ("B", 10)],
        )


def test_unique_filenames_are_not_shuffled_when_duplicates_exceed_broadcast_limit(
    spark, like_a_cluster
):
    unique_deliveries = [
        (f"810_{number}.txt", 1, make_invoice_text(7)) for number in range(1000)
    ]
    parsed_df = materialize(
        documents.parse(
            documents.filter_invoice_files(
                deliveries(spark, *INBOX, *unique_deliveries)
            )
        )
    )
    new_lines_df = loading.get_new_lines(
        parsed_df,
        make_invoice_lines(spark, {"filename": "810_stored.txt"}).select("filename"),
    )
    assert_rows_equal(
        new_lines_df.select("filename", "quantity"),
        [*LOADED[1:], *((name, 7) for name, _, _ in unique_deliveries)],
    )
    assert count_shuffled_rows(new_lines_df) < 50

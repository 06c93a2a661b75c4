"""Tests for the streaming jobs. Each job stops after every input batch and restarts from its checkpoint."""

import random
from datetime import date
from itertools import pairwise

import pytest

from billsieve.rules import Label
from billsieve.streaming import feeds, loads, monitors, receipt_wait
from tests.helpers import (
    AS_OF,
    assert_rows_equal,
    deliveries,
    make_export_rows,
    make_df,
    timestamp_at_hour,
    make_invoice_text,
    make_invoice_lines,
    receipts,
    collect_rows,
)


class LandingZone:
    """Source directories for the invoice and receipt streams."""

    def __init__(self, spark, root):
        self.spark, self.job = spark, str(root / "job")
        self.invoice_folder = root / "invoices"
        self.receipt_folder = root / "receipts"
        self.invoice_folder.mkdir()
        self.receipt_folder.mkdir()
        self.invoices = feeds.read_invoice_stream(spark, str(self.invoice_folder))
        self.receipts = feeds.read_receipt_stream(spark, str(self.receipt_folder))

    def deliver(self, *files: tuple) -> None:
        deliveries(self.spark, *files).write.parquet(
            str(self.invoice_folder), mode="append"
        )

    def export(self, *rows: dict) -> None:
        make_export_rows(self.spark, *rows).write.parquet(
            str(self.receipt_folder), mode="append"
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_ingest_loads_each_filename_once_when_batch_is_replayed(
    landing, store, stop_before_writing
):
    def run_ingest():
        loads.start_ingest(landing.invoices, store, landing.job).awaitTermination()

    landing.deliver(("810_1.txt", 1, make_invoice_text(1)), ("810_2.txt", 1, ""))
    with stop_before_writing(store.invoice_loads), pytest.raises(
        Exception, match="Stopped"
    ):
        run_ingest()
    landing.deliver(
        ("810_1.txt", 2, make_invoice_text(2)), ("810_2.txt", 2, make_invoice_text(3))
    )
    run_ingest()
    assert_rows_equal(
        store.invoice_lines.read().select("filename", "quantity"),
        [("810_1.txt", 1), ("810_2.txt", 3)],
    )
    assert collect_rows(store.invoice_quarantine.read(), "reason") == [("NO_HEADER",)]


def test_findings_are_inserted_updated_and_deleted_across_crash_recovery(
    spark, landing, store, stop_before_writing
):
    def run_reconcile(as_of: date = AS_OF) -> list[tuple]:
        loads.start_reconcile(
            landing.invoices, landing.receipts, store, as_of, landing.job
        ).awaitTermination()
        return sorted(
            collect_rows(store.findings.read(), "po_number", "finding", "filename")
        )

    store.invoice_lines.append(
        make_invoice_lines(spark, {}, {"po_number": "PO2"}, {"po_number": "PO3"})
    )
    unchanged = ("PO3", Label.NOT_FOUND, "810_1.txt")
    assert run_reconcile() == [
        ("PO1", Label.NOT_FOUND, "810_1.txt"),
        ("PO2", Label.NOT_FOUND, "810_1.txt"),
        unchanged,
    ]

    landing.deliver(("810_2.txt", 1, make_invoice_text(5, order="PO2")))
    landing.export({}, {"po_number": "PO2"})
    with stop_before_writing(store.findings), pytest.raises(Exception, match="Stopped"):
        run_reconcile()
    assert run_reconcile() == [
        ("PO2", Label.DUPLICATE, "810_1.txt, 810_2.txt"),
        unchanged,
    ]
    assert run_reconcile(as_of=date(2020, 3, 1)) == []


def test_arrival_counts_include_late_deliveries(spark, landing):
    late_invoice = make_invoice_text(1, day=date(2020, 1, 26))
    on_time_invoice = make_invoice_text(1, 2, day=date(2020, 1, 27))
    batches = [
        [
            ("810_1.txt", 0.5, on_time_invoice),
            ("810_2.txt", 500, make_invoice_text("x")),
            ("notes.txt", 7, ""),
        ],
        [("810_3.txt", 0, late_invoice), ("810_4.txt", 1, "")],
    ]
    for batch in batches:
        landing.deliver(*batch)
        monitors.start_arrival_counts(landing.invoices, landing.job).awaitTermination()
    expected = [
        (timestamp_at_hour(0), 2, 0, 3, 1),
        (timestamp_at_hour(1), 1, 1, 0, 0),
        (timestamp_at_hour(500), 1, 1, 0, 0),
    ]
    assert_rows_equal(
        monitors.get_arrival_counts_table(spark, landing.job).read(), expected
    )


def test_duplicate_alerts_are_emitted_once_when_batch_is_retried(
    spark, landing, stop_before_writing
):
    def run_duplicate_alerts():
        monitors.start_duplicate_alerts(
            landing.invoices, landing.job
        ).awaitTermination()

    alerts = monitors.get_duplicate_alerts_table(spark, landing.job)
    landing.deliver(
        ("810_b.txt", 1, make_invoice_text()),
        ("810_a.txt", 1, make_invoice_text(1)),
        ("810_c.txt", 1, make_invoice_text(order="PO2")),
    )
    run_duplicate_alerts()
    landing.deliver(
        ("810_a.txt", 2, make_invoice_text(1)),
        ("810_d.txt", 900, make_invoice_text(2)),
        ("810_e.txt", 3, make_invoice_text("x")),
    )
    with stop_before_writing(alerts), pytest.raises(Exception, match="Stopped"):
        run_duplicate_alerts()
    run_duplicate_alerts()
    expected = [
        ("810_b.txt", "810_a.txt", timestamp_at_hour(1)),
        ("810_d.txt", "810_a.txt", timestamp_at_hour(1)),
    ]
    assert_rows_equal(
        alerts.read().select("filename", "first_filename", "first_arrived_at"), expected
    )


def test_feed_gap_is_reported_while_open_and_closed_on_next_delivery(spark, landing):
    def run_gap_monitor() -> list[tuple]:
        monitors.start_feed_silences(landing.invoices, landing.job).awaitTermination()
        return collect_rows(monitors.read_feed_silences(spark, landing.job))

    landing.deliver(
        ("810_1.txt", 1, make_invoice_text()),
        ("810_2.txt", 25, make_invoice_text()),
        ("notes.txt", 49.1, make_invoice_text()),
    )
    assert run_gap_monitor() == [("ONE", timestamp_at_hour(25), None)]
    landing.deliver(("810_3.txt", 50, make_invoice_text()), ("810_4.txt", 74, ""))
    assert run_gap_monitor() == [("ONE", timestamp_at_hour(25), timestamp_at_hour(50))]


def test_late_deliveries_split_and_rewrite_only_affected_gaps(spark, landing):
    batches, seen_hours = [
        [300, 310, 400, 500, 600],
        [100, 305, 311, 335, 360, 399, 401, 700],
        [450],
    ], []
    for batch in batches:
        landing.deliver(
            *((f"810_{hour}.txt", hour, make_invoice_text()) for hour in batch)
        )
        monitors.start_feed_silences(landing.invoices, landing.job).awaitTermination()
        seen_hours = sorted(seen_hours + batch)
        expected = [
            ("ONE", timestamp_at_hour(start), timestamp_at_hour(end))
            for start, end in pairwise(seen_hours)
            if end - start > 24
        ]
        assert_rows_equal(monitors.read_feed_silences(spark, landing.job), expected)
    last_batch_df = spark.read.parquet(f"{landing.job}/gaps/rows/batch={len(batches)}")
    assert_rows_equal(
        last_batch_df.select("silent_from", "silent_to"),
        [
            (timestamp_at_hour(401), timestamp_at_hour(450)),
            (timestamp_at_hour(450), timestamp_at_hour(500)),
        ],
    )


def test_pending_invoice_is_cleared_by_export_in_later_batch(spark, landing):
    def run_receipt_wait() -> list[tuple]:
        stored_df = receipts(spark, {"po_number": "known"})
        receipt_wait.start_receipt_wait(
            landing.invoices, landing.receipts, stored_df, landing.job
        ).awaitTermination()
        result_df = receipt_wait.get_receipt_waits_table(spark, landing.job).read()
        return sorted(
            collect_rows(
                result_df, "po_number", "exports", "first_export_at", "overdue"
            )
        )

    landing.deliver(
        *(
            (f"810_{order}.txt", 200, make_invoice_text(order=order))
            for order in ("PO1", "PO2", "known")
        )
    )
    landing.export(
        {"po_number": "PO2", "arrived_at": timestamp_at_hour(80)},
        {"arrived_at": timestamp_at_hour(79.9)},
    )
    assert run_receipt_wait() == [
        ("PO1", 0, None, True),
        ("PO2", 1, timestamp_at_hour(80), False),
        ("known", 0, None, False),
    ]
    landing.export(
        *(
            {"po_number": order, "arrived_at": timestamp_at_hour(224)}
            for order in ("PO1", "PO1", "PO2")
        )
    )
    assert run_receipt_wait() == [
        ("PO1", 1, timestamp_at_hour(224), False),
        ("PO2", 2, timestamp_at_hour(80), False),
        ("known", 0, None, False),
    ]


def test_windowed_export_aggregation_matches_brute_force(spark, like_a_cluster):
    rng = random.Random(5)
    invoices, exports = (
        [
            (
                str(n),
                timestamp_at_hour(rng.randrange(60)),
                rng.choice(["hot", "hot", "hot", str(n % 9)]),
            )
            for n in range(120)
        ]
        for _ in range(2)
    )
    expected = []
    for name, invoice_ts, order in invoices:
        matching_times = [
            export_ts
            for _, export_ts, export_order in exports
            if export_order == order
            and -5 <= (export_ts - invoice_ts).total_seconds() / 3600 <= 1
        ]
        expected.append(
            (
                name,
                invoice_ts,
                order,
                len(matching_times),
                min(matching_times, default=None),
            )
        )
    schema = "filename string, arrived_at timestamp, po_number string"
    tables = make_df(spark, schema, invoices), make_df(spark, schema, exports)
    assert_rows_equal(
        receipt_wait.aggregate_exports_in_window(
            *tables, hours_before=5, hours_after=1
        ),
        expected,
    )

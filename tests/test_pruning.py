"""Tests for Parquet data skipping in key lookups and MAX aggregations."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from billsieve.operators.skew import MAX_LISTED_KEYS, Lookup
from billsieve.plans import ingest
from billsieve.queries import reconciliation
from billsieve.session import build_session
from billsieve.sources import pruning
from billsieve.sources.tables import ParquetTable
from tests.helpers import (
    assert_rows_equal,
    deliveries,
    executed_plan,
    make_df,
    timestamp_at_hour,
    make_invoice_text,
    make_invoice_lines,
    receipts,
    count_scanned_rows,
)

STORED_ROW_COUNT = 40_000
EDGE_CASE_FILENAMES = [
    "810_it's.txt",
    "810_back\\",
    "810_${env:HOME}.txt",
    "810_\n\x00😀.txt",
]


@pytest.fixture(autouse=True)
def like_a_long_history(monkeypatch, configure):
    monkeypatch.setattr(pruning, "ROW_GROUP_ROWS", 1000)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "50k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def replicate_with_even_keys(template_df):
    numbered_df = template_df.selectExpr(
        "*", f"explode(sequence(2, {2 * STORED_ROW_COUNT}, 2)) AS n"
    ).drop("filename", "po_number")
    return numbered_df.selectExpr(
        "*",
        "concat('810_', n, '.txt') AS filename",
        "concat('PO', n % 9973) AS po_number",
    )


def names(spark, *file_numbers: int) -> Lookup:
    return Lookup.of(
        make_df(
            spark,
            "filename string",
            [(f"810_{number}.txt",) for number in file_numbers],
        )
    )


def test_small_batch_with_scattered_keys_prunes_most_of_file_registry(spark, store):
    store.invoice_lines.append(replicate_with_even_keys(make_invoice_lines(spark, {})))
    matched_df = store.invoice_lines.file_names(
        names(spark, 500, 70_000, *range(1, 2 * STORED_ROW_COUNT, 200))
    )
    assert_rows_equal(matched_df, [("810_500.txt",), ("810_70000.txt",)])
    assert count_scanned_rows(matched_df) <= STORED_ROW_COUNT / 10

    order_files_df = store.invoice_lines.order_files(
        Lookup.of(make_invoice_lines(spark, {"po_number": "PO0"}).select("po_number"))
    )
    assert (
        order_files_df.count() == 4
        and count_scanned_rows(order_files_df) <= STORED_ROW_COUNT / 5
    )


def test_small_batch_prunes_most_of_quarantine_table(spark, store, monkeypatch):
    rejected_df = make_df(
        spark,
        store.invoice_quarantine.schema,
        [{"arrived_at": timestamp_at_hour(1), "reason": "NO_HEADER"}],
    )
    store.invoice_quarantine.append(replicate_with_even_keys(rejected_df))
    appended_by_path = {}
    original_append = ParquetTable.append
    monkeypatch.setattr(
        ParquetTable,
        "append",
        lambda self, df: original_append(
            self, appended_by_path.setdefault(self.path, df)
        ),
    )
    ingest.ingest_invoices(
        deliveries(
            spark,
            *((f"810_{n}.txt", 1, "") for n in (500, *range(1, STORED_ROW_COUNT, 400))),
        ),
        store,
    )
    assert store.invoice_quarantine.read().count() == STORED_ROW_COUNT + 100
    assert (
        count_scanned_rows(appended_by_path[store.invoice_quarantine.path])
        <= STORED_ROW_COUNT / 10
    )


def test_filename_lookup_handles_special_characters_and_more_than_max_listed_keys(
    spark, store
):
    store.invoice_lines.append(replicate_with_even_keys(make_invoice_lines(spark, {})))
    edge_case_batch_df = deliveries(
        spark, *((name, 1, make_invoice_text(1)) for name in EDGE_CASE_FILENAMES)
    )
    assert [
        ingest.ingest_invoices(edge_case_batch_df, store, "*").files_loaded
        for _ in range(2)
    ] == [len(EDGE_CASE_FILENAMES), 0]
    large_batch_df = deliveries(
        spark,
        *(
            (f"810_{number}.txt", 1, make_invoice_text(1))
            for number in range(1, MAX_LISTED_KEYS + 3)
        ),
    )
    assert (
        ingest.ingest_invoices(large_batch_df, store).files_loaded
        == MAX_LISTED_KEYS / 2 + 1
    )


def test_latest_date_uses_aggregate_pushdown_without_changing_session(
    spark, sample_root
):
    build_session(settings={"spark.task.maxFailures": "3"})
    original_conf = spark.conf.getAll
    latest_df = reconciliation.latest_receipt_date(spark, str(sample_root / "sf0.1"))
    assert "PushedAggregation: [MAX(receipt_date)]" in executed_plan(latest_df)
    assert (
        count_scanned_rows(latest_df)
        < reconciliation.receipts_table_scan(spark, str(sample_root / "sf0.1")).count()
        / 2
    )
    assert spark.conf.getAll == original_conf and latest_df.sparkSession is spark


def test_latest_date_ignores_null_dates_and_replaced_rows(spark, store):
    table = store.po_receipts
    latest_receipt = {"receipt_date": date(2020, 3, 1)}
    assert table.latest("receipt_date") is None
    table.append(receipts(spark, {"receipt_date": None}))
    assert table.latest("receipt_date") is None
    table.append(receipts(spark, {}, {"receipt_date": None}, latest_receipt))
    assert table.latest("receipt_date") == "2020-03-01"
    table.replace(receipts(spark), keys=receipts(spark, latest_receipt))
    assert table.latest("receipt_date") == "2020-01-31"


@pytest.mark.parametrize("other", [date(1999, 1, 1), date(2099, 1, 1), "text"])
def test_latest_date_handles_file_with_different_column_order(spark, tmp_path, other):
    pq.write_table(
        pa.table({"other": [other], "day": [date(2020, 1, 31)]}),
        tmp_path / "swapped.parquet",
    )
    df = spark.read.schema("day date").parquet(str(tmp_path))
    assert pruning.get_column_max(df, "day", [str(tmp_path)]).value == "2020-01-31"

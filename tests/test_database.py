"""Tests for JDBC-backed tables. Spark's bundled Derby runs in memory in the test JVM, so no server is needed."""

import json
import uuid
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from billsieve.operators.rollups import filter_month_end_window
from billsieve.operators.skew import Lookup
from billsieve.plans import ingest
from billsieve.sources.database import Database, JdbcTable, with_database_tables
from billsieve.sources.store import Store
from tests.helpers import (
    AS_OF,
    assert_rows_equal,
    deliveries,
    executed_plan,
    make_invoice_text,
    make_invoice_lines,
    receipts,
    collect_rows,
)

CASE_INSENSITIVE_COLLATION = ";territory=en_US;collation=TERRITORY_BASED:PRIMARY"
parametrize_collations = pytest.mark.parametrize(
    "stored",
    ["", CASE_INSENSITIVE_COLLATION],
    indirect=True,
    ids=["exact", "case-blind"],
)


@pytest.fixture
def stored(spark, store, request):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    database = Database(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true{getattr(request, 'param', '')}"
    )
    return with_database_tables(
        store, spark, database, "billed", "received", date_column="date"
    )


def test_connection_is_read_from_config_and_repr_hides_password(spark, configure):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy values.
    configure(
        {
            "spark.billsieve.jdbc.url": "jdbc:example://books",
            "spark.billsieve.jdbc.password": "made-up",
        }
    )
    database = Database.from_settings(spark)
    assert database == Database("jdbc:example://books", {"password": "made-up"})
    assert "made-up" not in repr(database)


def test_edge_case_values_round_trip(spark, stored):
    edge_case_df = make_invoice_lines(
        spark,
        {},
        {},
        {
            "po_number": "PO1 ",
            "sku": "",
            "description": "耐熱 😀" * 20_000,
            "invoice_date": date(2018, 1, 1),
        },
        {"po_number": None, "invoice_date": None, "quantity": None, "unit_price": None},
    )
    stored.invoice_lines.append(edge_case_df)
    assert_rows_equal(stored.invoice_lines.read(), collect_rows(edge_case_df))
    assert stored.invoice_lines.read().filter("po_number = 'PO1'").count() == 2


def test_ingest_is_idempotent(spark, stored):
    files_df = deliveries(spark, ("810_1.txt", 0, make_invoice_text(1, 1)))
    assert [ingest.ingest_invoices(files_df, stored).rows_loaded for _ in range(2)] == [
        2,
        0,
    ]
    assert stored.invoice_lines.read().count() == 2
    with pytest.raises(TypeError, match="Parquet"):
        ingest.reload_invoices(files_df, stored)


def test_duplicate_rows_staged_by_task_retry_are_not_committed(
    spark, stored, monkeypatch
):
    original_write = DataFrameWriter.jdbc
    retried_tables = []

    def write_with_simulated_retry(writer, url, table, mode, properties):
        if mode == "append" and not retried_tables:
            retried_tables.append(table)
            original_write(writer, url, table, mode, properties)
        original_write(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    stored.invoice_lines.append(make_invoice_lines(spark, {}))
    assert retried_tables
    assert stored.invoice_lines.read().count() == 1


def test_pushes_down_date_filters_and_projection_but_not_string_filters(
    stored, configure
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    month_end_df = filter_month_end_window(stored.invoice_lines.read(), AS_OF).drop(
        "description"
    )
    plan = executed_plan(month_end_df.filter("po_number = 'PO1'"))
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan
    assert "EqualTo(po_number" not in plan and "description" not in plan


def test_config_renames_columns_and_single_day_read_uses_all_connections(
    spark, store, stored, configure
):
    configure(
        {
            "spark.billsieve.connections": "3",
            "spark.billsieve.column.total": "line_amount",
        }
    )
    table = with_database_tables(
        store, spark, stored.invoice_lines.database
    ).invoice_lines
    single_day_df = make_invoice_lines(
        spark,
        *({"quantity": quantity} for quantity in [None, -(2**31), *range(-9, 30)]),
    )
    table.append(single_day_df)
    assert "line_amount" in spark.read.jdbc(table.database.url, table.name).columns
    assert table.read().selectExpr("spark_partition_id()").distinct().count() == 3
    assert_rows_equal(table.read(), collect_rows(single_day_df))


FILENAMES = ["r1.csv", "r1.csv", "R1.CSV", "r1.csv ", "", " ", "it's ré😀.csv", None]


@parametrize_collations
def test_file_names_and_sizes_are_independent_of_collation(spark, stored):
    stored.po_receipts.append(
        receipts(spark, *({"filename": name} for name in FILENAMES))
    )
    assert_rows_equal(
        stored.po_receipts.file_names(), [(name,) for name in set(FILENAMES)]
    )
    assert_rows_equal(
        stored.po_receipts.file_sizes(),
        [(name, FILENAMES.count(name), date(2020, 1, 31)) for name in set(FILENAMES)],
    )


def test_pushes_down_file_name_latest_date_and_order_lookup_queries(
    spark, stored, monkeypatch
):
    assert stored.po_receipts.latest("receipt_date") is None
    stored.po_receipts.append(
        receipts(
            spark, {}, {"po_number": "PO2", "receipt_date": None}, {"po_number": None}
        )
    )
    order_lookup = Lookup.of(
        make_invoice_lines(spark, {}, {"po_number": "unknown"}).select("po_number")
    )
    assert collect_rows(
        stored.po_receipts.snapshot(among=order_lookup), "po_number"
    ) == [("PO1",)]

    monkeypatch.delattr(JdbcTable, "read")
    assert stored.po_receipts.latest("receipt_date") == "2020-01-31"
    assert collect_rows(stored.po_receipts.file_names()) == [("r1.csv",)]
    assert collect_rows(stored.po_receipts.order_files(order_lookup)) == [
        ("PO1", "r1.csv")
    ]


def test_open_for_copies_rejects_store_with_its_own_rows(spark, store):
    store.invoice_lines.append(make_invoice_lines(spark, {}))
    with pytest.raises(ValueError, match="rows of its own"):
        Store.open_for_copies(spark, store.root)

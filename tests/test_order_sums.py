from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

from billsieve.operators.bloom import MAX_BYTES_CONFIG_KEY
from billsieve.operators.reconcile import reconcile
from billsieve.operators.skew import Lookup
from billsieve.plans import compaction, order_sums
from billsieve.rules import Label
from billsieve.sources.tables import ParquetTable
from billsieve.storage import write_text_file
from billsieve.streaming import feeds, loads
from tests.helpers import (
    AS_OF,
    assert_rows_equal,
    deliveries,
    executed_plan,
    make_export_rows,
    make_invoice_text,
    make_invoice_lines,
    corrupt_data_pages,
    receipts,
    collect_rows,
    count_shuffled_rows,
    collect_stage_metrics,
)


def replicate_across_orders(template_df, order_count: int):
    return template_df.withColumn(
        "po_number",
        F.expr(f"explode(CAST(sequence(1, {order_count}) AS array<string>))"),
    )


def test_sums_reflect_appends_merges_replacements_and_compactions(spark, odd, store):
    store = replace(store, po_receipts=replace(store.po_receipts, merge_from=2))

    def assert_findings_are_current():
        expected = collect_rows(
            reconcile(
                store.invoice_lines.read(),
                store.po_receipts.read(),
                AS_OF,
                month_end=True,
            )
        )
        assert_rows_equal(
            order_sums.compute_month_end_findings(spark, store, AS_OF), expected
        )

    for batch_index in range(3):
        store.invoice_lines.append(
            odd.invoice_lines.filter(f"pmod(hash(filename), 3) = {batch_index}")
        )
        store.po_receipts.append(
            odd.po_receipts.filter(f"pmod(hash(unit_price), 3) = {batch_index}")
        )
        order_sums.get_receipt_sums(spark, store).groups()
    assert_findings_are_current()
    store.invoice_lines.replace(odd.invoice_lines.filter("sku = 'A'"))
    store.po_receipts.replace(
        odd.po_receipts.filter("sku = 'B'").withColumn("received", F.lit(1))
    )
    store.po_receipts.append(receipts(spark, {}))
    assert_findings_are_current()
    for table in (store.invoice_lines, store.po_receipts):
        compaction.compact(table)
    assert_findings_are_current()


def test_sums_merge_without_shuffle_and_spread_blanket_order_across_partitions(
    spark, store
):
    blanket_order_df = receipts(
        spark, *({"po_number": "7", "sku": f"S{number}"} for number in range(50))
    )
    for _ in range(2):
        store.po_receipts.append(
            replicate_across_orders(receipts(spark, {}), 300).union(blanket_order_df)
        )
    order_lookup = Lookup.of(
        replicate_across_orders(receipts(spark, {}), 10).select("po_number")
    )
    groups_df = order_sums.get_receipt_sums(spark, store).groups(order_lookup)
    assert collect_rows(groups_df, "received") == [(20,)] * 60
    assert (
        "Bucketed: true" in executed_plan(groups_df)
        and count_shuffled_rows(groups_df) == 0
    )
    assert (
        groups_df.filter("po_number = '7'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_uncommitted_output_is_not_counted(spark, store):
    store.po_receipts.append(receipts(spark, {}))
    assert collect_rows(
        order_sums.get_receipt_sums(spark, store).groups(), "received"
    ) == [(10,)]
    (success_marker,) = Path(store.root, "order_sums").rglob("_SUCCESS")
    success_marker.unlink()
    assert collect_rows(
        order_sums.get_receipt_sums(spark, store).groups(), "received"
    ) == [(10,)]


def test_batch_of_1000_orders_does_not_scan_stored_rows(
    spark, store, tmp_path, like_a_cluster
):
    folders = [tmp_path / name for name in ("invoices", "exports")]
    for folder in folders:
        folder.mkdir()
    streams = feeds.read_invoice_stream(
        spark, str(folders[0])
    ), feeds.read_receipt_stream(spark, str(folders[1]))

    def run_reconciliation() -> ParquetTable:
        loads.start_reconcile(
            *streams, store, AS_OF, str(tmp_path / "job")
        ).awaitTermination()
        return store.findings

    store.invoice_lines.append(
        replicate_across_orders(make_invoice_lines(spark, {}), 3000)
    )
    store.po_receipts.append(
        replicate_across_orders(receipts(spark, {"quantity": 4, "received": 4}), 3000)
    )
    assert run_reconciliation().read().count() == 3000

    for table in (store.invoice_lines, store.po_receipts):
        corrupt_data_pages(Path(table.path, "rows"))
    deliveries(spark, ("810_2.txt", 1, make_invoice_text(5, order="1"))).write.parquet(
        str(folders[0]), mode="append"
    )
    remaining_receipts_df = replicate_across_orders(
        make_export_rows(
            spark, {"filename": "r2.csv", "quantity": "6", "received": "6"}
        ),
        1000,
    )
    remaining_receipts_df.write.parquet(str(folders[1]), mode="append")
    expected = [
        (Label.OVERAGE, "810_1.txt", 2000),
        (Label.DUPLICATE, "810_1.txt, 810_2.txt", 1),
    ]
    assert_rows_equal(
        run_reconciliation().read().groupBy("finding", "filename").count(), expected
    )


def test_batch_scans_sums_once_and_matches_deleted_duplicate_and_null_rows(
    spark, store, like_a_cluster
):
    store.invoice_lines.append(
        make_invoice_lines(
            spark, {}, {}, {"po_number": None}, {"sku": "B", "quantity": None}
        )
    )
    edge_case_receipts_df = receipts(
        spark,
        {},
        {},
        {"sku": "Deleted", "received": 4},
        {"po_number": None},
        {"sku": None},
    )
    store.po_receipts.append(
        replicate_across_orders(receipts(spark, {}), 5000).union(edge_case_receipts_df)
    )
    expected = collect_rows(
        reconcile(
            store.invoice_lines.read(), store.po_receipts.read(), AS_OF, month_end=True
        )
    )
    assert_rows_equal(
        order_sums.compute_month_end_findings(spark, store, AS_OF), expected
    )
    # The order keys are scattered across the sums and too numerous for Parquet data skipping.
    order_lookup = Lookup.of(
        spark.range(4900, 15_000).selectExpr(
            "IF(id = 4900, 'PO1', string(id)) AS po_number"
        )
    )

    def assert_batch_findings() -> None:
        assert_rows_equal(
            order_sums.compute_month_end_findings(
                spark, store, AS_OF, orders=order_lookup
            ),
            expected,
        )

    assert (
        expected
        and 5000 < collect_stage_metrics(spark, assert_batch_findings)["read"] < 5100
    )


def test_batch_reads_each_stream_once(spark, store, tmp_path):
    folders = [str(tmp_path / name) for name in ("invoices", "exports")]
    deliveries(
        spark, ("810_1.txt", 1, make_invoice_text(5)), ("810_2.txt", 1, None)
    ).write.parquet(folders[0])
    make_export_rows(spark, {}, {"po_number": None}).write.parquet(folders[1])
    streams = feeds.read_invoice_stream(spark, folders[0]), feeds.read_receipt_stream(
        spark, folders[1]
    )
    query = loads.start_reconcile(*streams, store, AS_OF, str(tmp_path / "job"))
    query.awaitTermination()
    assert [
        source["numInputRows"] for source in query.recentProgress[0]["sources"]
    ] == [2, 2]
    assert_rows_equal(
        store.findings.read().select("po_number", "finding"), [("PO1", Label.SHORTAGE)]
    )


def test_bucket_count_scales_with_table_size(spark, store, monkeypatch):
    store.po_receipts.append(replicate_across_orders(receipts(spark, {}), 3000))
    table_bytes = sum(
        file.stat().st_size for file in Path(store.po_receipts.path).rglob("*.parquet")
    )
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(order_sums, "_BYTES_PER_BUCKET", table_bytes / (1.5 * cores))
    assert order_sums.get_receipt_sums(spark, store).groups().count() == 3000
    assert len(list(Path(store.root, "order_sums").rglob("*.parquet"))) == 2 * cores


def test_bucketing_uses_single_shuffle_unless_keys_are_skewed(
    spark, store, like_a_cluster
):
    uniform_df = store.po_receipts.append(
        replicate_across_orders(receipts(spark, {}), 3000)
    )
    sums = order_sums.get_receipt_sums(spark, store)
    write_text_file(spark, f"{sums.path}/_buckets.txt", "8")
    assert count_shuffled_rows(sums._sums_by_bucket(uniform_df)) == 3000
    skewed_sums_df = sums._sums_by_bucket(
        store.po_receipts.append(uniform_df.withColumn("po_number", F.lit("1")))
    )
    assert (
        collect_rows(skewed_sums_df, "received") == [(30_000,)]
        and count_shuffled_rows(skewed_sums_df) < 10
    )


def test_findings_exclude_bloom_filter_false_positives(spark, store, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BYTES_CONFIG_KEY: "0"})
    store.invoice_lines.append(
        replicate_across_orders(make_invoice_lines(spark, {}), 30)
    )
    store.po_receipts.append(
        replicate_across_orders(receipts(spark, {"quantity": 4, "received": 4}), 1)
    )
    order_lookup = Lookup.of(
        replicate_across_orders(make_invoice_lines(spark, {}), 2).select("po_number")
    )
    findings_df = order_sums.compute_month_end_findings(
        spark, store, AS_OF, orders=order_lookup
    )
    assert_rows_equal(
        findings_df.select("po_number", "finding"),
        [("1", Label.OVERAGE), ("2", Label.NOT_FOUND)],
    )

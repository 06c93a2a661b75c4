from pyspark.sql import functions as F

from billsieve.operators.schedule import replay_runs
from billsieve.schemas import RUN_SCHEDULE
from tests.helpers import (
    assert_rows_equal,
    deliveries,
    make_export_rows,
    make_df,
    timestamp_at_hour,
    make_invoice_text,
    make_invoice_lines,
    receipts,
    collect_stage_metrics,
)


def test_receipts_for_out_of_scope_orders_are_not_shuffled(spark, like_a_cluster):
    schedule_df = make_df(spark, RUN_SCHEDULE, [(1, timestamp_at_hour(30), "Y")])
    unrelated_df = receipts(spark, {}).withColumn(
        "po_number", F.expr("explode(CAST(sequence(1, 20000) AS array<string>))")
    )
    stored_tables = make_invoice_lines(spark, {}), receipts(
        spark, {"quantity": 4, "received": 4}
    ).union(unrelated_df)

    def replay() -> None:
        outcomes_df = replay_runs(
            schedule_df, deliveries(spark), make_export_rows(spark), *stored_tables
        )
        assert_rows_equal(outcomes_df.select("run_id", "findings"), [(1, 1)])

    assert collect_stage_metrics(spark, replay)["shuffled"] < 2000


def test_replay_uses_point_in_time_inputs_with_nulls_and_duplicates(
    spark, like_a_cluster
):
    runs = [
        (1, timestamp_at_hour(30), "Y"),
        (2, timestamp_at_hour(32), None),
        (3, timestamp_at_hour(34), "Y"),
        (4, timestamp_at_hour(34), "N"),
        (4, timestamp_at_hour(36), "N"),
    ]
    deliveries_df = deliveries(
        spark,
        ("810_2.txt", 31, make_invoice_text(5, order="PO2")),
        ("810_3.txt", 31, None),
    )
    exports_df = make_export_rows(
        spark,
        {
            "filename": "r2.csv",
            "arrived_at": timestamp_at_hour(33),
            "po_number": "PO2",
            "sku": "Deleted",
        },
    )
    invoices_df = make_invoice_lines(
        spark,
        {},
        {"po_number": None},
        {"invoice_date": None},
        {"sku": "B"},
        {"sku": "B"},
    )
    receipts_df = receipts(
        spark,
        {},
        {"po_number": None},
        {"sku": None},
        {"sku": "B"},
        {"sku": "B", "received": None},
    )
    outcomes_df = replay_runs(
        make_df(spark, RUN_SCHEDULE, runs),
        deliveries_df,
        exports_df,
        invoices_df,
        receipts_df,
    )
    expected = [(1, 0, 0, 1), (2, 2, 0, 2), (3, 0, 1, 2), (4, 0, 0, 2), (4, 0, 0, 2)]
    assert_rows_equal(
        outcomes_df.select("run_id", "edi_files", "po_files", "findings"), expected
    )

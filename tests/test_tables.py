from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from billsieve import storage
from billsieve.operators.audit import with_invoice_month
from billsieve.operators.bloom import MAX_BYTES_CONFIG_KEY
from billsieve.plans import compaction, history
from billsieve.schemas import INT, INVOICE_LINES, STRING, schema
from billsieve.sources import tables
from billsieve.sources.tables import ParquetTable
from tests.helpers import (
    assert_rows_equal,
    executed_plan,
    make_df,
    make_invoice_lines,
    collect_rows,
    count_shuffled_rows,
)

SCHEMA = schema(key=STRING, value=INT)
HISTORY = [("a", 1), ("a", 1), ("b", 2), (None, 3)]


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    make_df(spark, SCHEMA, HISTORY).write.parquet(str(tmp_path / "history"))
    table = ParquetTable(spark, str(tmp_path / "my table"), SCHEMA, key=("key",))
    table.start_from(str(tmp_path / "history"))
    return table


def test_history_path_is_persisted_and_cannot_be_changed(spark, table, store, tmp_path):
    reopened = ParquetTable(spark, table.path, SCHEMA)
    assert_rows_equal(reopened.read(), HISTORY)
    reopened.start_from(f"file:{tmp_path}/history/")
    with pytest.raises(ValueError, match="already in use"):
        reopened.start_from(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.invoice_lines.start_from(str(tmp_path / "mistyped"))


def test_unwritten_table_is_empty(store):
    assert not store.invoice_lines.exists()
    assert store.invoice_lines.read().columns == INVOICE_LINES.names
    assert store.invoice_lines.read().isEmpty()


def test_append_adds_rows_without_affecting_earlier_snapshots(spark, table):
    snapshot_df = table.read()
    assert_rows_equal(table.append(make_df(spark, SCHEMA, [("a", 4)])), [("a", 4)])
    assert_rows_equal(table.read(), [*HISTORY, ("a", 4)])
    assert_rows_equal(table.read_written(), [("a", 4)])
    assert_rows_equal(snapshot_df, HISTORY)


def test_append_missing_is_idempotent(spark, table):
    for _ in range(2):
        table.append_missing(make_df(spark, SCHEMA, [("a", 4), ("c", 5), ("c", 6)]))
    assert_rows_equal(table.read_written(), [("c", 5), ("c", 6)])


def test_replace_deletes_only_earlier_rows_and_survives_compaction(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 4), (None, 5)]))
    table.replace(
        make_df(spark, SCHEMA, [("a", 6)]),
        keys=make_df(spark, "key string", [("a",), ("b",)]),
    )
    table.append(make_df(spark, SCHEMA, [("b", 7)]))
    expected = [("a", 6), (None, 5), ("b", 7)]
    assert_rows_equal(table.read(), expected)
    compaction.compact(table)
    assert_rows_equal(table.read(), expected)
    assert "Join" not in executed_plan(table.read())


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "int(raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), HISTORY)
    table.append(make_df(spark, SCHEMA, [("c", 4)]))
    assert_rows_equal(table.read(), [*HISTORY, ("c", 4)])


def test_read_ignores_uncommitted_files(spark, table):
    no_marker_writer = make_df(spark, SCHEMA, [("c", 4)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{table.path}/rows/batch=1/mode=append")
    assert list(Path(table.path).rglob("*.parquet"))
    assert_rows_equal(table.read(), HISTORY)


def test_partition_by_month_is_idempotent_and_enables_partition_pruning(
    spark, odd, tmp_path
):
    for _ in range(2):
        history.partition_by_month(odd.invoice_lines, str(tmp_path))
    partitioned_df = history.get_monthly_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        partitioned_df.drop("invoice_month"), collect_rows(odd.invoice_lines)
    )
    assert "PartitionFilters: [isnotnull(invoice_month" in executed_plan(
        partitioned_df.filter("invoice_month = '2020-01-01'")
    )


def test_control_totals_detect_price_change(spark):
    source_df, target_df = (
        with_invoice_month(make_invoice_lines(spark, {"unit_price": price}))
        for price in (2.5, 2.500001)
    )
    assert collect_rows(
        history.find_unbalanced_months(source_df, target_df), "invoice_month"
    ) == [(date(2020, 1, 1),)]


def test_scratch_folder_is_created_under_configured_shared_folder(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    original_folder = storage.get_shared_folder(spark)
    spark.conf.set(storage.CHECKPOINT_SETTING, str(tmp_path))
    try:
        assert storage.create_scratch_folder(spark, "test").startswith(
            f"file:{tmp_path}/"
        )
    finally:
        spark.conf.set(storage.CHECKPOINT_SETTING, original_folder)


def test_materialize_writes_checkpoint_files_to_shared_storage(spark):
    def list_checkpoint_files() -> set[str]:
        return set(
            storage.glob_paths(
                spark, f"{spark.sparkContext.getCheckpointDir()}/*/part-*"
            )
        )

    storage.get_shared_folder(spark)
    files_before = list_checkpoint_files()
    materialized_df = storage.materialize(spark.range(0, 10, numPartitions=2))
    assert len(list_checkpoint_files() - files_before) == 2
    assert materialized_df.count() == 10


def test_shared_folder_defaults_to_warehouse_subdirectory(spark, monkeypatch, tmp_path):
    checkpoint_dirs = []
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": str(tmp_path)}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert [storage.get_shared_folder(spark)] == checkpoint_dirs
    assert checkpoint_dirs[0].startswith(f"file:{tmp_path}/")

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.warns(UserWarning, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(spark)


def test_listing_calls_and_folder_count_stay_bounded_after_many_writes(
    spark, table, monkeypatch
):
    table, expected = replace(table, merge_from=4), list(HISTORY)
    for i in range(14):
        row = ("ac"[i % 2], i)
        if i % 5 == 4:
            expected = [
                existing_row for existing_row in expected if existing_row[0] != row[0]
            ]
        (table.replace if i % 5 == 4 else table.append)(make_df(spark, SCHEMA, [row]))
        expected.append(row)

    glob_patterns = []
    with monkeypatch.context() as patch:
        patch.setattr(
            tables, "glob_paths", lambda _, pattern: glob_patterns.append(pattern)
        )
        assert_rows_equal(table.read(), expected)
    assert len(glob_patterns) == 1 and "*" not in glob_patterns[0]
    assert len(folders := table.current_folders()) <= 4
    assert any("/history/" in file for file in table.read().inputFiles())

    # Simulate a manifest truncated by a crash.
    storage.write_text_file(spark, f"{table.path}/head.json", "[17, [")
    assert table.current_folders() == folders


def test_file_names_reads_registry_without_scanning_data_files(spark, store, tmp_path):
    make_invoice_lines(spark, {"filename": "old"}, {"filename": "gone"}).write.parquet(
        str(tmp_path / "history")
    )
    store.invoice_lines.start_from(str(tmp_path / "history"))
    store.invoice_lines.append(
        make_invoice_lines(spark, {"filename": "new"}, {"filename": "new"})
    )
    store.invoice_lines.replace(
        make_invoice_lines(spark), keys=make_invoice_lines(spark, {"filename": "gone"})
    )
    file_names_df = store.invoice_lines.file_names()
    assert_rows_equal(file_names_df, [("old",), ("new",)])
    assert not any(
        "/rows/" in file or "/history/" in file for file in file_names_df.inputFiles()
    )


def test_read_shuffles_only_replacement_candidates_when_keys_cannot_be_broadcast(
    spark, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    numbered_rows = [(str(i), i) for i in range(5000)]
    table.append(make_df(spark, SCHEMA, numbered_rows))
    table.replace(make_df(spark, SCHEMA, [(None, 4), ("a", 5), ("0", 6)]))
    table.append(make_df(spark, SCHEMA, [("a", 5), ("1", 7)]))
    table.replace(make_df(spark, SCHEMA, [("0", 8), ("1", 9)]))
    expected = [
        *numbered_rows[2:],
        ("b", 2),
        (None, 4),
        ("a", 5),
        ("a", 5),
        ("0", 8),
        ("1", 9),
    ]
    assert_rows_equal(table.read(), expected)
    assert count_shuffled_rows(table.read()) < 100
    configure({MAX_BYTES_CONFIG_KEY: "0"})
    assert_rows_equal(table.read(), expected)

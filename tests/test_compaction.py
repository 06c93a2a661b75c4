import json
from dataclasses import replace
from pathlib import Path

import pytest

from billsieve import cli, storage
from billsieve.operators.bloom import MAX_BYTES_CONFIG_KEY
from billsieve.plans import compaction
from billsieve.plans.compaction import CompactionSummary, compact, data_files, vacuum
from billsieve.plans.history import ControlTotalsError
from billsieve.schemas import INT, STRING, schema
from billsieve.sources.tables import ParquetTable
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    make_df,
    make_invoice_lines,
    collect_rows,
    collect_stage_metrics,
)

SCHEMA = schema(key=STRING, value=INT, part=INT)
SMALL_FILE_BYTES = 20_000


def make_numbered_rows(spark, start: int, count: int, files: int = 1):
    df = spark.range(start, start + count, numPartitions=files)
    return df.selectExpr(
        "md5(string(id)) AS key", "int(id) AS value", "int(id % 2) AS part"
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


@pytest.fixture(params=[(), ("part",)], ids=["plain", "partitioned"])
def worn(spark, tmp_path, request) -> ParquetTable:
    """Build a fragmented table that needs compaction.

    It holds historical data and a batch, each written by two tasks, a large batch, small and empty batches,
    and two replaced rows.
    """
    make_numbered_rows(spark, 0, 6000, files=2).write.parquet(
        str(tmp_path / "old rows"), partitionBy=request.param or None
    )
    table = ParquetTable(
        spark,
        str(tmp_path / "my table"),
        SCHEMA,
        key=("key",),
        partition_by=request.param,
    )
    table.start_from(str(tmp_path / "old rows"))
    table.append(make_numbered_rows(spark, 10_000, 6000, files=2))
    table.append(make_numbered_rows(spark, 20_000, 3000))
    for count in (4, 4, 0):
        table.append(make_numbered_rows(spark, 30_000, count))
    table.replace(
        make_numbered_rows(spark, 0, 1)
        .union(make_numbered_rows(spark, 10_000, 1))
        .selectExpr("key", "NULL AS value", "part")
    )
    return table


def test_compaction_rewrites_only_small_or_stale_files_and_is_idempotent(spark, worn):
    rows = collect_rows(worn.read())
    files = data_files(worn)
    retained_uris = {
        file.uri
        for file in files
        if file.size >= SMALL_FILE_BYTES and file.current_rows == file.rows
    }
    summary = compact(worn, SMALL_FILE_BYTES)
    assert (summary.files_rewritten, summary.rows_dropped) == (
        len(files) - len(retained_uris),
        2,
    )

    files_after = data_files(worn)
    assert len(retained_uris) == 5 * 2 ** len(
        worn.partition_by
    ) - 2 and retained_uris < {file.uri for file in files_after}
    assert sum(file.rows for file in files_after) == len(rows)
    small_file_partitions = [
        file.partition for file in files_after if file.size < SMALL_FILE_BYTES
    ]
    assert len(small_file_partitions) == len(set(small_file_partitions))
    mtimes_before = get_file_mtimes(worn.path)
    assert (
        compact(worn, SMALL_FILE_BYTES) == CompactionSummary()
        and get_file_mtimes(worn.path) == mtimes_before
    )

    history_mtimes = get_file_mtimes(f"{worn.path}/../old rows")
    assert vacuum(worn) == compaction.list_superseded_paths(worn) == []
    assert get_file_mtimes(f"{worn.path}/../old rows") == history_mtimes
    assert_rows_equal(worn.read(), rows)


def test_compacted_table_supports_writes_and_recompaction_and_tolerates_corrupt_head_file(
    spark, worn
):
    worn = replace(worn, merge_from=2)
    expected = [
        row for row in collect_rows(worn.read()) if row[1] not in (5999, 15_999)
    ]
    compact(worn, SMALL_FILE_BYTES)
    worn.replace(
        make_numbered_rows(spark, 0, 0),
        keys=make_numbered_rows(spark, 5999, 1).union(
            make_numbered_rows(spark, 15_999, 1)
        ),
    )
    for start in (40_000, 50_000):
        expected += collect_rows(worn.append(make_numbered_rows(spark, start, 2)))
    assert compact(worn, SMALL_FILE_BYTES).rows_dropped == 2
    vacuum(worn)
    # Simulate a head file truncated by a crash.
    storage.write_text_file(spark, f"{worn.path}/head.json", "[")
    assert_rows_equal(worn.read(), expected)


@pytest.mark.parametrize("fault", ["value + 1", "nullif(value, 3)", None])
def test_corrupted_or_interrupted_rewrite_is_not_committed(
    spark, tmp_path, monkeypatch, fault
):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA)
    original_write = ParquetTable._write_folder
    rows = collect_rows(table.append(make_numbered_rows(spark, 0, 10, files=3)))
    folders = table.current_folders()

    def faulty_write(table, df, *args):
        folder = original_write(
            table, df.selectExpr("key", f"{fault or 'value'} AS value", "part"), *args
        )
        if not fault:
            raise Stopped
        return folder

    with monkeypatch.context() as patch, pytest.raises(
        ControlTotalsError if fault else Stopped
    ):
        patch.setattr(ParquetTable, "_write_folder", faulty_write)
        compact(table)
    assert table.current_folders() == folders
    assert compact(table) == CompactionSummary(3, 10, 0)
    assert_rows_equal(table.read(), rows)


def test_files_written_by_another_process_are_reported_but_not_deleted(
    spark, store, monkeypatch, capsys
):
    for name in ("810_1.txt", "810_2.txt"):
        store.invoice_lines.append(make_invoice_lines(spark, {"filename": name}))
    mtimes_before = get_file_mtimes(f"{store.invoice_lines.path}/rows")
    monkeypatch.setattr(storage, "_own_folders", set())
    cli.main(["compact", f"--store={store.root}"])
    report = json.loads(capsys.readouterr().out)
    assert (report["table"], report["rows_rewritten"], len(report["superseded"])) == (
        "invoice_lines",
        2,
        2,
    )
    assert vacuum(store.invoice_lines) == report["superseded"]
    assert (
        mtimes_before.items()
        <= get_file_mtimes(f"{store.invoice_lines.path}/rows").items()
    )
    assert not storage.remove_if_owned(spark, store.root)
    assert_rows_equal(
        store.invoice_lines.file_names(), [("810_1.txt",), ("810_2.txt",)]
    )


def test_table_with_all_rows_deleted_compacts_to_empty(spark, tmp_path, like_a_cluster):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, key=("key",))
    table.replace(
        make_numbered_rows(spark, 0, 0),
        keys=table.append(make_numbered_rows(spark, 0, 10)),
    )
    assert compact(table) == CompactionSummary(2, 0, 10)
    assert table.read_with_files(superseded=True).isEmpty()


@pytest.mark.parametrize(
    "threshold, filter_bytes", [("10m", "1000"), ("-1", "1000"), ("-1", "0")]
)
def test_file_row_counts_handle_null_and_duplicate_keys(
    spark, tmp_path, configure, threshold, filter_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            MAX_BYTES_CONFIG_KEY: filter_bytes,
        }
    )
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, key=("key", "part"))

    def make_batch(*keys: tuple):
        return make_df(spark, SCHEMA, [(key, 1, part) for key, part in keys]).coalesce(
            1
        )

    table.append(
        make_batch(("a", 1), ("a", 1), ("a", None), (None, 1), (None, None), ("b", 1))
    )
    table.replace(make_batch(("a", 1), (None, None)))
    table.replace(
        make_batch((None, None), (None, None)),
        keys=make_batch((None, None), ("a", None), ("c", 1)),
    )
    table.append(make_batch(("a", None)))
    counts = sorted(
        (file.batch, file.rows, file.current_rows) for file in data_files(table)
    )
    assert counts == [(1, 6, 2), (2, 2, 1), (3, 2, 2), (4, 1, 1)]


def test_invoice_table_compaction_reports_totals_within_scan_budget(
    spark, store, like_a_cluster
):
    table, totals = store.invoice_lines, []
    filename_expr = (
        "explode(transform(sequence(0, 4999), n -> string(n div 2))) AS filename"
    )
    table.append(
        make_invoice_lines(spark, {})
        .drop("filename")
        .selectExpr("*", filename_expr)
        .coalesce(1)
    )
    table.replace(
        make_invoice_lines(
            spark, {"filename": "7", "quantity": None}, {"filename": None}
        ).coalesce(1)
    )
    metrics = collect_stage_metrics(
        spark,
        lambda: totals.extend(collect_rows(compaction.compact_invoice_table(table))),
    )
    control_totals = (5000, 2500, 49_990, 124_975.0)
    assert totals == [
        ("BEFORE", *control_totals, 2, 5002),
        ("AFTER", *control_totals, 1, 5000),
    ]
    # Per-file row counts, BEFORE totals and the rewrite take five scans. Validation and AFTER totals take two.
    assert metrics["read"] < 7.1 * 5000


def test_storage_totals_include_undeleted_superseded_files(spark, store, monkeypatch):
    for name in ("810_1.txt", "810_2.txt"):
        store.invoice_lines.append(
            make_invoice_lines(spark, {"filename": name}).coalesce(1)
        )
    monkeypatch.setattr(storage, "_own_folders", set())
    totals_df = compaction.compact_invoice_table(store.invoice_lines).select(
        "stage", "lines", "data_files", "stored_rows"
    )
    assert_rows_equal(totals_df, [("BEFORE", 2, 2, 2), ("AFTER", 2, 3, 4)])

"""Tests for the end-to-end job and its report, run log and ledger."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from billsieve import cli
from billsieve.operators.report import HEADINGS, format_report, with_run_status
from billsieve.plans.ledger import update_ledger
from billsieve.queries import runs
from billsieve.rules import Label
from billsieve.schemas import FINDINGS
from billsieve.sources.report_files import (
    read_numbered_report,
    read_report,
    write_report,
)
from tests.helpers import (
    AS_OF,
    assert_rows_equal,
    deliveries,
    make_export_rows,
    make_df,
    make_invoice_text,
    count_spark_jobs,
    make_invoice_lines,
    receipts,
    collect_rows,
)


def read_csv_files(folder: str) -> list[list[list[str]]]:
    def read_rows(file: Path) -> list[list[str]]:
        with file.open(newline="", encoding="utf-8") as stream:
            return list(csv.reader(stream))

    return [read_rows(file) for file in sorted(Path(folder).glob("*.csv"))]


def test_run_status_covers_all_outcomes(spark):
    expected = [
        (1, 1, 1, "FINDINGS"),
        (1, 0, 1, "FINDINGS_STALE_INPUT"),
        (1, 1, 0, "FINDINGS_STALE_INPUT"),
        (1, 0, 0, "FINDINGS_STALE_INPUT"),
        (0, 0, 0, "NO_INPUT"),
        (0, 0, 1, "NO_EDI_INPUT"),
        (0, 1, 0, "NO_PO_INPUT"),
        (0, 1, 1, "CLEAN"),
    ]
    counts_df = make_df(
        spark,
        "findings long, edi_files long, po_files long",
        [row[:3] for row in expected],
    )
    assert_rows_equal(with_run_status(counts_df), expected)


def test_report_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path
):
    texts = [
        "",
        " ",
        " 007 ",
        "a,b",
        'say "hi"',
        '""',
        "back\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
        "null",
        "PO",
        "😀",
    ]
    rows = [
        {"po_number": text, "sku": text, "status": "Open", "filename": text}
        for text in [*texts, None]
    ]
    findings = make_df(
        spark,
        FINDINGS,
        [row | {"edi_date": "0001-01-01", "diff": 1e-7} for row in rows],
    )
    assert write_report(findings, str(tmp_path / "report")) == len(rows)
    assert_rows_equal(
        read_report(spark, str(tmp_path / "report")),
        collect_rows(format_report(findings)),
    )


def test_report_is_globally_sorted_with_header_in_each_file(
    spark, tmp_path, like_a_cluster
):
    keys = [(f"2020-01-{1 + n % 3:02}", f"PO{n}") for n in range(100)]
    path = str(tmp_path / "report")
    findings = make_df(
        spark, FINDINGS, [{"edi_date": day, "po_number": order} for day, order in keys]
    )
    write_report(findings, path, rows_per_file=5)

    files = read_csv_files(path)
    assert len(files) >= 20
    assert all(file[0] == list(HEADINGS.values()) for file in files)
    assert [(row[3], row[0]) for file in files for row in file[1:]] == sorted(keys)
    numbered_df = read_numbered_report(spark, path).selectExpr(
        "row_no", "string(edi_date)", "po_number"
    )
    assert_rows_equal(
        numbered_df, [(row_no, *key) for row_no, key in enumerate(sorted(keys), 1)]
    )


def test_cli_runs_job_and_rerun_skips_loaded_files(spark, store, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "810_1.txt").write_text(make_invoice_text(12))
    make_export_rows(spark, {}).write.parquet(str(tmp_path / "exports"))

    def run_cli(*options: str) -> dict:
        path_args = [
            f"--invoices={tmp_path}/inbox",
            f"--archive={tmp_path}/done",
            f"--receipts={tmp_path}/exports",
        ]
        cli.main(
            ["run", f"--store={store.root}", f"--as-of={AS_OF}", *path_args, *options]
        )
        return json.loads(capsys.readouterr().out)

    first_run = run_cli()
    second_run = run_cli("--month-end=Y", "--separate-file-lists", "--ledger")

    columns = ("finding", "edi_qty", "po_received", "filename")
    assert collect_rows(read_report(spark, first_run["report"]), *columns) == [
        (Label.OVERAGE, 12, 10, "810_1.txt")
    ]
    assert collect_rows(read_report(spark, second_run["report"]), *columns) == [
        (Label.OVERAGE, 12, 10, None)
    ]
    assert read_csv_files(second_run["report"] + "-files") == [
        [["PO", "EDI Files"], ["PO1", "810_1.txt"]]
    ]
    run_log_df = store.run_log.read().select(
        "month_end", "edi_files", "po_files", "findings", "status"
    )
    assert_rows_equal(
        run_log_df,
        [(False, 1, 1, 1, "FINDINGS"), (True, 0, 0, 1, "FINDINGS_STALE_INPUT")],
    )
    assert collect_rows(store.ledger.read(), "state") == [("NEW",)]


def test_ledger_tracks_finding_states_across_runs(spark, store):
    def update_and_get_states(days: int) -> dict[str, str]:
        return dict(
            collect_rows(
                update_ledger(store, AS_OF + timedelta(days=days)), "po_number", "state"
            )
        )

    store.invoice_lines.append(
        make_invoice_lines(
            spark, {"po_number": "stays"}, {"po_number": "grows", "quantity": 8}
        )
    )
    store.invoice_lines.append(
        make_invoice_lines(spark, {"po_number": "heals", "quantity": 8})
    )
    store.po_receipts.append(
        receipts(spark, {"po_number": "grows"}, {"po_number": "heals"})
    )
    assert update_and_get_states(0) == {"stays": "NEW", "grows": "NEW", "heals": "NEW"}

    store.invoice_lines.append(
        make_invoice_lines(
            spark, {"po_number": "grows"}, {"po_number": "heals", "quantity": 2}
        )
    )
    for _ in range(2):
        assert update_and_get_states(1) == {
            "stays": "UNCHANGED",
            "grows": "CHANGED",
            "heals": "RESOLVED",
        }
    assert update_and_get_states(2) == {
        "stays": "UNCHANGED",
        "grows": "UNCHANGED",
        "heals": "RESOLVED",
    }

    store.invoice_lines.append(make_invoice_lines(spark, {"po_number": "heals"}))
    assert update_and_get_states(3)["heals"] == "NEW"


def test_daily_run_stays_within_spark_job_limit(spark, sample_root):
    assert (
        count_spark_jobs(
            spark, lambda: runs.daily_run(spark, str(sample_root / "sf0.01")).collect()
        )
        <= 45
    )

"""Read and write the report as spreadsheet-compatible CSV files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns
from billsieve.operators.reconcile import Findings, order_files
from billsieve.operators.report import HEADINGS, REPORT_SCHEMA, format_report
from billsieve.operators.skew import (
    fits_broadcast,
    build_key_set,
    restrict,
    build_row_size_expr,
)
from billsieve.schemas import schema
from billsieve.sources.tables import create_empty_df
from billsieve.storage import glob_paths, materialize, materialize_with_metrics

# Spreadsheets are limited to just over a million rows.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    findings: Findings | DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Write the findings to the new folder `path` and return the row count. Nothing is written if there are none.

    Every file has a header row, and sorting the files by name gives the report order.
    """
    findings_df, file_list = (
        findings if isinstance(findings, Findings) else (findings, F.col("filename"))
    )
    report_df = format_report(findings_df)
    aggregates = {
        "rows": "count(*)",
        "size": f"sum({build_row_size_expr(report_df)})",
        "unlisted": "count_if(filename IS NULL)",
    }
    report_df, metrics = materialize_with_metrics(report_df, **aggregates)
    if row_count := metrics["rows"]:
        # Coalesce a small report into one file. Its size is unknown if long file lists are yet to be populated.
        if fits_broadcast(report_df, metrics["size"]) and not metrics["unlisted"]:
            report_df = report_df.coalesce(1)
        writer = Findings(report_df, file_list).ordered().toDF(*HEADINGS.values()).write
        writer.option("maxRecordsPerFile", rows_per_file).csv(path, **_CSV_OPTIONS)
    return row_count


def write_order_files(lines_df: DataFrame, report_path: str, path: str) -> None:
    """Write the source filenames of the orders in a saved report, one per row, to the new folder `path`."""
    order_keys = build_key_set(
        read_report(lines_df.sparkSession, report_path), "po_number"
    )
    filenames_df = restrict(order_files(lines_df), order_keys).orderBy(
        "po_number", "filename"
    )
    writer = filenames_df.toDF(*(HEADINGS[name] for name in filenames_df.columns)).write
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path, **_CSV_OPTIONS)


def _read_with_filenames(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None or not glob_paths(spark, path):
        return create_empty_df(spark, REPORT_SCHEMA).withColumn("part", F.lit(""))
    csv_schema = schema(
        **{HEADINGS[field.name]: field.dataType for field in REPORT_SCHEMA}
    )
    # Null is written as an empty field and an empty string as "". A null sentinel that never occurs keeps them distinct.
    df = spark.read.csv(
        path, csv_schema, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return df.select("*", "_metadata.file_name").toDF(*REPORT_SCHEMA.names, "part")


def read_report(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a saved report with `REPORT_SCHEMA`, or return an empty DataFrame if there is none."""
    return _read_with_filenames(spark, path).drop("part")


def read_numbered_report(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a report like `read_report` and add `row_no`, the 1-based row number across all files."""
    # A multiline CSV file is read sequentially by a single task, so its row IDs are consecutive.
    df = materialize(
        _read_with_filenames(spark, path).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    # There is one offset per file, which bounds both the unpartitioned window and the broadcast.
    offsets_df = (
        df.groupBy("part")
        .agg(*aliased_columns(rows="count(*)", last_id="max(row_id)"))
        .selectExpr("part", "sum(rows) OVER (ORDER BY part) - last_id AS offset")
    )
    return df.join(F.broadcast(offsets_df), "part").selectExpr(
        "row_id + offset AS row_no", *REPORT_SCHEMA.names
    )

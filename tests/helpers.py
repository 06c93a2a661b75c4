"""Builders for small synthetic inputs and helpers for comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billsieve import schemas
from tests.odd_tables import TABLES

DAY = date(2020, 1, 31)
AS_OF = date(2020, 2, 2)

DEFAULT_INVOICE_LINE = {
    "filename": "810_1.txt",
    "po_number": "PO1",
    "invoice_number": "INV1",
    "invoice_date": DAY,
    "doc_type": "DI",
    "quantity": 10,
    "unit_price": 2.5,
    "total": 25.0,
    "description": "glove",
    "sku": "A",
    "measure_unit": "EA",
}

DEFAULT_RECEIPT = {
    "po_number": "PO1",
    "status": "Open",
    "sku": "A",
    "receipt_date": DAY,
    "measure_unit": "EA",
    "uom_quantity": 1,
    "quantity": 10,
    "received": 10,
    "remaining": 0,
    "unit_price": 2.5,
    "filename": "r1.csv",
}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` after 2020-02-01 00:00 UTC."""
    return datetime(2020, 2, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_invoice_lines(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one invoice line per dict of overrides to `DEFAULT_INVOICE_LINE`."""
    return make_df(
        spark,
        schemas.INVOICE_LINES,
        [DEFAULT_INVOICE_LINE | override for override in overrides],
    )


def receipts(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one receipt per dict of overrides to `DEFAULT_RECEIPT`, which matches `DEFAULT_INVOICE_LINE`."""
    return make_df(
        spark,
        schemas.PO_RECEIPTS,
        [DEFAULT_RECEIPT | override for override in overrides],
    )


def make_export_rows(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one export row per dict of overrides, defaulting to the `DEFAULT_RECEIPT` values as strings."""
    defaults = {name: str(value) for name, value in DEFAULT_RECEIPT.items()} | {
        "arrived_at": timestamp_at_hour(0)
    }
    return make_df(
        spark,
        schemas.RECEIPT_EXPORTS,
        [defaults | {"row_no": n} | row for n, row in enumerate(overrides, 1)],
    )


def deliveries(spark: SparkSession, *files: tuple[str, float, str]) -> DataFrame:
    """Build deliveries from (filename, arrival hour, text) tuples."""
    return make_df(
        spark,
        schemas.EDI_FILES,
        [(name, timestamp_at_hour(hour), text) for name, hour, text in files],
    )


def make_invoice_text(
    *quantities: object,
    order: str = "PO1",
    number: str = "INV1",
    day: date = DAY,
    sender: str = "ONE",
) -> str:
    """Build X12 invoice text with one line item per quantity, based on `DEFAULT_INVOICE_LINE`."""
    items = "".join(
        f"IT1*1*{quantity}*EA*2.5**VN*A~PID*F****glove~" for quantity in quantities
    )
    return f"ISA******{sender}~BIG*{day:%Y%m%d}*{number}**{order}***DI~{items}"


def _normalize_value(value: object) -> object:
    """Make a value hashable. Doubles keep 14 significant digits, as engines round very large quotients differently."""
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.14g}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as normalized tuples, preserving their order and optionally selecting only `columns`."""
    return [
        _normalize_value(row)
        for row in df.select(*columns or ["*"]).toArrow().to_pylist()
    ]


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    assert Counter(collect_rows(df)) == Counter(map(_normalize_value, expected))


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against a dataset folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(
    spark: SparkSession, query: Callable, sql: str, folders: list[str]
) -> None:
    """Assert that `query` and `sql` return the same columns and rows, checking all datasets concurrently."""

    def check_dataset(folder: str) -> None:
        result = query(spark, folder)
        columns, expected = run_sql(folder, sql)
        assert result.columns == columns
        assert_rows_equal(result, expected)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, folders))


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    if "AdaptiveSparkPlan" in plan.nodeName():
        yield from _iter_plan_nodes(plan.executedPlan())
    elif "QueryStage" in plan.nodeName():
        yield from _iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(index))


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    df.collect()
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by a query's Parquet scans, which excludes skipped row groups."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows written by all shuffles in a query."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs that `action` triggers, across all threads."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Count the rows `read` from files and `shuffled` by all stages of `action`, across all threads."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    for stage in map(
        context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
    return metrics


def corrupt_data_pages(folder: Path) -> None:
    """Overwrite the data pages of a test's own Parquet files with invalid bytes, leaving the footers readable."""
    for file in folder.rglob("*.parquet"):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - 4 - footer_size)
            + content[-footer_size:]
        )

"""Partition the invoice history by month to enable partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from billsieve import schemas
from billsieve.functions import money
from billsieve.functions.sql import aliased_columns
from billsieve.operators.audit import with_invoice_month
from billsieve.sources.tables import ParquetTable

MONTHLY_LINES_SCHEMA = StructType(
    [*schemas.INVOICE_LINES, StructField("invoice_month", schemas.DATE)]
)


class ControlTotalsError(RuntimeError):
    """Raised when a rewritten table's control totals do not match its source."""


def get_monthly_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the invoice history table at `path`, partitioned by `invoice_month`."""
    return ParquetTable(
        spark,
        path,
        MONTHLY_LINES_SCHEMA,
        partition_by=("invoice_month",),
        sort_by=("invoice_date",),
    )


def find_unbalanced_months(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the months in which source and target differ in row count, quantity or exact amount."""
    signed_df = source_df.selectExpr("*", "1L AS side").unionByName(
        target_df.selectExpr("*", "-1L AS side")
    )
    amount_expr = f"quantity * {money.to_price('unit_price')}"
    diff_cols = aliased_columns(
        lines="sum(side)",
        quantity="sum(side * quantity)",
        amount=f"sum(side * {amount_expr})",
    )
    return (
        signed_df.groupBy("invoice_month")
        .agg(*diff_cols)
        .filter("lines <> 0 OR quantity <> 0 OR amount <> 0")
    )


def partition_by_month(lines_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the monthly table at `path` with `lines_df`, validate its control totals and return the stored rows."""
    source_df = with_invoice_month(lines_df)
    # Rebalance so that a small month is written to one file and a large month is split across tasks.
    target_df = get_monthly_table(lines_df.sparkSession, path).overwrite(
        source_df.hint("rebalance", "invoice_month")
    )
    if mismatch := find_unbalanced_months(source_df, target_df).first():
        raise ControlTotalsError(f"{path} differs from its source: {mismatch.asDict()}")
    return target_df

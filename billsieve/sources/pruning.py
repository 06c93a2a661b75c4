"""Row group pruning and aggregate pushdown, using Parquet metadata to skip most of the data."""

from contextlib import suppress
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.operators.skew import Lookup, looks_small

ROW_GROUP_ROWS = 100_000

# A false positive on any lookup key causes the row group to be read, so the per-key rate must be very low.
_BLOOM_FILTER_FPP = 1e-6

# Only Spark's V2 Parquet source pushes aggregates down to footers. With one row per file, AQE is unnecessary.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}


def bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return writer options for row groups of `ROW_GROUP_ROWS` rows, each with Bloom filters on `columns`."""
    options = {
        "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for column in columns:
        options |= {
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.bloom.filter.fpp#{column}": str(_BLOOM_FILTER_FPP),
            f"parquet.bloom.filter.candidates.number#{column}": "8",
            # Parquet does not write a Bloom filter for a dictionary-encoded column.
            f"parquet.enable.dictionary#{column}": "false",
        }
    return options if columns else {}


def prune_row_groups(rows: DataFrame, among: Lookup | None) -> DataFrame:
    """Add a pushdown filter to `rows` so the scan skips row groups that contain none of the keys in `among`.

    Pruning gains little with many keys or a small input, so in those cases `rows` is returned unfiltered.
    """
    if among is None or looks_small(rows) or among.as_condition is None:
        return rows
    return rows.filter(among.as_condition)


class ColumnMax(NamedTuple):
    """A column's maximum as a string (None if all values are null) and a query that computes it the same way."""

    value: str | None
    query: DataFrame


def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config plus aggregate pushdown, leaving the caller's session unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _AGGREGATE_PUSHDOWN_SETTINGS
    ).items() - session.conf.getAll.items():
        # Application-wide configs cannot be set on a session, but already apply to it.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def get_column_max(rows: DataFrame, column: str, paths: list[str]) -> ColumnMax:
    """Return the maximum of `column` in `rows`, which is backed by the Parquet data at `paths`.

    The maximum from footer statistics is only an estimate: a file with an all-null row group has none, footers
    include replaced rows, and their columns are resolved by position. The estimate is therefore used as a scan filter
    that skips every row group below it. The full column is scanned only if no row reaches the estimate.
    """
    values_df = rows.select(column).dropna()
    max_expr = F.max(column).alias(column)

    def collect_scalar(df: DataFrame) -> str | None:
        return next(
            (value for (value,) in df.selectExpr(f"string({column})").collect()), None
        )

    if paths:
        reader = _create_pushdown_session(rows.sparkSession).read.schema(rows.schema)
        footer_max_df = (
            reader.options(ignoreCorruptFiles=True, recursiveFileLookup=True)
            .parquet(*paths)
            .agg(max_expr)
        )
        estimate = F.lit(collect_scalar(footer_max_df)).try_cast(
            rows.schema[column].dataType
        )
        if (
            value := collect_scalar(
                values_df.filter(F.col(column) >= estimate)
                .orderBy(F.desc(column))
                .limit(1)
            )
        ) is not None:
            return ColumnMax(
                value,
                values_df.filter(F.col(column) >= footer_max_df.scalar()).agg(max_expr),
            )
    return ColumnMax(collect_scalar(values_df.agg(max_expr)), values_df.agg(max_expr))

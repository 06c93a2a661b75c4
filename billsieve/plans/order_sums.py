"""Compute month-end findings for selected orders from stored aggregates, without rescanning the source rows.

Each batch of invoice lines or receipts is aggregated once into a partition of a bucketed table. All partial sums for a
group are in the same bucket, so Spark merges them on read without a shuffle. Bucketing by order and SKU reduces skew
from blanket orders. The files are sorted by order number and have Bloom filters on it.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions.sql import literal, aliased_columns
from billsieve.operators import rollups
from billsieve.operators.matching import match_groups
from billsieve.operators.reconcile import build_findings, order_files
from billsieve.operators.skew import (
    Lookup,
    estimate_size_bytes,
    looks_small,
    compute_task_count,
)
from billsieve.plans.ingest import run_concurrently
from billsieve.rules import DEFAULT_RULES, Rules, month_end_start
from billsieve.schemas import INVOICE_GROUP_KEY, ORDER_LINE_KEY, RECEIPT_GROUP_KEY
from billsieve.sources import derived, pruning
from billsieve.sources.store import Store
from billsieve.sources.tables import ParquetTable, Table, create_empty_df
from billsieve.storage import (
    SUCCESS_MARKER_OPTIONS,
    absolute_path,
    materialize,
    read_text_file,
    write_text_file,
)

# Compressed source bytes per bucket. One task can aggregate and sort about a million rows without spilling.
_BYTES_PER_BUCKET = 8 * 2**20

# A bucket is skewed if its row count exceeds this multiple of the average.
_COMPACTION_FACTOR = 2


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class OrderSums:
    """A table's aggregates by `keys`, computed by `summarize` and stored at `path`. Not safe for concurrent jobs."""

    spark: SparkSession
    table: Table
    path: str
    summarize: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]

    def groups(self, orders: Lookup | None = None, exactly: bool = True) -> DataFrame:
        """Return the table's current aggregates, optionally filtered to `orders`.

        With `exactly=False`, the result may include a few other orders, which avoids a shuffle for a large lookup.
        Non-Parquet tables have no immutable batches to pre-aggregate, so they are queried for the orders' rows.
        """
        if isinstance(self.table, ParquetTable):
            sums_df = pruning.prune_row_groups(self._bucketed(self.table), orders)
        else:
            sums_df = self.table.snapshot(self.summarize, orders)
        merge = partial(rollups.merge_sums, keys=self.keys)
        if orders is None:
            return merge(sums_df)
        return (
            orders.restrict(sums_df, merge)
            if exactly
            else merge(orders.narrow(sums_df))
        )

    @cached_property
    def _name(self) -> str:
        return f"billsieve_sums_{_digest(self.path)}"

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, fixed on first use from the table size, with at least one bucket per cluster core."""
        metadata_path = f"{self.path}/_buckets.txt"
        if not read_text_file(self.spark, metadata_path):
            size_bytes = sum(
                estimate_size_bytes(read_batch())
                for read_batch in self.table.parts(as_written=True).values()
            )
            write_text_file(
                self.spark,
                metadata_path,
                str(compute_task_count(self.spark, size_bytes, _BYTES_PER_BUCKET)),
            )
        return int(read_text_file(self.spark, metadata_path))

    def _forget(self) -> None:
        """Drop the table from the catalog. It is an external table, so its data files are preserved."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def _crowds_a_bucket(self, rows: DataFrame) -> bool:
        bucket_cols = aliased_columns(
            bucket=f"pmod(hash({', '.join(ORDER_LINE_KEY)}), {self._buckets})"
        )
        row_counts = [
            count for _, count in rows.groupBy(*bucket_cols).count().collect()
        ]
        return max(row_counts, default=0) * self._buckets > _COMPACTION_FACTOR * sum(
            row_counts
        )

    def _sums_by_bucket(self, rows: DataFrame) -> DataFrame:
        """Aggregate `rows` with partitioning that matches the buckets, so each bucket is written as one file.

        Most groups have a single row, which is smaller than its aggregates, so rows are shuffled once and aggregated
        within their bucket. They are pre-aggregated only if a skewed order line would cause a straggler task.
        """
        if not looks_small(rows) and self._crowds_a_bucket(rows):
            return self.summarize(rows).repartition(self._buckets, *ORDER_LINE_KEY)
        return self.summarize(rows.repartition(self._buckets, *ORDER_LINE_KEY))

    def _write(self, rows: DataFrame, folder: str) -> None:
        writer = (
            self._sums_by_bucket(rows)
            .write.bucketBy(self._buckets, *ORDER_LINE_KEY)
            .sortBy(*ORDER_LINE_KEY)
        )
        self._forget()
        writer.saveAsTable(
            self._name,
            "parquet",
            path=folder,
            **SUCCESS_MARKER_OPTIONS,
            **pruning.bloom_filter_options("po_number"),
        )

    def _bucketed(self, table: ParquetTable) -> DataFrame:
        """Return the current batches' aggregates. The catalog entry is recreated, so it need not persist across jobs."""
        schema = self.summarize(create_empty_df(self.spark, table.schema)).schema
        folders = derived.materialize_batches(
            self.spark, self.path, table.parts(), self._write
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        self._forget()
        self.spark.sql(
            f"""
            CREATE TABLE {self._name} ({columns_ddl}) USING parquet PARTITIONED BY (batch INT, attempt STRING)
            CLUSTERED BY ({", ".join(ORDER_LINE_KEY)}) INTO {self._buckets} BUCKETS LOCATION {literal(self.path)}"""
        )
        partition_matches = (
            re.search(r"batch=(-?\d+)/attempt=(\w+)$", folder) for folder in folders
        )
        partition_specs = " ".join(
            f"PARTITION (batch = '{match[1]}', attempt = '{match[2]}')"
            for match in partition_matches
        )
        self.spark.sql(f"ALTER TABLE {self._name} ADD {partition_specs}")
        return (
            self.spark.table(self._name).filter("attempt <> ''").select(*schema.names)
        )


def get_invoice_sums(
    spark: SparkSession, store: Store, as_of: date, rules: Rules = DEFAULT_RULES
) -> OrderSums:
    """Return the invoice aggregates for the month-end window, stored separately per month and set of rule codes."""
    rules_hash = _digest(
        repr((rules.invoice_type, rules.uncoded_sku, rules.excluded_order))
    )
    path = absolute_path(
        spark, f"{store.root}/order_sums/billed-{month_end_start(as_of)}-{rules_hash}"
    )

    def summarize(lines_df: DataFrame) -> DataFrame:
        return rollups.sum_invoice_lines(
            rollups.filter_month_end_window(lines_df, as_of), rules
        )

    return OrderSums(spark, store.invoice_lines, path, summarize, INVOICE_GROUP_KEY)


def get_receipt_sums(
    spark: SparkSession, store: Store, rules: Rules = DEFAULT_RULES
) -> OrderSums:
    """Return the receipt aggregates for the full history."""
    path = absolute_path(
        spark, f"{store.root}/order_sums/received-{_digest(rules.uncoded_sku)}"
    )
    return OrderSums(
        spark,
        store.po_receipts,
        path,
        partial(rollups.receipt_sums, rules=rules),
        RECEIPT_GROUP_KEY,
    )


def compute_month_end_findings(
    spark: SparkSession,
    store: Store,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    orders: Lookup | None = None,
) -> DataFrame:
    """Return the month-end findings for `orders` (all orders by default) in the `FINDINGS` schema.

    The source tables are read incrementally: only rows written since the last call are scanned. Matching uses the
    receipt aggregates twice, so those for selected orders are materialized to avoid rescanning the full history's sums.
    """
    aggregates = get_invoice_sums(spark, store, as_of, rules), get_receipt_sums(
        spark, store, rules
    )
    order_lookup = orders or Lookup.of(
        aggregates[0].groups().select("po_number").distinct()
    )
    read_tasks = [
        partial(aggregates[0].groups, orders, exactly=False),
        partial(aggregates[1].groups, order_lookup, exactly=False),
    ]
    invoice_groups_df, receipt_groups_df, files_df = run_concurrently(
        spark, *read_tasks, partial(store.invoice_lines.order_files, order_lookup)
    )
    receipts_are_small = looks_small(receipt_groups_df)
    if orders and not receipts_are_small:
        receipt_groups_df = materialize(receipt_groups_df)
    pairs = match_groups(
        invoice_groups_df, receipt_groups_df, rules, few_receipts=receipts_are_small
    )
    # Only pairs with a file list are reported, so filtering the files also drops extra orders from `exactly=False`.
    return build_findings(
        pairs, order_lookup.restrict(files_df, order_files), as_of, rules
    ).whole()

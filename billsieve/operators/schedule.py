"""Replay a schedule to compute what each run would have ingested, found and reported.

All runs are reconciled in a single match instead of a loop. Each loaded row carries its arrival time, and each
run sees only the rows that had arrived by its start. Only rows needed by at least one run are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions import clock
from billsieve.functions.sql import literal, aliased_columns, union_by_name
from billsieve.operators import discrepancies, documents, exports, loading, rollups
from billsieve.operators.matching import match_groups
from billsieve.operators.report import with_run_status
from billsieve.operators.skew import (
    Lookup,
    broadcast_if_small,
    with_running_totals,
    adaptive_skew_join,
    ensure_parallelism,
)
from billsieve.rules import DEFAULT_RULES, MONTH_END_FLAG, Rules
from billsieve.schemas import DELIVERY_KEY, RECEIPT_GROUP_KEY
from billsieve.storage import materialize

_RUN_KEY = ("run_id", "run_date")

# Rows that were stored before the first run have no arrival time.
_HAS_ARRIVED = "arrived_at IS NULL OR arrived_at <= started_at"


def _build_runs(
    schedule: DataFrame, files: DataFrame, export_rows: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return one row per run with its ingested file counts and the latest receipt date as of its start."""
    timeline = union_by_name(
        files.groupBy("arrived_at").agg(*aliased_columns(edi_files="count(*)")),
        export_rows.select(*DELIVERY_KEY)
        .distinct()
        .selectExpr("arrived_at", "1 AS po_files"),
        receipts.groupBy("arrived_at").agg(
            *aliased_columns(receipt_date="max(receipt_date)")
        ),
        schedule.selectExpr("started_at AS arrived_at", "*"),
    )
    is_run = "int(run_id IS NOT NULL)"
    agg_exprs = aliased_columns(
        run_id="max(run_id)",
        started_at="max(started_at)",
        month_end=f"max(month_end) <=> {literal(MONTH_END_FLAG)}",
        edi_files="coalesce(sum(edi_files), 0)",
        po_files="coalesce(sum(po_files), 0)",
        receipt_date="max(receipt_date)",
    )
    # The final window is unpartitioned, but it only processes one row per run.
    return (
        with_running_totals(timeline, (), ["arrived_at", "run_id"], runs_started=is_run)
        .groupBy(*aliased_columns(earlier_runs=f"runs_started - {is_run}"))
        .agg(*agg_exprs)
        .filter("run_id IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                run_date=clock.utc_date("started_at"),
                latest_day="max(receipt_date) OVER (ORDER BY earlier_runs)",
            ),
        )
    )


def _align_arrivals_to_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Round each arrival time up to the next run start, if any. This does not change which runs see a row."""
    next_run_start = (
        "nvl(array_min(filter(starts, start -> start >= arrived_at)), arrived_at)"
    )
    return (
        df.withColumn("starts", runs.agg(F.collect_set("started_at")).scalar())
        .withColumn(
            "arrived_at", F.expr(f"IF(arrived_at IS NULL, NULL, {next_run_start})")
        )
        .drop("starts")
    )


def _aggregate_per_run(partial_sums: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return rollups.merge_sums(
        partial_sums.drop("arrived_at", "started_at"), [*_RUN_KEY, *group_keys]
    )


def _get_due_invoice_groups(
    lines: DataFrame, runs: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the invoice groups each run would have checked, and their orders with the run's start time.

    Lines are joined to runs by invoice date during the scan, so they are shuffled only for the per-run aggregation.
    """
    lookback = literal(rules.lookback_days)
    window_start = f"IF(month_end, trunc(add_months(run_date, -1), 'MONTH'), date_sub(run_date, {lookback}))"
    recent_lines = lines.filter(
        F.col("invoice_date") >= runs.selectExpr(f"min({window_start})").scalar()
    )
    invoice_keys = materialize(
        recent_lines.select("po_number", "invoice_date", "arrived_at").distinct()
    )
    billed_days = (
        invoice_keys.select("invoice_date")
        .distinct()
        .agg(F.collect_list("invoice_date"))
        .scalar()
    )
    is_due = f"day >= {window_start} AND (month_end OR day = latest_day)"
    due_days = aliased_columns(
        invoice_date=f"explode(filter(billed_days, day -> {is_due}))"
    )
    run_days = broadcast_if_small(
        runs.withColumn("billed_days", billed_days).select(
            *_RUN_KEY, "started_at", *due_days
        )
    )

    def join_to_runs(df: DataFrame) -> DataFrame:
        return adaptive_skew_join(df, run_days, ["invoice_date"], where=_HAS_ARRIVED)

    orders = broadcast_if_small(
        join_to_runs(invoice_keys)
        .select(*_RUN_KEY, "started_at", "po_number")
        .distinct()
    )
    return (
        rollups.aggregate_invoices(join_to_runs(recent_lines), rules, _RUN_KEY),
        orders,
    )


def _get_visible_receipt_groups(
    receipts: DataFrame, orders: DataFrame, runs: DataFrame, rules: Rules
) -> DataFrame:
    """Return the receipt groups for each run's `orders` as of the run's start.

    The receipt history is filtered to those orders during the scan. It is pre-aggregated before the join to the
    runs, because a blanket order can be due in every run.
    """
    relevant_receipts = Lookup.of(orders.select("po_number").distinct()).narrow(
        receipts
    )
    partial_sums = rollups.receipt_sums(
        _align_arrivals_to_runs(relevant_receipts, runs), rules, ["arrived_at"]
    )
    return _aggregate_per_run(
        adaptive_skew_join(partial_sums, orders, ["po_number"], where=_HAS_ARRIVED),
        RECEIPT_GROUP_KEY,
    )


def replay_runs(
    schedule: DataFrame,
    files: DataFrame,
    export_rows: DataFrame,
    stored_lines: DataFrame,
    stored_receipts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per scheduled run with its file counts, number of findings and status.

    A run ingests the files that arrived after the previous run's start, up to and including its own start.
    """
    parsed = materialize(
        documents.parse(ensure_parallelism(files)).drop(
            "document", "sections", "faults"
        )
    )
    new_lines = loading.get_new_lines(
        parsed, loading.get_loaded_filenames(stored_lines, files)
    )
    new_receipts = exports.get_new_receipts(
        exports.validate(export_rows), stored_receipts
    )
    lines = rollups.filter_eligible_invoices(
        union_by_name(stored_lines, new_lines), rules
    )
    receipts = union_by_name(stored_receipts, materialize(new_receipts))
    runs = materialize(_build_runs(schedule, files, export_rows, receipts))

    invoice_groups, orders = _get_due_invoice_groups(lines, runs, rules)
    pairs = match_groups(
        invoice_groups,
        _get_visible_receipt_groups(receipts, orders, runs, rules),
        rules,
        _RUN_KEY,
    )
    finding_counts = (
        discrepancies.get_reported_pairs(pairs, "run_date", rules)
        .groupBy("run_id")
        .agg(*aliased_columns(findings="count(*)"))
    )
    runs_with_counts = runs.join(finding_counts, "run_id", "left").fillna(
        {"findings": 0}
    )
    return with_run_status(
        runs_with_counts.select(*_RUN_KEY, "edi_files", "po_files", "findings")
    )

"""Track invoices awaiting a warehouse receipt export for their purchase order.

A stream-stream join would pair every invoice of a blanket order with every export that references it. Instead, a
running count of exports is computed per order and evaluated at both bounds of each invoice's time window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billsieve.functions import clock, text
from billsieve.functions.sql import literal, aliased_columns, union_by_name
from billsieve.operators import documents
from billsieve.operators.skew import with_running_totals, adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import BIGINT, BOOLEAN, DELIVERY_KEY, STRING, TIMESTAMP, schema
from billsieve.sources.tables import ParquetTable
from billsieve.storage import materialize
from billsieve.streaming.feeds import start

_ORDER_EVENTS_SCHEMA = schema(
    filename=STRING, arrived_at=TIMESTAMP, po_number=STRING, is_invoice=BOOLEAN
)
_WAITS_SCHEMA = schema(
    filename=STRING,
    arrived_at=TIMESTAMP,
    po_number=STRING,
    exports=BIGINT,
    first_export_at=TIMESTAMP,
    overdue=BOOLEAN,
)

# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_WINDOW_OPENS, _EXPORT_ARRIVES, _WINDOW_CLOSES = range(3)


def get_receipt_waits_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the output table of `start_receipt_wait`, with one row per invoice delivery."""
    return ParquetTable(spark, f"{folder}/waits", _WAITS_SCHEMA, key=DELIVERY_KEY)


def aggregate_exports_in_window(
    invoices: DataFrame, exports: DataFrame, hours_before: int, hours_after: int
) -> DataFrame:
    """Return each invoice delivery with the count and earliest arrival of its order's exports in its time window."""
    bounds_expr = (
        f"map({_WINDOW_OPENS}, {clock.add_hours('arrived_at', -hours_before)}, "
        f"{_WINDOW_CLOSES}, {clock.add_hours('arrived_at', hours_after)})"
    )
    boundary_events = invoices.selectExpr(
        *DELIVERY_KEY,
        "po_number",
        f"explode({bounds_expr}) AS (step, at)",
        "0L AS arriving",
    )
    export_events = exports.groupBy("po_number", F.col("arrived_at").alias("at")).agg(
        *aliased_columns(step=str(_EXPORT_ARRIVES), arriving="count(*)")
    )
    timeline = with_running_totals(
        union_by_name(boundary_events, export_events),
        ["po_number"],
        ["at", "step", "filename"],
        so_far="arriving",
    )
    window_counts = (
        timeline.filter("arriving = 0")
        .groupBy(*DELIVERY_KEY, "po_number")
        .agg(
            *aliased_columns(earlier="min(so_far)", exports="max(so_far) - min(so_far)")
        )
    )
    next_export = timeline.filter("arriving > 0").select(
        "po_number", *aliased_columns(earlier="so_far - arriving", first_export_at="at")
    )
    return adaptive_skew_join(
        window_counts,
        next_export,
        ["po_number", "earlier"],
        "left",
        where="exports > 0",
    ).drop("earlier")


def start_receipt_wait(
    files: DataFrame,
    export_rows: DataFrame,
    stored_receipts: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Track the exports for each invoice's order, from the lookback period before it to the grace period after it.

    An invoice is `overdue` while it has no such export and its order is not in `stored_receipts`. A late-arriving
    export updates the row, with no limit on lateness.
    """
    lookback_hours = 24 * rules.lookback_days
    grace_hours = 24 * rules.grace_days
    invoices = (
        documents.filter_valid(documents.parse(documents.filter_invoice_files(files)))
        .filter(f"header.doc_type = {literal(rules.invoice_type)}")
        .selectExpr(
            *DELIVERY_KEY, "header.po_number AS po_number", "true AS is_invoice"
        )
        .filter(f"NOT {text.equals_ignore_case('po_number', rules.excluded_order)}")
    )
    exports = export_rows.filter("po_number IS NOT NULL").selectExpr(
        *DELIVERY_KEY, "po_number", "false AS is_invoice"
    )
    events_table = ParquetTable(
        files.sparkSession, f"{folder}/mentions", _ORDER_EVENTS_SCHEMA
    )
    waits_table = get_receipt_waits_table(files.sparkSession, folder)
    stored_orders = materialize(stored_receipts.select("po_number").distinct())

    def build_range_filter(hours_before: int, hours_after: int) -> str:
        earliest = clock.add_hours("first_news", -hours_before)
        latest = clock.add_hours("last_news", hours_after)
        return f"arrived_at BETWEEN {earliest} AND {latest}"

    def process_batch(batch_df: DataFrame) -> None:
        new_events = events_table.append(batch_df.distinct())
        time_ranges = new_events.groupBy("po_number").agg(
            *aliased_columns(first_news="min(arrived_at)", last_news="max(arrived_at)")
        )
        # A new event affects the invoices whose window contains it. Recomputing them needs all exports in their windows.
        window_hours = lookback_hours + grace_hours
        cutoff = new_events.agg(
            F.expr(clock.add_hours("min(arrived_at)", -window_hours))
        ).scalar()
        recent_events = events_table.read().filter(F.col("arrived_at") >= cutoff)
        events_in_range = materialize(
            adaptive_skew_join(
                recent_events,
                time_ranges,
                ["po_number"],
                where=build_range_filter(window_hours, window_hours),
            ).distinct()
        )
        affected_invoices = events_in_range.filter(
            f"is_invoice AND {build_range_filter(grace_hours, lookback_hours)}"
        )

        waits = aggregate_exports_in_window(
            affected_invoices,
            events_in_range.filter("NOT is_invoice"),
            lookback_hours,
            grace_hours,
        )
        known_orders = stored_orders.join(time_ranges, "po_number", "left_semi")
        flagged_waits = adaptive_skew_join(
            waits,
            known_orders.withColumn("is_known", F.lit(True)),
            ["po_number"],
            "left",
        )
        waits_table.replace(
            flagged_waits.selectExpr(
                "*", "exports = 0 AND is_known IS NULL AS overdue"
            ),
            keys=affected_invoices,
        )

    return start(
        invoices.unionByName(exports),
        process_batch,
        f"{folder}/checkpoint",
        trigger_interval,
    )

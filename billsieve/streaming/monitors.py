"""Streaming monitors for the invoice feed: hourly volume, duplicate invoices and inactive senders.

Each monitor uses partial aggregation, so skew in an hour, invoice or sender does not cause a bottleneck. Each stores
its checkpoint and output under one `folder`. The number of state partitions of a streaming aggregation is fixed by
`spark.sql.shuffle.partitions` on the first run; about one per core is enough.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billsieve.functions import clock, text, x12
from billsieve.functions.sql import literal, aliased_columns, union_by_name
from billsieve.operators import documents
from billsieve.operators.skew import salted_join
from billsieve.rules import DEFAULT_RULES, INVOICE_GLOB, Rules
from billsieve.schemas import BIGINT, DELIVERY_KEY, STRING, TIMESTAMP, schema
from billsieve.sources.tables import ParquetTable
from billsieve.storage import materialize
from billsieve.streaming.feeds import start

_ARRIVAL_COUNTS_SCHEMA = schema(
    hour_start=TIMESTAMP, deliveries=BIGINT, rejected=BIGINT, lines=BIGINT, stale=BIGINT
)
_DUPLICATE_ALERTS_SCHEMA = schema(
    filename=STRING,
    arrived_at=TIMESTAMP,
    invoice_number=STRING,
    po_number=STRING,
    first_filename=STRING,
    first_arrived_at=TIMESTAMP,
)
_GAPS_SCHEMA = schema(
    sender=STRING, silent_from=TIMESTAMP, silent_to=TIMESTAMP, due_at=TIMESTAMP
)
_GAP_KEY = ("sender", "silent_from")


def get_arrival_counts_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the output table of `start_arrival_counts`, with one row per UTC hour that had arrivals."""
    return ParquetTable(
        spark, f"{folder}/hours", _ARRIVAL_COUNTS_SCHEMA, key=("hour_start",)
    )


def start_arrival_counts(
    files: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain hourly counts of deliveries, rejects, lines and invoices that arrive too old for the daily check."""
    age_days = f"datediff({clock.utc_date('arrived_at')}, header.invoice_date)"
    aggregations = aliased_columns(
        deliveries="count(*)",
        rejected="count(reject_reason)",
        lines="sum(IF(reject_reason IS NULL, size(items), 0))",
        stale=f"count_if(reject_reason IS NULL AND {age_days} > {literal(rules.lookback_days)})",
    )
    parsed = documents.parse(documents.filter_invoice_files(files))
    hourly_counts = parsed.groupBy(
        *aliased_columns(hour_start=clock.utc_hour("arrived_at"))
    ).agg(*aggregations)
    table = get_arrival_counts_table(files.sparkSession, folder)
    return start(
        hourly_counts,
        lambda batch_df: table.replace(materialize(batch_df)),
        f"{folder}/checkpoint",
        trigger_interval,
    )


def get_duplicate_alerts_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the output table of `start_duplicate_alerts`, with one row per duplicate invoice delivery."""
    return ParquetTable(
        spark, f"{folder}/alerts", _DUPLICATE_ALERTS_SCHEMA, key=DELIVERY_KEY
    )


def start_duplicate_alerts(
    files: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Alert when the same invoice and PO number arrive again under a different filename than their first delivery.

    Batches must be processed in arrival order; row order within a batch does not matter.
    """
    invoice_key = ("invoice_number", "po_number")
    invoices = (
        documents.filter_valid(documents.parse(documents.filter_invoice_files(files)))
        .selectExpr(*DELIVERY_KEY, "header.*")
        .filter(f"doc_type = {literal(rules.invoice_type)} AND invoice_number <> ''")
        .select(*invoice_key, *DELIVERY_KEY)
    )
    # The state has one row per invoice. Each batch contains the new deliveries and the state rows of their invoices.
    state = invoices.groupBy(*invoice_key).agg(
        *aliased_columns(
            earliest="min(struct(arrived_at, filename))", deliveries="count(*)"
        )
    )
    table = get_duplicate_alerts_table(files.sparkSession, folder)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        arrivals = batch_df.filter("deliveries IS NULL").select(
            *invoice_key, *DELIVERY_KEY
        )
        first_deliveries = batch_df.filter("deliveries > 1").select(
            *invoice_key,
            "deliveries",
            *aliased_columns(
                first_filename="earliest.filename",
                first_arrived_at="earliest.arrived_at",
            ),
        )
        duplicates = salted_join(
            arrivals,
            first_deliveries,
            invoice_key,
            heavy="deliveries > 1000",
            salt_by=DELIVERY_KEY,
        )
        table.replace(duplicates.filter("filename <> first_filename"))

    return start(
        union_by_name(invoices, state),
        process_batch,
        f"{folder}/checkpoint",
        trigger_interval,
    )


def _get_feed_gaps_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the table of gaps per sender, including the unbounded ones before its first and after its last arrival."""
    return ParquetTable(spark, f"{folder}/gaps", _GAPS_SCHEMA, key=_GAP_KEY)


def read_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `start_feed_silences`. `silent_to` is null while a gap is ongoing."""
    gaps = _get_feed_gaps_table(spark, folder).read()
    latest_arrival = gaps.agg(F.max("silent_from")).scalar()
    return (
        gaps.filter("sender <> ''")
        .filter(F.coalesce("silent_to", latest_arrival) > F.col("due_at"))
        .drop("due_at")
    )


def _find_overlapping_gaps(gaps: DataFrame, daily_ranges: DataFrame) -> DataFrame:
    """Join each daily arrival range to the gaps it overlaps. A new sender gets a single gap with null bounds."""
    earliest_arrival = daily_ranges.agg(F.min("first_at")).scalar()
    recent_gaps = gaps.filter(
        F.isnull("silent_to") | (F.col("silent_to") > earliest_arrival)
    )
    return daily_ranges.join(recent_gaps, "sender", "left").filter(
        "nvl(last_at > silent_from AND first_at < silent_to, true)"
    )


def _split_gaps(overlapping_gaps: DataFrame, threshold_hours: int) -> DataFrame:
    """Split the gaps from `_find_overlapping_gaps` around their arrival ranges, keeping parts over the threshold."""
    gap_window = f"OVER (PARTITION BY {', '.join(_GAP_KEY)} ORDER BY first_at)"
    window_columns = aliased_columns(
        is_first=f"row_number() {gap_window} = 1",
        next_at=f"nvl(lead(first_at) {gap_window}, silent_to)",
    )
    split_expr = "stack(2, is_first, silent_from, first_at, true, last_at, next_at) AS (is_gap, silent_from, silent_to)"
    return (
        overlapping_gaps.select("*", *window_columns)
        .selectExpr("sender", split_expr)
        .select(
            "*",
            *aliased_columns(due_at=clock.add_hours("silent_from", threshold_hours)),
        )
        .filter("is_gap AND nvl(silent_to > due_at, true)")
    )


def start_feed_silences(
    files: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    threshold_hours: int = 24,
    glob: str = INVOICE_GLOB,
) -> StreamingQuery:
    """Report each period longer than `threshold_hours` in which a sender delivered no invoice file.

    The stored gaps are the only state. A batch rewrites just the gaps that contain its arrivals, so batches can come
    in any order and replays are idempotent. A reportable gap cannot fit within one day, so only each sender's first
    and last arrival per day are considered. The current time is the latest arrival of any file, invoice or not.
    """
    if threshold_hours < 24:
        raise ValueError("a silence must last at least 24 hours")
    sender_expr = f"IF({text.matches_glob('filename', glob)}, {x12.sender()}, '')"
    arrivals = (
        documents.split_documents(files)
        .select("arrived_at", *aliased_columns(sender=sender_expr))
        .dropna()
    )
    table = _get_feed_gaps_table(files.sparkSession, folder)

    def process_batch(batch_df: DataFrame) -> None:
        by_day = batch_df.groupBy(
            "sender", *aliased_columns(day=clock.utc_date("arrived_at"))
        )
        daily_ranges = materialize(
            by_day.agg(
                *aliased_columns(first_at="min(arrived_at)", last_at="max(arrived_at)")
            )
        )
        overlapping_gaps = materialize(
            _find_overlapping_gaps(table.read(), daily_ranges)
        )
        table.replace(
            _split_gaps(overlapping_gaps, threshold_hours), keys=overlapping_gaps
        )

    return start(arrivals, process_batch, f"{folder}/checkpoint", trigger_interval)

"""Invoice feed data quality checks not covered by the load: control totals, sender metrics and missing files."""

from pyspark.sql import DataFrame

from billsieve.functions import money, text, x12
from billsieve.functions.sql import holds, literal, aliased_columns
from billsieve.operators import documents
from billsieve.schemas import DELIVERY_KEY

_CONTROL_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"

# Control numbers have nine digits, so a sender has at most 10,000 blocks of this size.
_NUMBERS_PER_BLOCK = 100_000


def check_control_totals(parsed: DataFrame) -> DataFrame:
    """Check each valid delivery against the amount, item count and segment count declared in its trailers."""

    def last_position_expr(tag: str) -> str:
        return f"array_max({x12.segment_positions(tag)})"

    extracted_cols = aliased_columns(
        cents=x12.element(last_position_expr("TDS"), 1),
        item_count=x12.element(last_position_expr("CTT"), 1),
        set_end=last_position_expr("SE"),
        amounts=f"array_compact(transform(items, item -> item.quantity * {money.to_price('item.unit_price')}))",
    )
    # If there are items but none has a usable price, the amount is null rather than zero.
    billed_amount = f"aggregate(amounts, {money.to_amount('0')}, (so_far, amount) -> so_far + amount)"
    billed_amount = f"IF(size(amounts) > 0 OR size(items) = 0, {billed_amount}, NULL)"
    total_cols = aliased_columns(
        declared_cents=text.to_integer("cents", "BIGINT"),
        actual_cents=f"try_cast(round({billed_amount}, 2) * 100 AS BIGINT)",
        declared_items=text.to_integer("item_count", "BIGINT"),
        actual_items="bigint(size(items))",
        declared_segments=text.to_integer(x12.element("set_end", 1), "BIGINT"),
        actual_segments=f"set_end + 1L - array_max(filter({x12.segment_positions('ST')}, start -> start < set_end))",
    )
    totals_match = " AND ".join(
        f"declared_{name} = actual_{name}" for name in ("cents", "items", "segments")
    )
    totals = (
        documents.filter_valid(parsed)
        .select("*", *extracted_cols)
        .select(*DELIVERY_KEY, *total_cols)
    )
    return totals.select("*", *aliased_columns(balanced=holds(totals_match)))


def summarize_sender_quality(parsed: DataFrame) -> DataFrame:
    """Return each sender's delivery, rejection and warning counts, and the fatal fault affecting the most deliveries."""
    flags = {
        "rejected": "reject_reason IS NOT NULL",
        "warned": "reject_reason IS NULL AND size(faults) > 0",
        **{
            reason: f"array_contains(faults.reason, {literal(reason)})"
            for reason in documents.FATAL_REASONS
        },
    }
    reason_ranks = ", ".join(
        f"struct(-{reason} AS rank, {literal(reason)} AS reason)"
        for reason in documents.FATAL_REASONS
    )
    top_reason = f"IF(rejected > 0, least({reason_ranks}).reason, NULL)"
    return (
        parsed.select("filename", *aliased_columns(sender=x12.sender(), **flags))
        .groupBy("sender", "filename")
        .agg(
            *aliased_columns(
                deliveries="count(*)", **{flag: f"count_if({flag})" for flag in flags}
            )
        )
        .groupBy("sender")
        .agg(
            *aliased_columns(
                deliveries="sum(deliveries)",
                file_names="count(*)",
                **{flag: f"sum({flag})" for flag in flags},
            )
        )
        .select(
            "*",
            *aliased_columns(
                reject_rate="rejected / deliveries", top_reason=top_reason
            ),
        )
        .drop(*documents.FATAL_REASONS)
    )


def find_interchange_gaps(files: DataFrame) -> DataFrame:
    """Find gaps in each sender's control number sequence, which indicate files that were never received.

    Gaps are detected within blocks of numbers and then between blocks, so no single task processes all of a sender's numbers.
    """
    control_numbers = (
        documents.split_documents(files)
        .select(*aliased_columns(sender=x12.sender(), number=x12.control_number()))
        .filter(f"sender <> '' AND number RLIKE {literal(_CONTROL_NUMBER_PATTERN)}")
        .selectExpr(
            "sender",
            "bigint(number) AS number",
            f"bigint(number) DIV {_NUMBERS_PER_BLOCK} AS block",
        )
    )
    gaps_within_block = """filter(
        transform(seen, (number, n) -> struct(number + 1 AS first_missing, get(seen, n + 1) - 1 AS last_missing)),
        gap -> gap.first_missing <= gap.last_missing)"""
    gap_after_block = "struct(high + 1 AS first_missing, next_low - 1 AS last_missing)"
    next_low = "lead(low) OVER (PARTITION BY sender ORDER BY low)"
    return (
        control_numbers.groupBy("sender", "block")
        .agg(*aliased_columns(seen="sort_array(collect_set(number))"))
        .select(
            "sender",
            *aliased_columns(
                low="seen[0]", high="element_at(seen, -1)", gaps=gaps_within_block
            ),
        )
        .select("*", *aliased_columns(next_low=next_low))
        .selectExpr("sender", f"inline(array_append(gaps, {gap_after_block}))")
        .filter("first_missing <= last_missing")
        .select("*", *aliased_columns(missing="last_missing - first_missing + 1"))
    )


def group_invoices_by_order(invoices: DataFrame) -> DataFrame:
    """Collect each order's invoices, sorted by filename and arrival time. Items are counted, not collected."""
    invoice_struct = "struct(filename, arrived_at, invoice_number, invoice_date, doc_type, size(items) AS item_count)"
    agg_cols = aliased_columns(
        invoice_count="count(*)",
        item_count="sum(entry.item_count)",
        invoices="sort_array(collect_list(entry))",
    )
    return (
        invoices.select("po_number", *aliased_columns(entry=invoice_struct))
        .groupBy("po_number")
        .agg(*agg_cols)
    )

"""File summaries, control totals, data quality checks and audit sampling for the invoice and receipt tables."""

from pyspark.sql import DataFrame

from billsieve.functions import money
from billsieve.functions.sql import literal, aliased_columns
from billsieve.operators.documents import HEADER_FIELDS
from billsieve.operators.skew import with_running_totals
from billsieve.schemas import INVOICE_GROUP_KEY, INVOICE_LINES, PO_RECEIPTS


def summarize_loaded_files(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the row count, order count and date range of each file loaded into either table."""

    def summarize_table(table_name: str, df: DataFrame, date_column: str) -> DataFrame:
        aggregates = aliased_columns(
            row_count="count(*)",
            order_count="count(DISTINCT po_number)",
            first_date=f"min({date_column})",
            last_date=f"max({date_column})",
        )
        file_stats = (
            df.filter("filename IS NOT NULL").groupBy("filename").agg(*aggregates)
        )
        return file_stats.select(*aliased_columns(table_name=literal(table_name)), "*")

    return summarize_table("invoice_lines", lines, "invoice_date").union(
        summarize_table("po_receipts", receipts, "receipt_date")
    )


def with_invoice_month(lines: DataFrame) -> DataFrame:
    """Add `invoice_month`, the first day of the invoice date's month, or null for undated lines."""
    return lines.select(
        "*", *aliased_columns(invoice_month="trunc(invoice_date, 'MONTH')")
    )


def compute_monthly_totals(lines: DataFrame) -> DataFrame:
    """Compute control totals per `invoice_month`."""
    totals = aliased_columns(
        lines="count(*)",
        files="count(DISTINCT filename)",
        order_count="count(DISTINCT po_number)",
        quantity="coalesce(sum(quantity), 0)",
        amount=f"coalesce({money.total('quantity')}, 0)",
    )
    return lines.groupBy("invoice_month").agg(*totals)


def _any_null(columns: list[str], optional: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns if name != optional)


def _build_rule_aggregates(row_rules: dict[str, str]) -> dict[str, str]:
    """Build aggregates for row, duplicate and per-rule violation counts. Expects distinct rows with `copies`."""
    violations = {
        rule: f"sum(IF({condition}, copies, 0))"
        for rule, condition in row_rules.items()
    }
    return {"checked": "sum(copies)", "REPEATED_ROW": "sum(copies - 1)", **violations}


def _unpivot_rule_counts(table_name: str, counts: DataFrame) -> DataFrame:
    rules = [name for name in counts.columns if name != "checked"]
    return (
        counts.fillna(0)
        .unpivot("checked", rules, "rule", "violations")
        .select(
            *aliased_columns(table_name=literal(table_name)),
            "rule",
            "checked",
            "violations",
        )
    )


def count_quality_violations(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count rows with data quality violations that would silently distort a reconciliation, per table and rule."""
    line_aggregates = _build_rule_aggregates(
        {
            "MISSING_VALUE": _any_null(INVOICE_LINES.names, optional="description"),
            "TOTAL_MISMATCH": f"abs({money.to_price('total')} - quantity * {money.to_price('unit_price')}) > 0.01",
        }
    )
    receipt_aggregates = _build_rule_aggregates(
        {
            "MISSING_VALUE": _any_null(PO_RECEIPTS.names, optional="filename"),
            "UNBALANCED": "bigint(received) + remaining <> quantity",
            "BAD_PACK": "uom_quantity < 1",
        }
    )
    copies = aliased_columns(copies="count(*)")
    sums = {name: f"sum({name})" for name in line_aggregates}
    has_mixed_header = " OR ".join(
        f"min({name}) <> max({name})" for name in HEADER_FIELDS
    )
    line_violations = (
        lines.groupBy(*INVOICE_LINES.names)
        .agg(*copies)
        .groupBy("filename")
        .agg(*aliased_columns(**line_aggregates, mixed=has_mixed_header))
        .agg(*aliased_columns(**sums, MIXED_HEADER="sum(IF(mixed, checked, 0))"))
    )
    receipt_violations = (
        receipts.groupBy(*PO_RECEIPTS.names)
        .agg(*copies)
        .agg(*aliased_columns(**receipt_aggregates))
    )
    return _unpivot_rule_counts("invoice_lines", line_violations).union(
        _unpivot_rule_counts("po_receipts", receipt_violations)
    )


def sample_monetary_units(
    groups: DataFrame, interval: int = 5000, first_point: int = 2500
) -> DataFrame:
    """Draw a deterministic monetary unit sample of invoice groups, with probability proportional to amount.

    Sampling points are placed every `interval` along the running sum of positive totals, starting at `first_point`,
    which must lie in the first interval. A group is selected if its range contains any points; `hits` counts them.
    """
    if not 0 < first_point <= interval:
        raise ValueError("first_point must lie within the first interval")

    def count_points_up_to(amount: str) -> str:
        return f"({amount} + {literal(interval - first_point)}) DIV {literal(interval)}"

    sort_columns = ("invoice_date", "po_number", "sku", "measure_unit")
    positive_groups = groups.filter("total > 0").select(*INVOICE_GROUP_KEY, "total")
    running_totals = with_running_totals(
        positive_groups, (), sort_columns, running_total="total"
    )
    hits = f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - total')}"
    return running_totals.select("*", *aliased_columns(hits=hits)).filter("hits > 0")

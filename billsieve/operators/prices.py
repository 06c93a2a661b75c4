"""SKU price analysis across orders: price history, latest receipt price and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsieve.functions import money
from billsieve.functions.sql import holds, literal, aliased_columns, union_by_name
from billsieve.operators.rollups import filter_eligible_invoices, with_exact_price
from billsieve.operators.skew import with_running_totals, adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import INVOICE_GROUP_KEY

ARTICLE_KEY = ("sku", "measure_unit")


def get_priced_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return eligible lines with a unit of measure and a positive exact `price`."""
    return with_exact_price(filter_eligible_invoices(lines, rules)).filter(
        "measure_unit IS NOT NULL AND price > 0"
    )


def compute_modal_prices(
    priced_lines: DataFrame, group_keys: Sequence[str] = ARTICLE_KEY
) -> DataFrame:
    """Return each group's most frequent price as `usual_price`, breaking ties by lowest price."""
    price_counts = priced_lines.groupBy(*group_keys, "price").agg(
        *aliased_columns(lines="count(*)")
    )
    return price_counts.groupBy(*group_keys).agg(
        *aliased_columns(usual_price="min(struct(-lines, price)).price")
    )


def build_price_history(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build price validity periods for each SKU and unit of measure. `valid_to` is exclusive.

    A period covers consecutive billed days with the same modal price. Days without lines do not end a period.
    """
    date_window = f"OVER (PARTITION BY {', '.join(ARTICLE_KEY)} ORDER BY invoice_date)"
    dated = get_priced_lines(lines, rules).filter("invoice_date IS NOT NULL")
    daily_prices = compute_modal_prices(dated, [*ARTICLE_KEY, "invoice_date"]).select(
        "*", *aliased_columns(price=money.to_amount("usual_price"))
    )
    window_cols = aliased_columns(
        previous_price=f"lag(price) {date_window}",
        day_no=f"row_number() {date_window}",
        day_count=f"count(*) OVER (PARTITION BY {', '.join(ARTICLE_KEY)})",
    )
    period_cols = aliased_columns(
        valid_from="invoice_date",
        valid_to=f"lead(invoice_date) {date_window}",
        unit_price="price",
        previous_price="previous_price",
        billed_days=f"coalesce(lead(day_no) {date_window}, day_count + 1) - day_no",
    )
    return (
        daily_prices.select("*", *window_cols)
        .filter("NOT price <=> previous_price")
        .select(*ARTICLE_KEY, *period_cols)
    )


def compare_to_latest_receipt(
    invoice_groups: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each invoice group's mean price with the SKU's latest per-unit receipt price across all orders.

    Uses the latest receipt dated on or before the invoice, breaking ties by lowest price. The as-of lookup
    runs on each SKU's distinct dates rather than on individual rows.
    """
    # Dividing by a 19-digit decimal keeps a scale of 26, enough to order any two per-unit prices exactly.
    per_unit_price = "price / CAST(uom_quantity AS DECIMAL(19, 0))"
    price_struct = f"struct({per_unit_price} AS per_unit, price, uom_quantity AS pack, receipt_date AS day)"
    priced_receipts = with_exact_price(receipts).filter(
        "receipt_date IS NOT NULL AND price > 0 AND uom_quantity > 0"
    )
    latest_price = "last(offer, true) OVER (PARTITION BY sku ORDER BY invoice_date ROWS UNBOUNDED PRECEDING)"
    lookup_keys = (
        invoice_groups.select("sku", "invoice_date")
        .distinct()
        .select("*", *aliased_columns(asked="true"))
    )
    lookup = (
        union_by_name(
            priced_receipts.select(
                "sku", *aliased_columns(invoice_date="receipt_date", offer=price_struct)
            ),
            lookup_keys,
        )
        .groupBy("sku", "invoice_date")
        .agg(*aliased_columns(offer="min(offer)", asked="bool_or(asked)"))
        .select("sku", "invoice_date", "asked", *aliased_columns(offer=latest_price))
        .filter("asked")
    )
    invoice_factors = ["price_sum", "offer.pack"]
    receipt_factors = [money.to_amount("offer.price"), "price_count"]
    comparison_cols = aliased_columns(
        unit_price=money.safe_divide("price_sum", "price_count"),
        reference_date="offer.day",
        reference_price=money.safe_divide("offer.price", "offer.pack"),
        ratio=money.safe_divide(
            " * ".join(invoice_factors), " * ".join(receipt_factors)
        ),
        off_price=holds(
            money.deviates_by_tolerance(
                invoice_factors, receipt_factors, receipt_factors, rules.price_tolerance
            )
        ),
    )
    return adaptive_skew_join(
        invoice_groups, lookup, ["sku", "invoice_date"], "left"
    ).select(*INVOICE_GROUP_KEY, *comparison_cols)


def compute_median_prices(
    priced_lines: DataFrame, group_keys: Sequence[str] = ARTICLE_KEY
) -> DataFrame:
    """Return each group's line count (`peers`) and the sum of its two middle prices (`twice_median`).

    The median is exact. It is computed from a distributed running count over the group's distinct prices,
    whereas Spark's built-in median would collect them all in a single task.
    """
    price_counts = priced_lines.groupBy(*group_keys, "price").agg(
        *aliased_columns(lines="count(*)")
    )
    ranked = with_running_totals(price_counts, group_keys, ["price"], last_rank="lines")
    group_sizes = ranked.groupBy(*group_keys).agg(*aliased_columns(peers="sum(lines)"))

    def contains_rank(rank: str) -> str:
        return f"int({rank} BETWEEN last_rank - lines + 1 AND last_rank)"

    return (
        adaptive_skew_join(ranked, group_sizes, group_keys)
        .select(
            "*",
            *aliased_columns(
                middles=f"{contains_rank('(peers + 1) DIV 2')} + {contains_rank('peers DIV 2 + 1')}"
            ),
        )
        .filter("middles > 0")
        .groupBy(*group_keys, "peers")
        .agg(*aliased_columns(twice_median=money.to_amount("sum(price * middles)")))
    )


def find_outliers(
    lines: DataFrame,
    factor: int = 2,
    min_group_size: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return lines priced at least `factor` times, or at most 1/`factor` of, their SKU's median price."""
    priced_lines = get_priced_lines(lines, rules)
    medians = compute_median_prices(priced_lines).filter(
        f"peers >= {literal(min_group_size)}"
    )
    is_outlier = f"price * 2 >= twice_median * {literal(factor)} OR price * 2 * {literal(factor)} <= twice_median"
    return adaptive_skew_join(
        priced_lines, medians, ARTICLE_KEY, where=is_outlier
    ).select(
        "filename",
        "po_number",
        "invoice_date",
        *ARTICLE_KEY,
        "unit_price",
        *aliased_columns(
            median_price=money.safe_divide("twice_median", "2"),
            peers="peers",
            ratio=money.safe_divide("price * 2", "twice_median"),
        ),
    )

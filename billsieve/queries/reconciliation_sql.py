"""DuckDB SQL equivalents of the queries in `queries.reconciliation`.

Monetary values are 128-bit integers: prices in micros and amounts in cents. For each invoice/receipt pair, `se / ne`
and `sp / np` are the average invoiced and ordered unit prices, and `t` and `rt` are the invoiced and revised PO totals.
"""

from billsieve.queries import STORED_AS_OF
from billsieve.queries.documents_sql import to_cents, to_micros, divide_half_up
from billsieve.rules import Label

PAIR_KEY = "po_number, sku, edi_date, edi_measure_unit, status, po_sku, po_date, po_measure_unit"
IS_ELIGIBLE = "doc_type = 'DI' AND sku <> '0' AND lower(po_number) <> 'christmas'"
SINCE_LAST_MONTH = "invoice_date >= DATE '2020-01-01'"
_GATE_FLAGS = "differs_from_receipts, differs_from_order, price_off, overdue_unmatched, cancelled_billed"


def daily_window_sql(as_of: str, receipts: str = "po_receipts") -> str:
    """Build the invoice date predicate for the daily reconciliation."""
    return f"invoice_date >= {as_of} - 5 AND invoice_date = (SELECT max(receipt_date) FROM {receipts})"


def reconciliation_ctes(
    lines: str = "invoice_lines",
    receipts: str = "po_receipts",
    window: str = SINCE_LAST_MONTH,
    as_of: str = f"DATE '{STORED_AS_OF}'",
    percent: int = 3,
    visible: str = "true",
    deleted: str = "Deleted",
    cancelled: str = "Cancelled",
) -> str:
    """Build the CTEs that derive `judged` (all classified pairs) and `reported` (the findings) from both tables."""
    amounts_differ = "po_rev_qty * sp <> t * 10000 * np"
    return f"""
invoice_groups AS (
    SELECT po_number, sku, invoice_date AS edi_date, measure_unit AS edi_measure_unit,
           sum(quantity)::BIGINT AS edi_qty, sum(price) AS se, count(price) AS ne,
           {to_cents("sum(quantity * price)")} AS t, count(*) AS edi_lines
    FROM (SELECT *, {to_micros("unit_price")} AS price FROM {lines} WHERE {IS_ELIGIBLE} AND {window})
    GROUP BY 1, 2, 3, 4),
receipt_groups AS (
    SELECT po_number, status, sku AS po_sku, receipt_date AS po_date, measure_unit AS po_measure_unit,
           max(uom_quantity) AS po_uom_quantity, sum(quantity)::BIGINT AS po_qty,
           sum(received)::BIGINT AS po_received, sum(remaining)::BIGINT AS po_remaining,
           sum(revised)::BIGINT AS po_rev_qty, sum(price) AS sp, count(price) AS np,
           {to_cents("sum(quantity * price)")} AS ordered_cents, {to_cents("sum(revised * price)")} AS rt
    FROM (SELECT *, {to_micros("unit_price")} AS price, received::BIGINT + remaining AS revised
          FROM {receipts} WHERE sku <> '0')
    GROUP BY 1, 2, 3, 4, 5),
pairs AS (
    SELECT i.*, r.* EXCLUDE (po_number), po_sku IS NOT NULL AS matched,
           se / (ne * 1000000) AS edi_unit_price, sp / (np * 1000000) AS po_unit_price,
           t / 100 AS edi_total, rt / 100 AS po_real_total, (t - rt) / 100 AS diff,
           {divide_half_up("abs(t - rt) * 1000", "rt")} / 1000 AS diff_pct,
           po_rev_qty::HUGEINT * po_uom_quantity AS revised_units, po_qty::HUGEINT * po_uom_quantity AS ordered_units
    FROM invoice_groups i
    LEFT JOIN receipt_groups r ON i.po_number = r.po_number AND po_sku IN (sku, '{deleted}') AND ({visible})),
judged AS (
    SELECT *,
           (edi_qty <> revised_units) IS TRUE AS differs_from_receipts,
           (edi_qty = revised_units AND edi_qty <> ordered_units) IS TRUE AS differs_from_order,
           (edi_qty = revised_units AND se <> 0
               AND abs(sp * ne - se * np * po_uom_quantity) * 100 >= abs(se * np) * {percent}) IS TRUE AS price_off,
           NOT matched AND edi_date < {as_of} - 1 AS overdue_unmatched,
           (status = '{cancelled}' AND t <> 0) IS TRUE AS cancelled_billed,
           true IN ({_GATE_FLAGS}) AS gated,
           CASE WHEN NOT matched THEN '{Label.NOT_FOUND}'
                WHEN cancelled_billed THEN '{Label.CANCELLED}'
                WHEN edi_lines > 1 THEN '{Label.DUPLICATE}'
                WHEN edi_qty < ordered_units AND {amounts_differ} THEN '{Label.SHORTAGE}'
                WHEN edi_qty > ordered_units AND {amounts_differ} THEN '{Label.OVERAGE}'
                WHEN se * edi_qty <> 0
                    AND abs(sp * ne * po_qty - se * np * edi_qty) * 100 >= abs(se * np * edi_qty) * {percent}
                    THEN '{Label.PRICE_DIFFERENCE}'
                WHEN po_rev_qty = po_qty AND edi_qty = po_qty AND po_remaining < 0 THEN '{Label.NEGATIVE_REMAINING}'
                WHEN po_sku = '{deleted}' THEN '{Label.DELETED_SKU}'
                ELSE '' END AS finding
    FROM pairs),
reported AS (SELECT * FROM judged WHERE gated AND finding <> '')"""


def file_lists_sql(lines: str = "invoice_lines") -> str:
    """Build a query that lists and counts the distinct invoice files for each order."""
    return f"""
SELECT po_number, string_agg(name, ', ' ORDER BY name) AS filename, count(*) AS files
FROM (SELECT DISTINCT po_number, filename AS name FROM {lines} WHERE po_number IS NOT NULL) GROUP BY po_number"""


def findings(lines: str = "invoice_lines", **options: str) -> str:
    """Build a query that returns the reported pairs in the findings schema."""
    return f"""
WITH {reconciliation_ctes(lines, **options)}
SELECT po_number, status, finding, edi_date::VARCHAR AS edi_date, po_date::VARCHAR AS po_date, sku,
       edi_measure_unit, po_measure_unit, po_uom_quantity, edi_qty, po_received, po_remaining, po_qty,
       edi_unit_price, po_unit_price, edi_total, po_real_total, diff_pct, diff, filename
FROM reported LEFT JOIN ({file_lists_sql(lines)}) USING (po_number)"""


def _normalize_keys_sql(table: str, *columns: str) -> str:
    # DuckDB's case mapping is one-to-one, whereas the default Unicode mapping expands 'ß' to 'SS'.
    keys = ", ".join(
        f"upper(replace(rtrim({name}, ' '), 'ß', 'ss')) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({keys}) FROM {table})"


RECONCILIATION_CTES = reconciliation_ctes()

INVOICE_TABLE = "SELECT * FROM invoice_lines"
RECEIPTS_TABLE = "SELECT * FROM po_receipts"
ELIGIBLE_INVOICES = f"SELECT * FROM invoice_lines WHERE {IS_ELIGIBLE}"
ELIGIBLE_RECEIPTS = "SELECT * FROM po_receipts WHERE sku <> '0'"
MONTH_END_LINES = f"{ELIGIBLE_INVOICES} AND {SINCE_LAST_MONTH}"
LOOKBACK_LINES = f"{ELIGIBLE_INVOICES} AND invoice_date >= DATE '{STORED_AS_OF}' - 5"
LATEST_RECEIPT_DATE = "SELECT max(receipt_date) AS receipt_date FROM po_receipts"
LATEST_DAY_LINES = f"{LOOKBACK_LINES} AND invoice_date = ({LATEST_RECEIPT_DATE})"
ORDER_FILES = (
    "SELECT DISTINCT po_number, filename FROM invoice_lines WHERE po_number IS NOT NULL"
)
FILE_LISTS = file_lists_sql()

INVOICE_GROUPS = f"""
WITH {RECONCILIATION_CTES}
SELECT po_number, sku, edi_date AS invoice_date, edi_measure_unit AS measure_unit, edi_qty AS quantity,
       se / (ne * 1000000) AS unit_price, t / 100 AS total, edi_lines AS lines
FROM invoice_groups"""

RECEIPT_GROUPS = f"""
WITH {RECONCILIATION_CTES}
SELECT po_number, status, po_sku AS sku, po_date AS receipt_date, po_measure_unit AS measure_unit,
       po_uom_quantity AS uom_quantity, po_qty AS quantity, po_received AS received, po_remaining AS remaining,
       po_rev_qty AS rev_quantity, sp / (np * 1000000) AS unit_price, ordered_cents / 100 AS total,
       rt / 100 AS real_total
FROM receipt_groups"""

PAIRS = f"""
WITH {RECONCILIATION_CTES}
SELECT {PAIR_KEY}, matched, edi_qty, edi_unit_price, edi_total, edi_lines, po_uom_quantity, po_qty, po_received,
       po_remaining, po_rev_qty, po_unit_price, po_real_total, diff, diff_pct
FROM pairs"""

AMOUNT_VARIANCES = f"WITH {RECONCILIATION_CTES} SELECT {PAIR_KEY}, edi_total, po_real_total, diff, diff_pct FROM pairs WHERE matched"
GATED_PAIRS = f"WITH {RECONCILIATION_CTES} SELECT {PAIR_KEY}, {_GATE_FLAGS} FROM judged WHERE gated"
CLASSIFIED_PAIRS = f"WITH {RECONCILIATION_CTES} SELECT {PAIR_KEY}, finding FROM judged"
REPORTED_PAIRS = f"WITH {RECONCILIATION_CTES} SELECT {PAIR_KEY}, finding FROM reported"

REPORTED_PAIRS_WITH_FILES = f"""
SELECT * EXCLUDE (files) FROM ({REPORTED_PAIRS}) LEFT JOIN ({FILE_LISTS}) USING (po_number)"""

ZERO_DENOMINATORS = f"""
WITH {RECONCILIATION_CTES}
SELECT {PAIR_KEY}, edi_total, po_real_total, (se * edi_qty = 0) IS TRUE AS zero_invoice,
       (rt = 0) IS TRUE AS zero_receipt, gated AND finding <> '' AS reported
FROM judged WHERE matched AND (zero_invoice OR zero_receipt)"""

MONTH_END_FINDINGS = findings()
DAILY_FINDINGS = findings(window=daily_window_sql(f"DATE '{STORED_AS_OF}'"))
FINDINGS_BY_LABEL = {
    label: f"{MONTH_END_FINDINGS} WHERE finding = '{label}'" for label in Label
}

FOLDED_FINDINGS = findings(
    _normalize_keys_sql(
        "invoice_lines", "po_number", "sku", "measure_unit", "doc_type"
    ),
    receipts=_normalize_keys_sql(
        "po_receipts", "po_number", "sku", "measure_unit", "status"
    ),
    deleted="DELETED",
    cancelled="CANCELLED",
)

_BACKFILL_CTES = reconciliation_ctes(
    window="invoice_date IN (SELECT receipt_date FROM po_receipts)",
    as_of="edi_date + 2",
    visible="po_date IS NULL OR po_date <= edi_date",
)

BACKFILLED_FINDINGS = f"WITH {_BACKFILL_CTES} SELECT {PAIR_KEY}, finding, edi_total, po_real_total, diff FROM reported"

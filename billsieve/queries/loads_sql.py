"""DuckDB SQL equivalents of the queries in `queries.loads`."""

from billsieve.queries.documents_sql import (
    INVOICE_FILES,
    PARSED_CTES,
    SENT_LINES,
    to_cents,
    parse_finite_number,
    to_micros,
    parse_integer,
)

NEW_LINES = f"""
SELECT * EXCLUDE (pos) FROM ({SENT_LINES}) ANTI JOIN invoice_lines USING (filename)
QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY filename)"""

APPENDED_LINES = f"SELECT * EXCLUDE (arrived_at) FROM ({NEW_LINES})"

_TYPED_EXPORT_FIELDS = {
    "receipt_date": """CASE WHEN regexp_full_match(e.receipt_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
        AND trim(e.receipt_date, ' ') >= '0001' THEN try_cast(trim(e.receipt_date, ' ') AS DATE) END""",
    **{
        name: parse_integer(f"e.{name}")
        for name in ("uom_quantity", "quantity", "received", "remaining")
    },
    "unit_price": parse_finite_number("e.unit_price"),
}

_IS_UNREADABLE = {
    name: f"(coalesce(trim(e.{name}, ' '), '') <> '' AND {cast_expr} IS NULL)"
    for name, cast_expr in _TYPED_EXPORT_FIELDS.items()
}

_FIRST_ERROR = " ".join(
    f"WHEN {condition} THEN ['BAD_{name.upper()}', trim(e.{name}, ' ')]"
    for name, condition in _IS_UNREADABLE.items()
)

INVALID_EXPORTS = f"""
SELECT filename, arrived_at, row_no, fault[1] AS reason, fault[2] AS value
FROM (SELECT *, CASE {_FIRST_ERROR} END AS fault FROM receipt_exports e) WHERE fault IS NOT NULL"""

VALID_EXPORTS = f"""
SELECT * EXCLUDE (filename, row_no)
         REPLACE ({", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _TYPED_EXPORT_FIELDS.items())}),
       filename
FROM receipt_exports e
WHERE NOT ({" OR ".join(_IS_UNREADABLE.values())})"""

NEW_RECEIPTS = f"""
SELECT * FROM ({VALID_EXPORTS}) ANTI JOIN po_receipts USING (filename)
QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY filename)"""

APPENDED_RECEIPTS = f"SELECT * EXCLUDE (arrived_at) FROM ({NEW_RECEIPTS})"

RELOADED_INVOICE_TABLE = f"""
WITH latest AS (
    SELECT * EXCLUDE (arrived_at, pos) FROM ({SENT_LINES})
    QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY filename))
SELECT * FROM invoice_lines ANTI JOIN latest USING (filename) UNION ALL SELECT * FROM latest"""

MERGED_RECEIPTS_TABLE = f"""
WITH latest AS (
    SELECT * EXCLUDE (arrived_at) FROM ({VALID_EXPORTS})
    QUALIFY rank() OVER (
        PARTITION BY po_number, sku, receipt_date, measure_unit ORDER BY arrived_at DESC, filename DESC) = 1)
SELECT * FROM po_receipts r ANTI JOIN latest l
    ON r.po_number IS NOT DISTINCT FROM l.po_number AND r.sku IS NOT DISTINCT FROM l.sku
    AND r.receipt_date IS NOT DISTINCT FROM l.receipt_date AND r.measure_unit IS NOT DISTINCT FROM l.measure_unit
UNION ALL SELECT * FROM latest"""

MONTHLY_TOTALS = f"""
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, count(*) AS lines, count(DISTINCT filename) AS files,
       count(DISTINCT po_number) AS order_count, coalesce(sum(l.quantity), 0)::BIGINT AS quantity,
       coalesce({to_cents(f"sum(l.quantity * {to_micros('unit_price')})")}, 0) / 100 AS amount
FROM invoice_lines l GROUP BY 1"""

FILE_COUNT = f"SELECT count(*) AS files FROM ({INVOICE_FILES})"

NEW_FILES = f"SELECT * FROM ({INVOICE_FILES}) ANTI JOIN invoice_lines USING (filename)"

NEW_FILES_BY_PATTERN = f"""
SELECT f.filename, coalesce(sum(n), 0)::BIGINT AS matching_lines, count(n) AS matching_files,
       coalesce(sum(n) FILTER (s.filename = f.filename), 0)::BIGINT AS exact_lines, count(n) = 0 AS is_new
FROM (SELECT DISTINCT filename FROM ({INVOICE_FILES})) f
LEFT JOIN (SELECT filename, count(*) AS n FROM invoice_lines GROUP BY 1) s ON s.filename LIKE f.filename
GROUP BY 1"""

LINES_OF_RESENT_FILES = (
    "SELECT count(*) AS lines FROM invoice_lines WHERE filename LIKE '810_%_r.txt'"
)

DELIVERY_OUTCOMES = f"""
WITH {PARSED_CTES},
sizes AS (SELECT filename, arrived_at, count(*) AS n FROM sent_lines GROUP BY ALL),
causes AS (SELECT filename, arrived_at, arg_min(reason, pos) AS cause FROM rejects WHERE fatal GROUP BY ALL)
SELECT filename, arrived_at, outcome, CASE WHEN outcome = 'REJECTED' THEN cause END AS reason,
       CASE WHEN outcome = 'LOADED' THEN n ELSE 0 END AS lines
FROM (SELECT *, CASE
          WHEN filename NOT IN (SELECT filename FROM ({INVOICE_FILES})) THEN 'IGNORED'
          WHEN filename IN (SELECT filename FROM invoice_lines)
              OR EXISTS (FROM sizes s WHERE s.filename = f.filename AND s.arrived_at < f.arrived_at)
              THEN 'ALREADY_LOADED'
          WHEN cause IS NOT NULL THEN 'REJECTED' WHEN n IS NULL THEN 'NO_ITEMS' ELSE 'LOADED' END AS outcome
      FROM edi_files f LEFT JOIN sizes USING (filename, arrived_at) LEFT JOIN causes USING (filename, arrived_at))"""

_COMPARED_COLUMNS = """po_number, invoice_number, invoice_date, doc_type, quantity, description, sku, measure_unit,
    coalesce(try_cast(unit_price::VARCHAR AS DECIMAL(18, 6))::DOUBLE, unit_price)"""

RESENT_FILE_CHANGES = f"""
WITH {PARSED_CTES},
resent AS (SELECT filename, arrived_at FROM valid SEMI JOIN invoice_lines USING (filename)),
sent AS (SELECT filename, arrived_at, {_COMPARED_COLUMNS} FROM resent JOIN sent_lines USING (filename, arrived_at)),
kept AS (SELECT filename, arrived_at, {_COMPARED_COLUMNS} FROM resent JOIN invoice_lines USING (filename)),
tagged AS (
    SELECT filename, arrived_at, 'delivery' AS side FROM resent
    UNION ALL SELECT filename, arrived_at, 'stored' FROM kept
    UNION ALL SELECT filename, arrived_at, 'sent' FROM sent
    UNION ALL SELECT filename, arrived_at, 'only stored' FROM (FROM kept EXCEPT ALL FROM sent)
    UNION ALL SELECT filename, arrived_at, 'only sent' FROM (FROM sent EXCEPT ALL FROM kept))
SELECT filename, arrived_at, count(*) FILTER (side = 'stored') AS stored_lines,
       count(*) FILTER (side = 'sent') AS sent_lines, count(*) FILTER (side = 'only stored') AS only_stored,
       count(*) FILTER (side = 'only sent') AS only_sent,
       CASE WHEN only_stored + only_sent = 0 THEN 'SAME' WHEN only_stored = 0 THEN 'HALF_LOADED'
            ELSE 'CHANGED' END AS verdict
FROM tagged GROUP BY filename, arrived_at"""

"""DuckDB SQL equivalents of the queries in `queries.controls`."""

from billsieve.queries.documents_sql import to_cents, to_micros
from billsieve.queries.reconciliation_sql import IS_ELIGIBLE, RECONCILIATION_CTES

_PRICED_CTES = f"""
eligible AS (SELECT *, {to_micros("unit_price")} AS price FROM invoice_lines WHERE {IS_ELIGIBLE}),
receipts AS (SELECT *, {to_micros("unit_price")} AS price FROM po_receipts)"""

LOADED_FILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, filename, count(*) AS row_count, count(DISTINCT po_number) AS order_count,
               min({date_col}) AS first_date, max({date_col}) AS last_date
        FROM {table} WHERE filename IS NOT NULL GROUP BY filename"""
    for table, date_col in (
        ("invoice_lines", "invoice_date"),
        ("po_receipts", "receipt_date"),
    )
)

_MIXED_FILES = """SELECT filename FROM invoice_lines GROUP BY 1 HAVING greatest(count(DISTINCT po_number),
    count(DISTINCT invoice_number), count(DISTINCT invoice_date), count(DISTINCT doc_type)) > 1"""

_TOTAL_GAP = f"{to_micros('total')} - quantity * {to_micros('unit_price')}"


def _incomplete_rows_sql(table: str, optional: str) -> str:
    return f"EXCEPT ALL FROM {table} WHERE COLUMNS(* EXCLUDE {optional}) IS NOT NULL"


TABLE_FLAWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, (SELECT count(*) FROM {table}) AS checked,
               (SELECT count(*) FROM (FROM {table} {violation_clause})) AS violations"""
    for table, rule, violation_clause in (
        (
            "invoice_lines",
            "MISSING_VALUE",
            _incomplete_rows_sql("invoice_lines", optional="description"),
        ),
        (
            "invoice_lines",
            "REPEATED_ROW",
            "EXCEPT ALL SELECT DISTINCT * FROM invoice_lines",
        ),
        ("invoice_lines", "TOTAL_MISMATCH", f"WHERE abs({_TOTAL_GAP}) > 10000"),
        ("invoice_lines", "MIXED_HEADER", f"WHERE filename IN ({_MIXED_FILES})"),
        (
            "po_receipts",
            "MISSING_VALUE",
            _incomplete_rows_sql("po_receipts", optional="filename"),
        ),
        (
            "po_receipts",
            "REPEATED_ROW",
            "EXCEPT ALL SELECT DISTINCT * FROM po_receipts",
        ),
        ("po_receipts", "UNBALANCED", "WHERE received::BIGINT + remaining <> quantity"),
        ("po_receipts", "BAD_PACK", "WHERE uom_quantity < 1"),
    )
)

MONETARY_UNIT_SAMPLE = f"""
WITH {RECONCILIATION_CTES}
SELECT po_number, sku, edi_date AS invoice_date, edi_measure_unit AS measure_unit, t / 100 AS total,
       so_far / 100 AS running_total, ((so_far + 250000) // 500000 - (so_far - t + 250000) // 500000)::BIGINT AS hits
FROM (SELECT *, sum(t) OVER (ORDER BY edi_date, po_number, sku, edi_measure_unit NULLS FIRST) AS so_far
      FROM invoice_groups WHERE t > 0)
WHERE hits > 0"""

THREE_WAY_BALANCE = f"""
WITH {_PRICED_CTES},
b AS (
    SELECT po_number, sku, count(*) AS n, sum(quantity) AS units, {to_cents("sum(quantity * price)")} AS amount
    FROM eligible GROUP BY 1, 2),
r AS (
    SELECT po_number, sku, count(*) AS n, sum(received::BIGINT * uom_quantity) AS units,
           sum(quantity::BIGINT * uom_quantity) FILTER (status IS DISTINCT FROM 'Cancelled') AS ordered,
           {to_cents("sum(received * price)")} AS amount
    FROM receipts WHERE po_number IS NOT NULL AND sku <> '0' GROUP BY 1, 2)
SELECT po_number, sku, try_cast(coalesce(ordered, 0) AS BIGINT) AS ordered_units,
       try_cast(coalesce(r.units, 0) AS BIGINT) AS received_units,
       coalesce(b.units, 0)::BIGINT AS billed_units, coalesce(r.amount, 0) / 100 AS received_amount,
       coalesce(b.amount, 0) / 100 AS billed_amount,
       CASE WHEN r.n IS NULL THEN 'NO_RECEIPT' WHEN b.n IS NULL THEN 'NOT_BILLED'
            WHEN billed_units > coalesce(r.units, 0) THEN 'OVERBILLED'
            WHEN billed_units < coalesce(r.units, 0) THEN 'UNDERBILLED' ELSE 'BALANCED' END AS state
FROM b FULL JOIN r USING (po_number, sku)"""

RECEIVED_NOT_INVOICED = f"""
WITH {_PRICED_CTES}, closings(closing_date) AS (VALUES (DATE '2019-11-30'), (DATE '2019-12-31'), (DATE '2020-01-31'))
SELECT closing_date, po_number, sku, sum(r.received)::BIGINT AS received,
       coalesce({to_cents("sum(r.received * price)")}, 0) / 100 AS accrued_amount,
       (closing_date - min(receipt_date))::INTEGER AS age_days
FROM receipts r JOIN closings ON receipt_date <= closing_date
WHERE r.received > 0 AND po_number IS NOT NULL AND sku NOT IN ('0', 'Deleted') AND NOT EXISTS (
    FROM eligible e WHERE e.po_number = r.po_number AND e.sku = r.sku AND invoice_date <= closing_date)
GROUP BY 1, 2, 3"""

DOUBLE_BILLING = f"""
WITH {_PRICED_CTES},
bills AS (
    SELECT *, (sum(quantity) OVER (PARTITION BY po_number, sku))::BIGINT AS billed_units
    FROM eligible WHERE invoice_date IS NOT NULL AND quantity > 0 AND price IS NOT NULL),
ordered AS (SELECT po_number, sku, sum(quantity::BIGINT * uom_quantity) AS units FROM receipts GROUP BY ALL)
SELECT po_number, sku, quantity, (price::DECIMAL(24, 0) * 0.000001)::DECIMAL(18, 6) AS unit_price,
       count(DISTINCT invoice_date) AS dates, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(*) AS lines, billed_units, try_cast(coalesce(units, 0) AS BIGINT) AS ordered_units
FROM bills LEFT JOIN ordered USING (po_number, sku)
WHERE billed_units > coalesce(units, 0) GROUP BY ALL HAVING dates >= 2"""

FIFO_ALLOCATION = f"""
WITH {_PRICED_CTES},
b AS (
    SELECT *, sum(n) OVER (PARTITION BY po_number, sku ORDER BY invoice_date) AS last_unit
    FROM (SELECT po_number, sku, invoice_date, sum(quantity) AS n FROM eligible
          WHERE invoice_date IS NOT NULL AND quantity > 0 GROUP BY ALL)),
r AS (
    SELECT *, sum(n) OVER (PARTITION BY po_number, sku ORDER BY receipt_date) AS last_unit
    FROM (SELECT po_number, sku, receipt_date, sum(received::BIGINT * uom_quantity) AS n FROM receipts
          WHERE receipt_date IS NOT NULL AND received > 0 AND uom_quantity > 0 GROUP BY ALL)),
covered AS (
    SELECT po_number, sku, invoice_date, receipt_date,
           least(b.last_unit, r.last_unit) - greatest(b.last_unit - b.n, r.last_unit - r.n) AS shared
    FROM b JOIN r USING (po_number, sku) WHERE shared > 0)
SELECT po_number, sku, invoice_date, receipt_date, shared::BIGINT AS units,
       (invoice_date - receipt_date)::INTEGER AS lag_days
FROM covered
UNION ALL
SELECT po_number, sku, invoice_date, NULL, (n - coalesce(sum(shared), 0))::BIGINT AS units, NULL
FROM b LEFT JOIN covered USING (po_number, sku, invoice_date) GROUP BY 1, 2, 3, n HAVING units > 0"""

IDENTICAL_FILES = """
SELECT filename, min(filename) OVER same AS original, count(*) OVER same AS copies, len(content) AS lines
FROM (SELECT filename, list_sort(list(struct_pack(po_number, invoice_number, invoice_date, doc_type, quantity,
                                                  unit_price, total, description, sku, measure_unit))) AS content
      FROM invoice_lines GROUP BY filename)
WINDOW same AS (PARTITION BY content) QUALIFY copies > 1"""

NEAR_DUPLICATES = f"""
WITH {_PRICED_CTES},
triples AS (
    SELECT *, count(*) OVER (PARTITION BY filename) AS n
    FROM (SELECT DISTINCT filename, sku, quantity, price FROM eligible WHERE quantity NOTNULL AND price NOTNULL)
    QUALIFY n >= 4)
SELECT a.filename AS file_a, b.filename AS file_b, count(*) AS shared, shared / (a.n + b.n - shared) AS similarity
FROM triples a JOIN triples b USING (sku, quantity, price) WHERE a.filename < b.filename
GROUP BY a.filename, b.filename, a.n, b.n HAVING 5 * shared >= 4 * (a.n + b.n - shared)"""

LINKED_ORDERS = """
WITH RECURSIVE
uses AS (SELECT DISTINCT po_number, invoice_number FROM invoice_lines WHERE lower(po_number) NOT IN ('', 'christmas')),
links AS MATERIALIZED (
    SELECT a.po_number AS near, b.po_number AS far
    FROM uses a JOIN uses b USING (invoice_number) WHERE invoice_number <> ''),
reach AS (SELECT po_number, po_number AS near FROM uses UNION SELECT po_number, far FROM reach JOIN links USING (near))
SELECT po_number, min(near) AS cluster, count(*) AS cluster_size FROM reach GROUP BY po_number"""

PRICE_HISTORY = f"""
WITH {_PRICED_CTES},
days AS (
    SELECT sku, measure_unit, invoice_date, price FROM eligible
    WHERE invoice_date IS NOT NULL AND measure_unit IS NOT NULL AND price > 0 GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY sku, measure_unit, invoice_date ORDER BY count(*) DESC, price) = 1),
periods AS (
    SELECT sku, measure_unit, price, island, min(invoice_date) AS valid_from, count(*) AS billed_days
    FROM (SELECT *, row_number() OVER (PARTITION BY sku, measure_unit ORDER BY invoice_date)
                  - row_number() OVER (PARTITION BY sku, measure_unit, price ORDER BY invoice_date) AS island FROM days)
    GROUP BY ALL)
SELECT sku, measure_unit, valid_from, lead(valid_from) OVER in_order AS valid_to, price / 1000000 AS unit_price,
       lag(price) OVER in_order / 1000000 AS previous_price, billed_days
FROM periods WINDOW in_order AS (PARTITION BY sku, measure_unit ORDER BY valid_from)"""

PRICES_AGAINST_LAST_RECEIPT = f"""
WITH {RECONCILIATION_CTES}, {_PRICED_CTES},
offers AS (
    SELECT sku, receipt_date, price, uom_quantity AS pack FROM receipts
    WHERE receipt_date IS NOT NULL AND price > 0 AND uom_quantity > 0
    QUALIFY row_number() OVER (PARTITION BY sku, receipt_date ORDER BY (price << 63) // uom_quantity) = 1)
SELECT po_number, g.sku, edi_date AS invoice_date, edi_measure_unit AS measure_unit, se / (ne * 1000000) AS unit_price,
       receipt_date AS reference_date, price / (pack::BIGINT * 1000000) AS reference_price,
       (se * pack) / (price * ne) AS ratio, (abs(se * pack - price * ne) * 100 >= 3 * price * ne) IS TRUE AS off_price
FROM invoice_groups g ASOF LEFT JOIN offers o ON g.sku = o.sku AND edi_date >= receipt_date"""

PRICE_OUTLIERS = f"""
WITH {_PRICED_CTES},
priced AS (SELECT * FROM eligible WHERE measure_unit IS NOT NULL AND price > 0),
medians AS (
    SELECT sku, measure_unit, len(sorted) AS peers, sorted[(peers + 1) // 2] + sorted[peers // 2 + 1] AS twice
    FROM (SELECT sku, measure_unit, list(price ORDER BY price) AS sorted FROM priced GROUP BY ALL))
SELECT filename, po_number, invoice_date, sku, measure_unit, unit_price, twice / 2000000 AS median_price, peers,
       2 * price / twice AS ratio
FROM priced JOIN medians USING (sku, measure_unit) WHERE peers >= 5 AND (price >= twice OR 4 * price <= twice)"""

# Ordered input documents for split-billing settlement. The settlements themselves cannot be expressed in SQL.
SETTLEMENT_DOCUMENTS = """
SELECT po_number, sku, doc_date, kind, filename, coalesce(sum(units), 0) AS units
FROM (SELECT po_number, sku, invoice_date AS doc_date, doc_type AS kind, filename,
             if(doc_type = 'DI', quantity, -abs(quantity::BIGINT)) AS units
      FROM (FROM invoice_lines UNION ALL FROM instalment_lines)
      WHERE doc_type IN ('DI', 'CR') AND lower(po_number) <> 'christmas'
      UNION ALL
      SELECT po_number, sku, receipt_date, 'RECEIPT', filename, -(received::BIGINT) * uom_quantity
      FROM (FROM po_receipts UNION ALL FROM instalment_receipts))
WHERE po_number IS NOT NULL AND sku <> '0' GROUP BY ALL ORDER BY ALL NULLS LAST"""

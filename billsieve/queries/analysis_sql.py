"""DuckDB SQL reference implementations of `queries.analysis`."""

from billsieve.queries import STORED_AS_OF
from billsieve.queries.documents_sql import to_cents, to_micros, divide_half_up
from billsieve.queries.reconciliation_sql import (
    ELIGIBLE_INVOICES,
    RECONCILIATION_CTES,
    PAIR_KEY,
    SINCE_LAST_MONTH,
    reconciliation_ctes,
)
from billsieve.rules import Label

_GROUP_KEY = (
    "po_number, sku, edi_date AS invoice_date, edi_measure_unit AS measure_unit"
)

FINDINGS_SUMMARY = f"""
WITH {RECONCILIATION_CTES}
SELECT edi_date, finding, count(*) AS findings, count(DISTINCT po_number) AS order_count,
       coalesce(sum(t - rt) FILTER (t > rt), 0) / 100 AS overbilled,
       coalesce(sum(t - rt) FILTER (t < rt), 0) / 100 AS underbilled,
       coalesce(sum(t) FILTER (NOT matched), 0) / 100 AS unmatched_amount
FROM reported GROUP BY CUBE (edi_date, finding)"""

TOP_ORDERS = f"""
WITH {RECONCILIATION_CTES}
SELECT finding, (row_number() OVER (PARTITION BY finding ORDER BY at_stake DESC, po_number))::INTEGER AS place,
       po_number, at_stake / 100 AS exposure, findings
FROM (SELECT finding, po_number, count(*) AS findings,
             sum(coalesce(abs(if(finding IN ('{Label.NOT_FOUND}', '{Label.CANCELLED}'), t, t - rt)), 0)) AS at_stake
      FROM reported GROUP BY ALL)
QUALIFY place <= 20"""

TOLERANCE_SWEEP = " UNION ALL ".join(
    f"""FROM (WITH {reconciliation_ctes(percent=percent)}
        SELECT {percent} AS tolerance_pct, finding, count(*) AS findings,
               coalesce(sum(abs(t - rt)), 0) / 100 AS abs_diff
        FROM reported GROUP BY finding)""" for percent in (1, 2, 3, 5, 10)
)

NOT_FOUND_CAUSES = f"""
WITH {RECONCILIATION_CTES},
known AS (
    SELECT DISTINCT upper(rtrim(po_number, ' ')) AS known_order, upper(rtrim(sku, ' ')) AS known_sku FROM po_receipts)
SELECT {_GROUP_KEY}, edi_total AS total,
       CASE WHEN bool_or(known_sku IN (upper(rtrim(sku, ' ')), 'DELETED')) THEN 'SPELLING'
            WHEN count(known_order) > 0 THEN 'SKU_MISSING' ELSE 'ORDER_MISSING' END AS cause,
       (DATE '{STORED_AS_OF}' - edi_date)::INTEGER AS age_days
FROM pairs LEFT JOIN known ON known_order = upper(rtrim(po_number, ' ')) WHERE NOT matched GROUP BY 1, 2, 3, 4, 5"""

FANOUT = f"""
WITH {RECONCILIATION_CTES}
SELECT {_GROUP_KEY}, t / 100 AS total, count(*) AS partners, count(*) FILTER (po_sku = 'Deleted') AS deleted_partners,
       count(DISTINCT po_date) AS receipt_dates, count(*) FILTER (gated AND finding <> '') AS findings,
       if(findings >= 2, coalesce(t, 0) * (findings - 1), 0) / 100 AS repeated_amount
FROM judged WHERE matched GROUP BY 1, 2, 3, 4, t HAVING count(*) >= 2"""

VARIANCE_SPLIT = f"""
WITH {RECONCILIATION_CTES}
SELECT {PAIR_KEY}, finding, diff, try_cast(excess AS BIGINT) AS excess_units, by_quantity / 100 AS quantity_variance,
       (t - rt - by_quantity) / 100 AS price_variance
FROM (SELECT *, edi_qty - revised_units AS excess,
             CASE WHEN po_uom_quantity > 0 AND diff IS NOT NULL
                  THEN {divide_half_up("excess * sp", "np::HUGEINT * po_uom_quantity * 10000")} END AS by_quantity
      FROM reported WHERE matched)"""

NET_OF_CREDITS = f"""
WITH {RECONCILIATION_CTES},
excess AS (
    SELECT po_number, sku, sum(largest) AS too_much
    FROM (SELECT {_GROUP_KEY}, max(t - rt) AS largest FROM reported GROUP BY ALL) WHERE largest > 0 GROUP BY ALL),
credits AS (
    SELECT po_number, sku, count(*) AS n, {to_cents(f"sum(abs(quantity * {to_micros('unit_price')}))")} AS given_back
    FROM invoice_lines WHERE doc_type = 'CR' AND {SINCE_LAST_MONTH} GROUP BY 1, 2)
SELECT po_number, sku, too_much / 100 AS overbilled, coalesce(n, 0) AS credit_lines,
       coalesce(given_back, 0) / 100 AS credited, greatest(too_much - coalesce(given_back, 0), 0) / 100 AS outstanding
FROM excess LEFT JOIN credits USING (po_number, sku)"""

ORDER_CANDIDATES = f"""
WITH unknown_lines AS (
    SELECT DISTINCT po_number, sku FROM ({ELIGIBLE_INVOICES}) ANTI JOIN po_receipts USING (po_number))
SELECT po_number, candidate, count(*) AS shared_skus,
       (row_number() OVER (PARTITION BY po_number ORDER BY count(*) DESC, candidate))::INTEGER AS place
FROM unknown_lines JOIN (SELECT DISTINCT po_number AS candidate, sku FROM po_receipts) USING (sku)
WHERE list_bool_or([
    left(po_number, n) = left(candidate, n) AND (substr(po_number, n + 2) = substr(candidate, n + 2)
        OR substr(po_number, n + 1) = substr(candidate, n + 2) OR substr(po_number, n + 2) = substr(candidate, n + 1))
    FOR n IN range(length(po_number) + 1)])
GROUP BY 1, 2"""

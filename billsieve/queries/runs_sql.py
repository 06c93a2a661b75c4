"""DuckDB SQL equivalents of the queries in `queries.runs`."""

from billsieve.queries import INBOX_AS_OF
from billsieve.queries.documents_sql import INVOICE_FILES
from billsieve.queries.loads_sql import NEW_LINES, NEW_RECEIPTS
from billsieve.queries.reconciliation_sql import (
    RECONCILIATION_CTES,
    MONTH_END_FINDINGS,
    PAIR_KEY,
    findings,
    reconciliation_ctes,
    daily_window_sql,
)

_AS_OF = f"DATE '{INBOX_AS_OF}'"

LOADED_TABLES_CTES = f"""
all_lines AS MATERIALIZED (FROM invoice_lines UNION ALL BY NAME FROM ({NEW_LINES})),
all_receipts AS MATERIALIZED (FROM po_receipts UNION ALL BY NAME FROM ({NEW_RECEIPTS}))"""


def _report_sql(findings_query: str) -> str:
    def null_if_no_status(*columns: str) -> str:
        return ", ".join(
            f"CASE WHEN status <> '' THEN {name} END AS {name}" for name in columns
        )

    return f"""
SELECT po_number, {null_if_no_status("status")}, finding, edi_date, {null_if_no_status("po_date")}, sku, edi_measure_unit,
       {null_if_no_status("po_measure_unit", "po_uom_quantity")}, edi_qty, {null_if_no_status("po_received", "po_remaining", "po_qty")},
       edi_unit_price, {null_if_no_status("po_unit_price")}, edi_total, {null_if_no_status("po_real_total", "diff", "diff_pct")}, filename
FROM (SELECT * REPLACE (edi_date::DATE AS edi_date, po_date::DATE AS po_date) FROM ({findings_query}))"""


def _findings_after_loading_sql(**options: str) -> str:
    return f"WITH {LOADED_TABLES_CTES} FROM ({findings('all_lines', receipts='all_receipts', as_of=_AS_OF, **options)})"


MONTH_END_REPORT = _report_sql(MONTH_END_FINDINGS)
FINDINGS_AFTER_LOADING = _findings_after_loading_sql()
MONTH_END_REPORT_AFTER_LOADING = _report_sql(FINDINGS_AFTER_LOADING)
DAILY_REPORT_AFTER_LOADING = _report_sql(
    _findings_after_loading_sql(window=daily_window_sql(_AS_OF, "all_receipts"))
)

LEDGER = f"""
WITH {LOADED_TABLES_CTES},
earlier AS (WITH {RECONCILIATION_CTES} SELECT struct_pack({PAIR_KEY}) AS pair, finding, diff FROM reported),
later AS (
    WITH {reconciliation_ctes("all_lines", "all_receipts", as_of=_AS_OF)}
    SELECT struct_pack({PAIR_KEY}) AS pair, finding, diff FROM reported)
SELECT unnest(coalesce(e.pair, l.pair)),
       CASE WHEN e.finding IS NULL THEN 'NEW' WHEN l.finding IS NULL THEN 'RESOLVED'
            WHEN e.finding <> l.finding OR e.diff IS DISTINCT FROM l.diff THEN 'CHANGED' ELSE 'UNCHANGED' END AS state,
       e.finding AS old_finding, l.finding AS new_finding, e.diff AS old_diff, l.diff AS new_diff
FROM earlier e FULL JOIN later l ON e.pair IS NOT DISTINCT FROM l.pair"""

# Each run gets its own copy of both tables, isolated by prefixing the order number with the run date and ID.
_RUN_ORDER = "run_date || '|' || run_id || '|' || po_number AS po_number"
_ALL_RUN_PAIRS = reconciliation_ctes(
    "run_lines",
    "run_receipts",
    window="true",
    as_of="split_part(po_number, '|', 1)::DATE",
)

RUN_OUTCOMES = f"""
WITH {LOADED_TABLES_CTES},
runs AS (
    SELECT *, timezone('UTC', started_at)::DATE AS run_date,
           coalesce(lag(started_at) OVER (ORDER BY started_at, run_id), '-infinity') AS previous_start,
           (SELECT max(receipt_date) FROM all_receipts WHERE (arrived_at > started_at) IS NOT TRUE) AS latest_day
    FROM run_schedule),
run_lines AS (
    SELECT * REPLACE ({_RUN_ORDER}) FROM all_lines JOIN runs ON (arrived_at > started_at) IS NOT TRUE
    WHERE lower(po_number) <> 'christmas' AND CASE
        WHEN month_end = 'Y' THEN invoice_date >= date_trunc('month', run_date) - INTERVAL 1 MONTH
        ELSE invoice_date = latest_day AND invoice_date >= run_date - 5 END),
run_receipts AS (SELECT * REPLACE ({_RUN_ORDER}) FROM all_receipts JOIN runs ON (arrived_at > started_at) IS NOT TRUE),
counts AS (
    WITH {_ALL_RUN_PAIRS}
    SELECT split_part(po_number, '|', 2)::BIGINT AS run_id, count(*) AS n FROM reported GROUP BY 1)
SELECT *, CASE WHEN findings > 0 THEN if(edi_files * po_files > 0, 'FINDINGS', 'FINDINGS_STALE_INPUT')
               WHEN edi_files * po_files > 0 THEN 'CLEAN' WHEN edi_files + po_files = 0 THEN 'NO_INPUT'
               WHEN edi_files = 0 THEN 'NO_EDI_INPUT' ELSE 'NO_PO_INPUT' END AS status
FROM (SELECT run_id, run_date,
             (SELECT count(*) FROM ({INVOICE_FILES})
              WHERE arrived_at > previous_start AND arrived_at <= started_at) AS edi_files,
             (SELECT count(*) FROM (SELECT DISTINCT filename, arrived_at FROM receipt_exports)
              WHERE arrived_at > previous_start AND arrived_at <= started_at) AS po_files,
             coalesce(n, 0) AS findings
      FROM runs LEFT JOIN counts USING (run_id))"""

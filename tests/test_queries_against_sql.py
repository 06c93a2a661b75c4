"""Check each SQL-expressible query against its reference SQL in DuckDB, on typical, edge-case and empty tables."""

import pytest

from billsieve.queries import (
    analysis,
    analysis_sql,
    controls,
    controls_sql,
    documents,
    documents_sql,
    loads,
    loads_sql,
    reconciliation,
    reconciliation_sql,
    runs,
    runs_sql,
)
from billsieve.rules import Label
from tests.helpers import assert_matches_sql

CASES = [
    (documents.edi_normalize, documents_sql.NORMALIZED_FILES),
    (documents.edi_segments, documents_sql.SEGMENTS),
    (documents.edi_elements, documents_sql.ELEMENTS),
    (documents.edi_segments_by_tag, documents_sql.HEADER_AND_ITEM_SEGMENTS),
    (documents.last_header, documents_sql.LAST_HEADERS),
    (documents.item_descriptions, documents_sql.DESCRIBED_ITEMS),
    (documents.attach_items, documents_sql.ATTACHED_ITEMS),
    (documents.invoice_headers, documents_sql.HEADERS),
    (documents.invoice_items, documents_sql.ITEMS),
    (documents.edi_rejects, documents_sql.REJECTS),
    (documents.invoices_nested, documents_sql.NESTED_INVOICES),
    (documents.parse_invoice_lines, documents_sql.SENT_LINES),
    (documents.parse_multi_invoice_files, documents_sql.LINES_OF_EVERY_INVOICE),
    (documents.invoices_by_po, documents_sql.INVOICES_BY_ORDER),
    (documents.control_totals_check, documents_sql.CONTROL_TOTALS),
    (documents.sender_quality, documents_sql.SENDER_QUALITY),
    (documents.interchange_gaps, documents_sql.INTERCHANGE_GAPS),
    (documents.segment_profile, documents_sql.SEGMENT_PROFILE),
    (documents.correction_chains, documents_sql.CORRECTION_CHAINS),
    (loads.ingest_invoices, loads_sql.APPENDED_LINES),
    (loads.load_receipts, loads_sql.APPENDED_RECEIPTS),
    (loads.receipt_rejects, loads_sql.INVALID_EXPORTS),
    (loads.reload_resent_files, loads_sql.RELOADED_INVOICE_TABLE),
    (loads.receipts_upsert, loads_sql.MERGED_RECEIPTS_TABLE),
    (loads.partition_invoice_history, loads_sql.MONTHLY_TOTALS),
    (loads.file_count, loads_sql.FILE_COUNT),
    (loads.new_files_only, loads_sql.NEW_FILES),
    (loads.new_files_by_pattern, loads_sql.NEW_FILES_BY_PATTERN),
    (loads.lines_for_file_pattern, loads_sql.LINES_OF_RESENT_FILES),
    (loads.delivery_outcomes, loads_sql.DELIVERY_OUTCOMES),
    (loads.resent_file_changes, loads_sql.RESENT_FILE_CHANGES),
    (reconciliation.invoice_table_scan, reconciliation_sql.INVOICE_TABLE),
    (reconciliation.receipts_table_scan, reconciliation_sql.RECEIPTS_TABLE),
    (reconciliation.eligible_invoices, reconciliation_sql.ELIGIBLE_INVOICES),
    (reconciliation.eligible_receipts, reconciliation_sql.ELIGIBLE_RECEIPTS),
    (reconciliation.month_end_window, reconciliation_sql.MONTH_END_LINES),
    (reconciliation.daily_window, reconciliation_sql.LOOKBACK_LINES),
    (reconciliation.latest_receipt_date, reconciliation_sql.LATEST_RECEIPT_DATE),
    (reconciliation.latest_day_only, reconciliation_sql.LATEST_DAY_LINES),
    (reconciliation.invoice_rollup, reconciliation_sql.INVOICE_GROUPS),
    (reconciliation.receipts_rollup, reconciliation_sql.RECEIPT_GROUPS),
    (reconciliation.order_files, reconciliation_sql.ORDER_FILES),
    (reconciliation.files_per_po, reconciliation_sql.FILE_LISTS),
    (reconciliation.match_receipts, reconciliation_sql.PAIRS),
    (reconciliation.amount_variance, reconciliation_sql.AMOUNT_VARIANCES),
    (reconciliation.discrepancy_gate, reconciliation_sql.GATED_PAIRS),
    (reconciliation.classify_findings, reconciliation_sql.CLASSIFIED_PAIRS),
    (reconciliation.labelled_findings, reconciliation_sql.REPORTED_PAIRS),
    (reconciliation.attach_source_files, reconciliation_sql.REPORTED_PAIRS_WITH_FILES),
    (reconciliation.recon_zero_denominators, reconciliation_sql.ZERO_DENOMINATORS),
    (reconciliation.reconcile_month_end, reconciliation_sql.MONTH_END_FINDINGS),
    (reconciliation.reconcile_daily, reconciliation_sql.DAILY_FINDINGS),
    (reconciliation.reconcile_fold_keys, reconciliation_sql.FOLDED_FINDINGS),
    (reconciliation.daily_backfill, reconciliation_sql.BACKFILLED_FINDINGS),
    (
        reconciliation.finding_not_found,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.NOT_FOUND],
    ),
    (
        reconciliation.finding_cancelled,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.CANCELLED],
    ),
    (
        reconciliation.finding_duplicate,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.DUPLICATE],
    ),
    (
        reconciliation.finding_shortage,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.SHORTAGE],
    ),
    (
        reconciliation.finding_overage,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.OVERAGE],
    ),
    (
        reconciliation.finding_price_difference,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.PRICE_DIFFERENCE],
    ),
    (
        reconciliation.finding_negative_remaining,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.NEGATIVE_REMAINING],
    ),
    (
        reconciliation.finding_deleted_sku,
        reconciliation_sql.FINDINGS_BY_LABEL[Label.DELETED_SKU],
    ),
    (runs.daily_run, runs_sql.DAILY_REPORT_AFTER_LOADING),
    (runs.month_end_run, runs_sql.MONTH_END_REPORT_AFTER_LOADING),
    (runs.run_status, runs_sql.RUN_OUTCOMES),
    (runs.findings_ledger_merge, runs_sql.LEDGER),
    (analysis.findings_summary, analysis_sql.FINDINGS_SUMMARY),
    (analysis.top_variance_orders, analysis_sql.TOP_ORDERS),
    (analysis.tolerance_sweep, analysis_sql.TOLERANCE_SWEEP),
    (analysis.not_found_causes, analysis_sql.NOT_FOUND_CAUSES),
    (analysis.match_fanout, analysis_sql.FANOUT),
    (analysis.variance_split, analysis_sql.VARIANCE_SPLIT),
    (analysis.credit_memo_netting, analysis_sql.NET_OF_CREDITS),
    (analysis.po_typo_candidates, analysis_sql.ORDER_CANDIDATES),
    (controls.loaded_files, controls_sql.LOADED_FILES),
    (controls.stored_table_audit, controls_sql.TABLE_FLAWS),
    (controls.audit_sample, controls_sql.MONETARY_UNIT_SAMPLE),
    (controls.three_way_balance, controls_sql.THREE_WAY_BALANCE),
    (controls.received_not_invoiced, controls_sql.RECEIVED_NOT_INVOICED),
    (controls.double_billing_across_dates, controls_sql.DOUBLE_BILLING),
    (controls.fifo_allocation, controls_sql.FIFO_ALLOCATION),
    (controls.duplicate_invoice_files, controls_sql.IDENTICAL_FILES),
    (controls.near_duplicate_invoices, controls_sql.NEAR_DUPLICATES),
    (controls.linked_order_clusters, controls_sql.LINKED_ORDERS),
    (controls.sku_price_history, controls_sql.PRICE_HISTORY),
    (controls.price_against_last_receipt, controls_sql.PRICES_AGAINST_LAST_RECEIPT),
    (controls.unit_price_outliers, controls_sql.PRICE_OUTLIERS),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, folders, query, sql):
    assert_matches_sql(spark, query, sql, folders)


def test_report_matches_reference_sql(spark, folders):
    def build_report_without_row_numbers(spark, folder):
        return runs.findings_report(spark, folder).drop("row_no")

    assert_matches_sql(
        spark, build_report_without_row_numbers, runs_sql.MONTH_END_REPORT, folders
    )


@pytest.mark.parametrize(
    "query",
    [
        reconciliation.reconcile_month_end,
        runs.run_status,
        controls.audit_sample,
        controls.unit_price_outliers,
        loads.new_files_by_pattern,
    ],
    ids=lambda query: query.__name__,
)
def test_result_is_independent_of_session_config(
    spark, odd_folder, like_a_cluster, configure, query
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(spark, query, dict(CASES)[query], [odd_folder])

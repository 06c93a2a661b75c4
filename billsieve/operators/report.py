"""Accounts payable report layout and run status."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from billsieve import schemas
from billsieve.functions.sql import case_when, aliased_columns

# Report columns in output order, mapped to their headings.
HEADINGS = {
    "po_number": "PO",
    "status": "Status",
    "finding": "Findings",
    "edi_date": "EDI Date",
    "po_date": "Etail Date",
    "sku": "SKU",
    "edi_measure_unit": "EDI Measurement",
    "po_measure_unit": "Etail Measurement",
    "po_uom_quantity": "Etail UOM Quantity",
    "edi_qty": "EDI Qty",
    "po_received": "Etail Received",
    "po_remaining": "Etail Remaining",
    "po_qty": "Etail Qty",
    "edi_unit_price": "EDI Unit Price",
    "po_unit_price": "Etail Unit Price",
    "edi_total": "EDI Amount",
    "po_real_total": "Etail Real Amount",
    "diff": "Difference",
    "diff_pct": "Difference %",
    "filename": "EDI Files",
}

REPORT_SCHEMA: StructType = schemas.schema(
    **{
        name: (
            schemas.DATE if name.endswith("_date") else schemas.FINDINGS[name].dataType
        )
        for name in HEADINGS
    }
)

# These columns are set to null unless the order line has a status.
_ORDER_SIDE_COLUMNS = {"status", "diff", "diff_pct"} | {
    name for name in HEADINGS if name.startswith("po_")
} - {"po_number"}

_STATUS = case_when(
    [
        ("FINDINGS", "findings > 0 AND edi_files > 0 AND po_files > 0"),
        ("FINDINGS_STALE_INPUT", "findings > 0"),
        ("NO_INPUT", "edi_files = 0 AND po_files = 0"),
        ("NO_EDI_INPUT", "edi_files = 0"),
        ("NO_PO_INPUT", "po_files = 0"),
    ],
    otherwise="CLEAN",
)


def format_report(findings: DataFrame) -> DataFrame:
    """Convert findings to `REPORT_SCHEMA`."""
    column_exprs = {
        name: f"date({name})" if name.endswith("_date") else name for name in HEADINGS
    }
    masked_exprs = {
        name: f"IF(status <> '', {column_exprs[name]}, NULL)"
        for name in _ORDER_SIDE_COLUMNS
    }
    return findings.select(*aliased_columns(**column_exprs | masked_exprs))


def with_run_status(runs: DataFrame) -> DataFrame:
    """Add one of six `status` values to each run, based on its `findings`, `edi_files` and `po_files` counts."""
    return runs.select("*", *aliased_columns(status=_STATUS))

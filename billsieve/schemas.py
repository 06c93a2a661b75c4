"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


EDI_FILES = schema(filename=STRING, arrived_at=TIMESTAMP, text=STRING)

INVOICE_LINES = schema(
    filename=STRING,
    po_number=STRING,
    invoice_number=STRING,
    invoice_date=DATE,
    doc_type=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    total=DOUBLE,
    description=STRING,
    sku=STRING,
    measure_unit=STRING,
)

PO_RECEIPTS = schema(
    po_number=STRING,
    status=STRING,
    sku=STRING,
    receipt_date=DATE,
    measure_unit=STRING,
    uom_quantity=INT,
    quantity=INT,
    received=INT,
    remaining=INT,
    unit_price=DOUBLE,
    filename=STRING,
)

RECEIPT_EXPORTS = schema(
    filename=STRING,
    arrived_at=TIMESTAMP,
    row_no=BIGINT,
    **{name: STRING for name in PO_RECEIPTS.names if name != "filename"},
)

RUN_SCHEDULE = schema(run_id=BIGINT, started_at=TIMESTAMP, month_end=STRING)

FINDINGS = schema(
    po_number=STRING,
    status=STRING,
    finding=STRING,
    edi_date=STRING,
    po_date=STRING,
    sku=STRING,
    edi_measure_unit=STRING,
    po_measure_unit=STRING,
    po_uom_quantity=INT,
    edi_qty=BIGINT,
    po_received=BIGINT,
    po_remaining=BIGINT,
    po_qty=BIGINT,
    edi_unit_price=DOUBLE,
    po_unit_price=DOUBLE,
    edi_total=DOUBLE,
    po_real_total=DOUBLE,
    diff_pct=DOUBLE,
    diff=DOUBLE,
    filename=STRING,
)

LEDGER = schema(
    po_number=STRING,
    sku=STRING,
    edi_date=DATE,
    edi_measure_unit=STRING,
    status=STRING,
    po_sku=STRING,
    po_date=DATE,
    po_measure_unit=STRING,
    state=STRING,
    old_finding=STRING,
    new_finding=STRING,
    old_diff=DOUBLE,
    new_diff=DOUBLE,
    as_of=DATE,
)

INVOICE_QUARANTINE = schema(
    filename=STRING,
    arrived_at=TIMESTAMP,
    pos=INT,
    segment=STRING,
    reason=STRING,
    fatal=BOOLEAN,
)

RECEIPT_QUARANTINE = schema(
    filename=STRING, arrived_at=TIMESTAMP, row_no=BIGINT, reason=STRING, value=STRING
)

LOAD_LOG = schema(
    files_seen=BIGINT,
    files_with_rejects=BIGINT,
    files_loaded=BIGINT,
    rows_loaded=BIGINT,
    finished_at=TIMESTAMP,
)

JOURNAL = schema(run_no=INT, filename=STRING, arrived_at=TIMESTAMP, rows_loaded=BIGINT)

RUN_LOG = schema(
    run_no=INT,
    run_date=DATE,
    month_end=BOOLEAN,
    edi_files=BIGINT,
    po_files=BIGINT,
    findings=BIGINT,
    status=STRING,
    report=STRING,
    finished_at=TIMESTAMP,
)

# Key columns that identify a row at each grain.
DELIVERY_KEY = ("filename", "arrived_at")
ORDER_LINE_KEY = ("po_number", "sku")
RECEIPT_LINE_KEY = ("po_number", "sku", "receipt_date", "measure_unit")
INVOICE_GROUP_KEY = ("po_number", "sku", "invoice_date", "measure_unit")
RECEIPT_GROUP_KEY = ("po_number", "status", "sku", "receipt_date", "measure_unit")
PAIR_KEY = (
    "po_number",
    "sku",
    "edi_date",
    "edi_measure_unit",
    "status",
    "po_sku",
    "po_date",
    "po_measure_unit",
)

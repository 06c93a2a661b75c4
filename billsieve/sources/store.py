"""The tables of one deployment, stored under a single root folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from billsieve import schemas
from billsieve.sources.tables import ParquetTable, Table
from billsieve.storage import read_text_file, write_text_file


@dataclass(frozen=True)
class Store:
    """All state that the jobs persist between runs. Each table is created on its first write.

    To store invoice lines or receipts elsewhere, such as in a database, swap those tables with `dataclasses.replace`.
    """

    root: str
    invoice_lines: Table
    po_receipts: Table
    invoice_quarantine: ParquetTable
    receipt_quarantine: ParquetTable
    findings: ParquetTable
    ledger: ParquetTable
    invoice_loads: ParquetTable
    receipt_loads: ParquetTable
    invoice_journal: ParquetTable
    receipt_journal: ParquetTable
    run_log: ParquetTable

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        invoice_history: str | None = None,
        receipt_history: str | None = None,
    ) -> "Store":
        """Open the store under `root`. A history path seeds its table with existing Parquet data and is persisted."""

        def open_table(
            name: str, schema: StructType, *key: str, **layout: tuple[str, ...]
        ) -> ParquetTable:
            return ParquetTable(spark, f"{root}/{name}", schema, key, **layout)

        def open_quarantine(name: str, schema: StructType, *key: str) -> ParquetTable:
            return open_table(
                name,
                schema,
                *schemas.DELIVERY_KEY,
                *key,
                sort_by=("filename",),
                indexed=("filename",),
            )

        lines_layout = {
            "sort_by": ("invoice_date", "filename"),
            "registered": ("filename", "po_number"),
        }
        lines = open_table(
            "invoice_lines", schemas.INVOICE_LINES, "filename", **lines_layout
        )
        receipt_key = (
            read_text_file(spark, f"{root}/po_receipts/key.txt").split()
            or schemas.RECEIPT_LINE_KEY
        )
        receipts = open_table("po_receipts", schemas.PO_RECEIPTS, *receipt_key)
        if invoice_history:
            lines.start_from(invoice_history)
        if receipt_history:
            receipts.start_from(receipt_history)
        return cls(
            root=root,
            invoice_lines=lines,
            po_receipts=receipts,
            invoice_quarantine=open_quarantine(
                "invoice_quarantine", schemas.INVOICE_QUARANTINE
            ),
            receipt_quarantine=open_quarantine(
                "receipt_quarantine", schemas.RECEIPT_QUARANTINE, "row_no"
            ),
            findings=open_table("findings", schemas.FINDINGS, "po_number"),
            ledger=open_table("ledger", schemas.LEDGER),
            invoice_loads=open_table("invoice_loads", schemas.LOAD_LOG),
            receipt_loads=open_table("receipt_loads", schemas.LOAD_LOG),
            invoice_journal=open_table(
                "invoice_journal", schemas.JOURNAL, *schemas.DELIVERY_KEY, "run_no"
            ),
            receipt_journal=open_table(
                "receipt_journal", schemas.JOURNAL, *schemas.DELIVERY_KEY, "run_no"
            ),
            run_log=open_table("run_log", schemas.RUN_LOG),
        )

    @classmethod
    def open_for_copies(cls, spark: SparkSession, root: str) -> "Store":
        """Open a store whose receipts, like its invoice lines, are replaced by `filename`. This key is persisted."""
        store = cls.open(spark, root)
        if store.po_receipts.key != ("filename",):
            if store.invoice_lines.exists() or store.po_receipts.exists():
                raise ValueError(
                    f"{root} has rows of its own, which copies would replace"
                )
            write_text_file(spark, f"{store.po_receipts.path}/key.txt", "filename")
        return cls.open(spark, root)

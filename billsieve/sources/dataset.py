"""Readers for input tables stored in a single folder as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billsieve import schemas


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the input tables, each with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of `table`."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def edi_files(self) -> DataFrame:
        """The invoice inbox: one row per file delivery, with the file's full text."""
        return self._read("edi_files", schemas.EDI_FILES)

    @property
    def receipt_exports(self) -> DataFrame:
        """The receipts inbox: raw, unvalidated rows from the warehouse exports."""
        return self._read("receipt_exports", schemas.RECEIPT_EXPORTS)

    @property
    def invoice_lines(self) -> DataFrame:
        """Invoice lines stored by earlier loads."""
        return self._read("invoice_lines", schemas.INVOICE_LINES)

    @property
    def po_receipts(self) -> DataFrame:
        """Stored purchase order lines with their received quantities."""
        return self._read("po_receipts", schemas.PO_RECEIPTS)

    @property
    def instalment_lines(self) -> DataFrame:
        """Stored invoice lines for standing orders, which are billed in instalments."""
        return self._read("instalment_lines", schemas.INVOICE_LINES)

    @property
    def instalment_receipts(self) -> DataFrame:
        """Stored receipts for standing orders."""
        return self._read("instalment_receipts", schemas.PO_RECEIPTS)

    @property
    def run_schedule(self) -> DataFrame:
        """The run schedule: one row per pipeline run."""
        return self._read("run_schedule", schemas.RUN_SCHEDULE)

"""Queries over the files in the invoice inbox, whether or not they have been loaded."""

from pyspark.sql import DataFrame, SparkSession

from billsieve.operators import documents, feed, graphs, segments
from billsieve.operators.skew import ensure_parallelism
from billsieve.sources.dataset import Dataset


def _read_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    return documents.filter_invoice_files(Dataset(spark, folder).edi_files)


def _parse_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    return documents.parse(ensure_parallelism(_read_invoice_files(spark, folder)))


def edi_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the byte order mark and line breaks from each invoice file's text."""
    return documents.normalize(_read_invoice_files(spark, folder))


def edi_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split the invoice files into numbered segments with their elements."""
    return segments.split_segments(_read_invoice_files(spark, folder))


def edi_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the invoice files into one row per element."""
    return segments.split_elements(edi_segments(spark, folder))


def edi_segments_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header and item segments, the only ones that ingestion selects by tag."""
    return segments.filter_by_tags(
        edi_segments(spark, folder), documents.HEADER_TAG, documents.ITEM_TAG
    )


def last_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's last (effective) header from the segments table."""
    return segments.get_last_headers(edi_segments(spark, folder))


def item_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each item and the description that follows it from the segments table."""
    return segments.extract_items(edi_segments(spark, folder))


def attach_items(spark: SparkSession, folder: str) -> DataFrame:
    """Join each delivery's last header to the items that follow it in the segments table."""
    return segments.attach_items(
        last_header(spark, folder), item_descriptions(spark, folder)
    )


def invoice_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all headers with typed fields, flagging the last (effective) header in each file."""
    return documents.extract_headers(_read_invoice_files(spark, folder))


def invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item with its typed fields, description and preceding header."""
    return documents.items(_parse_invoice_files(spark, folder))


def edi_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each malformed segment with its reject reason and whether the error is fatal for the file."""
    return documents.get_rejects(_parse_invoice_files(spark, folder))


def invoices_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return one nested record of header fields and items per valid file."""
    return documents.invoices(_parse_invoice_files(spark, folder))


def parse_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice lines of all valid files, as ingestion would store them."""
    return documents.extract_lines(
        documents.filter_valid(_parse_invoice_files(spark, folder))
    )


def parse_multi_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of all invoices in each file, including the earlier invoices that ingestion drops."""
    return documents.extract_all_invoice_lines(_parse_invoice_files(spark, folder))


def invoices_by_po(spark: SparkSession, folder: str) -> DataFrame:
    """Group the valid invoices by purchase order."""
    return feed.group_invoices_by_order(invoices_nested(spark, folder))


def control_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each valid file against its declared amount, item count and segment count."""
    return feed.check_control_totals(_parse_invoice_files(spark, folder))


def sender_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize deliveries, rejects and warnings per sender."""
    return feed.summarize_sender_quality(_parse_invoice_files(spark, folder))


def interchange_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing files from gaps in each sender's interchange control numbers."""
    return feed.find_interchange_gaps(_read_invoice_files(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the segments and elements present in supplier files."""
    return segments.profile(_read_invoice_files(spark, folder))


def correction_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each invoice, credit memo and rebill to the root invoice of its correction chain."""
    return graphs.resolve_correction_chains(
        graphs.extract_correction_links(_parse_invoice_files(spark, folder))
    )

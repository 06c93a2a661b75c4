"""Parse X12 810 files into typed invoices, invoice lines and validation errors.

Each delivery is parsed within a single row using array functions. Parsing needs no shuffle and is linear in the
length of the text, and the transformations also accept streaming DataFrames.
"""

from pyspark.sql import DataFrame

from billsieve.functions import money, text, x12
from billsieve.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    evaluate_once,
    named_struct,
)
from billsieve.rules import INVOICE_GLOB
from billsieve.schemas import DELIVERY_KEY

HEADER_TAG = "BIG"
ITEM_TAG = "IT1"
DESCRIPTION_TAG = "PID"

HEADER_FIELDS = ("invoice_number", "invoice_date", "po_number", "doc_type")
ITEM_FIELDS = (
    "line_number",
    "sku",
    "quantity",
    "measure_unit",
    "unit_price",
    "description",
)

# A fatal error rejects the whole file. A warning is only reported.
FATAL_REASONS = (
    "NO_HEADER",
    "SHORT_HEADER",
    "BAD_DATE",
    "SHORT_ITEM",
    "BAD_QUANTITY",
    "BAD_PRICE",
    "NO_DESCRIPTION",
)
WARNINGS = ("ITEM_NOT_ATTACHED", "NEXT_NOT_PID")


def parse_header_fields(elements: str) -> dict[str, str]:
    """Return SQL expressions for the typed fields of a header segment."""
    return {
        "invoice_number": f"get({elements}, 2)",
        "invoice_date": text.compact_date(f"get({elements}, 1)"),
        "po_number": f"get({elements}, 4)",
        "doc_type": f"get({elements}, 7)",
    }


def parse_item_fields(elements: str, next_elements: str) -> dict[str, str]:
    """Return SQL expressions for an item's typed fields. The description is in the next segment, whatever its tag."""
    unit_price = f"get({elements}, 4)"
    return {
        "line_number": f"get({elements}, 1)",
        "sku": f"get({elements}, 7)",
        "quantity": text.to_integer(f"get({elements}, 2)"),
        "measure_unit": f"get({elements}, 3)",
        "unit_price": f"IF({unit_price} = '', 0D, {text.to_double(unit_price)})",
        "description": f"get({next_elements}, 5)",
        "next_tag": f"get({next_elements}, 0)",
    }


# Only headers, items and the segments after items are split into elements, each once.
_HEADERS = f"""
    transform(
        transform({x12.segment_positions(HEADER_TAG)}, pos -> struct(pos, {x12.elements_at("pos")} AS elements)),
        found -> {named_struct(pos="found.pos", **parse_header_fields("found.elements"))})
"""

_ITEMS = f"""
    transform(
        transform(
            {x12.segment_positions(ITEM_TAG, "coalesce(header.pos, 0)", "coalesce(next_header.pos, size(document))")},
            pos -> struct(pos, {x12.elements_at("pos")} AS elements, {x12.elements_at("pos + 1")} AS following)),
        found -> {named_struct(pos="found.pos", **parse_item_fields("found.elements", "found.following"))})
"""

# A section is a header and its items up to the next header. The first section holds any items before the first header.
_SECTIONS = f"""
    zip_with(concat(array(NULL), headers), headers, (header, next_header) -> struct(header, {_ITEMS} AS items))
"""

_HEADER_ERROR = case_when(
    [
        ("SHORT_HEADER", "section.header.invoice_number IS NULL"),
        ("BAD_DATE", "section.header.invoice_date IS NULL"),
        ("SHORT_HEADER", "section.header.doc_type IS NULL"),
    ]
)

_ITEM_ERROR = case_when(
    [
        ("ITEM_NOT_ATTACHED", "section_no < size(sections) - 1"),
        ("SHORT_ITEM", "item.sku IS NULL"),
        ("BAD_QUANTITY", "item.quantity IS NULL"),
        ("BAD_PRICE", "item.unit_price IS NULL"),
        ("NO_DESCRIPTION", "item.description IS NULL"),
        ("NEXT_NOT_PID", f"item.next_tag <> {literal(DESCRIPTION_TAG)}"),
    ]
)

_VALIDATION_RESULTS = f"""
    IF(size(sections) = 1,
       array(named_struct('pos', -1, 'reason', 'NO_HEADER')),
       flatten(transform(sections, (section, section_no) -> concat(
           array(named_struct('pos', section.header.pos, 'reason', IF(section_no > 0, {_HEADER_ERROR}, NULL))),
           transform(section.items, item -> named_struct('pos', item.pos, 'reason', {_ITEM_ERROR}))))))
"""

_VALIDATION_ERRORS = f"""
    transform(filter({_VALIDATION_RESULTS}, verdict -> verdict.reason IS NOT NULL), fault -> named_struct(
        'pos', fault.pos,
        'segment', get(document, fault.pos),
        'reason', fault.reason,
        'fatal', fault.reason NOT IN ({", ".join(map(literal, WARNINGS))})))
"""

_LINE_FIELDS = {
    "po_number": "header.po_number",
    "invoice_number": "header.invoice_number",
    "invoice_date": "header.invoice_date",
    "doc_type": "header.doc_type",
    "quantity": "item.quantity",
    "unit_price": "item.unit_price",
    "total": money.line_total("item.quantity", "item.unit_price"),
    "description": f"replace(item.description, {literal("'")})",
    "sku": "item.sku",
    "measure_unit": "item.measure_unit",
}


def filter_invoice_files(files: DataFrame, glob: str = INVOICE_GLOB) -> DataFrame:
    """Return the deliveries whose filename matches the invoice glob."""
    return files.filter(text.matches_glob("filename", glob))


def normalize(files: DataFrame) -> DataFrame:
    """Strip byte order marks and line breaks from each delivery's text."""
    return files.select(*DELIVERY_KEY, *aliased_columns(text=x12.clean_text("text")))


def split_documents(files: DataFrame) -> DataFrame:
    """Replace each delivery's text with a `document` array of segments (see `functions.x12`)."""
    return files.select(
        *DELIVERY_KEY, *aliased_columns(document=evaluate_once(x12.segments("text")))
    )


def parse(files: DataFrame) -> DataFrame:
    """Parse each delivery, valid or not, into one row with its filename, arrival time, `document` and:

    - `sections`: every header with the items that follow it
    - `header` and `items`: the last section, which is the effective invoice
    - `faults`: the malformed segments in file order, each with the first reason that applies
    - `reject_reason`: the reason for the first fatal error, or null for a valid delivery
    """
    return (
        split_documents(files)
        .select("*", *aliased_columns(headers=evaluate_once(_HEADERS)))
        .select(
            *DELIVERY_KEY,
            "document",
            *aliased_columns(sections=evaluate_once(_SECTIONS)),
        )
        .select("*", *aliased_columns(faults=evaluate_once(_VALIDATION_ERRORS)))
        .selectExpr(
            "*",
            "element_at(sections, -1).header AS header",
            "element_at(sections, -1).items AS items",
            "get(filter(faults, fault -> fault.fatal), 0).reason AS reject_reason",
        )
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed deliveries that have no fatal errors."""
    return parsed.filter("reject_reason IS NULL")


def get_rejects(parsed: DataFrame) -> DataFrame:
    """Return one row per validation error or warning. `fatal` marks those that reject the file."""
    return parsed.selectExpr(*DELIVERY_KEY, "inline(faults)")


def extract_headers(files: DataFrame) -> DataFrame:
    """Return one row per header segment, well-formed or not. `is_last` marks the effective invoice's header."""
    return (
        split_documents(files)
        .select(*DELIVERY_KEY, *aliased_columns(headers=evaluate_once(_HEADERS)))
        .selectExpr(
            *DELIVERY_KEY, "try_element_at(headers, -1).pos AS last_pos", "headers"
        )
        .selectExpr(*DELIVERY_KEY, "last_pos", "inline(headers)")
        .selectExpr(*DELIVERY_KEY, "pos", *HEADER_FIELDS, "pos = last_pos AS is_last")
    )


def _explode_items_with_headers(parsed: DataFrame) -> DataFrame:
    """Return one row per item with its nearest preceding header, and whether that header is the delivery's last."""
    return (
        parsed.selectExpr(*DELIVERY_KEY, "header.pos AS last_pos", "sections")
        .selectExpr(*DELIVERY_KEY, "last_pos", "inline(sections)")
        .selectExpr(
            *DELIVERY_KEY,
            "header",
            "coalesce(header.pos = last_pos, false) AS attached",
            "explode(items) AS item",
        )
    )


def items(parsed: DataFrame) -> DataFrame:
    """Return one row per item segment, well-formed or not. `attached` items belong to the effective invoice."""
    return _explode_items_with_headers(parsed).selectExpr(
        *DELIVERY_KEY, "item.*", "header.pos AS header_pos", "attached"
    )


def invoices(parsed: DataFrame) -> DataFrame:
    """Return one row per valid delivery, with its header fields and its items in file order."""
    item_struct = named_struct(**{name: f"item.{name}" for name in ITEM_FIELDS})
    header_columns = [f"header.{name} AS {name}" for name in HEADER_FIELDS]
    return filter_valid(parsed).selectExpr(
        *DELIVERY_KEY,
        *header_columns,
        f"transform(items, item -> {item_struct}) AS items",
    )


def extract_lines(deliveries: DataFrame) -> DataFrame:
    """Explode valid parsed deliveries into one row per item, with the columns of the stored invoice table."""
    return deliveries.selectExpr(
        *DELIVERY_KEY, "header", "explode(items) AS item"
    ).select(*DELIVERY_KEY, *aliased_columns(pos="item.pos", **_LINE_FIELDS))


def extract_all_invoice_lines(parsed: DataFrame) -> DataFrame:
    """Like `extract_lines`, but also include the earlier invoices of a multi-header file, marked `recovered`.

    Their items must have the same required fields as those of the last invoice, or the whole delivery is dropped.
    """
    is_invalid_item = " OR ".join(
        f"item.{name} IS NULL"
        for name in ("sku", "quantity", "unit_price", "description")
    )
    is_invalid_section = f"section.header IS NOT NULL AND exists(section.items, item -> {is_invalid_item})"
    valid_deliveries = filter_valid(parsed).filter(
        f"NOT exists(sections, section -> {is_invalid_section})"
    )
    columns = aliased_columns(
        pos="item.pos",
        header_pos="header.pos",
        **_LINE_FIELDS,
        recovered="NOT attached",
    )
    return (
        _explode_items_with_headers(valid_deliveries)
        .filter("header IS NOT NULL")
        .select(*DELIVERY_KEY, *columns)
    )

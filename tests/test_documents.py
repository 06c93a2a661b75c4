"""Tests for EDI invoice parsing. The base invoice and its malformed variants are synthetic."""

import random
from collections import defaultdict

import pytest

from billsieve.functions.x12 import BYTE_ORDER_MARK
from billsieve.operators import documents, feed, segments
from billsieve.schemas import DELIVERY_KEY, INVOICE_LINES
from tests.helpers import (
    DAY,
    assert_rows_equal,
    deliveries,
    executed_plan,
    make_invoice_text,
    collect_rows,
)

HEADER = "BIG*20200131*INV1**PO1***DI~"
FIRST_ITEM = "IT1*1*10*EA*2.5**VN*A~PID*F****Men's glove~"
SECOND_ITEM = "IT1*2*3*CA***VN*B~PID*F****Sample~"
BASE_INVOICE = f"ST*810*0001~{HEADER}{FIRST_ITEM}{SECOND_ITEM}TDS*2500~CTT*2~SE*9*0001~"
TWO_INVOICES = BASE_INVOICE.replace(
    SECOND_ITEM, "BIG*20200131*INV2**PO2***DI~" + SECOND_ITEM
)

# Variant name -> (invoice text, expected loaded SKUs, expected reject reasons).
VARIANTS = {
    "plain": (BASE_INVOICE, "AB", []),
    "line breaks": (
        BASE_INVOICE.replace("~", "~\r\n").replace("glove", "gl\nove"),
        "AB",
        [],
    ),
    "byte order mark": (BYTE_ORDER_MARK + HEADER + FIRST_ITEM, "A", []),
    "empty": ("", "", ["NO_HEADER"]),
    "no header": (BASE_INVOICE.replace(HEADER, ""), "", ["NO_HEADER"]),
    "padded tag": (BASE_INVOICE.replace("BIG", " BIG"), "", ["NO_HEADER"]),
    "two headers": (TWO_INVOICES, "B", ["ITEM_NOT_ATTACHED"]),
    "early item": (FIRST_ITEM + HEADER + SECOND_ITEM, "B", ["ITEM_NOT_ATTACHED"]),
    "broken early item": ("IT1~" + HEADER + SECOND_ITEM, "B", ["ITEM_NOT_ATTACHED"]),
    "broken earlier header": ("BIG~" + BASE_INVOICE, "", ["SHORT_HEADER"]),
    "no items": (HEADER, "", []),
    "other follower": (
        BASE_INVOICE.replace("PID*F****Sample", "CTP**RES*3*1*EA"),
        "AB",
        ["NEXT_NOT_PID"],
    ),
    "no description": (
        BASE_INVOICE.replace("PID*F****Sample~", ""),
        "",
        ["NO_DESCRIPTION"],
    ),
    "cut off": (HEADER + "IT1*2*3*CA***VN*B", "", ["NO_DESCRIPTION"]),
    "fractional quantity": (
        BASE_INVOICE.replace("*10*EA", "*1.0*EA"),
        "",
        ["BAD_QUANTITY"],
    ),
    "huge quantity": (
        BASE_INVOICE.replace("*10*EA", "*2147483648*EA"),
        "",
        ["BAD_QUANTITY"],
    ),
    "bad price": (BASE_INVOICE.replace("*2.5*", "*abc*"), "", ["BAD_PRICE"]),
    "short item": (BASE_INVOICE.replace("**VN*A", ""), "", ["SHORT_ITEM"]),
    "impossible date": (BASE_INVOICE.replace("20200131", "20200230"), "", ["BAD_DATE"]),
    "short header": (BASE_INVOICE.replace("***DI", ""), "", ["SHORT_HEADER"]),
    "short header with a bad date": ("BIG*200131*INV1~", "", ["BAD_DATE"]),
}


def parse(spark, *texts: str):
    return documents.parse(
        deliveries(spark, *((f"810_{n}.txt", 0, text) for n, text in enumerate(texts)))
    )


@pytest.fixture(scope="module")
def variant_results(spark):
    parsed_df = documents.parse(
        deliveries(spark, *((name, 0, case[0]) for name, case in VARIANTS.items()))
    )
    skus = defaultdict(str)
    reasons = defaultdict(list)
    for name, sku in collect_rows(
        documents.extract_lines(documents.filter_valid(parsed_df)), "filename", "sku"
    ):
        skus[name] += sku
    for name, reason in collect_rows(
        documents.get_rejects(parsed_df), "filename", "reason"
    ):
        reasons[name].append(reason)
    return skus, reasons


@pytest.mark.parametrize("name", VARIANTS)
def test_variant_yields_expected_skus_and_reject_reasons(variant_results, name):
    skus, reasons = variant_results
    assert (skus[name], reasons[name]) == VARIANTS[name][1:]


def test_variants_cover_all_reject_reasons():
    covered_reasons = {
        reason for _, _, reasons in VARIANTS.values() for reason in reasons
    }
    assert covered_reasons == {*documents.FATAL_REASONS, *documents.WARNINGS}


def test_extracted_lines_match_invoice_lines_schema(spark):
    assert collect_rows(
        documents.extract_lines(parse(spark, BASE_INVOICE)), *INVOICE_LINES.names
    ) == [
        ("810_0.txt", "PO1", "INV1", DAY, "DI", 10, 2.5, 25.0, "Mens glove", "A", "EA"),
        ("810_0.txt", "PO1", "INV1", DAY, "DI", 3, 0.0, 0.0, "Sample", "B", "CA"),
    ]


def test_recovers_earlier_invoices_unless_malformed(spark):
    parsed_df = parse(spark, TWO_INVOICES, TWO_INVOICES.replace("*2.5*", "*abc*"))
    lines_df = documents.extract_all_invoice_lines(parsed_df).select(
        "filename", "po_number", "sku", "recovered"
    )
    assert_rows_equal(
        lines_df, [("810_0.txt", "PO1", "A", True), ("810_0.txt", "PO2", "B", False)]
    )


def test_control_totals_detect_each_trailer_mismatch(spark):
    unbalanced = [
        BASE_INVOICE.replace("TDS*2500", "TDS*2501"),
        BASE_INVOICE.replace("CTT*2", "CTT*x"),
        BASE_INVOICE.replace("SE*9", "SE*8"),
    ]
    assert collect_rows(
        feed.check_control_totals(parse(spark, BASE_INVOICE, *unbalanced)), "balanced"
    ) == [(True,), *[(False,)] * 3]


def test_items_round_trip_through_serialization_and_parsing(spark):
    rng = random.Random(3)

    def make_text() -> str:
        return "".join(rng.choices(" aZ0'\",;\\%é😀\t", k=rng.randrange(6)))

    def make_item() -> tuple:
        return (
            make_text(),
            make_text(),
            rng.randint(-(2**31), 2**31 - 1),
            make_text(),
            rng.randrange(10**8) / 10**4,
            make_text(),
        )

    invoices = [tuple(make_item() for _ in range(rng.randrange(5))) for _ in range(100)]
    texts = [
        HEADER
        + "".join("IT1*{0}*{2}*{3}*{4}**VN*{1}~PID*F****{5}~".format(*i) for i in inv)
        for inv in invoices
    ]
    assert_rows_equal(
        documents.invoices(parse(spark, *texts)).select("items"),
        [(items,) for items in invoices],
    )


def test_parses_large_files_completely_without_shuffle(spark):
    item_count = 30_000
    parsed_df = parse(
        spark, make_invoice_text(*range(item_count)), make_invoice_text(1) * item_count
    )
    sizes_df = parsed_df.selectExpr("size(items)", "size(sections)", "size(faults)")
    assert collect_rows(sizes_df) == [
        (item_count, 2, 0),
        (1, item_count + 1, item_count - 1),
    ]
    assert "Exchange" not in executed_plan(sizes_df)


def test_segment_table_items_match_parser_items(odd):
    segments_df = segments.split_segments(odd.edi_files)
    columns = [*DELIVERY_KEY, "pos", "header_pos", *documents.ITEM_FIELDS]
    joined_df = segments.attach_items(
        segments.get_last_headers(segments_df), segments.extract_items(segments_df)
    )
    parsed_df = documents.items(documents.parse(odd.edi_files)).filter("attached")
    assert_rows_equal(joined_df.select(*columns), collect_rows(parsed_df, *columns))

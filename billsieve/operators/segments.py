"""Process invoice files as a table of segments, for ad-hoc analysis and for segments stored as rows.

Load jobs use `operators.documents`, which produces the same invoices without a shuffle. Windows here are
partitioned by delivery, so a window partition is never larger than the single input row it came from.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions import x12
from billsieve.functions.sql import aliased_columns, named_struct
from billsieve.operators import documents
from billsieve.operators.skew import adaptive_skew_join
from billsieve.schemas import DELIVERY_KEY


def split_segments(files: DataFrame) -> DataFrame:
    """Return one row per segment with its position, tag and elements. Empty segments and elements are kept."""
    return (
        files.selectExpr(
            *DELIVERY_KEY, f"posexplode({x12.segments('text')}) AS (pos, segment)"
        )
        .select("*", *aliased_columns(elements=x12.elements("segment")))
        .selectExpr(*DELIVERY_KEY, "pos", "segment", "elements[0] AS tag", "elements")
    )


def split_elements(segments: DataFrame) -> DataFrame:
    """Return one row per element after the tag, numbered from 1."""
    exploded = segments.selectExpr(
        *DELIVERY_KEY, "pos", "tag", "posexplode(elements) AS (element_no, value)"
    )
    return exploded.filter("element_no > 0")


def filter_by_tags(segments: DataFrame, *tags: str) -> DataFrame:
    """Keep segments whose tag exactly matches one of `tags`."""
    return segments.filter(F.col("tag").isin(*tags))


def get_last_headers(segments: DataFrame) -> DataFrame:
    """Parse the last header of each delivery into typed fields."""
    return (
        filter_by_tags(segments, documents.HEADER_TAG)
        .groupBy(*DELIVERY_KEY)
        .agg(*aliased_columns(header_pos="max(pos)", elements="max_by(elements, pos)"))
        .select(
            *DELIVERY_KEY,
            "header_pos",
            *aliased_columns(**documents.parse_header_fields("elements")),
        )
    )


def extract_items(segments: DataFrame) -> DataFrame:
    """Parse each item into typed fields, taking its description from the next segment."""
    next_elements = (
        f"lead(elements) OVER (PARTITION BY {', '.join(DELIVERY_KEY)} ORDER BY pos)"
    )
    items = filter_by_tags(
        segments.select("*", *aliased_columns(next_elements=next_elements)),
        documents.ITEM_TAG,
    )
    return items.select(
        *DELIVERY_KEY,
        "pos",
        *aliased_columns(**documents.parse_item_fields("elements", "next_elements")),
    )


def attach_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Join each delivery's header to the items that follow it."""
    return adaptive_skew_join(items, headers, DELIVERY_KEY, where="pos > header_pos")


def profile(files: DataFrame) -> DataFrame:
    """Compute occurrence counts, non-empty counts, cardinality and maximum length per tag and element number."""
    # Sorting a delivery's (tag, width) pairs identifies the first segment to contain each element, so deliveries
    # can be counted with a sum instead of shuffling every (tag, element, delivery).
    shape = named_struct(
        tag=x12.segment_tag("segment"), width=f"size({x12.elements('segment')})"
    )
    sorted_shapes = f"sort_array(transform(document, segment -> {shape}))"
    first_new_element = "IF(get(shapes, n - 1).tag = shape.tag, shapes[n - 1].width, 1)"
    element_ranges = f"transform(shapes, (shape, n) -> struct(shape.tag, {first_new_element} AS low, shape.width - 1 AS high))"
    delivery_counts = (
        documents.split_documents(files)
        .select(*aliased_columns(shapes=sorted_shapes))
        .selectExpr(f"inline({element_ranges})")
        .filter("low <= high")
        .selectExpr("tag", "explode(sequence(low, high)) AS element_no")
        .groupBy("tag", "element_no")
        .agg(*aliased_columns(deliveries="count(*)"))
    )
    value_stats = (
        split_elements(split_segments(files))
        .groupBy("tag", "element_no", "value")
        .agg(*aliased_columns(uses="count(*)"))
        .groupBy("tag", "element_no")
        .agg(
            *aliased_columns(
                segments="sum(uses)",
                filled="sum(IF(value <> '', uses, 0))",
                distinct_values="count_if(value <> '')",
                longest="max(length(value))",
            )
        )
    )
    return value_stats.join(delivery_counts, ["tag", "element_no"]).select(
        "tag",
        "element_no",
        "segments",
        "deliveries",
        "filled",
        "distinct_values",
        "longest",
    )

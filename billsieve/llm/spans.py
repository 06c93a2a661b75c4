"""Finding, counting and blanking out spans of a text within its own row, with built-in functions only.

A span is a struct of `start` and `end`, in code points from 0 with the end left out, and its `kind`.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running sums or maxima of an array without negative numbers. Doubling the reach takes log n passes."""

    def widen(so_far: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            so_far,
            lambda own, place: combine(
                own, F.coalesce(F.get(so_far, place - reach), F.lit(0))
            ),
        )

    def steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    return let(numbers, lambda values: F.aggregate(steps(values), values, widen))


def matches(text: Column, pattern: str) -> Column:
    """The `start`, `end` and `value` of the leftmost matches of a pattern that never matches the empty text."""

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        found = F.zip_with(
            values, ends, lambda value, end: F.struct(end - F.length(value), end, value)
        )
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    found = let(F.regexp_extract_all(text, F.lit(pattern), 0), located)
    return found.cast("array<struct<start: int, end: int, value: string>>")


def combine_spans(**by_kind: Column) -> Column:
    """The matches of all kinds as one array of spans, by start and then by kind in the order given."""

    def ranked(found: Column, rank: int) -> Column:
        return F.transform(
            found, lambda one: F.array(one["start"], F.lit(rank), one["end"])
        )

    ordered = F.sort_array(
        F.concat(*map(ranked, by_kind.values(), range(len(by_kind))))
    )
    return F.transform(
        ordered, lambda span: F.struct(span[0], span[2], F.lit(list(by_kind))[span[1]])
    ).cast(SPANS_TYPE)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """The spans that have one of `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    written = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(written, ",")


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def from_utf32(wide: Column) -> Column:
        # In UTF-32 a piece is cut out without walking through the text before it.
        def piece(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    wide.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def gap(start: Column, end: Column) -> Column:
            return F.when(start < end, piece(F.greatest(start, F.lit(0)), end))

        covered = F.concat(F.array(F.lit(-1)), _prefix_scan(spans["end"], F.greatest))
        resumes = F.concat(spans["start"], F.array(F.length(text) + 1))
        return F.array_join(F.zip_with(covered, resumes, gap), mask)

    return let(F.encode(F.make_valid_utf8(text), "UTF-32"), from_utf32)


def redact(docs: DataFrame, spans: Column, mask: str) -> DataFrame:
    """`docs` with `mask` in place of each run of overlapping or touching spans, which must be sorted by start.

    A text without spans stays as it is, null included. If there is a column `n_chars`, it follows a changed text.
    """
    text = F.col("text").cast("string")
    names = [f"column_{place}" for place in range(len(docs.columns))]
    changed = let(
        spans, lambda found: F.when(F.size(found) > 0, _mask_spans(text, found, mask))
    )
    updates = {"text": F.col("changed"), "n_chars": F.length("changed")}
    columns = [
        (
            F.coalesce(updates[field.name].cast(field.dataType), name)
            if field.name in updates
            else name
        )
        for field, name in zip(docs.withColumn("text", text).schema, names, strict=True)
    ]
    return (
        docs.select("*", changed)
        .toDF(*names, "changed")
        .select(*columns)
        .toDF(*docs.columns)
    )

"""Expressions over the text of an X12 file.

A file is a run of segments, and a segment a run of elements whose first is its tag. The functions that look
things up expect a column `document`, the array of a file's segments. Positions count from 0, and reading past
the end gives null.
"""

from billsieve.functions.sql import literal

SEGMENT_TERMINATOR = "~"
ELEMENT_SEPARATOR = "*"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def clean_text(text: str) -> str:
    """The text without a leading byte order mark and without line breaks, which may fall anywhere."""
    unmarked = (
        f"IF(startswith({text}, {literal(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )
    return rf"replace(replace({unmarked}, '\r'), '\n')"


def segments(text: str) -> str:
    """The segments of a file, empty ones included."""
    return f"split({clean_text(text)}, {literal(SEGMENT_TERMINATOR)}, -1)"


def elements(segment: str) -> str:
    """The elements of a segment, empty ones included."""
    return rf"split({segment}, '\\{ELEMENT_SEPARATOR}', -1)"


def segment_tag(segment: str) -> str:
    """The first element of a segment, without splitting the rest."""
    return f"substring_index({segment}, {literal(ELEMENT_SEPARATOR)}, 1)"


def segment_positions(
    name: str, first: str = "0", last: str = "size(document) - 1"
) -> str:
    """The positions from `first` to `last` of the document's segments with exactly this tag, ascending."""
    return f"filter(sequence({first}, {last}), place -> {segment_tag('get(document, place)')} = {literal(name)})"


def elements_at(position: str) -> str:
    """The elements of the document's segment at `position`."""
    return elements(f"get(document, {position})")


def element(position: str, number: int) -> str:
    """One element of the document's segment at `position`."""
    return f"get({elements_at(position)}, {number})"


def _envelope_element(number: int) -> str:
    first_envelope = f"get({segment_positions('ISA')}, 0)"
    return f"trim({element(first_envelope, number)})"


def sender() -> str:
    """Who sent the document according to its envelope; empty if it does not say."""
    return f"coalesce({_envelope_element(6)}, '')"


def control_number() -> str:
    """The sender's running number for the document, as text."""
    return _envelope_element(13)

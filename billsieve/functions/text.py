"""Strict number and date parsers, and helpers for matching names and normalizing keys."""

import re

from billsieve.functions.sql import literal

# Validate the format first, because Spark's casts also accept tabs, 'NaN', '1.5d' and partial dates.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_GLOB_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
)


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"IF({text} RLIKE {literal(pattern)}, {value}, NULL)"


def to_integer(text: str, kind: str = "INT") -> str:
    """Parse ASCII digits with an optional sign and surrounding spaces as `kind`; null if invalid or out of range."""
    return _if_matches(text, _INTEGER_PATTERN, f"try_cast({text} AS {kind})")


def to_double(text: str) -> str:
    """Parse a finite double with an optional sign, decimal point and exponent; null if invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return _if_matches(
        text, _DECIMAL_PATTERN, f"IF(abs({value}) < double('Infinity'), {value}, NULL)"
    )


def compact_date(text: str) -> str:
    """Parse a date in strict yyyyMMdd format; null if invalid."""
    iso_text = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return _if_matches(text, _COMPACT_DATE_PATTERN, f"try_cast({iso_text} AS DATE)")


def iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format; null if invalid."""
    return _if_matches(text, _ISO_DATE_PATTERN, f"try_cast({text} AS DATE)")


def normalize_key(text: str) -> str:
    """Right-trim and uppercase a key to match a case-insensitive, space-padded database collation."""
    trimmed = f"rtrim({text})"
    # For non-ASCII text, a plain upper() depends on the JVM locale.
    unicode_upper = f"collate(upper(collate({trimmed}, 'UNICODE')), 'UTF8_BINARY')"
    return (
        f"IF(length({text}) = octet_length({text}), upper({trimmed}), {unicode_upper})"
    )


def equals_ignore_case(text: str, expected: str) -> str:
    """Check whether `text` equals the literal string `expected`, ignoring case."""
    if expected.isascii():
        # The regex short-circuits at the first mismatch, whereas lower() would copy every value.
        return f"({text} RLIKE {literal(rf'(?i)\A{re.escape(expected)}\z')})"
    return f"(lower({text}) = {literal(expected.lower())})"


def matches_glob(name: str, glob: str) -> str:
    """Check whether `name` matches a case-sensitive glob with `*` and `?` wildcards."""
    prefix = re.split(r"[*?]", glob)[0]
    # Check the prefix separately because that predicate can be pushed down to a Parquet scan.
    return f"(startswith({name}, {literal(prefix)}) AND {name} LIKE {literal(glob.translate(_GLOB_TO_LIKE))})"


def matches_like_pattern(name: str, pattern: str) -> str:
    """Match `name` using SQL LIKE with no escape character: only `_` and `%` are special in `pattern`."""
    return rf"({name} LIKE replace({pattern}, '\\', '\\\\'))"

"""Helpers for building queries from Spark SQL expression strings."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def literal(value: str | bool | int | date | None) -> str:
    """Format a Python value as a SQL literal. All config values used in expressions go through this function."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.astimezone(UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named_struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def case_when(cases: Iterable[tuple[str, str]], otherwise: str | None = None) -> str:
    """Build a CASE expression from (label, condition) pairs that returns the first matching label."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def holds(condition: str) -> str:
    """Return `condition` as a non-null boolean, treating null as false."""
    return f"coalesce({condition}, false)"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive `expression` so it is evaluated once per row, in a separate plan node.

    Catalyst inlines a column's definition into every filter it pushes down, but never inlines a generator's output.
    The lambda also excludes the expression from whole-stage codegen, where a long expression would make the
    generated method too large for the JVM to compile.
    """
    return f"explode(filter(array({expression}), result -> true))"

"""A less strict check for already loaded files that treats each incoming filename as a SQL LIKE pattern.

Every invoice filename contains the `_` wildcard, and a naive LIKE join would compare each pattern with every
stored filename. However, patterns share a few *shapes*: the positions of their literal text relative to the start
or end. Extracting those substrings from a stored filename gives exactly the text a matching pattern must contain,
which turns the comparison into an equi-join. LIKE then verifies each candidate.
"""

from pyspark.sql import DataFrame

from billsieve.functions import text
from billsieve.functions.sql import (
    literal,
    aliased_columns,
    evaluate_once,
    union_by_name,
)
from billsieve.operators.skew import prevent_broadcast, adaptive_skew_join
from billsieve.storage import materialize

# Most stored filenames have the same length, so the join on length is salted to avoid skew.
_LENGTH_SALTS = 64


def count_lines_matching_pattern(stored: DataFrame, pattern: str) -> DataFrame:
    """Return a single row with the number of stored lines whose filename is LIKE `pattern`."""
    return stored.agg(
        *aliased_columns(
            lines=f"count_if({text.matches_like_pattern('filename', literal(pattern))})"
        )
    )


def _build_spans_expr(literals: str, start_pos: str) -> str:
    """Build SQL for the start and width of each literal in a `%`-free pattern segment beginning at `start_pos`."""
    start_expr = f"aggregate(slice({literals}, 1, n), {start_pos}, (place, before) -> place + length(before) + 1)"
    return f"filter(transform({literals}, (run, n) -> struct({start_expr} AS start, length(run) AS width)), s -> s.width > 0)"


def _build_join_key_expr(name_col: str, infix_expr: str) -> str:
    """Build SQL that hashes the shape ID, the substrings of `name_col` at the shape's spans, and an infix."""
    return f"xxhash64(shape_id, transform(shape.spans, span -> substr({name_col}, span.start, span.width)), {infix_expr})"


def _with_shapes(patterns: DataFrame) -> DataFrame:
    """Add each pattern's `shape` and `floating`, its longest literal between two `%` wildcards."""
    segment_cols = aliased_columns(
        head="split(substring_index(pattern, '%', 1), '_', -1)",
        tail="IF(is_open, substring_index(pattern, '%', -1), '')",
        between="split(regexp_extract(pattern, '(?s)%(.*)%', 1), '[_%]', -1)",
    )
    literal_cols = aliased_columns(
        tail_runs="split(tail, '_', -1)",
        floating="array_max(transform(between, run -> struct(length(run) AS width, run AS run))).run",
    )
    shape_expr = f"""named_struct(
        'spans', concat({_build_spans_expr("head", "1")}, {_build_spans_expr("tail_runs", "-length(tail)")}),
        'floating_width', length(floating),
        'min_length', length(replace(pattern, '%')),
        'is_open', is_open)"""
    return (
        patterns.select("*", *aliased_columns(is_open="contains(pattern, '%')"))
        .select("*", *segment_cols)
        .select("*", *literal_cols)
        .select(
            "pattern", "floating", *aliased_columns(shape=evaluate_once(shape_expr))
        )
        .select("*", *aliased_columns(shape_id="xxhash64(shape)"))
    )


def wildcard_join(patterns: DataFrame, filenames: DataFrame) -> DataFrame:
    """Join each distinct `pattern` to the rows of `filenames` where `filename` is LIKE that pattern."""
    pattern_shapes = materialize(_with_shapes(patterns))
    max_length = filenames.agg(
        *aliased_columns(longest="max(length(filename))")
    ).scalar()
    lengths = "sequence(shape.min_length, IF(shape.is_open, greatest(longest, shape.min_length), shape.min_length))"
    salted_shapes = (
        pattern_shapes.select("shape", "shape_id")
        .distinct()
        .withColumn("longest", max_length)
        .select(
            "shape", "shape_id", *aliased_columns(name_length=f"explode({lengths})")
        )
        .select(
            "*", *aliased_columns(salt=f"explode(sequence(0, {_LENGTH_SALTS - 1}))")
        )
    )
    salted_names = filenames.select(
        "*",
        *aliased_columns(
            name_length="length(filename)",
            salt=f"pmod(hash(filename), {_LENGTH_SALTS})",
        ),
    )
    positions = "sequence(1, IF(shape.floating_width = 0, 1, name_length - shape.floating_width + 1))"
    join_key = _build_join_key_expr(
        "filename", "substr(filename, place, shape.floating_width)"
    )
    name_keys = adaptive_skew_join(
        salted_names, salted_shapes, ["name_length", "salt"]
    ).select(
        *filenames.columns,
        *aliased_columns(
            entry=f"explode(array_distinct(transform({positions}, place -> {join_key})))"
        ),
    )
    pattern_keys = pattern_shapes.select(
        "pattern", *aliased_columns(entry=_build_join_key_expr("pattern", "floating"))
    )
    is_match = text.matches_like_pattern("filename", "pattern")
    return adaptive_skew_join(
        prevent_broadcast(name_keys), pattern_keys, ["entry"], where=is_match
    ).select("pattern", *filenames.columns)


def match_files_by_pattern(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the stored lines and files each incoming filename matches as a pattern, and the lines it matches exactly."""
    patterns = files.selectExpr("filename AS pattern").distinct()
    stored_counts = stored.groupBy("filename").agg(*aliased_columns(lines="count(*)"))
    agg_cols = aliased_columns(
        matching_lines="sum(lines)",
        matching_files="count(filename)",
        exact_lines="sum(IF(filename = pattern, lines, 0))",
        is_new="sum(lines) = 0",
    )
    matches = union_by_name(
        wildcard_join(patterns, stored_counts),
        patterns.selectExpr("pattern", "0L AS lines"),
    )
    return (
        matches.groupBy("pattern")
        .agg(*agg_cols)
        .withColumnRenamed("pattern", "filename")
    )

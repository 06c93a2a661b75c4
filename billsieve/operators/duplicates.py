"""Detect duplicate invoices caused by loading the same content under different filenames."""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from billsieve.functions.sql import aliased_columns
from billsieve.operators.skew import broadcast_if_small, restrict, adaptive_skew_join
from billsieve.storage import materialize


def _group_by_fingerprint(
    df: DataFrame, value_columns: Sequence[str], seed: int, hash_bits: int
) -> DataFrame:
    """Group candidate duplicate files by row count and sum of row hashes, without collecting or sorting rows."""
    row_hash = f"xxhash64({seed}, {', '.join(f'{name}, {name} IS NULL' for name in value_columns)})"
    fingerprint = (
        f"sum(CAST(shiftright({row_hash}, {64 - hash_bits}) AS DECIMAL(20, 0)))"
    )
    files = df.groupBy("filename").agg(
        *aliased_columns(lines="count(*)", fingerprint=fingerprint)
    )
    groups = files.groupBy("lines", "fingerprint").agg(
        *aliased_columns(original="min(filename)", copies="count(*)")
    )
    return adaptive_skew_join(
        files, groups.filter("copies > 1"), ["lines", "fingerprint"]
    ).select("filename", "original", "copies", "lines")


def _find_hash_collisions(
    candidate_rows: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Find the groups in which some row does not occur the same number of times in every file."""
    return (
        candidate_rows.groupBy("original", "copies", "filename", *value_columns)
        .agg(*aliased_columns(repeats="count(*)"))
        .groupBy("original", "copies", "repeats", *value_columns)
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders < copies")
        .select("original")
    )


def find_identical_files(df: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return one row per file with the same multiset of rows as another. `original` is the group's lowest filename.

    All columns except `filename` are compared with null-safe equality. Fingerprints only identify candidate groups.
    Each is then verified row by row, and groups with a hash collision are rehashed with a new seed.
    """
    value_columns = [name for name in df.columns if name != "filename"]
    confirmed = []
    for seed in itertools.count():
        candidates = materialize(
            _group_by_fingerprint(df, value_columns, seed, hash_bits)
        )
        candidate_rows = adaptive_skew_join(
            df, broadcast_if_small(candidates), ["filename"]
        )
        collisions = materialize(_find_hash_collisions(candidate_rows, value_columns))
        if collisions.isEmpty():
            return reduce(DataFrame.union, confirmed, candidates)
        confirmed.append(
            adaptive_skew_join(
                candidates, collisions.distinct(), ["original"], "left_anti"
            )
        )
        df = materialize(
            restrict(candidate_rows, collisions.distinct()).select(
                "filename", *value_columns
            )
        )

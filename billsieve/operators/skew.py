"""Joins and running totals that stay parallel when keys are skewed."""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.functions.sql import literal, aliased_columns
from billsieve.operators.bloom import BloomFilter
from billsieve.storage import materialize, materialize_with_metrics

# Maximum number of keys to inline in an IN predicate, which a scan can use for data skipping.
MAX_LISTED_KEYS = 10_000

# Up to this many rows, grouping or sorting in a single task is faster than setting up a shuffle.
SINGLE_TASK_MAX_ROWS = 20_000


def adaptive_skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step relies on the
    join's partitioning. Neither holds for the common case of joining rows to their own per-key aggregate.
    Also joining on the key's hash gives the join its own shuffles and a cheap leading sort key.

    `how` must be inner or one of the left joins, and `where` is an additional join condition. The join keys must
    have the same types on both sides.
    """
    # Seed from the join type and right columns so consecutive joins on the same key do not share a partitioning.
    seed = zlib.crc32(repr((how, right.columns)).encode())
    key_hash = f"xxhash64({seed}, {', '.join(keys)})"
    key_aliases = {key: f"_other_{key}" for key in keys}
    aliased_right = right.selectExpr(
        f"{key_hash} AS _hash",
        *(f"{name} AS {key_aliases.get(name, name)}" for name in right.columns),
    )
    conditions = [
        f"{key_hash} = _hash",
        *(f"{key} = {alias}" for key, alias in key_aliases.items()),
        f"({where})",
    ]
    return left.join(aliased_right, F.expr(" AND ".join(conditions)), how).drop(
        "_hash", *key_aliases.values()
    )


def get_salt_count(rows: DataFrame) -> int:
    """Return the number of salts per hot key. Each replicates rows, so it scales with the square root of the cores."""
    return 4 * isqrt(rows.sparkSession.sparkContext.defaultParallelism)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    heavy: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Perform a salted inner equi-join to handle output skew, which AQE cannot predict.

    Rows of `right` that match the `heavy` predicate are replicated once per salt. The predicate must match all
    rows of a key or none. Left rows with those keys are salted by a hash of their `salt_by` columns. All other
    rows are joined unsalted.
    """
    hot_keys = broadcast_if_small(
        right.filter(heavy).selectExpr(*keys, "true AS _is_heavy").distinct()
    )
    if hot_keys.isEmpty():
        return adaptive_skew_join(left, right, keys)
    num_salts = get_salt_count(left)
    salt = aliased_columns(
        _salt=f"IF(_is_heavy, pmod(hash({', '.join(salt_by)}), {num_salts}), 0)"
    )
    salted_left = adaptive_skew_join(left, hot_keys, keys, "left").select(
        *left.columns, *salt
    )
    replicated_right = right.select(
        "*",
        *aliased_columns(
            _salt=f"explode(sequence(0, IF({heavy}, {num_salts - 1}, 0)))"
        ),
    )
    return adaptive_skew_join(salted_left, replicated_right, [*keys, "_salt"]).drop(
        "_salt"
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has far fewer partitions than the cluster has cores.

    Invoice text compresses so well that even a few small files can be expensive to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 4 <= cores else df


def coalesce_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce a small DataFrame to one partition so that grouping or sorting it needs no shuffle.

    `count` is an approximate upper bound on the number of rows.
    """
    return rows.coalesce(1) if count <= SINGLE_TASK_MAX_ROWS else rows


def coalesce_by_row_count(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce `rows` to suit a step that reads at most `count` rows, but not below one partition per core.

    A job's partition count is sized for its largest table and is far too high for small derived tables.
    """
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            count // SINGLE_TASK_MAX_ROWS,
        )
    )


def compute_task_count(spark: SparkSession, size: int, size_per_task: int) -> int:
    """Return the smallest multiple of the core count that splits `size` into tasks of at most `size_per_task`."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(size / (cores * size_per_task)))


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `rows`. Spark's size estimates ignore the rows that an explode adds."""
    return rows.hint("merge")


def build_row_size_expr(rows: DataFrame) -> str:
    """Return a SQL expression that estimates a row's in-memory size in bytes. The schema must be flat."""
    return " + ".join(
        f"16 + nvl(octet_length({name}), 0)" if dtype == "string" else "16"
        for name, dtype in rows.dtypes
    )


def fits_broadcast(rows: DataFrame, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within `spark.sql.autoBroadcastJoinThreshold` in the session of `rows`."""
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which for a plain scan is the size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def looks_small(rows: DataFrame) -> bool:
    """Return whether the planner's estimate already allows broadcasting `rows`, making measurement unnecessary."""
    return fits_broadcast(rows, estimate_size_bytes(rows))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table for joins, with its row count and size collected during materialization."""

    stored: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Materialize `rows` as a lookup. The schema must be flat."""
        materialized, metrics = materialize_with_metrics(
            rows, count="count(*)", size=f"nvl(sum({build_row_size_expr(rows)}), 0)"
        )
        return cls(coalesce_by_row_count(materialized, metrics["count"]), **metrics)

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return fits_broadcast(self.stored, self.size)

    @property
    def rows(self) -> DataFrame:
        """The lookup rows, with a broadcast hint if small, or `limit(0)` if empty so the optimizer can prune them."""
        if not self.count:
            return self.stored.limit(0)
        return F.broadcast(self.stored) if self.is_small else self.stored

    @cached_property
    def as_condition(self) -> str | None:
        """A SQL IN predicate over the non-null values of a single string column, or None if there are too many."""
        if self.count > MAX_LISTED_KEYS:
            return None
        values = sorted({value for (value,) in self.stored.dropna().collect()})
        return (
            f"{self.stored.columns[0]} IN ({', '.join(map(literal, values))})"
            if values
            else "false"
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter `df` during the scan, without a shuffle, keeping every row that matches the lookup.

        A small lookup filters exactly. A larger one uses a Bloom filter, which allows a few false positives.
        """
        return (
            restrict(df, self.rows)
            if self.is_small
            else BloomFilter(self.stored, self.count).sift(df)
        )

    def restrict(
        self,
        df: DataFrame,
        reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return exactly the rows of `df` that match the lookup, after `reduce`, which must not merge distinct keys.

        Only the rows remaining after `narrow` and `reduce` are shuffled.
        """
        prefiltered = reduce(self.narrow(df))
        return prefiltered if self.is_small else restrict(prefiltered, self.rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and measure `rows` for use as the lookup side of joins. The schema must be flat.

    If the rows fit within `spark.sql.autoBroadcastJoinThreshold`, they are broadcast and the large side is
    filtered during the scan. Otherwise a shuffle join is used. AQE would make the same choice, but only after
    shuffling the large side.
    """
    return Lookup.of(rows).rows


def build_key_set(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of `column` for filtering large tables with `restrict`."""
    return broadcast_if_small(rows.select(column).dropna().distinct())


def restrict(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to `keys` on all columns of `keys`."""
    return adaptive_skew_join(rows, keys, keys.columns, "left_semi")


def with_running_totals(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], **exprs: str
) -> DataFrame:
    """Add one column per keyword argument with the running sum of its expression, including the current row.

    A plain window would process a whole group in one task. Instead, the rows are range-partitioned evenly, each
    partition is summed independently, and groups that span partitions carry their earlier sums forward.
    `order_by` sorts ascending with nulls first and should be unique within a group. `group_keys` may be empty,
    and no expression may evaluate to null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subgroup_key = ", ".join([*group_keys, "_range"])
    partition_clause = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    preceding_window = f"OVER ({partition_clause} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Only a partition's first group can start in an earlier partition, so this has fewer rows than partitions.
    offsets = (
        partitioned.groupBy(*group_keys, "_range")
        .agg(
            *aliased_columns(
                **{f"_sum_{name}": f"sum({expr})" for name, expr in exprs.items()}
            )
        )
        .selectExpr(
            f"struct({subgroup_key}) AS _piece",
            f"count(*) {preceding_window} AS _earlier_pieces",
            *(
                f"sum(_sum_{name}) {preceding_window} AS _carried_{name}"
                for name in exprs
            ),
        )
        .filter("_earlier_pieces > 0")
    )
    running_window = f"OVER (PARTITION BY {subgroup_key} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return (
        partitioned.select(
            "*",
            *aliased_columns(
                **{
                    f"_own_{name}": f"sum({expr}) {running_window}"
                    for name, expr in exprs.items()
                }
            ),
        )
        .join(F.broadcast(offsets), F.expr(f"struct({subgroup_key}) = _piece"), "left")
        .selectExpr(
            *rows.columns,
            *(
                f"_own_{name} + coalesce(_carried_{name}, 0) AS {name}"
                for name in exprs
            ),
        )
    )

"""Derived data that is materialized once per table write, such as the table's file index.

Table batches are immutable, so data derived from them never goes stale. It is materialized lazily on first access
and needs no synchronization: a failure between a load and this step only defers the step.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions.sql import aliased_columns
from billsieve.sources.pruning import bloom_filter_options
from billsieve.storage import SUCCESS_MARKER_OPTIONS, glob_paths

# Maps each batch ID, which identifies the batch's content, to a function that reads the batch.
BatchBuilders = dict[int, Callable[[], DataFrame]]


def materialize_batches(
    spark: SparkSession,
    path: str,
    builders: BatchBuilders,
    write: Callable[[DataFrame, str], None],
) -> list[str]:
    """Return each batch's `<path>/batch=<n>/attempt=<id>` folder, materializing any missing batches.

    `write` must write both the data and a `_SUCCESS` marker. Each attempt uses its own folder, so partial output
    from an interrupted attempt is never read.
    """

    def get_or_materialize(batch_id: int) -> str:
        marker_glob = f"{path}/batch={batch_id}/attempt=*/_SUCCESS"
        if not (success_markers := glob_paths(spark, marker_glob)):
            write(
                builders[batch_id](),
                f"{path}/batch={batch_id}/attempt=a{uuid.uuid4().hex}",
            )
            success_markers = glob_paths(spark, marker_glob)
        return min(success_markers).removesuffix("/_SUCCESS")

    return [get_or_materialize(batch_id) for batch_id in builders]


def write_register(rows: DataFrame, folder: str, columns: Sequence[str]) -> None:
    """Write an index of row counts grouped by `columns`, with Bloom filters for point lookups on any of them."""
    counts_df = (
        rows.groupBy(*columns)
        .agg(*aliased_columns(rows="count(*)"))
        .sortWithinPartitions(*columns)
    )
    counts_df.write.options(
        **SUCCESS_MARKER_OPTIONS, **bloom_filter_options(*columns)
    ).parquet(folder)

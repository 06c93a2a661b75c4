"""Table maintenance: compact small files and drop superseded rows.

Only files that are small or contain superseded rows are rewritten. The new files are read back and committed only if
their control totals match those of the input rows, so an interrupted or failed compaction leaves the table unchanged.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from billsieve.functions import money
from billsieve.functions.sql import literal, aliased_columns
from billsieve.plans.history import ControlTotalsError
from billsieve.sources.tables import ParquetTable, create_empty_df
from billsieve.storage import (
    absolute_path,
    files_under,
    glob_paths,
    materialize,
    remove_if_owned,
    get_size_bytes,
)

SMALL_FILE_BYTES = 32 * 2**20

# Target file size as a multiple of the small-file threshold. Leaves headroom for merged rows to compress better.
_TARGET_SIZE_FACTOR = 8


class DataFile(NamedTuple):
    """Metadata for a data file, including its URI, partition values and count of current (not superseded) rows."""

    batch: int
    uri: str
    size: int = 0
    partition: str = ""
    rows: int = 0
    current_rows: int = 0


@dataclass(frozen=True)
class CompactionSummary:
    """Compaction metrics. `rows_dropped` counts rows that were superseded by later writes."""

    files_rewritten: int = 0
    rows_rewritten: int = 0
    rows_dropped: int = 0


def data_files(table: ParquetTable) -> list[DataFile]:
    """List the files that a table scan reads. Key columns are read only if the table has superseded rows."""
    if not table.exists():
        return []
    metadata_cols = [
        "_batch",
        "_file",
        "_file_size",
        F.concat_ws("/", *table.partition_by),
    ]
    files = [
        DataFile(*row)
        for row in table.rows_per_file()
        .select(*metadata_cols, "rows", "current_rows")
        .collect()
    ]
    input_uris = table.read_with_files(superseded=True).inputFiles()
    # Include the empty files left by loads that added no rows.
    for uri in {uri.replace(":///", ":/", 1) for uri in input_uris} - {
        file.uri for file in files
    }:
        batch_match = re.match(
            r"/rows/batch=(\d+)",
            unquote(uri).removeprefix(absolute_path(table.spark, table.path)),
        )
        files.append(DataFile(int(batch_match[1]) if batch_match else 0, uri))
    return files


def _build_control_aggregates(df: DataFrame) -> list[Column]:
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    agg_exprs = {
        "rows": "count(*)",
        "hashes": f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(20, 0)))",
    }
    if {"quantity", "unit_price"} <= set(df.columns):
        agg_exprs |= {
            "quantity": "sum(quantity)",
            "amount": f"sum(quantity * {money.to_price('unit_price')})",
        }
    return aliased_columns(**agg_exprs)


def compute_control_totals(df: DataFrame) -> dict:
    """Return the row count, the sum of row hashes and, if the columns exist, the total quantity and exact amount."""
    return df.agg(*_build_control_aggregates(df)).first().asDict()


def _select_files_to_rewrite(
    files: list[DataFile], small_file_bytes: int
) -> list[DataFile]:
    """Select files with superseded rows, and small files that share a partition with another candidate."""
    candidates = [
        file
        for file in files
        if file.size < small_file_bytes or file.current_rows < file.rows
    ]
    partition_counts = Counter(file.partition for file in candidates)
    return [
        file
        for file in candidates
        if partition_counts[file.partition] > 1 or file.current_rows < file.rows
    ]


def _rewrite(
    table: ParquetTable,
    files: list[DataFile],
    selected_files: list[DataFile],
    target_bytes: int,
) -> None:
    uri_literals = (
        ", ".join(literal(file.uri) for file in selected_files if file.current_rows)
        or "NULL"
    )
    source_df = (
        table.read_with_files()
        .filter(f"_file IN ({uri_literals})")
        .select(*table.schema.names)
    )
    input_metrics = Observation()

    def validate_totals(written_df: DataFrame) -> None:
        expected = input_metrics.get | {
            "rows": sum(file.current_rows for file in selected_files)
        }
        if (actual := compute_control_totals(written_df)) != expected:
            raise ControlTotalsError(
                f"{table.path} is left as it was: rewriting {expected} gave {actual}"
            )

    num_partitions = (
        sum(
            file.size * file.current_rows // file.rows
            for file in selected_files
            if file.rows
        )
        // target_bytes
    )
    # The trailing hash splits a day or a partition that is too large for one file.
    range_cols = [*table.partition_by, *table.sort_by, F.xxhash64(*source_df.columns)]
    affected_batches = {file.batch for file in selected_files}
    rewritten_files = set(selected_files)
    unchanged_batches = sorted({file.batch for file in files} - affected_batches)
    retained_paths = [
        unquote(file.uri)
        for file in files
        if file.batch in affected_batches and file not in rewritten_files
    ]
    # Observe the totals after the shuffle; otherwise range partition sampling would count the rows twice.
    repartitioned_df = source_df.repartitionByRange(
        max(1, num_partitions), *range_cols
    ).observe(input_metrics, *_build_control_aggregates(source_df))
    table.rewrite(repartitioned_df, unchanged_batches, retained_paths, validate_totals)


def _count_remaining_small_files(
    table: ParquetTable, retained_files: set[DataFile], small_file_bytes: int
) -> int:
    """Count the small files among the latest rewrite's output and `retained_files`, without reading any rows."""
    new_file_sizes = [
        get_size_bytes(table.spark, file)
        for file in files_under(table.spark, table.current_folders()[-1])
    ]
    return sum(
        size < small_file_bytes
        for size in [*new_file_sizes, *(file.size for file in retained_files)]
    )


def compact(
    table: ParquetTable,
    small_file_bytes: int = SMALL_FILE_BYTES,
    files: list[DataFile] | None = None,
) -> CompactionSummary:
    """Rewrite files until none contains superseded rows and each partition has at most one under `small_file_bytes`.

    Large files without superseded rows, including history files, are left in place, so a second call is a no-op.
    No files are deleted; see `vacuum`. Pass `files` to reuse a `data_files` result taken since the last write.
    """
    rewritten_files, files = [], files or data_files(table)
    while selected_files := _select_files_to_rewrite(files, small_file_bytes):
        _rewrite(table, files, selected_files, _TARGET_SIZE_FACTOR * small_file_bytes)
        rewritten_files += selected_files
        # A rewrite drops all superseded rows, so another pass can only be needed if at least two small files remain.
        if (
            _count_remaining_small_files(
                table, set(files) - set(selected_files), small_file_bytes
            )
            < 2
        ):
            break
        files = data_files(table)
    rows_rewritten = sum(file.current_rows for file in rewritten_files)
    return CompactionSummary(
        len(rewritten_files),
        rows_rewritten,
        sum(file.rows for file in rewritten_files) - rows_rewritten,
    )


def list_superseded_paths(table: ParquetTable) -> list[str]:
    """List the folders and files under the table's `rows` folder that are no longer read or were never committed."""
    spark, paths = table.spark, []
    active_files = {
        unquote(uri).rpartition("/rows/batch=")[2] for uri in table.read().inputFiles()
    }
    current_folders = {
        absolute_path(spark, folder) for folder in table.current_folders()
    }
    for folder in (
        set(glob_paths(spark, f"{table.path}/rows/batch=*/mode=*")) - current_folders
    ):
        files = files_under(spark, folder)
        unused_files = [
            file
            for file in files
            if file.rpartition("/rows/batch=")[2] not in active_files
        ]
        # Keep compaction folders: their records of retained data are needed to rebuild lost head metadata.
        paths += (
            [folder]
            if unused_files == files and not folder.endswith("mode=compact")
            else unused_files
        )
    return sorted(paths)


def vacuum(table: ParquetTable) -> list[str]:
    """Delete superseded data written by this process and return the remaining superseded paths for manual cleanup.

    This invalidates DataFrames that were read from the table before its last compaction.
    """
    return [
        path
        for path in list_superseded_paths(table)
        if not remove_if_owned(table.spark, path)
    ]


def _compute_invoice_totals(
    table: ParquetTable, stage: str, files: list[DataFile] | None = None
) -> DataFrame:
    """Return a one-row summary of the table's invoice lines and its data files, both current and superseded.

    `stored_rows` counts current lines, superseded rows in active files and rows in superseded files, each once.
    """
    totals_df = table.read().agg(
        *aliased_columns(
            lines="count(*)",
            file_names="count(DISTINCT filename)",
            quantity="nvl(sum(quantity), 0)",
        ),
        *aliased_columns(amount=f"double(nvl({money.total('quantity')}, 0))"),
    )
    file_stats = (files or data_files(table)) if table.has_replacements() else []
    superseded_files = [
        file
        for path in list_superseded_paths(table)
        for file in files_under(table.spark, path)
    ]
    superseded_df = (
        table.spark.read.schema(table.schema).parquet(*superseded_files)
        if superseded_files
        else create_empty_df(table.spark, table.schema)
    )
    superseded_row_count = (
        sum(file.rows - file.current_rows for file in file_stats)
        + superseded_df.count()
    )
    file_count = len(table.read_with_files(superseded=True).inputFiles()) + len(
        superseded_files
    )
    storage_cols = aliased_columns(
        data_files=f"{file_count}L", stored_rows=f"lines + {superseded_row_count}L"
    )
    return materialize(
        totals_df.select(*aliased_columns(stage=literal(stage)), "*", *storage_cols)
    )


def compact_invoice_table(
    table: ParquetTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact and vacuum an invoice line table. Return its 'BEFORE' and 'AFTER' totals, read from storage."""
    files = data_files(table)
    before_df = _compute_invoice_totals(table, "BEFORE", files)
    compact(table, small_file_bytes, files)
    vacuum(table)
    return before_df.union(_compute_invoice_totals(table, "AFTER"))

"""Tables that the jobs write to."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from billsieve import schemas
from billsieve.functions.sql import literal, aliased_columns, union_by_name
from billsieve.operators.bloom import BloomFilter
from billsieve.operators.skew import Lookup, looks_small
from billsieve.sources import derived, pruning
from billsieve.storage import (
    SUCCESS_MARKER_OPTIONS,
    absolute_path,
    register_owned_folder,
    glob_paths,
    read_text_file,
    get_size_bytes,
    write_text_file,
)

RowFilter = Callable[[DataFrame], DataFrame]

_BATCH_FIELD = StructField("batch", schemas.INT)

# Batches below the small threshold are always worth merging with later ones; those above the large one never are.
_SMALL_BATCH_BYTES = 2**20
_LARGE_BATCH_BYTES = 2**30


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *aliased_columns(**{name: literal(value) for name, value in values.items()})
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return conform_to_schema(
        create_single_row_df(spark, **dict.fromkeys(schema.names)), schema
    ).limit(0)


class Table(Protocol):
    """Interface for the invoice line and receipt tables. Implement it to use another storage backend.

    `among` is a single column of keys used as a pruning hint. A table may omit rows with other keys, but need not.
    """

    def read(self) -> DataFrame:
        """Return all rows of the table."""

    def snapshot(
        self, row_filter: RowFilter | None = None, among: Lookup | None = None
    ) -> DataFrame:
        """Return a snapshot of the rows and columns selected by `row_filter` that is cheap to scan repeatedly."""

    def file_names(self, among: Lookup | None = None) -> DataFrame:
        """Return every `filename` in the table, possibly with duplicates."""

    def order_files(self, among: Lookup | None = None) -> DataFrame:
        """Return every (`po_number`, `filename`) pair in the table, possibly with duplicates."""

    def latest(self, column: str) -> str | None:
        """Return the maximum of a date column as an ISO string, or None if there is none."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` atomically, without a shuffle, and return the appended rows."""


class _Batch(NamedTuple):
    number: int
    mode: str
    folder: str
    size: int
    # Set only by compaction: the files retained from earlier batches, and whether the history is no longer included.
    adopted: Sequence[str] = ()
    ends_history: bool = False


class _TableSnapshot(NamedTuple):
    """The batch number of the last write that was started, and the table's active batches."""

    last: int
    batches: list[_Batch]


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table in which every write adds one folder, `rows/batch=<n>/mode=<mode>`.

    A folder is committed once Spark writes `_SUCCESS` to it, so a partial write has no effect, even
    on object stores. Nothing is renamed or deleted. Only one job may write at a time.

    Once `merge_from` similarly sized batches accumulate, they are merged into a new batch that supersedes them, and
    the `head.json` manifest lists the active batches. This keeps reads and writes from slowing down over time.

    `key` holds the columns on which `replace` and `append_missing` match rows. Each file is sorted by `sort_by`,
    so that filters on those columns skip most of it, and has Bloom filters on the `indexed` columns. The table's
    register is an index of the values in the `registered` columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()
    registered: tuple[str, ...] = ("filename",)
    merge_from: int = 16

    def start_from(self, history_path: str) -> None:
        """Seed a new table with historical Parquet data, which is read in place and never modified."""
        history_path = absolute_path(self.spark, history_path)
        if self._history() != history_path:
            if self.exists():
                raise ValueError(
                    f"{self.path} is already in use and cannot start from {history_path}"
                )
            if not glob_paths(self.spark, history_path):
                raise FileNotFoundError(history_path)
            write_text_file(self.spark, f"{self.path}/history.txt", history_path)

    def exists(self) -> bool:
        """Return whether the table has historical data or a committed write."""
        return bool(self._head().batches or self._history())

    def read(self) -> DataFrame:
        """Read the current table state. Later writes are not visible in the returned DataFrame."""
        return self._current(self._head().batches)

    def snapshot(
        self, row_filter: RowFilter | None = None, among: Lookup | None = None
    ) -> DataFrame:
        """Return a filtered `read`. No copy is needed: committed batches are immutable and scans skip unneeded data."""
        df = pruning.prune_row_groups(self.read(), among)
        return row_filter(df) if row_filter else df

    def read_written(self) -> DataFrame:
        """Read the current rows written to this table, excluding the history it was seeded with."""
        batches = self._head().batches
        return self._without_replaced(self._scan("", batches), batches)

    def read_with_files(self, superseded: bool = False) -> DataFrame:
        """Read the rows with their `_batch`, `_file` and `_file_size`, including replaced rows if `superseded`."""
        batches = self._head().batches
        metadata_exprs = (
            "_metadata.file_path AS _file",
            "_metadata.file_size AS _file_size",
        )
        df = self._scan(
            self._history_under(batches), batches, *metadata_exprs
        ).withColumn("_batch", F.col("batch"))
        return self._without_replaced(df, [] if superseded else batches)

    def has_replacements(self) -> bool:
        """Return whether the data files may contain rows that a later write has replaced."""
        return any(batch.mode == "replace" for batch in self._head().batches)

    def rows_per_file(self) -> DataFrame:
        """Count the total `rows` and the `current_rows` of each non-empty file in a single scan.

        If the tombstones are too large to broadcast, only the rows that may match one are aggregated by key.
        """
        batches = self._head().batches
        df = self.read_with_files(superseded=True)
        file_cols = ["_batch", "_file", "_file_size", *self.partition_by]
        if (keys_df := self._withdrawn(batches)) is None:
            return df.groupBy(*file_cols).agg(
                *aliased_columns(rows="count(*)", current_rows="count(*)")
            )
        key = F.struct(*self.key)
        tombstones_df = keys_df.groupBy(key.alias("_key")).agg(
            *aliased_columns(_withdrawn_by="max(batch)")
        )
        if looks_small(keys_df):
            counts_df = df.select(
                *file_cols, key.alias("_key"), *aliased_columns(rows="1")
            )
            tombstones_df = F.broadcast(tombstones_df)
        else:
            is_older = F.col("_batch") < max(
                batch.number for batch in batches if batch.mode == "replace"
            )
            flagged_df = BloomFilter(keys_df.select(*self.key), keys_df.count()).mark(
                df, "_passes"
            )
            candidate_key = F.when(is_older & F.col("_passes"), key).alias("_key")
            counts_df = flagged_df.groupBy(*file_cols, candidate_key).agg(
                *aliased_columns(rows="count(*)")
            )
        sum_exprs = aliased_columns(
            rows="sum(rows)", current_rows="sum(IF(_batch < _withdrawn_by, 0, rows))"
        )
        return (
            counts_df.join(tombstones_df, "_key", "left")
            .groupBy(*file_cols)
            .agg(*sum_exprs)
        )

    def parts(self, as_written: bool = False) -> derived.BatchBuilders:
        """Return a builder for each immutable part of the table, keyed by batch number, or by 0 for the history.

        With `as_written`, replaced rows are included. Otherwise everything up to and including the last replace
        batch forms one part, keyed by the negative of that batch's number.
        """
        batches, builders, split_index = self._head().batches, {}, 0
        if not as_written:
            split_index = max(
                (i for i, batch in enumerate(batches, 1) if batch.mode == "replace"),
                default=0,
            )
        if split_index:
            builders[-batches[split_index - 1].number] = partial(
                self._current, batches[:split_index]
            )
        elif history_path := self._history_under(batches):
            builders[0] = partial(self._scan, history_path, [])
        return builders | {
            batch.number: partial(self._scan, "", [batch])
            for batch in batches[split_index:]
        }

    def register(self, among: Lookup | None = None) -> DataFrame:
        """Return the values of the `registered` columns, possibly with duplicates, and their row counts as `rows`.

        Each part is indexed once, by the first load or run after it is written, so lookups never rescan older rows.
        """
        # Tombstones can only be applied to a register that contains the key columns.
        has_key = set(self.key) <= set(self.registered)
        write_fn = partial(derived.write_register, columns=self.registered)
        folders = derived.materialize_batches(
            self.spark,
            f"{self.path}/register",
            self.parts(as_written=has_key),
            write_fn,
        )
        fields = [
            *(self.schema[name] for name in self.registered),
            StructField("rows", schemas.BIGINT),
        ]
        entries_df = pruning.prune_row_groups(
            self._read_folders("register", fields, folders), among
        )
        return self._without_replaced(
            entries_df, self._head().batches if has_key else []
        )

    def file_names(self, among: Lookup | None = None) -> DataFrame:
        """Return every `filename` in the table, read from its register."""
        return self.register(among).select("filename")

    def order_files(self, among: Lookup | None = None) -> DataFrame:
        """Return every (`po_number`, `filename`) pair, using the register if it has both columns."""
        df = (
            self.register(among)
            if "po_number" in self.registered
            else self.snapshot(among=among)
        )
        return df.select("po_number", "filename")

    def latest(self, column: str) -> str | None:
        """Return the maximum of a date column, reading only the footers and the row groups that contain it."""
        batches = self._head().batches
        paths = [
            self._history_under(batches),
            *(f"{self.path}/{batch.folder}" for batch in batches),
        ]
        paths += [self._located(file) for batch in batches for file in batch.adopted]
        return pruning.get_column_max(
            self.read(), column, [path for path in paths if path]
        ).value

    def current_folders(self) -> list[str]:
        """Return the folders of the active batches. All others under `rows` are superseded or uncommitted."""
        return [f"{self.path}/{batch.folder}" for batch in self._head().batches]

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` and return them as read back from storage."""
        self._merge_small_batches()
        return self._write(rows, "append")

    def append_record(self, **values: object) -> None:
        """Append a single row, such as a log entry."""
        self.append(create_single_row_df(self.spark, **values))

    def append_missing(self, rows: DataFrame, among: Lookup | None = None) -> DataFrame:
        """Append only the rows whose key is not yet in the table, which makes the call idempotent.

        `among` must contain every value that `rows` has in one key column. It avoids scanning the other keys.
        """
        if self.exists():
            rows = rows.join(
                self.snapshot(among=among).select(*self.key),
                list(self.key),
                "left_anti",
            )
        return self.append(rows)

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Upsert atomically: tombstone the stored rows that match `keys` and append `rows`.

        `keys` defaults to the keys of `rows`. Key comparison is null-safe.
        """
        self._merge_small_batches()
        return self._write(rows, "replace", rows if keys is None else keys)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with `rows`."""
        return self._write(rows, "overwrite")

    def rewrite(
        self,
        rows: DataFrame,
        batches: list[int],
        files: list[str],
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Rewrite the table as `rows`, whole `batches` and `files` from other batches. None may contain replaced rows.

        `validate` receives the rows as read back before the commit. If it raises, the table is left unchanged.
        """
        number = self._head().last + 1
        folder = self._write_folder(
            rows, number, "compact", dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
        )
        validate(self._read_folders("rows", self.schema.fields, [folder]).drop("batch"))
        prefix = absolute_path(self.spark, self.path) + "/"
        write_text_file(
            self.spark,
            f"{folder}/_kept.json",
            json.dumps([batches, [f.removeprefix(prefix) for f in files]]),
        )
        write_text_file(self.spark, f"{folder}/_SUCCESS", "")
        self._note_head()

    def _merge_small_batches(self) -> None:
        """Merge the latest batches, stopping at one larger than their combined size to limit write amplification."""
        tail, tail_bytes = [], 0
        for batch in reversed(self._head().batches):
            exceeds_tail_size = len(tail) > 1 and batch.size > max(
                tail_bytes, _SMALL_BATCH_BYTES
            )
            if (
                exceeds_tail_size
                or batch.size > _LARGE_BATCH_BYTES
                or batch.mode == "compact"
            ):
                break
            tail.insert(0, batch)
            tail_bytes += batch.size
        if len(tail) >= self.merge_from:
            df = self._without_replaced(self._scan("", tail), tail).hint(
                "rebalance", *self.partition_by
            )
            if tail[0].mode == "overwrite":
                self._write(df, "overwrite")
            else:
                tombstones_df = self._withdrawn(tail)
                self._write(
                    df,
                    f"{'append' if tombstones_df is None else 'replace'}-from-{tail[0].number}",
                    tombstones_df,
                )

    def _write(
        self, rows: DataFrame, mode: str, tombstones_df: DataFrame | None = None
    ) -> DataFrame:
        number = self._head().last + 1
        if tombstones_df is not None:
            tombstones_df.select(*self.key).distinct().write.parquet(
                f"{self.path}/replaced/batch={number}"
            )
        self._write_folder(rows, number, mode, SUCCESS_MARKER_OPTIONS)
        return self._scan("", self._note_head().batches[-1:]).drop("batch")

    def _write_folder(
        self, rows: DataFrame, number: int, mode: str, options: dict[str, str]
    ) -> str:
        folder = f"{self.path}/rows/batch={number}/mode={mode}"
        register_owned_folder(self.spark, folder)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = conform_to_schema(rows, self.schema).write.options(
            **options, **pruning.bloom_filter_options(*self.indexed)
        )
        writer.parquet(folder, partitionBy=list(self.partition_by) or None)
        return folder

    def _history(self) -> str:
        return read_text_file(self.spark, f"{self.path}/history.txt")

    def _history_under(self, batches: list[_Batch]) -> str:
        return (
            ""
            if any(batch.mode == "overwrite" or batch.ends_history for batch in batches)
            else self._history()
        )

    def _note_head(self) -> _TableSnapshot:
        snapshot = self._head()
        write_text_file(self.spark, f"{self.path}/head.json", json.dumps(snapshot))
        return snapshot

    def _head(self) -> _TableSnapshot:
        """Load the manifest and apply newer commits. All folders are listed only if it is missing or corrupt."""
        try:
            last_number, manifest_batches = json.loads(
                read_text_file(self.spark, f"{self.path}/head.json")
            )
            markers = []
        except ValueError:
            folders = glob_paths(self.spark, f"{self.path}/*/batch=*")
            last_number, manifest_batches = (
                max((int(folder.rpartition("=")[2]) for folder in folders), default=0),
                [],
            )
            markers = glob_paths(
                self.spark, f"{self.path}/rows/batch=*/mode=*/_SUCCESS"
            )
        while glob_paths(
            self.spark, f"{self.path}/{{rows,replaced}}/batch={last_number + 1}"
        ):
            last_number += 1
            markers += glob_paths(
                self.spark, f"{self.path}/rows/batch={last_number}/mode=*/_SUCCESS"
            )

        batches = [_Batch(*batch) for batch in manifest_batches]
        matches = (
            re.search(
                r"rows/batch=(\d+)/mode=(\w+)(?:-from-(\d+))?(?=/_SUCCESS$)", marker
            )
            for marker in markers
        )
        for match in sorted(matches, key=lambda match: int(match[1])):
            new_batch = _Batch(
                int(match[1]),
                match[2],
                match[0],
                get_size_bytes(self.spark, f"{self.path}/{match[0]}"),
            )
            retained = range(
                0
                if new_batch.mode == "overwrite"
                else int(match[3] or new_batch.number)
            )
            if new_batch.mode == "compact":
                retained, files = json.loads(
                    read_text_file(
                        self.spark, f"{self.path}/{new_batch.folder}/_kept.json"
                    )
                )
                new_batch = new_batch._replace(
                    adopted=files, ends_history=0 not in retained
                )
                batches = [batch._replace(mode="append") for batch in batches]
            batches = [
                *(batch for batch in batches if batch.number in retained),
                new_batch,
            ]
        return _TableSnapshot(last_number, batches)

    def _located(self, file: str) -> str:
        return f"{self.path}/{file}" if file.startswith("rows/") else file

    def _read_folders(
        self,
        parent: str,
        fields: list[StructField],
        paths: list[str],
        *extra_exprs: str,
    ) -> DataFrame:
        schema = StructType([*fields, _BATCH_FIELD])
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{parent}"
        )
        return reader.parquet(*paths).selectExpr(*schema.names, *extra_exprs)

    def _scan(
        self, history_path: str, batches: list[_Batch], *extra_exprs: str
    ) -> DataFrame:
        """Scan the rows without applying tombstones, adding their `batch` number and the SQL `extra_exprs`."""

        def read_files(paths: list[str], base_path: str, number: int) -> DataFrame:
            options = (
                {"basePath": base_path}
                if all(path.startswith(f"{base_path}/") for path in paths)
                else {}
            )
            df = self.spark.read.schema(self.schema).options(**options).parquet(*paths)
            return df.selectExpr(*self.schema.names, f"{number} AS batch", *extra_exprs)

        scans = [read_files([history_path], history_path, 0)] if history_path else []
        for batch in batches:
            if table_files := [
                self._located(file)
                for file in batch.adopted
                if file.startswith("rows/")
            ]:
                scans.append(read_files(table_files, f"{self.path}/rows", batch.number))
            if history_files := [
                file for file in batch.adopted if not file.startswith("rows/")
            ]:
                scans.append(read_files(history_files, self._history(), batch.number))
        folders = [f"{self.path}/{batch.folder}" for batch in batches]
        return union_by_name(
            *scans,
            self._read_folders("rows", self.schema.fields, folders, *extra_exprs),
        )

    def _current(self, batches: list[_Batch]) -> DataFrame:
        return self._without_replaced(
            self._scan(self._history_under(batches), batches), batches
        )

    def _withdrawn(self, batches: list[_Batch]) -> DataFrame | None:
        folders = [
            f"{self.path}/replaced/batch={batch.number}"
            for batch in batches
            if batch.mode == "replace"
        ]
        return (
            self._read_folders(
                "replaced", [self.schema[name] for name in self.key], folders
            )
            if folders
            else None
        )

    def _without_replaced(self, rows: DataFrame, batches: list[_Batch]) -> DataFrame:
        """Drop the rows whose key has a tombstone in a later batch.

        If the tombstones are too large to broadcast, a Bloom filter selects the older rows that may match one. Only
        those are shuffled, which avoids a full-table shuffle on every read.
        """
        if (tombstones_df := self._withdrawn(batches)) is None:
            return rows.drop("batch")
        unaffected_dfs = []
        if not looks_small(tombstones_df):
            is_older = F.col("batch") < max(
                batch.number for batch in batches if batch.mode == "replace"
            )
            bloom_filter = BloomFilter(
                tombstones_df.select(*self.key), tombstones_df.count()
            )
            unaffected_dfs = [
                bloom_filter.stopped(rows.filter(is_older)),
                rows.filter(~is_older),
            ]
            rows = bloom_filter.sift(rows.filter(is_older))
        key_condition = " AND ".join(
            f"stored.{name} <=> later.{name}" for name in self.key
        )
        is_superseded = F.expr(f"{key_condition} AND stored.batch < later.batch")
        return union_by_name(
            rows.alias("stored").join(
                tombstones_df.alias("later"), is_superseded, "left_anti"
            ),
            *unaffected_dfs,
        ).drop("batch")

"""Batch and streaming sources for the inbox folder where suppliers drop invoice files, plus archiving.

Spark's built-in file sources do not suit an inbox: they return no row for an empty file, fail on names with a colon,
and never reread a path once a stream has seen it, although suppliers reuse filenames. Here the folder itself
is the queue. Every file in it is pending, and a file is only removed by archiving it.

A stream lists the folder once per trigger and persists that listing, which its offset references.
Files are read and moved by the executors, on any file system that PyArrow supports.
"""

import re
import time
import uuid
from collections.abc import Iterator
from fnmatch import translate
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from billsieve.rules import INVOICE_GLOB
from billsieve.sources.folders import folder_at, resolve_filesystem
from billsieve.storage import absolute_path, materialize

_INBOX_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "text": pa.string(),
        "size_bytes": pa.int64(),
    }
)
_LISTING_SCHEMA = pa.schema({"filename": pa.string()})

# Target input size per task. Opening a file adds a fixed cost on top of its size.
_BYTES_PER_TASK = 64 * 2**20
_OPEN_COST_BYTES = 32 * 2**10

# Number of files per task for metadata-only reads.
_FILES_PER_TASK = 20_000


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(_INBOX_SCHEMA))],
        schema=_INBOX_SCHEMA,
    )


class _InboxScanner:
    """Lists the folder once and splits its files into partitions."""

    def __init__(self, options: dict[str, str]):
        self.location = options["path"]
        self.pattern = re.compile(translate(options["glob"].replace("[", "[[]")))

    def sweep(self) -> list[list[str]]:
        """Return the names of all pending files, grouped by partition."""
        file_groups, group_bytes = [], _BYTES_PER_TASK
        with folder_at(self.location) as folder:
            for name, size in folder.sizes(self.pattern.match):
                if group_bytes >= _BYTES_PER_TASK:
                    file_groups.append([])
                    group_bytes = 0
                file_groups[-1].append(name)
                group_bytes += size + _OPEN_COST_BYTES
        return file_groups

    def read_files(self, filenames: list[str]) -> Iterator[pa.RecordBatch]:
        rows = []
        with folder_at(self.location) as folder:
            for name in filenames:
                if state := folder.state(name):
                    content = folder.read(name)
                    rows.append(
                        (
                            name,
                            state.changed_at,
                            content.decode(errors="replace"),
                            len(content),
                        )
                    )
        yield _to_record_batch(rows)


class _BatchReader(_InboxScanner, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return [InputPartition(filenames) for filenames in self.sweep() or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.read_files(partition.value)


class _ListingReader(_InboxScanner, DataSourceReader):
    """Metadata-only reader that leaves `text` null. Tasks fetch modification times and sizes without opening files."""

    def partitions(self) -> list[InputPartition]:
        with folder_at(self.location) as folder:
            file_groups = list(
                batched(filter(self.pattern.match, folder.names()), _FILES_PER_TASK)
            )
        return [InputPartition(filenames) for filenames in file_groups or [()]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with folder_at(self.location) as folder:
            states = [(name, folder.state(name)) for name in partition.value]
        yield _to_record_batch(
            [
                (name, state.changed_at, None, state.size)
                for name, state in states
                if state
            ]
        )


class _StreamReader(_InboxScanner, DataSourceStreamReader):
    """Starts a micro-batch of all pending files whenever there are any.

    The filenames are written to a Parquet listing with one row group per task, and the offset references that file.
    This keeps offsets small regardless of the backlog, and a replayed micro-batch covers the same files.
    """

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.listings = options["listings"]
        self.offset = self.initialOffset()
        self.written: set[str] = set()

    def initialOffset(self) -> dict:
        return {"listing": None, "tasks": 0}

    def latestOffset(self) -> dict:
        if file_groups := self.sweep():
            filesystem, folder = resolve_filesystem(self.listings)
            filesystem.create_dir(folder)
            listing = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}.parquet"
            with parquet.ParquetWriter(
                f"{folder}/{listing}", _LISTING_SCHEMA, filesystem
            ) as writer:
                for filenames in file_groups:
                    writer.write_table(pa.table([filenames], schema=_LISTING_SCHEMA))
            self.written.add(listing)
            self.offset = {"listing": listing, "tasks": len(file_groups)}
        return self.offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition((end["listing"], row_group))
            for row_group in range(end.get("tasks", 0))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (filesystem, folder), (listing, row_group) = (
            resolve_filesystem(self.listings),
            partition.value,
        )
        with parquet.ParquetFile(
            f"{folder}/{listing}", filesystem=filesystem
        ) as listing_file:
            return self.read_files(
                listing_file.read_row_group(row_group)["filename"].to_pylist()
            )

    def commit(self, end: dict) -> None:
        """Delete the listing of a committed micro-batch, if this reader wrote it."""
        filesystem, folder = resolve_filesystem(self.listings)
        for listing in self.written & {end.get("listing")}:
            filesystem.delete_file(f"{folder}/{listing}")
            self.written.remove(listing)


class InboxSource(DataSource):
    """The `invoice_inbox` format: one row per matching file, with its modification time as `arrived_at`."""

    @classmethod
    def name(cls) -> str:
        return "invoice_inbox"

    def schema(self) -> str:
        return "filename STRING, arrived_at TIMESTAMP, text STRING, size_bytes BIGINT"

    def reader(self, schema) -> DataSourceReader:
        return (
            _ListingReader(self.options)
            if self.options.get("texts") == "false"
            else _BatchReader(self.options)
        )

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def read_inbox(spark: SparkSession, inbox: str, glob: str = INVOICE_GLOB) -> DataFrame:
    """Read each file directly under `inbox` whose name matches `glob`, in full and as UTF-8."""
    spark.dataSource.register(InboxSource)
    return spark.read.format(InboxSource.name()).load(
        absolute_path(spark, inbox), glob=glob
    )


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List file metadata without opening any file. Like `read_inbox`, but without the `text` column."""
    spark.dataSource.register(InboxSource)
    reader = spark.read.format(InboxSource.name())
    return reader.load(absolute_path(spark, folder), glob=glob, texts="false").drop(
        "text"
    )


def stream_inbox(
    spark: SparkSession, inbox: str, listings_folder: str, glob: str = INVOICE_GLOB
) -> DataFrame:
    """Read the inbox as a stream. Each micro-batch holds every pending file, so files are redelivered until archived.

    `listings_folder` must be accessible to all executors and retained as long as the stream's checkpoint.
    """
    spark.dataSource.register(InboxSource)
    reader = spark.readStream.format(InboxSource.name())
    return reader.load(
        absolute_path(spark, inbox),
        glob=glob,
        listings=absolute_path(spark, listings_folder),
    )


def archive_files(files_df: DataFrame, inbox: str, archive: str) -> int:
    """Move the files that were read from `inbox` into the flat `archive` folder and return their count.

    A file modified since it was read is left for the next scan. A file that is already gone is skipped, so tasks
    are safe to retry. On a name collision, the previously archived file is moved to `<archive>-superseded`.

    A move locks both folders, which also blocks lookups of nonexistent names. All names are therefore checked against
    the archive first, while there is no lock contention between tasks. Only one job may write to an archive at a time.
    """
    inbox, archive = (
        absolute_path(files_df.sparkSession, folder) for folder in (inbox, archive)
    )
    if inbox == archive or urlsplit(inbox).scheme != urlsplit(archive).scheme:
        raise ValueError(
            "the archive must be another folder on the inbox's file system"
        )

    def flag_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with folder_at(archive, create=True) as target:
            for batch in batches:
                collision_flags = [
                    target.state(name) is not None
                    for name in batch["filename"].to_pylist()
                ]
                yield batch.append_column(
                    "is_taken", pa.array(collision_flags, pa.bool_())
                )

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        superseded_path = f"{archive}-superseded/{uuid.uuid4().hex}"
        with folder_at(inbox) as source, folder_at(archive) as target:
            for batch in batches:
                archived_mask = []
                for name, modified_at, size, has_collision in zip(
                    *batch.to_pydict().values(), strict=True
                ):
                    current_state = source.state(name)
                    is_unchanged = current_state == (modified_at, size)
                    if is_unchanged:
                        if has_collision and target.state(name):
                            with folder_at(
                                superseded_path, create=True
                            ) as superseded_folder:
                                target.move(name, superseded_folder)
                        source.move(name, target)
                    archived_mask.append(is_unchanged or current_state is None)
                yield batch.filter(archived_mask)

    metadata_df = files_df.selectExpr(
        "filename", "unix_micros(arrived_at) AS read_at", "size_bytes"
    )
    metadata_df = materialize(
        metadata_df.mapInArrow(
            flag_collisions, f"{metadata_df.schema.toDDL()}, is_taken BOOLEAN"
        )
    )
    return metadata_df.mapInArrow(move_files, metadata_df.schema).count()

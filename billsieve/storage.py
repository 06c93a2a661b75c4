"""Utilities for the cluster's shared storage: folder listings, small metadata files, checkpoints and scratch space."""

import uuid
import warnings
from collections.abc import Callable
from contextlib import closing
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from billsieve.functions.sql import aliased_columns

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options that make Spark write a `_SUCCESS` marker on commit, regardless of the cluster's default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Folders created by this process. These are the only ones it is allowed to delete.
_own_folders: set[str] = set()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's `Path` class and configuration. Cached because the lookup takes more JVM calls than most uses."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob, on any file system that Spark can read."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified absolute path, including its file system scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a folder's contents or a glob's matches."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return sum(
        filesystem.getContentSummary(status.getPath()).getLength()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


def files_under(spark: SparkSession, folder: str) -> list[str]:
    """List the files under `folder` recursively, excluding marker and metadata files prefixed with `_` or `.`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = filesystem.listFiles(hadoop_path, True)
    paths = []
    while statuses.hasNext():
        paths.append(statuses.next().getPath().toString())
    return [
        path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
    ]


def register_owned_folder(spark: SparkSession, folder: str) -> None:
    """Record that this process is about to create `folder`, which must not exist yet."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(folder)
    _own_folders.add(filesystem.makeQualified(hadoop_path).toString())


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder created by this process, or a path inside one. Any other path is left untouched."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    segments = filesystem.makeQualified(hadoop_path).toString().split("/")
    is_owned = any(
        "/".join(segments[:depth]) in _own_folders for depth in range(len(segments) + 1)
    )
    return is_owned and filesystem.delete(hadoop_path, True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    path = absolute_path(spark, f"{parent}/billsieve-{purpose}-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, as configured by `spark.checkpoint.dir`.

    If unset, it defaults to a new folder in the session's warehouse, which is deleted when the application exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        folder = _create_temp_folder(
            spark, spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"
        )
        if folder.startswith("file:") and not is_local_mode(spark):
            warnings.warn(
                f"other machines may not reach {folder}: set {CHECKPOINT_SETTING}",
                stacklevel=2,
            )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_with_metrics[T](
    rows: DataFrame, write_fn: Callable[[DataFrame], T], /, **aggregates: str
) -> tuple[T, dict]:
    """Return the result of `write_fn` and SQL aggregates over the rows it wrote, without an extra job or scan.

    `write_fn` must not shuffle the rows. Spark counts each task in a job's final stage once, even if it is retried,
    but an earlier stage may be recomputed, sampled or skipped.
    """
    observation = Observation()
    return (
        write_fn(rows.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` with `materialize` and compute SQL aggregates over them in the same pass."""
    return write_with_metrics(rows, materialize, **aggregates)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark), purpose)

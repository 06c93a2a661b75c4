"""Helpers for processing Arrow batches of text on executors in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = ord(" ")
SLICE_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# Multiplier for all polynomial hashes: 2**64 divided by the golden ratio.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless it is already set in the session config.

    Spark's default suits narrow rows. With whole documents, every running task would hold several copies of
    a 64 MB batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of whole texts. A slice may exceed `slice_bytes` by less than its first text's size."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_indices = np.flatnonzero(
        np.diff(end_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_indices, [*start_indices[1:], len(texts)])


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It runs once per task and yields one array per input array."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch, slice_bytes)
        )

    configure_arrow_batch_size(SparkSession.active())
    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)(sanitized_text())


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is not found."""
    if not keys.size:
        return np.full(values.shape, -1)
    indices = np.searchsorted(keys, values)
    return np.where(keys.take(indices, mode="clip") == values, indices, -1)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)


def translate(code_points: np.ndarray, map_char: Callable[[str], int]) -> np.ndarray:
    """Map each character through `map_char`, calling it once per distinct code point."""
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), "<u4")
    lookup_table[distinct_code_points] = [
        map_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


def normalize_words(
    texts: list[str], is_word_char: Callable[[str], bool], lead: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as one array of code points, along with each text's offsets.

    Each text becomes `lead` spaces followed by its lowercased words, each with one trailing space.
    """
    padding = " " * lead
    code_points = to_code_points("".join([f"{padding}{text} " for text in texts]))
    code_points = translate(
        code_points, lambda char: ord(char.lower()[0]) if is_word_char(char) else SPACE
    )
    bounds = offsets([lead + len(text) + 1 for text in texts])
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[bounds[:-1, None] + np.arange(lead)] = True
    keep_indices = np.flatnonzero(keep_mask)
    return code_points.take(keep_indices), np.searchsorted(keep_indices, bounds)

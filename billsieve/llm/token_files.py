"""Read and write a corpus as binary files of token ids, ordered by `doc_id`.

    <path>/shards/<number>-<attempt>.s8b   concatenated frames
    <path>/index                           Parquet, one row per frame with its location and metadata

Documents are never split across frames. A frame consists of the eight-byte `MAGIC`, the lengths of eight arrays as
64-bit integers, and the arrays themselves, each padded to a multiple of eight bytes: the doc ids, their null mask,
the document lengths, and the five arrays of `simple8b.PackedIds`. All numbers are little-endian.

Each task attempt writes its own shard, and only shards referenced by the index are read. Spark commits the index,
so failed or duplicate task attempts do not affect the result.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billsieve.llm.batches import (
    offsets,
    configure_arrow_batch_size,
    iter_slices,
    sanitized_text,
)
from billsieve.llm.simple8b import PackedIds, pack, unpack
from billsieve.llm.vocabulary import (
    SLICE_BYTES,
    Encoder,
    Vocabulary,
    unicode_to_bytes,
    make_text_encoder,
    utf8_bytes,
)
from billsieve.operators.skew import with_running_totals
from billsieve.sources.inbox import resolve_filesystem
from billsieve.storage import absolute_path, glob_paths, materialize

MAGIC = b"S8BIDS01"

_ARRAY_TYPES = ("<i8", "?", "<u4", "<u8", "<u4", "<u4", "<u4", "<u4")
_INDEX_NUMERIC_COLUMNS = (
    "shard",
    "offset",
    "bytes",
    "checksum",
    "first_doc_id",
    "last_doc_id",
    "n_tokens",
)
_INDEX_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(_INDEX_NUMERIC_COLUMNS, pa.int64())}
)
_INDEX_DDL = ", ".join(
    ["file string", *(f"{name} bigint" for name in _INDEX_NUMERIC_COLUMNS)]
)
_FRAMES_PER_TASK = 16


def make_library_encoder(tokenizer_json: str, vocabulary: Vocabulary) -> Encoder:
    """Build a per-task encoder that converts texts to token ids using the `tokenizers` library."""
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    code_points = np.array([ord(char) for char in unicode_to_bytes()], "<u2")

    def encode_words(words: pa.Array) -> pa.ListArray:
        data, word_offsets = utf8_bytes(words)
        byte_level_words = (
            np.insert(code_points.take(data), word_offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split()
        )
        ids = np.array(
            [token.id for word in byte_level_words for token in tokenize(word)],
            np.int32,
        )
        # Tokens concatenate to the original words, so cumulative token byte lengths identify the word boundaries.
        token_offsets = offsets(
            pc.binary_length(vocabulary.tokens).to_numpy().take(ids)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    return make_text_encoder(vocabulary, encode_words)


def _serialize_frame(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    arrays = [doc_ids.fill_null(0), doc_ids.is_null(), lengths, *pack(ids)]
    buffers = [
        np.asarray(array, dtype).tobytes()
        for array, dtype in zip(arrays, _ARRAY_TYPES, strict=True)
    ]
    sizes = np.array([len(array) for array in arrays], "<u8")
    return b"".join(
        [
            MAGIC,
            sizes.tobytes(),
            *(buffer + bytes(-len(buffer) % 8) for buffer in buffers),
        ]
    )


def _deserialize_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, PackedIds]:
    sizes = np.frombuffer(frame, "<u8", len(_ARRAY_TYPES), len(MAGIC))
    arrays, offset = [], len(MAGIC) + sizes.nbytes
    for dtype, size in zip(_ARRAY_TYPES, sizes.tolist(), strict=True):
        arrays.append(np.frombuffer(frame, dtype, size, offset))
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
    doc_ids, is_null, lengths, *packed = arrays
    return pa.array(doc_ids, mask=is_null), lengths, PackedIds(*packed)


def _are_shards_disjoint(df: DataFrame) -> bool:
    """Check that no doc_id is null and no shards' doc_id ranges overlap. Collects one row per shard to the driver."""
    ranges = df.groupBy("shard").agg(
        F.min(F.struct("first_doc_id"))["first_doc_id"], F.max("last_doc_id")
    )
    ranges = ranges.drop("shard").collect()
    return all(min_id is not None for min_id, _ in ranges) and all(
        a[1] < b[0] for a, b in pairwise(sorted(ranges))
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to `path`, which must not already contain an index.

    The input is range-partitioned by doc_id unless its partitions already cover disjoint ranges.

    Null or empty texts produce only `end_id`. Null doc ids sort first. Rows with the same doc_id are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty index.
    Long texts are not truncated or split across frames, so memory usage is proportional to text length.
    `path` may be on any file system supported by both Spark and PyArrow.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    path = absolute_path(spark, path)
    if glob_paths(spark, f"{path}/index"):
        raise FileExistsError(f"{path} already holds token files")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary = Vocabulary.load(tokenizer_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], SLICE_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        encode = make_library_encoder(tokenizer_json, vocabulary)
        shard_id = TaskContext.get().partitionId()
        entries = []
        filename = f"{shard_id:06d}-{uuid.uuid4().hex}.s8b"
        filesystem, shard_dir = resolve_filesystem(f"{path}/shards")
        filesystem.create_dir(shard_dir)
        with filesystem.open_output_stream(f"{shard_dir}/{filename}") as stream:
            for doc_ids, texts in (
                chunk.columns for chunk in chain([first_chunk], chunks)
            ):
                encoded = encode(texts)
                doc_offsets = encoded.offsets.to_numpy()
                ids = np.insert(
                    encoded.values.to_numpy().view(np.uint32), doc_offsets[1:], end_id
                )
                frame = _serialize_frame(doc_ids, np.diff(doc_offsets) + 1, ids)
                entry = (
                    filename,
                    shard_id,
                    stream.tell(),
                    len(frame),
                    zlib.crc32(frame),
                    doc_ids[0],
                    doc_ids[-1],
                    len(ids),
                )
                entries.append(dict(zip(_INDEX_SCHEMA.names, entry, strict=True)))
                stream.write(frame)
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    def write_partitions(texts: DataFrame) -> DataFrame:
        sorted_texts = texts.sortWithinPartitions("doc_id", "digest").select(
            "doc_id", sanitized_text().alias("text")
        )
        return materialize(sorted_texts.mapInArrow(write_shard, _INDEX_DDL))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("digest")
    )
    input_ranges = texts.selectExpr(
        "spark_partition_id() AS shard",
        "doc_id AS first_doc_id",
        "doc_id AS last_doc_id",
    )
    # Partitioning can differ between executions of the same plan, so validate the shards again after writing.
    if not (
        _are_shards_disjoint(input_ranges)
        and _are_shards_disjoint(frames := write_partitions(texts))
    ):
        # Shuffle text rather than token ids, because sampling the range boundaries would otherwise tokenize twice.
        frames = write_partitions(texts.repartitionByRange("doc_id", "digest"))
    index = with_running_totals(
        frames, [], ["first_doc_id", "shard", "offset"], stop="n_tokens"
    )
    index.selectExpr(*_INDEX_SCHEMA.names, "stop - n_tokens AS start").write.parquet(
        f"{path}/index"
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32).

    `between` is an optional inclusive doc_id range. When set, only the matching frames are read and only the
    matching blocks are decoded. A corrupt frame fails the job.
    """
    path = absolute_path(spark, path)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, shard_dir = resolve_filesystem(f"{path}/shards")
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{shard_dir}/{entry['file']}") as shard:
                frame = shard.read_at(entry["bytes"], entry["offset"])
            if not frame.startswith(MAGIC) or zlib.crc32(frame) != entry["checksum"]:
                raise OSError(
                    f"damaged frame at byte {entry['offset']} of {entry['file']}"
                )
            doc_ids, lengths, packed = _deserialize_frame(frame)
            start_row, stop_row = 0, len(doc_ids)
            if between:
                start_row = doc_ids.null_count + np.searchsorted(
                    doc_ids.drop_null(), between[0], "left"
                )
                stop_row = max(
                    start_row,
                    doc_ids.null_count
                    + np.searchsorted(doc_ids.drop_null(), between[1], "right"),
                )
            doc_offsets = offsets(lengths)[start_row : stop_row + 1]
            ids = np.split(
                unpack(packed, doc_offsets[0], doc_offsets[-1]),
                doc_offsets[1:] - doc_offsets[0],
            )[:-1]
            ids = pa.array([doc_tokens.tobytes() for doc_tokens in ids], pa.binary())
            columns = [
                doc_ids[start_row:stop_row],
                entry["start"] + doc_offsets[:-1],
                np.diff(doc_offsets),
                ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{path}/index")
    if between:
        within_upper_bound = F.isnull("first_doc_id") | (
            F.col("first_doc_id") <= between[1]
        )
        index = index.filter(within_upper_bound & (F.col("last_doc_id") >= between[0]))
    num_frames = index.count()
    num_partitions = max(
        min(num_frames, spark.sparkContext.defaultParallelism),
        num_frames // _FRAMES_PER_TASK,
        1,
    )
    sorted_index = index.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_index.mapInArrow(
        read_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )

"""Maximum inner product search using randomly rotated binary quantization (RaBitQ; Gao and Long, 2024).

Each vector is centred, normalised, randomly rotated and stored as the sign bits of its coordinates.
With two scalars per vector, these bits give an unbiased estimate of any inner product and a bound on its error.
Only candidates that could reach the top k within that bound are rescored exactly.

Queries and index are both partitioned into blocks. Each task searches one pair of blocks, so neither is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns
from billsieve.storage import materialize

# Bits per coordinate of a quantized query. Query quantization adds about 2% to the error.
_QUERY_BITS = 4
_BLOCK_BYTES = 2**27
# In smaller blocks the error bounds would prune few candidates.
_MIN_BLOCK_ROWS = 8192
_TASKS_PER_CORE = 4
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return valid_df.groupBy("vec_id").agg(*aliased_columns(embedding="min(embedding)"))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer: `centre` is the centroid, and `rotation` maps vectors to one coordinate per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit vectors and the original L2 norms."""
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        return (vectors / np.where(norms > 0, norms, 1)[:, None]) @ self.rotation, norms

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, bias-correcting `scale` and standard `error`."""
        directions, radius = self.directions(vectors - self.centre)
        num_bits = directions.shape[1]
        alignment = np.where(
            radius > 0, np.abs(directions).sum(axis=1) / np.sqrt(num_bits), 1
        )
        error = (
            radius
            * np.sqrt(np.maximum(1 - alignment**2, 0) / (num_bits - 1))
            / alignment
        )
        return (
            np.packbits(directions > 0, axis=1),
            radius / (alignment * np.sqrt(num_bits)),
            error,
        )

    def estimates(
        self, queries: np.ndarray, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with an index block, and their standard errors.

        The codes stay packed. The query is split into bit planes, so a product takes a few ANDs and popcounts.
        """
        codes = (
            np.frombuffer(b"".join(block["code"].to_pylist()), np.uint64)
            .reshape(len(block), -1)
            .T.copy()
        )
        popcounts = np.bitwise_count(codes).sum(axis=0)
        scale = block["scale"].to_numpy()
        error = block["error"].to_numpy()
        for query in queries:
            (direction,), (norm,) = self.directions(query[None])
            low = direction.min()
            step = np.ptp(direction) / (2**_QUERY_BITS - 1)
            levels = np.rint((direction - low) / (step or 1)).astype(np.uint8)
            masked_sum = 0
            for bit in range(_QUERY_BITS):
                plane = np.packbits(levels >> bit & 1).view(np.uint64)[:, None]
                masked_sum += (
                    np.bitwise_count(codes & plane).sum(axis=0, dtype=np.uint32) << bit
                )
            product = (
                2 * low * popcounts
                + 2 * step * masked_sum
                - (low + step * levels).sum()
            )
            yield query @ self.centre + norm * scale * product, norm * error


@dataclass(frozen=True)
class VectorIndex:
    """An index of `size` rows (`vec_id`, `embedding`, `code`, `scale`, `error`) and the quantizer that encoded them."""

    rows: DataFrame
    quantizer: Quantizer
    size: int


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 7) -> VectorIndex:
    """Index the vectors that pass `filter_valid_vectors`. Shorter vectors are treated as zero-padded.

    Codes have one bit per dimension and at least `min_bits`, since the error falls with the square root of the bit count.
    """
    vectors = materialize(filter_valid_vectors(vectors))
    size = vectors.count()
    means = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(F.col("col") / size))
        .collect()
    )
    # Round the centroid so that floating-point summation order does not affect the codes.
    centre = np.array([float(f"{mean:.5g}") for _, mean in sorted(means)] or [0.0])
    num_bits = 64 * ceil(max(min_bits, len(centre)) / 64)
    quantizer = Quantizer(
        centre,
        np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, len(centre)))
        ).Q.T,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scale, error = quantizer.encode(
                _to_matrix(batch["embedding"], len(centre))
            )
            columns = [
                *batch.columns,
                pa.array(map(bytes, codes), pa.binary()),
                scale,
                error,
            ]
            yield pa.record_batch(
                columns, names=["vec_id", "embedding", "code", "scale", "error"]
            )

    schema = vectors.select(
        "*",
        *aliased_columns(
            code="binary(NULL)", scale="double(NULL)", error="double(NULL)"
        ),
    ).schema
    return VectorIndex(vectors.mapInArrow(encode_batches, schema), quantizer, size)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products by sequential summation, so that equal vectors tie exactly regardless of position."""
    return np.cumsum(vectors * query, axis=1)[:, -1]


def search_block(
    quantizer: Quantizer, queries: pa.Table, block: pa.Table, k: int, confidence: float
) -> pa.Table:
    """Return each query's top `k` neighbours in one index block, with exact scores."""
    if not len(queries) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    vec_ids = block["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vectors, query_vectors = (
        _to_matrix(table["embedding"].combine_chunks(), len(quantizer.centre))
        for table in (block, queries)
    )
    results = []
    for query_id, query, (estimate, error) in zip(
        query_ids, query_vectors, quantizer.estimates(query_vectors, block), strict=True
    ):
        is_candidate = vec_ids != query_id
        if np.count_nonzero(is_candidate) > k:
            # The shortlist's k-th best exact score is a lower bound for the top k, so use it to prune candidates.
            shortlist_size = min(4 * k, np.count_nonzero(is_candidate))
            shortlist = np.argpartition(
                np.where(is_candidate, estimate, -np.inf), -shortlist_size
            )[-shortlist_size:]
            threshold = np.sort(_inner_products(vectors[shortlist], query))[-k]
            is_candidate &= estimate + confidence * error >= threshold - 1e-9 * abs(
                threshold
            )
            is_candidate[shortlist] = True
        scores = _inner_products(vectors[is_candidate], query)
        candidate_ids = vec_ids[is_candidate]
        top_k = np.lexsort((candidate_ids, -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        _RESULT_SCHEMA,
    )


def rows_per_block(quantizer: Quantizer, num_pairs: int, cores: int) -> int:
    """Return the largest block size that fits in task memory and spreads `num_pairs` comparisons over all cores.

    Each side is replicated once per block of the other, so doubling the block size halves the shuffle.
    """
    width, num_bits = quantizer.rotation.shape
    # A task holds each vector as both float32 and float64, plus a few copies of its code.
    max_rows = max(1, _BLOCK_BYTES // (12 * width + num_bits))
    return min(
        max_rows, max(_MIN_BLOCK_ROWS, isqrt(num_pairs // (_TASKS_PER_CORE * cores)))
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 3.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Find up to `k` neighbours by largest inner product for each query that passes `filter_valid_vectors`.

    Returns `query_id`, 1-based `rank`, `vec_id` and the exact `score`. Ties go to the smaller vec_id, and a query
    never matches its own id. A neighbour is missed only if its estimate is `confidence` standard errors too low.
    Other columns are ignored, and the result is empty if either input is. `block_rows` defaults to `rows_per_block`.
    """
    quantizer = index.quantizer
    queries = materialize(filter_valid_vectors(queries))
    query_count = queries.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    block_rows = block_rows or rows_per_block(
        quantizer, query_count * index.size, cores
    )
    num_query_blocks, num_index_blocks = (
        max(1, ceil(num_rows / block_rows)) for num_rows in (query_count, index.size)
    )

    def assign_block_id(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return search_block(quantizer, query_block, index_block, k, confidence)

    query_df = queries.select(
        "*",
        assign_block_id(num_query_blocks).alias("query_block"),
        explode_block_ids(num_index_blocks).alias("index_block"),
    )
    index_df = index.rows.select(
        "*",
        explode_block_ids(num_query_blocks).alias("query_block"),
        assign_block_id(num_index_blocks).alias("index_block"),
    )
    cogrouped = query_df.groupBy("query_block", "index_block").cogroup(
        index_df.groupBy("query_block", "index_block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(
            search_block_pair, "query_id bigint, vec_id bigint, score double"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )

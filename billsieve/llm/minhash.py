"""Near-duplicate document detection using b-bit MinHash and a multi-index Hamming join.

A signature keeps 12 bits of each minimum hash (Li and König, 2010), packed five symbols per 64-bit chunk. Two sets
with Jaccard similarity s differ in a symbol with probability at most 1 - s, which gives a Hamming radius that similar
sets almost never exceed. By the pigeonhole principle, signatures of m chunks that differ in fewer than 2m symbols have
a chunk that differs in at most one symbol (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed once per
symbol, with that symbol masked out, so that all pairs within the radius share a key.

Signatures within the radius form candidate clusters, and edges within each cluster are verified on the full shingle
sets. Identical sets are deduplicated before the search, and neither step enumerates pairs or loads a large group into
a single task (see `linking`).
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from billsieve.functions.sql import aliased_columns
from billsieve.llm.batches import (
    HASH_FACTOR,
    SLICE_BYTES,
    map_texts,
    offsets,
    concat_ranges,
)
from billsieve.llm.corpus import stored
from billsieve.llm.linking import TILE_ROWS, find_spanning_edges
from billsieve.operators.bloom import BloomFilter
from billsieve.operators.graphs import connected_components
from billsieve.operators.skew import Lookup, prevent_broadcast, adaptive_skew_join

SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5

_SYMBOL_MASK = 2**SYMBOL_BITS - 1
_SHIFTS = np.arange(CHUNK_SYMBOLS) * SYMBOL_BITS
_SHINGLES_PER_BATCH = 4096
_TEXT_SLICE_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % SLICE_BYTES)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * HASH_FACTOR
    return values ^ values >> 29


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate criteria: shingles of `shingle_words` words and a Jaccard similarity threshold of `percent`.

    The signature length is chosen so that a pair exactly at the threshold falls outside the radius with probability
    at most `miss_rate`. This false negative rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 70 <= self.percent <= 100
            or not 1e-9 <= self.miss_rate < 1
        ):
            raise ValueError(
                "need shingle_words from 1, percent from 70 to 100 and miss_rate from 1e-9 to under 1"
            )

    @cached_property
    def chunks(self) -> int:
        """The number of 64-bit chunks in a signature."""

        def estimate_miss_rate(n_chunks: int) -> float:
            n_symbols = n_chunks * CHUNK_SYMBOLS
            p_match = self.percent / 100
            distances = range(2 * n_chunks, n_symbols + 1)
            return sum(
                comb(n_symbols, n) * (1 - p_match) ** n * p_match ** (n_symbols - n)
                for n in distances
            )

        return next(
            n_chunks
            for n_chunks in count(1)
            if estimate_miss_rate(n_chunks) <= self.miss_rate
        )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which the index is guaranteed to find every pair."""
        return 2 * self.chunks - 1

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.chunks * CHUNK_SYMBOLS + 1, dtype=np.uint64)
        return (_mix_bits(_mix_bits(seeds)) >> 32 | 1).astype(np.uint32)[:, None]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle set of `text` as distinct 64-bit hashes in ascending order."""
        segments = (
            [text]
            if len(text) <= SLICE_BYTES
            else (segment[0] for segment in _TEXT_SLICE_PATTERN.finditer(text))
        )
        word_hashes = np.fromiter(
            map(
                xxh3_64_intdigest,
                chain.from_iterable(segment.lower().split() for segment in segments),
            ),
            np.uint64,
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = _mix_bits(word_hashes[: len(word_hashes) - width + 1])
        for offset in range(1, width):
            hashes = _mix_bits(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set, packed into 64-bit chunks."""
        values = (shingles >> 32 | 1).astype(np.uint32)
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                (self._multipliers * values[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=min_hashes,
            )
        return (
            (min_hashes >> 1 & _SYMBOL_MASK).reshape(-1, CHUNK_SYMBOLS) << _SHIFTS
        ).sum(axis=1)


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets([len(array) for array in arrays]), np.concatenate(arrays).view(np.int64)
    )


def _sketch(config: MinHashConfig) -> Column:
    """Return a struct with the size, 128-bit digest and MinHash signature of the shingle set of `text`."""

    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [
                config.shingles(text) for text in texts.cast(pa.binary()).to_pylist()
            ]
            digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
            columns = [
                list(map(len, sets)),
                digests[::2],
                digests[1::2],
                _to_list_array(list(map(config.signature, sets))),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest_a", "digest_b", "signature"]
            )

    return map_texts(
        compute_sketches,
        "n_shingles long, digest_a long, digest_b long, signature array<long>",
    )


def _shingle_set(config: MinHashConfig) -> Column:
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _to_list_array(
                [config.shingles(text) for text in texts.cast(pa.binary()).to_pylist()]
            )

    return map_texts(compute_shingles, "array<long>")


def _hamming_matcher(
    radius: int, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    chunks = tile["signature"].flatten().to_numpy()
    symbols = (
        (chunks[:, None] >> _SHIFTS & _SYMBOL_MASK)
        .astype(np.uint16)
        .reshape(len(tile), -1)
    )
    return (
        lambda query, candidates: (symbols[candidates] != symbols[query]).sum(
            axis=1, dtype=np.uint16
        )
        <= radius
    )


def _jaccard_matcher(
    percent: int, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard predicate. Shingles unique to one member are in no intersection and are pruned first."""
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    codes = tile["shingles"].flatten().dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes)
    is_shared = doc_freqs[codes] > 1
    shared_codes = codes[is_shared]
    bounds = offsets(is_shared)[offsets(sizes)]
    n_shared = np.diff(bounds)
    in_query = np.zeros(len(doc_freqs), bool)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (sizes[query] + sizes[indices] - overlap)

        is_match = meets_threshold(
            np.minimum(n_shared[query], n_shared[candidates]), candidates
        )
        if len(to_verify := candidates[is_match]):
            query_codes = shared_codes[bounds[query] : bounds[query + 1]]
            in_query[query_codes] = True
            hits = in_query[
                shared_codes[concat_ranges(bounds[to_verify], n_shared[to_verify])]
            ]
            in_query[query_codes] = False
            is_match[is_match] = meets_threshold(
                np.add.reduceat(hits, offsets(n_shared[to_verify])[:-1], dtype=int),
                to_verify,
            )
        return is_match

    return is_similar


def _build_index_entries(signatures: DataFrame) -> DataFrame:
    """Generate one index `key` per node, chunk and symbol, masking that symbol to allow one mismatch in the chunk."""
    masked_keys_sql = ", ".join(
        f"xxhash64(place, {shift}, chunk & {~(_SYMBOL_MASK << shift)}L)"
        for shift in _SHIFTS.tolist()
    )
    chunks = signatures.selectExpr("node", "posexplode(signature) AS (place, chunk)")
    return chunks.selectExpr("node", f"explode(array({masked_keys_sql})) AS key")


def find_hamming_clusters(
    signatures: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each `node` whose `signature` is within `radius` of another, with its cluster's minimum node as `group`.

    The radius must be less than twice the number of chunks. Near duplicates share most of their keys, so buckets with
    the same minimum node are merged before searching.
    """
    entries = _build_index_entries(signatures)
    buckets = entries.groupBy("key").agg(
        *aliased_columns(group="min(node)", size="count(*)")
    )
    shared_keys = Lookup.of(buckets.filter("size > 1").drop("size"))
    prefiltered = prevent_broadcast(
        BloomFilter(shared_keys.stored.select("key"), shared_keys.count).sift(entries)
    )
    members = (
        adaptive_skew_join(prefiltered, shared_keys.rows, ["key"])
        .select("group", "node")
        .repartition("node")
        .distinct()
    )
    members = members.join(signatures.select("node", "signature"), "node")
    edges = find_spanning_edges(
        members, partial(_hamming_matcher, radius), "8 * size(signature)", tile_rows
    )
    endpoints = connected_components(edges).selectExpr(
        "explode(array(high, low)) AS node", "low"
    )
    return endpoints.groupBy("node").agg(*aliased_columns(group="min(low)"))


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig | None = None, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum doc_id) and `kept` for each input row.

    Texts are split on ASCII whitespace with A-Z lowercased, and a text shorter than the shingle size yields a single
    shingle. Null texts and texts with no words have an empty shingle set and match nothing. Long texts are not
    truncated and use about 30 bytes of memory per word. Duplicate rows are preserved, and rows with the same doc_id
    are matched only on their text. A row with a null doc_id can connect other rows but is never marked `kept`.
    Other columns are ignored. Empty input returns no rows.
    """
    config = config or MinHashConfig()
    texts = docs.select("doc_id", F.col("text").cast("string")).withColumn(
        "source", F.xxhash64("doc_id", "text")
    )
    sketched = texts.select("doc_id", "source", _sketch(config).alias("sketch")).select(
        "doc_id", "source", "sketch.*"
    )
    nodes = stored(sketched.withColumn("node", F.monotonically_increasing_id()))
    digest_cols = ["digest_a", "digest_b"]
    dedup_aggs = aliased_columns(
        one="min_by(struct(node, doc_id, source, signature), node)", first="min(doc_id)"
    )
    unique_sets = stored(
        nodes.filter("n_shingles > 0")
        .groupBy(*digest_cols)
        .agg(*dedup_aggs)
        .select(*digest_cols, "first", "one.*")
    )

    clusters = find_hamming_clusters(unique_sets, config.radius, tile_rows)
    candidates = Lookup.of(
        clusters.join(unique_sets, "node").selectExpr(
            "source", "doc_id AS wanted_id", "group", "node"
        )
    )
    prefiltered = BloomFilter(
        candidates.stored.select("source"), candidates.count
    ).sift(texts)
    candidate_texts = adaptive_skew_join(
        prefiltered, candidates.rows, ["source"], where="doc_id <=> wanted_id"
    )
    members = candidate_texts.select(
        "group", "node", _shingle_set(config).alias("shingles")
    )
    edges = find_spanning_edges(
        members,
        partial(_jaccard_matcher, config.percent),
        "8L * size(shingles)",
        tile_rows,
    )

    node_roots = connected_components(edges).selectExpr("high AS node", "low")
    labeled_sets = unique_sets.join(node_roots, "node", "left").selectExpr(
        *digest_cols, "first", "nvl(low, node) AS family"
    )
    min_doc_ids = labeled_sets.groupBy("family").agg(
        *aliased_columns(least="min(first)")
    )
    components = adaptive_skew_join(labeled_sets, min_doc_ids, ["family"]).select(
        *digest_cols, "least"
    )
    return (
        adaptive_skew_join(nodes, components, digest_cols, "left")
        .selectExpr("doc_id", "n_shingles", "nvl(least, doc_id) AS component_id")
        .select("*", *aliased_columns(kept="nvl(doc_id = component_id, false)"))
    )

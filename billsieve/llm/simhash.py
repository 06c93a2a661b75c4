"""Near-duplicate detection with SimHash, using a segment-popcount embedding to generate candidates.

Each fingerprint is split into 32 segments, whose popcounts form the coordinates of a point. Flipping a bit changes
one coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. A grid range join finds candidate pairs within the distance threshold, which are then verified
against the exact fingerprints. The search has no false negatives at any scale.

A single grid over all 32 axes would have millions of cells within range of each point. However, points at distance
`d` differ on at most `d` axes, so the axes are grouped into bands and one grid is built for each combination of `d`
omitted bands. Points within range share a cell in at least one of these grids.
"""

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from billsieve.functions.sql import aliased_columns
from billsieve.llm.batches import map_texts
from billsieve.llm.corpus import unique_column_name
from billsieve.operators.graphs import connected_components
from billsieve.operators.skew import broadcast_if_small, adaptive_skew_join
from billsieve.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_NUM_AXES = 32
# Probability that two random two-bit segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8
# Approximate cost of shuffling a point to one additional grid, measured in comparisons.
_COMPARISONS_PER_ROW = 200


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text`. A bit is set if more than half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle. The fingerprint is zero if the text is null or has no words.
    """

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
            yield pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_texts(hash_batches, "bigint")


def segment_counts(bits: Column) -> Column:
    """Return the popcounts of all two-bit segments, packed into one long.

    Counts are unary-encoded (00, 01, 11), so the Manhattan distance between two points is the popcount of their XOR.
    """
    low_mask = F.lit(0x5555555555555555)
    low = bits.bitwiseAND(low_mask)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(low_mask)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def choose_grids(num_points: int, max_distance: int) -> list[int]:
    """Return the axis bitmasks of the grids with the lowest estimated join cost. Larger inputs get finer cells."""

    def estimate_cost(num_bands: int) -> float:
        points_per_cell = num_points * _EQUAL_COUNT_PROBABILITY ** (
            _NUM_AXES * (num_bands - max_distance) / num_bands
        )
        return comb(num_bands, max_distance) * (
            _COMPARISONS_PER_ROW + points_per_cell / 2
        )

    num_bands = min(range(max_distance + 1, _NUM_AXES + 1), key=estimate_cost)
    band_masks = [
        sum(0b11 << 2 * axis for axis in range(band, _NUM_AXES, num_bands))
        for band in range(num_bands)
    ]
    grid_masks = [
        sum(selected) for selected in combinations(band_masks, num_bands - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    fingerprints: DataFrame, max_distance: int, chunk_size: int
) -> DataFrame:
    """Assign each point to its cell in every grid. Oversized cells are split into chunks, one tile per chunk pair."""
    cells = [
        F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(mask))
        for mask in choose_grids(fingerprints.count(), max_distance)
    ]
    points = fingerprints.select(
        "fingerprint", segment_counts(F.col("fingerprint")).alias("point")
    )
    point_cells = points.withColumn("cell", F.explode(F.array(*cells)))
    skewed_cells = (
        point_cells.groupBy("cell")
        .agg(*aliased_columns(chunks=f"ceil(count(*) / {chunk_size})"))
        .filter("chunks > 1")
    )
    chunk_columns = aliased_columns(
        own="pmod(xxhash64(fingerprint), nvl(chunks, 1))",
        other="explode(sequence(0, nvl(chunks, 1) - 1))",
    )
    return (
        adaptive_skew_join(
            point_cells, broadcast_if_small(skewed_cells), ["cell"], "left"
        )
        .select("*", *chunk_columns)
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
            "point",
            "fingerprint",
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert batches sorted by tile to column arrays, rebatching so that no tile is split across batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_tile_start]
        pending = rows[:, last_tile_start:]
    yield pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. On entry and exit, `roots` maps each node to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches within tiles. It has fewer edges than rows, even for dense tiles."""
    tiles = rows[0]
    points = rows[1].view(np.uint64)
    fingerprints = rows[2].view(np.uint64)
    nodes, row_to_node = np.unique(rows[2], return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, "right") - left - 1
    for offset in count(1):
        left = left[remaining_in_tile[left] >= offset]
        if not left.size:
            break
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        _union_sets(roots, row_to_node[verified], row_to_node[verified + offset])
    has_parent = nodes[roots] != nodes
    return pa.record_batch({"high": nodes[has_parent], "low": nodes[roots[has_parent]]})


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, chunk_size: int = 1024
) -> DataFrame:
    """Add a `family` column with the minimum fingerprint in each row's connected component.

    Two fingerprints share an edge if their Hamming distance is at most `max_distance`. Fingerprints are deduplicated
    before the search. `chunk_size` limits how many rows a task compares at once and does not affect the result.
    """
    if not 0 <= max_distance < _NUM_AXES:
        raise ValueError(f"max_distance must be from 0 to {_NUM_AXES - 1}")

    def range_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(tiles, max_distance)
            for tiles in _rebatch_by_tile(batches)
        )

    tiles = _assign_tiles(
        materialize(df.select("fingerprint").distinct()), max_distance, chunk_size
    )
    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(range_join, "high bigint, low bigint")
    )
    components = connected_components(edges).selectExpr(
        "high AS fingerprint", "low AS family"
    )
    return adaptive_skew_join(df, components, ["fingerprint"], "left").withColumn(
        "family", F.coalesce("family", "fingerprint")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the component's minimum doc_id) for each row of `docs`.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. Rows with
    a null doc_id still connect other rows, and component_id is null only if all doc_ids in the component are null.
    Other columns are ignored, and empty input gives empty output. Long texts are not truncated, so memory usage is
    proportional to text length.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    grouped = group_fingerprints(fingerprints, max_distance)
    component_ids = grouped.groupBy("family").agg(
        *aliased_columns(component_id="min(doc_id)")
    )
    return adaptive_skew_join(grouped, component_ids, ["family"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `near_duplicates` component, with all columns unchanged.

    Keeps the row with the smallest doc_id, ordering nulls last. Ties are broken by a hash of the text and then a
    hash of the full row, so exact duplicates are also reduced to one row.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias("identity"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    key_counts = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy("family", "identity")
        .count()
    )
    canonical_keys = (
        key_counts.groupBy("family")
        .agg(*aliased_columns(winner="min(struct(identity, count))"))
        .select("winner.*")
    )
    canonical_keys = materialize(canonical_keys)

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        join_condition = (F.xxhash64(row_key) == F.xxhash64(keys["identity"])) & (
            row_key == keys["identity"]
        )
        return docs.join(keys, join_condition, "left_semi")

    unique_docs = filter_by_keys(canonical_keys.filter("count = 1"))
    duplicate_keys = canonical_keys.filter("count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_number_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy(row_key).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    ranked = filter_by_keys(duplicate_keys).withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return unique_docs.union(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )

"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one piece unchanged. An
Aho-Corasick automaton finds the pieces, and Myers' bit-parallel algorithm verifies the surrounding text in stages
(Navarro and Baeza-Yates, 1999). Pieces are grouped into short sections, and by the same pigeonhole argument some
section of p pieces matches with fewer than p edits. A section fits in a machine word, so all hits are checked against
their sections at once. For hits that pass, the sum of the item's section distances gives a lower bound that prunes
hits on boilerplate shared by many items. Only the remaining candidates are compared with the full item. There are
no false negatives.

Items and documents are normalized to lowercase letters and digits, with a single space around each word.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, islice, pairwise
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.llm.batches import (
    to_code_points,
    map_texts,
    offsets,
    normalize_words,
    concat_ranges,
    sanitized_text,
)
from billsieve.llm.corpus import estimate_block_count, unique_column_name
from billsieve.sources.inbox import resolve_filesystem
from billsieve.storage import glob_paths, create_scratch_folder

ERROR_RATE = 0.1

_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))
_SECTION_PIECES = 3
_WORD_BITS = 32
# Sections compare code points modulo this value. Collisions only let more hits through to exact verification.
_ALPHABET_SIZE = 32
_HITS_PER_BATCH = 2**14
# With multiple shards, a task buffers this many text slices before iterating over the shards.
_SLICES_PER_BATCH = 32

# Unicode character name prefixes of scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "KHMER",
    "LAO",
    "MYANMAR",
    "THAI",
    "TIBETAN",
)


def edit_distance_within(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text` (Myers, 1999)."""
    char_masks = defaultdict(int)
    for pos, char in enumerate(pattern):
        char_masks[char] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) >> 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        eq_mask = char_masks[char] | v_neg
        diag_zero = ((eq_mask & v_pos) + v_pos ^ v_pos) | eq_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _normalize_texts(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the concatenated normalized texts, their character codes for section matching, and each text's bounds."""
    code_points, bounds = normalize_words(texts.to_pylist(), str.isalnum)
    return (
        code_points.tobytes().decode("utf-32-le"),
        (code_points % _ALPHABET_SIZE).astype(np.uint8),
        bounds,
    )


def _add_word_boundaries(words: str) -> str:
    prefix, suffix = (
        "" if unicodedata.name(words[idx], "").startswith(_UNSPACED_SCRIPTS) else " "
        for idx in (0, -1)
    )
    return prefix + words + suffix


class _BenchmarkMatcher:
    """Search index over the pieces and sections of benchmark items. Duplicate items are searched only once."""

    def __init__(self, items: pa.Table, error_rate: float):
        joined_text, _, bounds = _normalize_texts(items["text"])
        self.item_ids: dict[str, set] = defaultdict(set)
        for item_id, (start, stop) in zip(
            items["item_id"].to_pylist(), pairwise(bounds), strict=True
        ):
            if words := joined_text[start:stop].strip():
                self.item_ids[_add_word_boundaries(words)].add(item_id)
        self.patterns = list(self.item_ids)
        self.budgets = np.array(
            [error_rate * len(pattern.strip()) for pattern in self.patterns]
        ).astype(int)

        sections = []
        masks = []
        piece_index = defaultdict(list)
        for item, (pattern, max_edits) in enumerate(
            zip(self.patterns, self.budgets.tolist(), strict=True)
        ):
            piece_bounds = [
                len(pattern) * piece // (max_edits + 1)
                for piece in range(max_edits + 2)
            ]
            n_sections = ceil((max_edits + 1) / _SECTION_PIECES)
            for first, last in pairwise(
                (max_edits + 1) * section // n_sections
                for section in range(n_sections + 1)
            ):
                for start, stop in pairwise(piece_bounds[first : last + 1]):
                    piece_index[pattern[start:stop]].append(
                        (len(sections), stop - 1 - piece_bounds[first])
                    )
                codes = (
                    to_code_points(
                        pattern[piece_bounds[first] : piece_bounds[last]][:_WORD_BITS]
                    )
                    % _ALPHABET_SIZE
                )
                masks.append(
                    np.bincount(codes, 2.0 ** np.arange(len(codes)), _ALPHABET_SIZE)
                )
                sections.append(
                    (item, piece_bounds[first], len(codes), last - first - 1)
                )
        self.item_of, self.section_start, self.section_length, self.section_budget = (
            np.reshape(sections, (-1, 4)).T
        )
        self.section_bounds = np.searchsorted(
            self.item_of, np.arange(len(self.patterns) + 1)
        )
        self.masks = np.array(masks, np.uint32).ravel()
        self.use_bounds = offsets([len(postings) for postings in piece_index.values()])
        self.use_section, self.use_end = np.reshape(
            list(chain.from_iterable(piece_index.values())), (-1, 2)
        ).T
        self.automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(piece_index):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of sections with an exact piece match in `text`, and their implied start offsets."""
        matches = chain.from_iterable(
            self.automaton.iter(text) if self.patterns else ()
        )
        while (
            pairs := np.fromiter(
                islice(matches, 2 * _HITS_PER_BATCH), np.int64
            ).reshape(-1, 2)
        ).size:
            n_hits = (
                self.use_bounds[pairs[:, 1] + 1] - self.use_bounds[pairs[:, 1]]
            ).sum()
            for ends, pieces in np.array_split(
                pairs.T, max(1, n_hits // _HITS_PER_BATCH), axis=1
            ):
                counts = self.use_bounds[pieces + 1] - self.use_bounds[pieces]
                postings = concat_ranges(self.use_bounds[pieces], counts)
                yield self.use_section[postings], np.repeat(
                    ends, counts
                ) - self.use_end[postings]

    def section_distances(
        self,
        codes: np.ndarray,
        sections: np.ndarray,
        starts: np.ndarray,
        max_shift: int,
    ) -> np.ndarray:
        """Vectorized `edit_distance_within`, matching each section within `max_shift` characters of its start."""
        lengths = self.section_length[sections].astype(np.uint32)
        mask_offsets = sections * _ALPHABET_SIZE
        v_pos = np.full(len(sections), 2**_WORD_BITS - 1, np.uint32)
        v_neg = np.zeros(len(sections), np.uint32)
        distance = lengths.copy()
        min_distance = lengths.copy()
        last_pos = lengths - 1
        for step in range(-max_shift, int(lengths.max(initial=0)) + max_shift):
            eq_mask = (
                self.masks.take(mask_offsets + codes.take(starts + step, mode="clip"))
                | v_neg
            )
            diag_zero = ((eq_mask & v_pos) + v_pos ^ v_pos) | eq_mask
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            distance += (h_pos >> last_pos & 1) - (h_neg >> last_pos & 1)
            np.minimum(min_distance, distance, out=min_distance)
            h_pos <<= 1
            v_pos = h_neg << 1 | ~(diag_zero | h_pos)
            v_neg = h_pos & diag_zero
        return min_distance

    def could_occur(
        self, codes: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether the sum of each item's minimum section distances near its start is within its edit budget."""
        counts = self.section_bounds[items + 1] - self.section_bounds[items]
        sections = concat_ranges(self.section_bounds[items], counts)
        section_starts = np.repeat(starts, counts) + self.section_start[sections]
        distances = self.section_distances(
            codes, sections, section_starts, int(self.budgets[items].max())
        )
        return np.add.reduceat(distances, offsets(counts)[:-1]) <= self.budgets[items]

    def suspects(
        self, joined_text: str, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate items that pass both filters, and their implied start offsets."""

        def flush_candidates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            items, starts = np.unique(np.hstack(pending), axis=1)
            n_sections = (
                self.section_bounds[items + 1] - self.section_bounds[items]
            ).sum()
            for batch in np.array_split(
                np.argsort(self.budgets[items]),
                min(len(items), 1 + n_sections // _HITS_PER_BATCH),
            ):
                batch = batch[self.could_occur(codes, items[batch], starts[batch])]
                yield items[batch], starts[batch]
            pending.clear()

        pending = []
        for sections, starts in self.hits(joined_text):
            distances = self.section_distances(
                codes, sections, starts, _SECTION_PIECES - 1
            )
            if (passed := distances <= self.section_budget[sections]).any():
                pending.append(
                    np.array(
                        [self.item_of[sections], starts - self.section_start[sections]]
                    )[:, passed]
                )
            if sum(candidates.shape[1] for candidates in pending) > _HITS_PER_BATCH:
                yield from flush_candidates()
        if pending:
            yield from flush_candidates()

    def leaks(
        self, joined_text: str, codes: np.ndarray, bounds: np.ndarray
    ) -> list[set[tuple[int | None, int]]]:
        """Return the ID and edit distance of every matching item for each normalized text."""
        # Bucket each item's candidate start offsets by its length, so nearby hits share one comparison.
        bucket_sizes = np.array([len(pattern) for pattern in self.patterns])
        candidates = set()
        for items, starts in self.suspects(joined_text, codes):
            candidates.update(
                zip(
                    items.tolist(),
                    (starts // bucket_sizes[items]).tolist(),
                    strict=True,
                )
            )

        distances = [{} for _ in bounds[1:]]
        for item, bucket in candidates:
            pattern, max_edits = self.patterns[item], self.budgets[item]
            start = max(0, bucket * len(pattern) - max_edits)
            stop = min(len(joined_text), (bucket + 2) * len(pattern) + max_edits)
            for text_idx in range(
                bounds.searchsorted(start, "right") - 1, bounds.searchsorted(stop)
            ):
                if min_distance := distances[text_idx].get(pattern, max_edits + 1):
                    window = joined_text[
                        max(start, bounds[text_idx]) : min(stop, bounds[text_idx + 1])
                    ]
                    if (
                        distance := edit_distance_within(pattern, window)
                    ) < min_distance:
                        distances[text_idx][pattern] = distance
        return [
            {
                (item, matches[pattern])
                for pattern in matches
                for item in self.item_ids[pattern]
            }
            for matches in distances
        ]


def _leaks_column(
    shard_loaders: list[Callable[[], pa.Table]], error_rate: float
) -> Column:
    def find_leaks(text_slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = None
        for batch in batched(
            map(_normalize_texts, text_slices),
            _SLICES_PER_BATCH if len(shard_loaders) > 1 else 1,
        ):
            batch_leaks = [[set() for _ in bounds[1:]] for *_, bounds in batch]
            for load_shard in shard_loaders:
                if matcher is None or len(shard_loaders) > 1:
                    matcher = _BenchmarkMatcher(load_shard(), error_rate)
                for texts, slice_leaks in zip(batch, batch_leaks, strict=True):
                    slice_leaks[:] = map(set.union, slice_leaks, matcher.leaks(*texts))
            yield from (
                pa.array(map(list, leaks), _LEAKS_TYPE) for leaks in batch_leaks
            )

    return F.sort_array(
        map_texts(find_leaks, "array<struct<item_id: bigint, distance: int>>")
    )


def _read_shard(location: str) -> pa.Table:
    filesystem, folder = resolve_filesystem(location)
    return parquet.read_table(folder, filesystem=filesystem)


def _make_shard_loaders(
    benchmark: DataFrame, shard_chars: int
) -> list[Callable[[], pa.Table]]:
    """Return a loader per benchmark shard. A single shard is serialized with the task; several use shared storage."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    if (n_shards := estimate_block_count(items, shard_chars)) == 1:
        return [partial(pa.table, items.toArrow())]
    spark = benchmark.sparkSession
    folder = f"{create_scratch_folder(benchmark.sparkSession, 'benchmark')}/items"
    sharded_df = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), n_shards)
    ).repartition("shard")
    sharded_df.write.parquet(folder, partitionBy="shard")
    return [
        partial(_read_shard, location)
        for location in glob_paths(spark, f"{folder}/shard=*")
    ]


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    shard_chars: int = 2_000_000,
    into: str = "leaks",
) -> DataFrame:
    """Add `leaks`: the `item_id` and minimum edit `distance` of each benchmark item in the text, sorted by `item_id`.

    An item of n characters matches with up to floor(`error_rate` * n) edits. Starting or ending mid-word counts as one
    edit, except in scripts without spaces. Every item containing a letter or digit is searched, regardless of length,
    and duplicate items count once. Returns one row per row of `docs`, including duplicates, so empty input gives empty
    output. Null or empty text, or an empty benchmark, produces no leaks. Long texts are searched in full, using memory
    proportional to their length.

    The corpus is scanned once with no shuffle. Each task holds about `shard_chars` characters of items at a time.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    return docs.withColumn(
        into, _leaks_column(_make_shard_loaders(benchmark, shard_chars), error_rate)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows in which `with_leaks` finds a benchmark item, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, benchmark, error_rate, into=leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )

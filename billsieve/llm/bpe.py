"""Byte-pair encoding (BPE) and decoding, using a segment tree over the merge ranks of adjacent pairs.

Each leaf of a word's tree stores `rank * width + position` for the pair starting at that position, and each internal
node stores the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge
updates three leaves and their ancestors, so encoding a word of n bytes takes O(n log n) time.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.llm.batches import map_texts, offsets, concat_ranges
from billsieve.llm.corpus import with_struct_fields
from billsieve.llm.vocabulary import (
    IDS_TYPE,
    SLICE_BYTES,
    Encoder,
    Vocabulary,
    make_text_encoder,
    utf8_bytes,
)

_PAD_ID = -1
_LEAVES_PER_BATCH = 2**17
# Minimum number of words of the same width for which vectorized merging is faster.
_LOCKSTEP_WORDS = 16


class _Merger:
    """Applies BPE merges to words stored as rows of token IDs, padded to a power of two with at least one pad ID."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, self.merged = vocabulary.merges.T
        self.byte_ids = vocabulary.byte_ids
        self.pairs = pd.Index(left << 32 | right)
        self.rank_of = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
        self.no_rank = len(self.pairs)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(indices < 0, self.no_rank, indices)

    def trees(self, words: np.ndarray) -> np.ndarray:
        """Build one segment tree per row, with the root at index 1 and the children of node i at 2i and 2i + 1."""
        width = words.shape[1]
        trees = np.empty((len(words), 2 * width), np.int64)
        trees[:, width:] = self.ranks(
            words, np.roll(words, -1, axis=1)
        ) * width + np.arange(width)
        while (width := width // 2) > 0:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        return trees

    def merge_one(self, word: list[int], tree: list[int]) -> list[int]:
        """Merge pairs in one word until no merge applies. Each merge replaces the right token with padding."""
        width = len(word)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]
        while tree[1] < self.no_rank * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            word[pos], word[right_pos] = int(self.merged[rank]), _PAD_ID
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[right_pos]] = pos
            for leaf in (prev_pos[pos], pos, right_pos):
                node = width + leaf
                tree[node] = (
                    self.rank_of.get(
                        word[leaf] << 32 | word[next_pos[leaf]], self.no_rank
                    )
                    * width
                    + leaf
                )
                while (node := node // 2) and tree[node] != (
                    min_child := min(tree[2 * node], tree[2 * node + 1])
                ):
                    tree[node] = min_child
        return word

    def merge_in_step(self, words: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Vectorized `merge_one`: each iteration applies the next merge to every unfinished word."""
        n_words, width = words.shape
        ids, nodes = words.ravel(), trees.ravel()
        positions = np.arange(n_words * width).reshape(n_words, width)
        next_pos = np.roll(positions, -1, axis=1).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()
        starts = positions[:, 0]
        while (starts := starts[nodes[2 * starts + 1] < self.no_rank * width]).size:
            tree_offsets = 2 * starts
            rank, pos = np.divmod(nodes[tree_offsets + 1], width)
            pos += starts
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = self.merged[rank], _PAD_ID
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[right_pos]] = pos
            changed = np.stack([prev_pos[pos], pos, right_pos])
            leaves = changed - starts
            node = width + leaves
            nodes[tree_offsets + node] = (
                self.ranks(ids[changed], ids[next_pos[changed]]) * width + leaves
            )
            for _ in range(width.bit_length() - 1):
                left = tree_offsets + (node & ~1)
                node >>= 1
                nodes[tree_offsets + node] = np.minimum(
                    nodes.take(left), nodes.take(left + 1)
                )
        return ids.reshape(n_words, width)

    def merge(self, words: np.ndarray) -> pa.ListArray:
        trees = self.trees(words)
        if len(words) >= _LOCKSTEP_WORDS:
            words = self.merge_in_step(words, trees)
        else:
            words = np.array(list(map(self.merge_one, words.tolist(), trees.tolist())))
        return pa.ListArray.from_arrays(
            offsets((words != _PAD_ID).sum(axis=1)),
            words[words != _PAD_ID].astype(np.int32),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, batching words by tree width."""
        data, starts = utf8_bytes(words)
        ids = self.byte_ids[data]
        lengths = np.diff(starts)
        widths = 2 ** np.frexp(lengths)[1]
        processed_rows = [np.empty(0, int)]
        encoded = [pa.array([], IDS_TYPE)]
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, _LEAVES_PER_BATCH // width)
            for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                padded = np.full((len(rows), width), _PAD_ID)
                padded[np.arange(width) < lengths[rows, None]] = ids[
                    concat_ranges(starts[rows], lengths[rows])
                ]
                processed_rows.append(rows)
                encoded.append(self.merge(padded))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(processed_rows))
        )


def make_tree_encoder(vocabulary: Vocabulary) -> Encoder:
    """Create an encoder that maps texts to token IDs, for use within a single task."""
    return make_text_encoder(vocabulary, _Merger(vocabulary).encode_words)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token IDs of each text. Null or empty text produces no tokens.

    Returns one row per input row, including duplicates, so empty input gives empty output. Long texts are encoded
    in full, using memory proportional to their length.
    """

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(make_tree_encoder(vocabulary), batches)

    return docs.withColumn("ids", map_texts(encode_texts, "array<int>", SLICE_BYTES))


def decode(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including added tokens. Null decodes to an empty string."""

    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return sequences.withColumn("decoded", F.arrow_udf(decode_ids, "string")("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode` in a single Python UDF."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(make_tree_encoder(vocabulary), batches):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    result_col = map_texts(
        encode_and_decode, "ids array<int>, decoded string", SLICE_BYTES
    )
    return with_struct_fields(docs, result_col, "ids", "decoded")

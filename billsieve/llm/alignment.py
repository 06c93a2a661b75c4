"""Align the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B) over a corpus.

Token boundaries shared by both tokenizers split a text into groups. A link is an A token and a B token whose byte
ranges overlap. Most groups are regular: one token on each side, with identical bytes. These are detected with a lookup
array that maps each A id to the B id with the same bytes, and each task counts them in a dense vector the size of A's
vocabulary. Only the links of irregular groups are counted by pair and shuffled.

Neither tokenizer merges a word with the following space, so a task aligns each distinct word once and weights it by
its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from billsieve.functions.sql import aliased_columns
from billsieve.llm.batches import (
    SPACE,
    map_texts,
    offsets,
    lookup_indices,
    configure_arrow_batch_size,
    iter_slices,
    sanitized_text,
)
from billsieve.llm.corpus import stored
from billsieve.llm.token_files import make_library_encoder
from billsieve.llm.vocabulary import (
    IDS_TYPE,
    SLICE_BYTES,
    CachedEncoder,
    Vocabulary,
    split_at_offsets,
    utf8_bytes,
)
from billsieve.operators.skew import prevent_broadcast, adaptive_skew_join

MAX_PAIRS = 2_000_000

_PIECE_SPACE = "▁"
_PAIRS_PER_TASK = 2**21
_WORDS_AT_ONCE = 2**15
_LINK_COUNTS_SCHEMA = pa.schema(
    {"pair": pa.int64(), "count": pa.int64(), "vector": pa.list_(pa.int64())}
)
_LINK_COUNTS_DDL = "pair long, count long, vector array<long>"
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Mask of the byte values that can end a UTF-8 whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of a `tokenizers` file (A) and a SentencePiece model that prepends a space to its input (B)."""

    definition: str
    vocabulary: Vocabulary
    model: bytes

    @classmethod
    def load(cls, bpe_path: str, sentencepiece_path: str) -> "TokenizerPair":
        """Load both tokenizer files. Special token strings are treated as plain text."""
        vocabulary = replace(Vocabulary.load(bpe_path), added={})
        pair = cls(
            Path(bpe_path).read_text(encoding="utf-8"),
            vocabulary,
            Path(sentencepiece_path).read_bytes(),
        )
        if any(b" " in piece.lstrip(b" ") for piece in pair.pieces.to_pylist()):
            raise ValueError(f"{sentencepiece_path} has pieces that span several words")
        return pair

    @cached_property
    def pieces(self) -> pa.BinaryArray:
        """The bytes of each B token, indexed by id."""
        model = SentencePieceProcessor(model_proto=self.model)

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )

        return pa.array(map(id_to_bytes, range(len(model))), pa.binary())

    @cached_property
    def identity(self) -> np.ndarray:
        """Map each A id to the B id with the same bytes, or -1. Pieces take precedence over byte-fallback tokens."""
        b_id_by_bytes = {
            piece: token_id for token_id, piece in enumerate(self.pieces.to_pylist())
        }
        return np.array(
            [
                b_id_by_bytes.get(token, -1)
                for token in self.vocabulary.tokens.to_pylist()
            ]
        )


class _Side(NamedTuple):
    """One tokenizer's encoding of a word sequence: token ids, their end offsets and each word's first token index."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids_per_word: pa.ListArray, tokens: pa.BinaryArray) -> "_Side":
        ids = ids_per_word.flatten().to_numpy().astype(np.int64)
        end_offsets = np.cumsum(
            pc.binary_length(tokens).to_numpy()[ids], dtype=np.int64
        )
        return cls(ids, end_offsets, offsets(ids_per_word.value_lengths().to_numpy()))

    def written(self, last_token_indices: np.ndarray) -> pa.StringArray:
        """Format each group as comma-separated token ids, given the index of its last token."""
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.r_[0, last_token_indices + 1], pa.array(self.ids).cast(pa.string())
            ),
            ",",
        )


class _AlignedBatch:
    """A batch of texts as dictionary-encoded words, with the groups and links of each distinct word."""

    def __init__(
        self,
        uses: np.ndarray,
        text_bounds: np.ndarray,
        a: _Side,
        b: _Side,
        a_to_b: np.ndarray,
    ):
        self.uses = uses
        self.text_bounds = text_bounds
        self.a = a
        self.b = b
        b_indices = lookup_indices(b.ends, a.ends)
        self.a_closes = np.flatnonzero(b_indices >= 0)
        self.b_closes = b_indices[self.a_closes]
        # Two tokens with the same end offset and bytes also share a start offset, so they form a complete group.
        is_regular = a_to_b[a.ids[self.a_closes]] == b.ids[self.b_closes]
        self.regular = self.a_closes[is_regular]

        # In irregular groups, each distinct token end offset ends exactly one link.
        link_ends = np.sort(
            np.concatenate(
                [np.delete(a.ends, self.regular), np.delete(b.ends, self.b_closes)]
            )
        )
        self.irregular = np.searchsorted(a.ends, link_ends)
        self.pairs = (
            a.ids[self.irregular] << 32 | b.ids[np.searchsorted(b.ends, link_ends)]
        )

    def occurrences(self) -> np.ndarray:
        """Return the occurrence count in this batch for each A token of the distinct words."""
        return np.repeat(
            np.bincount(self.uses, minlength=len(self.a.bounds) - 1),
            np.diff(self.a.bounds),
        )

    def per_word(
        self, tokens: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count `tokens` (sorted A token indices) per word, or sum their `values` if given."""
        bounds = np.searchsorted(tokens, self.a.bounds)
        return np.diff(bounds if values is None else offsets(values)[bounds])

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values over each text."""
        return np.diff(offsets(word_values[self.uses])[self.text_bounds])

    def groups(self) -> pa.StringArray:
        """Format each text's groups as `a1,a2|b1;a3|b2,b3`."""
        groups = pc.binary_join_element_wise(
            self.a.written(self.a_closes), self.b.written(self.b_closes), "|"
        )
        word_groups = pc.binary_join(
            pa.ListArray.from_arrays(offsets(self.per_word(self.a_closes)), groups), ";"
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(self.text_bounds, word_groups.take(self.uses)), ";"
        )

    def listed(self, tokens: np.ndarray, values: np.ndarray) -> pa.ListArray:
        """Collect the values for all occurrences of `tokens` (sorted A token indices) into one list per text."""
        word_values = pa.ListArray.from_arrays(
            offsets(self.per_word(tokens)), values
        ).take(self.uses)
        return pa.ListArray.from_arrays(
            word_values.offsets.take(self.text_bounds), word_values.values
        )


class _Aligner:
    """Per-task aligner that encodes texts with both tokenizers."""

    def __init__(self, pair: TokenizerPair):
        model = SentencePieceProcessor(model_proto=pair.model)

        def encode_pieces(words: pa.Array) -> pa.ListArray:
            stripped = pc.utf8_slice_codeunits(words, 1)
            chunks = (
                stripped[start : start + _WORDS_AT_ONCE]
                for start in range(0, len(stripped) + 1, _WORDS_AT_ONCE)
            )
            return pa.concat_arrays(
                [
                    pa.array(model.encode(chunk.to_pylist(), num_threads=1), IDS_TYPE)
                    for chunk in chunks
                ]
            )

        self.pair = pair
        self.encode_a = make_library_encoder(pair.definition, pair.vocabulary)
        self.encode_b = CachedEncoder(encode_pieces, {})

    def __call__(self, texts: pa.Array) -> _AlignedBatch:
        data, byte_bounds = utf8_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[byte_bounds] = True
        space_offsets = np.flatnonzero(data == SPACE)
        is_boundary[
            space_offsets[
                ~_IS_WHITESPACE_LAST_BYTE[data[space_offsets - 1]]
                & ~is_boundary[space_offsets + 1]
            ]
        ] = True
        word_bounds = np.flatnonzero(is_boundary)
        dict_encoded = split_at_offsets(data, word_bounds).dictionary_encode()
        text_bounds = np.searchsorted(word_bounds, byte_bounds)
        words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()

        single_word_lists = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
        encodings = [
            (self.encode_a(words), self.pair.vocabulary.tokens),
            (self.encode_b(single_word_lists), self.pair.pieces),
        ]
        word_round_trips = np.ones(len(words), bool)
        for ids, tokens in encodings:
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b""
            )
            word_round_trips &= pc.equal(decoded, words.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        if not word_round_trips.all():
            lengths = np.diff(text_bounds)
            text_round_trips = np.logical_and.reduceat(
                word_round_trips[word_indices], text_bounds[:-1]
            )
            word_indices = offsets(word_round_trips)[
                word_indices[np.repeat(text_round_trips, lengths)]
            ]
            text_bounds = offsets(lengths * text_round_trips)
        a, b = (
            _Side.of(ids.filter(word_round_trips), tokens) for ids, tokens in encodings
        )
        return _AlignedBatch(word_indices, text_bounds, a, b, self.pair.identity)


def _sum_counts(parts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(parts)
        .group_by("pair", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([[None], [None], [vector]], _LINK_COUNTS_SCHEMA)


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(
        batch["vector"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    if np.ndim(total):
        yield _vector_to_batch(total)


def count_links(docs_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one row per linked (`a_id`, `b_id`) with its link `count` and whether that is the highest for the B id.

    The result is materialized and has at most one row per possible token pair. See `align` for edge cases.
    """
    spark = docs_df.sparkSession
    broadcast_tokenizers = spark.sparkContext.broadcast(pair)

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aligner = None
        a_to_b = broadcast_tokenizers.value.identity
        buffered_counts = []
        dense_counts = np.zeros(len(a_to_b), np.int64)

        def flush() -> list[pa.RecordBatch]:
            sums = _sum_counts(buffered_counts)
            buffered_counts.clear()
            return sums.append_column(
                "vector", pa.nulls(len(sums), _LINK_COUNTS_SCHEMA.field("vector").type)
            ).to_batches()

        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], SLICE_BYTES)
        ):
            aligner = aligner or _Aligner(broadcast_tokenizers.value)
            aligned = aligner(texts)
            occurrences = aligned.occurrences()
            # Tokens with identical bytes can also overlap partially. Count those links in the dense vector too.
            is_identical = a_to_b[aligned.pairs >> 32] == aligned.pairs & 2**32 - 1
            identical_indices = np.concatenate(
                [aligned.regular, aligned.irregular[is_identical]]
            )
            np.add.at(
                dense_counts,
                aligned.a.ids[identical_indices],
                occurrences[identical_indices],
            )
            buffered_counts.append(
                pa.table(
                    {"pair": aligned.pairs, "count": occurrences[aligned.irregular]}
                ).filter(~is_identical)
            )
            if sum(map(len, buffered_counts)) > _PAIRS_PER_TASK:
                yield from flush()
        if buffered_counts:
            yield from flush()
        if aligner:
            yield _vector_to_batch(dense_counts)

    configure_arrow_batch_size(spark)
    partial_counts_df = stored(
        docs_df.select(sanitized_text().alias("text")).mapInArrow(
            count_partition_links, _LINK_COUNTS_DDL
        )
    )
    irregular_df = (
        partial_counts_df.filter("pair IS NOT NULL")
        .groupBy("pair")
        .agg(*aliased_columns(count="sum(count)"))
    )

    def vectors_to_pair_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for total in _sum_vectors(batches):
            counts = total["vector"].flatten().to_numpy()
            a_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "pair": a_ids << 32 | broadcast_tokenizers.value.identity[a_ids],
                    "count": counts[a_ids],
                }
            )

    # Sum the vectors in two stages, so the final task receives one per core regardless of the input partition count.
    vectors_df = partial_counts_df.filter("pair IS NULL").repartition(
        spark.sparkContext.defaultParallelism
    )
    vectors_df = vectors_df.mapInArrow(_sum_vectors, _LINK_COUNTS_DDL).repartition(1)
    counts_df = irregular_df.union(
        vectors_df.mapInArrow(vectors_to_pair_counts, "pair long, count long")
    )
    counts_df = counts_df.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", f"int(pair & {2**32 - 1}) AS b_id", "count"
    )
    return stored(
        counts_df.select(
            "*", *aliased_columns(is_best="count = max(count) OVER (PARTITION BY b_id)")
        )
    )


def _summarize_alignment(
    aligned: _AlignedBatch,
    a_to_b: np.ndarray,
    known_pairs: np.ndarray,
    scores: np.ndarray,
) -> pa.StructArray:
    """Return each text's metrics, groups and `unknown` link pairs (those missing from the sorted `known_pairs`).

    `scores` has two rows, the `is_best` flag and the count of each pair, both ending in a zero sentinel.
    """
    pair_index_by_a_id = lookup_indices(
        known_pairs, np.arange(len(a_to_b)) << 32 | a_to_b
    )
    regular_ids = aligned.a.ids[aligned.regular]
    tokens = np.concatenate([aligned.regular, aligned.irregular])
    order = np.argsort(tokens, kind="stable")
    tokens, link_pairs = (
        tokens[order],
        np.concatenate([regular_ids << 32 | a_to_b[regular_ids], aligned.pairs])[order],
    )
    pair_indices = np.concatenate(
        [pair_index_by_a_id[regular_ids], lookup_indices(known_pairs, aligned.pairs)]
    )[order]

    word_metrics = [
        np.diff(aligned.a.bounds),
        np.diff(aligned.b.bounds),
        *map(aligned.per_word, (aligned.a_closes, tokens)),
    ]
    word_metrics += [
        aligned.per_word(tokens, values[pair_indices]) for values in scores
    ]
    unknown_pairs = aligned.listed(
        tokens[pair_indices < 0], link_pairs[pair_indices < 0]
    )
    columns = [*map(aligned.per_text, word_metrics), aligned.groups(), unknown_pairs]
    return pa.StructArray.from_arrays(columns, [*_METRIC_COLUMNS, "groups", "unknown"])


def align(
    docs_df: DataFrame,
    pair: TokenizerPair,
    links_df: DataFrame | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return one row per input row with `doc_id`, `groups` (formatted as `a1,a2|b1;a3|b2,b3`) and these metrics.

    - `n_a`, `n_b`, `n_groups`, `n_links`: the number of A tokens, B tokens, groups and links
    - `n_best`: the number of links whose pair is the most frequent for its B id, including ties
    - `count_sum`: the sum of the pair counts over the document's links

    A encodes the text with a space prepended; B adds that space itself. Counts come from `links_df`, which defaults to
    `count_links` of `docs_df`, and missing pairs count as zero. At most `max_pairs` of the most frequent pairs are
    broadcast. Rarer pairs are looked up with a join, which gives the same result.

    Null texts, empty texts and texts that do not round-trip byte for byte through both tokenizers have no tokens, so
    they get zero metrics and empty groups. Long texts are not truncated and use memory proportional to their length.
    Duplicate rows are preserved and counted again. Other columns are ignored, and empty input returns no rows.
    """
    links_df = count_links(docs_df, pair) if links_df is None else links_df
    links_df = links_df.selectExpr(
        "shiftleft(bigint(a_id), 32) | b_id AS pair",
        "bigint(is_best) AS is_best",
        "count",
    )
    num_pairs, num_links = links_df.selectExpr("count(*)", "sum(count)").first()
    is_frequent = (
        "true" if num_pairs <= max_pairs else f"count > {num_links // max_pairs}"
    )
    frequent_pairs = links_df.filter(is_frequent).toArrow().sort_by("pair")
    scores = np.array(
        [np.append(frequent_pairs[name].to_numpy(), 0) for name in ("is_best", "count")]
    )
    broadcast_data = docs_df.sparkSession.sparkContext.broadcast(
        (pair, frequent_pairs["pair"].to_numpy(), scores)
    )

    def align_texts(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (tokenizers, *lookup_table), aligner = broadcast_data.value, None
        for texts in parts:
            aligner = aligner or _Aligner(tokenizers)
            yield _summarize_alignment(
                aligner(texts), tokenizers.identity, *lookup_table
            )

    return_type = ", ".join(
        [
            *(f"{name} long" for name in _METRIC_COLUMNS),
            "groups string, unknown array<long>",
        ]
    )
    alignment_col = map_texts(align_texts, return_type, SLICE_BYTES)
    aligned_df = docs_df.select("doc_id", alignment_col.alias("found")).select(
        "doc_id", "found.*"
    )
    if num_pairs <= max_pairs:
        return aligned_df.drop("unknown")

    aligned_df = stored(aligned_df.withColumn("row", F.monotonically_increasing_id()))
    unknown_df = (
        aligned_df.selectExpr("row", "explode(unknown) AS pair")
        .groupBy("row", "pair")
        .agg(*aliased_columns(uses="count(*)"))
    )
    rare_links_df = adaptive_skew_join(
        prevent_broadcast(unknown_df), links_df.filter(f"NOT {is_frequent}"), ["pair"]
    )
    rare_totals_df = rare_links_df.groupBy("row").agg(
        *aliased_columns(rest_best="sum(uses * is_best)", rest_sum="sum(uses * count)")
    )
    totals = {
        "n_best": F.expr("n_best + nvl(rest_best, 0)"),
        "count_sum": F.expr("count_sum + nvl(rest_sum, 0)"),
    }
    return (
        aligned_df.join(rare_totals_df, "row", "left")
        .withColumns(totals)
        .select("doc_id", *_METRIC_COLUMNS, "groups")
    )

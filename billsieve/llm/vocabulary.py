"""Byte-level BPE vocabularies and cached encoding of distinct text segments."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from billsieve.llm.batches import offsets

IDS_TYPE = pa.list_(pa.int32())
SLICE_BYTES = 2**22

Encoder = Callable[[pa.Array], pa.ListArray]

_ASCII_SPACE = b"\t\n\v\f\r "
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_ASCII_WORD = (ascii_letters + digits).encode()
_SINGLE_WORD_PATTERN = r"^ ?\p{L}+$"
_MEMO_BYTES = 2**25


def unicode_to_bytes() -> dict[str, int]:
    """Map each vocabulary character to the byte it represents. Unprintable bytes use characters from U+0100 upwards."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in tokenizer["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported += [
            token["content"].isalpha(),
            any(map(str.isspace, token["content"])),
        ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    data = np.frombuffer(
        b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8
    )
    return data, offsets(pc.binary_length(texts).to_numpy())


def split_at_offsets(data: np.ndarray, split_offsets: np.ndarray) -> pa.StringArray:
    """Split UTF-8 bytes into the strings between consecutive `split_offsets`."""
    return pa.StringArray.from_buffers(
        len(split_offsets) - 1,
        pa.py_buffer(split_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )


def _byte_mask(chosen: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chosen))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token's bytes, each byte's token id, and (left, right, merged) id rows in rank order."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = tokenizer["model"]["vocab"]
        char_to_byte = unicode_to_bytes()
        added_tokens = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        )
        return cls(
            tokens=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            byte_ids=np.array([ids[char] for char in char_to_byte]),
            merges=np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                int,
            ).reshape(-1, 3),
            added=added_tokens,
        )

    def stretches(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into segments, mostly single words, that can be encoded separately with the same result.

        Splits occur only at boundaries that no token spans: before the last whitespace character preceding a word,
        after that character unless it is a plain space, and between a letter or digit and a punctuation mark.
        """
        data, text_offsets = utf8_bytes(texts)
        added_tokens = [token.encode() for token in self.added]
        is_word_start = ~_byte_mask(
            _ASCII_SPACE
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in added_tokens)
        )
        is_punct = _byte_mask(b"!,.") & ~_byte_mask(b"".join(added_tokens))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        candidates = np.flatnonzero(data[:-1] <= ord("."))
        space_idx = candidates[_byte_mask(_ASCII_SPACE).take(data[candidates])]
        punct_idx = candidates[is_punct.take(data[candidates])]
        space_idx = space_idx[
            is_word_start.take(data[space_idx + 1]) & ~is_boundary[space_idx + 1]
        ]
        is_boundary[space_idx] = is_boundary[
            space_idx[data[space_idx] != ord(" ")] + 1
        ] = True
        is_boundary[punct_idx[_byte_mask(_ASCII_WORD).take(data[punct_idx - 1])]] = True
        split_offsets = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(split_offsets, text_offsets),
            split_at_offsets(data, split_offsets),
        )

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        token_bytes = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        ).fill_null(b"")
        sequence_offsets = offsets(sequences.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(sequence_offsets, token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class CachedEncoder:
    """Encodes lists of strings using a size-bounded cache, calling `encode` only for cache misses."""

    def __init__(self, encode: Encoder, pinned_tokens: dict[str, int]):
        self._encode = encode
        self._fixed = pa.array(list(pinned_tokens), pa.string()), pa.array(
            [[token_id] for token_id in pinned_tokens.values()], IDS_TYPE
        )
        self._strings, self._ids = self._fixed

    def __call__(self, string_lists: pa.ListArray) -> pa.ListArray:
        if self._strings.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._strings, self._ids = self._fixed
        dict_array = string_lists.values.dictionary_encode()
        dict_idx = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_array.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        cache_misses = dict_array.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._strings) + np.arange(len(cache_misses))
        self._strings = pa.concat_arrays([self._strings, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        ids = self._ids.take(cache_idx).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(string_lists.offsets), ids.values
        )


def make_text_encoder(vocabulary: Vocabulary, encode_words: Encoder) -> Encoder:
    """Build a per-task text encoder from `encode_words`, which applies BPE merges within single words.

    Added tokens are matched at any position. Segments that are not clearly a single word are pre-tokenized by the
    `tokenizers` library, whose Unicode version determines which newer characters count as letters.
    """
    added_pattern = (
        "|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        or "(?!)"
    )
    split_added = re.compile(f"({added_pattern})").split
    split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def pre_tokenize(segment: str) -> Iterator[str]:
        for part in split_added(segment):
            yield from (
                [part]
                if part in vocabulary.added
                else (part[start:end] for _, (start, end) in split_words(part))
            )

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        needs_split = ~pc.match_substring_regex(
            segments, _SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = pa.array(
            [
                list(pre_tokenize(segment))
                for segment in segments.filter(needs_split).to_pylist()
            ],
            pa.list_(pa.string()),
        )
        ids = pa.concat_arrays(
            [encode_words(segments.filter(~needs_split)), word_encoder(words)]
        )
        return ids.take(
            np.where(
                needs_split,
                np.count_nonzero(~needs_split) + np.cumsum(needs_split),
                np.cumsum(~needs_split),
            )
            - 1
        )

    word_encoder = CachedEncoder(encode_words, vocabulary.added)
    segment_encoder = CachedEncoder(encode_segments, {})
    return lambda texts: segment_encoder(vocabulary.stretches(texts))

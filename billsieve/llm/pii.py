"""PII detection: regexes for known formats, and a skip-chain conditional random field (CRF) for the rest.

The CRF (Sutton and McCallum, 2004) has a node for each token that is capitalised, contains a digit, is part of an
e-mail address, or follows a cue such as "my name is". Other tokens, and consecutively repeated words, are fixed as
non-entities and serve as context. Chain edges connect adjacent tokens. Skip edges connect repeated and similar tokens
of any length anywhere in a document, and all edges of one type share their potentials. Loopy belief propagation then
spreads labels from unambiguous mentions, such as "Dr. Okafor" or okafor@example.org, to ambiguous ones.
"""

import unicodedata
from collections.abc import Iterator
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.llm.batches import (
    HASH_FACTOR,
    to_code_points,
    map_texts,
    offsets,
    lookup_indices,
    concat_ranges,
    translate,
    sanitized_text,
)
from billsieve.llm.corpus import deterministic_sample
from billsieve.llm.crf import CrfModel, Graph, train
from billsieve.llm.pii_examples import (
    COMMON_WORDS,
    GIVEN_NAMES,
    NAME_CUES,
    TITLES,
    Example,
    Span,
    invent_example,
)
from billsieve.llm.spans import SPANS_TYPE, redact
from billsieve.storage import materialize

KNOWN_KINDS = ("email", "ip", "card", "phone")
# Maps each CRF label to the span kind it produces.
TAGGED_KINDS = {
    "none": None,
    "name": "name",
    "phone": "local_phone",
    "address": "address",
    "id": "id_number",
}

# Known PII formats. The lookbehinds do not affect matches; they avoid retrying at every position of a long run.
EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP_ADDRESS_PATTERN = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_KIND_ORDER = {kind: i for i, kind in enumerate([*KNOWN_KINDS, *TAGGED_KINDS.values()])}
_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)
_LOWER, _UPPER, _DIGIT = 1, 2, 4
# Surrounds every text, so that a context window of three tokens on either side never crosses into another text.
_TEXT_PADDING = "\n\nx\nx\nx\n\n"
# Link a mention to the next and to more distant occurrences of its word, so evidence propagates in few iterations.
_SKIP_STRIDES = (1, 4, 16, 64)
_MAX_CHAIN_GAP = 2
# Matches a corpus line, or a chunk of a long line, split at a word boundary where possible.
_BACKGROUND_PATTERN = r"\S.{0,399}(?!\S)|\S{400}"


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(candidate: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in candidate.split("."))
    )


def _is_card_number(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the spans of e-mail addresses, IP addresses, card numbers and international phone numbers in `text`."""
    spans = (
        [(*match.span(), "email") for match in EMAIL_PATTERN.finditer(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        spans += [
            (*match.span(), "ip")
            for match in IP_ADDRESS_PATTERN.finditer(text)
            if _is_ip_address(match[0])
        ]
        spans += [
            (*match.span(), "card")
            for match in CARD_PATTERN.finditer(text)
            if _is_card_number(match[0])
        ]
        spans += [
            (*match.span(), "phone")
            for match in PHONE_PATTERN.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ]
    return spans


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    return {"Lu": _UPPER, "Lt": _UPPER, "Nd": _DIGIT}.get(
        category, _LOWER if category[0] in "LM" else 0
    )


def _hash_columns(*columns: np.ndarray | int) -> np.ndarray:
    """Combine numeric columns into one hash per row."""
    hashes = np.ones(1, np.uint64)
    for column in columns:
        hashes = (hashes ^ hashes >> 29) * HASH_FACTOR + np.asarray(column).astype(
            np.uint64
        )
    return hashes


@cache
def _hash_words(*words: str) -> np.ndarray:
    """Return the sorted token hashes of the given lowercase words."""
    encoded_words = (to_code_points(word).astype(np.uint64) for word in words)
    return np.sort(
        [
            np.cumprod(np.full(len(code_points), HASH_FACTOR)) @ code_points
            for code_points in encoded_words
        ]
    )


class _Tokens:
    """The alphanumeric tokens of a batch of texts, and the CRF graph over the entity candidates among them."""

    def __init__(self, texts: list[str], pattern_spans: list[list[Span]]):
        self.text_starts = offsets(
            [len(text) + len(_TEXT_PADDING) for text in texts]
        ) + len(_TEXT_PADDING)
        self.points = to_code_points(_TEXT_PADDING.join(["", *texts, ""]))
        char_classes = translate(self.points, _character_class).astype(np.uint8)
        self.starts, self.ends = (
            (np.flatnonzero(np.diff(char_classes > 0)) + 1).reshape(-1, 2).T
        )
        class_flags = np.bitwise_or.reduceat(char_classes, self.starts)
        self.shapes = class_flags << 3 | char_classes[self.starts]
        self.has_digit = class_flags & _DIGIT > 0
        self.words, self.stems = self._hashes(
            translate(self.points, lambda character: ord(character.lower()[0]))
        )

        local_part_spans = [
            [
                (start, text.index("@", start), kind)
                for start, _, kind in spans
                if kind == "email"
            ]
            for text, spans in zip(texts, pattern_spans, strict=True)
        ]
        self.in_mailbox = self.covering(local_part_spans, ["", "email"]) > 0
        self.known = self.covering(pattern_spans, ["", *KNOWN_KINDS])
        repeats_previous = (self.words == np.roll(self.words, 1)) & (
            self.starts - np.roll(self.ends, 1) == 1
        )
        is_repeated = repeats_previous | np.roll(repeats_previous, -1)
        self.is_given, self.is_everyday = self._is_one_of(
            *GIVEN_NAMES
        ), self._is_one_of(*COMMON_WORDS)
        self.is_title = self._is_one_of(*TITLES)
        self.text_of = np.searchsorted(self.text_starts, self.starts, "right") - 1
        is_name_candidate = (class_flags & _UPPER > 0) | self._opened(
            class_flags == _LOWER
        )
        self.is_node = (
            is_name_candidate & ~is_repeated | self.has_digit | self.in_mailbox
        )
        self.nodes = np.flatnonzero(self.is_node)

    def _is_one_of(self, *words: str) -> np.ndarray:
        return pc.is_in(self.words, pa.array(_hash_words(*words))).to_numpy(
            zero_copy_only=False
        )

    def _opened(self, is_lower: np.ndarray) -> np.ndarray:
        """Flag tokens whose word follows a name cue anywhere in the same text, directly or after one lowercase word."""
        cue_mask = self.is_title.copy()
        for cue in NAME_CUES:
            words = enumerate(reversed(cue.split()))
            cue_mask |= np.all(
                [
                    np.roll(self.words == _hash_words(word), shift)
                    for shift, word in words
                ],
                axis=0,
            )
        is_eligible = (
            is_lower & ~self.is_everyday & (self.points[self.starts - 1] == ord(" "))
        )
        cue_mask = np.roll(cue_mask, 1) & is_eligible
        follows_cue = cue_mask | np.roll(cue_mask, 1) & is_eligible
        text_word_keys = _hash_columns(self.text_of, self.words)
        return lookup_indices(np.sort(text_word_keys[follows_cue]), text_word_keys) >= 0

    def _hashes(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash each lowercased token, with and without its trailing "s"."""
        lengths = self.ends - self.starts
        bounds = offsets(lengths)
        char_positions = concat_ranges(np.zeros_like(lengths), lengths)
        terms = np.cumprod(np.full(lengths.max(), HASH_FACTOR)).take(char_positions)
        terms *= code_points.take(np.repeat(self.starts, lengths) + char_positions)
        words = np.add.reduceat(terms, bounds[:-1])
        return words, words - terms[bounds[1:] - 1] * (
            code_points[self.ends - 1] == ord("s")
        )

    def covering(self, spans: list[list[Span]], kinds: list[str]) -> np.ndarray:
        """Return, for each token, the index in `kinds` of the span containing its start, or 0 if there is none."""
        kind_ids = np.zeros(len(self.starts), np.uint8)
        for offset, text_spans in zip(self.text_starts, spans, strict=False):
            for start, end, kind in text_spans:
                kind_ids[
                    slice(*self.starts.searchsorted([offset + start, offset + end]))
                ] = kinds.index(kind)
        return kind_ids

    def _gap_before(self, tokens: np.ndarray) -> np.ndarray:
        return _hash_columns(
            self.points[self.ends[tokens - 1]], self.points[self.starts[tokens] - 1]
        )

    def features(self) -> np.ndarray:
        node = self.nodes
        word = self.words
        shape = self.shapes
        gap_before = self._gap_before(node)
        gap_after = self._gap_before(node + 1)
        digits = np.minimum(self.ends - self.starts, 12) * self.has_digit
        text_word_keys = _hash_columns(self.text_of, word)
        also_in_lower_case = (
            lookup_indices(np.sort(text_word_keys[~self.is_node]), text_word_keys[node])
            >= 0
        )
        token_type = _hash_columns(shape, self.is_given, self.is_everyday)
        templates = [
            (token_type[node],),
            (self.is_title[node - 1], self.is_everyday[node]),
            (token_type[node], token_type[node - 1], gap_before),
            (token_type[node], token_type[node + 1], gap_after),
            (
                digits[node] > 0,
                np.where(digits[node - 1], 0, word[node - 1]),
                gap_before,
            ),
            (word[node - 3], word[node - 2], word[node - 1]),
            (self.in_mailbox[node],),
            (shape[node], digits[node], self.known[node], self.in_mailbox[node]),
            (shape[node], also_in_lower_case),
            (shape[node], shape[node - 1], digits[node], digits[node - 1], gap_before),
            (shape[node], shape[node + 1], digits[node], digits[node + 1], gap_after),
            (np.where(digits[node], 0, word[node]),),
            *(
                (digits[node] > 0, np.where(digits[node + step], 0, word[node + step]))
                for step in (-1, 1)
            ),
            (digits[node] > 0, word[node - 2], word[node - 1]),
            (digits[node] > 0, word[node - 2], self.is_node[node - 1], gap_before),
            (digits[node] > 0, word[node + 2], self.is_node[node + 1], gap_after),
        ]
        return np.array(
            [
                _hash_columns(template_id, *columns)
                for template_id, columns in enumerate(templates)
            ]
        )

    def chained(self) -> np.ndarray:
        """Return whether each pair of consecutive nodes is adjacent and in the same line and clause."""
        end = self.ends[self.nodes[:-1]]
        start = self.starts[self.nodes[1:]]
        same_line = ~np.isin(self.points[end], to_code_points("\n;")) & (
            self.points[start - 1] != ord("\n")
        )
        return (np.diff(self.nodes) == 1) & (start - end <= _MAX_CHAIN_GAP) & same_line

    def skips(self, anchors: np.ndarray) -> np.ndarray:
        """Build skip edges between nodes with the same text and stem, for the stems of nodes flagged in `anchors`."""
        keys = _hash_columns(self.text_of[self.nodes], self.stems[self.nodes])
        linkable = np.flatnonzero(lookup_indices(np.sort(keys[anchors]), keys) >= 0)
        keys = keys[linkable]
        order = np.argsort(keys, kind="stable")
        keys, mentions = keys[order], linkable[order]
        mention_rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
        pairs = []
        for stride in _SKIP_STRIDES:
            sources = np.flatnonzero(
                (keys[:-stride] == keys[stride:])
                & (mention_rank[:-stride] % stride == 0)
            )
            pairs.append([mentions[sources], mentions[sources + stride]])
        return np.hstack(pairs)

    def edges(self, anchors: np.ndarray) -> list[np.ndarray]:
        """Return chain edges across spaces and across punctuation, then skip edges for equal and for similar tokens."""
        sources = np.flatnonzero(self.chained())
        chain_edges = np.array([sources, sources + 1])
        has_space = self.points[self.ends[self.nodes[sources]]] == ord(" ")
        skip_edges = self.skips(anchors)
        left, right = self.nodes[skip_edges]
        is_equal = (self.words[left] == self.words[right]) & (
            self.shapes[left] == self.shapes[right]
        )
        return [
            chain_edges[:, has_space],
            chain_edges[:, ~has_space],
            skip_edges[:, is_equal],
            skip_edges[:, ~is_equal],
        ]

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each chain of nodes with the same entity label, excluding regex matches."""
        labels = labels * (self.known[self.nodes] == 0)
        continues = np.zeros(len(labels) + 1, bool)
        continues[1:-1] = self.chained() & (labels[:-1] == labels[1:])
        first_nodes, last_nodes = (
            np.flatnonzero((labels > 0) & ~is_linked)
            for is_linked in (continues[:-1], continues[1:])
        )
        kinds = list(TAGGED_KINDS.values())
        for label, first, last in zip(
            labels[first_nodes],
            self.nodes[first_nodes],
            self.nodes[last_nodes],
            strict=True,
        ):
            offset = self.text_starts[self.text_of[first]]
            yield self.text_of[first], (
                int(self.starts[first] - offset),
                int(self.ends[last] - offset),
                kinds[label],
            )


def train_tagger(examples: list[Example]) -> CrfModel:
    """Train the CRF on texts annotated with `TAGGED_KINDS` labels. Words in an e-mail local part count as names."""
    texts = [text for text, _ in examples]
    tokens = _Tokens(texts, [find_pattern_spans(text) for text in texts])
    label_names = list(TAGGED_KINDS)
    labels = tokens.covering([spans for _, spans in examples], label_names)
    labels[tokens.in_mailbox & ~tokens.has_digit] = label_names.index("name")
    labels = labels[tokens.nodes]
    text_ids = tokens.text_of[tokens.nodes]
    # In every eighth text, add skip edges for all words so that the model also sees false-positive anchors.
    edges = tokens.edges((labels > 0) | (text_ids % 8 == 0))
    return train(Graph(tokens.features(), text_ids, edges), labels, len(label_names))


def fit(docs: DataFrame, examples: int = 1200, seed: int = 7) -> CrfModel:
    """Train a tagger without annotations, using synthetic mentions mixed with lines from `docs`.

    Samples up to `examples` documents, then up to `examples` lines (or chunks of long lines) from them, as background
    text representative of the corpus. If there are none, training uses only the synthetic sentences.
    """
    sampled = deterministic_sample(docs.select("doc_id", "text"), examples, "doc_id")
    chunks = F.regexp_extract_all(sanitized_text(), F.lit(_BACKGROUND_PATTERN), 0)
    lines = materialize(sampled.select(F.explode(chunks).alias("line")).distinct())
    background = [
        row.line for row in deterministic_sample(lines, examples, "line").collect()
    ]
    rng = Random(seed)
    return train_tagger(
        [
            invent_example(line, rng)
            for line in background + [""] * (examples - len(background))
        ]
    )


def tag(texts: list[str], tagger: CrfModel) -> list[list[Span]]:
    """Return the PII spans of each text, sorted by start offset and then by kind.

    A word gets skip edges only if a chain-only pass labels one of its mentions as an entity. Otherwise many
    mentions could reinforce each other into a false positive without any supporting evidence.
    """
    spans_by_text = [find_pattern_spans(text) for text in texts]
    tokens = _Tokens(texts, spans_by_text)
    scores = tagger.scores(tokens.features())
    chain_labels = tagger.labels(
        scores, tokens.edges(np.zeros(len(tokens.nodes), bool))
    )
    for text_id, span in tokens.spans(
        tagger.labels(scores, tokens.edges(chain_labels > 0))
    ):
        spans_by_text[text_id].append(span)
    return [
        sorted(spans, key=lambda span: (span[0], _KIND_ORDER[span[2]]))
        for spans in spans_by_text
    ]


def pii_spans(tagger: CrfModel) -> Column:
    """Return a column of the PII spans in `text`. Regex matches of different kinds may overlap."""

    def tag_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(tag(texts.to_pylist(), tagger), _SPAN_LIST_TYPE)
            for texts in batches
        )

    return map_texts(tag_texts, SPANS_TYPE)


def find_pii(docs: DataFrame, tagger: CrfModel) -> DataFrame:
    """Add a `spans` column locating the PII in each text. Null or empty texts have no spans.

    Returns one row per input row, including duplicates, and none for an empty input. Long texts are tagged without
    chunking, which takes about 40 bytes of memory per character.
    """
    return docs.withColumn("spans", pii_spans(tagger))


def redact_pii(docs: DataFrame, tagger: CrfModel, mask: str = "[PRIVATE]") -> DataFrame:
    """Replace all detected PII in `docs` with `mask`, using `spans.redact`. No rows are dropped."""
    return redact(docs, pii_spans(tagger), mask)

from collections import Counter
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from billsieve.llm import alignment, queries
from billsieve.llm.corpus import default_tokenizer_path
from billsieve.llm.vocabulary import unicode_to_bytes
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "a",
    "aaa",
    "The",
    "'s",
    "'",
    "1",
]
TEXT_FRAGMENTS += [
    "2024",
    ".",
    "...",
    "!",
    "é",
    "à",
    "日本語",
    "😀",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
    "\x00",
    "﻿",
]


@pytest.fixture(scope="module")
def pair():
    return queries.default_tokenizer_pair()


def reference_alignment(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    """Encode each text in full and return per-text alignment statistics and groups, plus overall token pair counts."""
    bpe = Tokenizer.from_file(default_tokenizer_path())
    byte_decoder = unicode_to_bytes()
    bpe.encode_special_tokens = True
    model = SentencePieceProcessor(
        model_file=default_tokenizer_path("piece_bpe_32k.model")
    )

    def get_piece_bytes(piece_id: int) -> bytes:
        text = model.id_to_piece(piece_id)
        return (
            bytes([int(text[1:-1], 16)])
            if model.is_byte(piece_id)
            else text.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> tuple:
        a, b = bpe.encode(f" {text}", add_special_tokens=False), model.encode(
            text or ""
        )
        token_bytes = [bytes(map(byte_decoder.get, token)) for token in a.tokens], [
            get_piece_bytes(piece_id) for piece_id in b
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return 0, 0, [], []
        a, (a_ends, b_ends) = a.ids, (
            list(accumulate(map(len, tokens))) for tokens in token_bytes
        )
        groups, links, i, j, start_i, start_j = [], [], 0, 0, 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            a_end, b_end = a_ends[i], b_ends[j]
            i, j = i + (a_end <= b_end), j + (b_end <= a_end)
            if a_end == b_end:
                groups.append(
                    "|".join(
                        ",".join(map(str, ids)) for ids in (a[start_i:i], b[start_j:j])
                    )
                )
                start_i, start_j = i, j
        return len(a), len(b), groups, links

    alignments = [align_text(text) for text in texts]
    max_counts = Counter()
    counts = Counter(link for *_, links in alignments for link in links)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    rows = []
    for n_a, n_b, groups, links in alignments:
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        count_sum = sum(map(counts.get, links))
        rows.append(
            (n_a, n_b, len(groups), len(links), n_best, count_sum, ";".join(groups))
        )
    return rows, counts


@pytest.mark.parametrize("max_pairs", [40, alignment.MAX_PAIRS])
def test_link_counts_and_alignments_match_reference(spark, pair, max_pairs):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "no▁tokens here",
        "▁",
        "a ",
        " ",
        *(generate_text(rng, 60) for _ in range(50)),
    ]
    expected, counts = reference_alignment(texts)
    docs = make_documents(spark, texts)
    links = alignment.count_links(docs, pair)
    assert sorted(
        (row.a_id, row.b_id, row["count"]) for row in links.collect()
    ) == sorted((*link, count) for link, count in counts.items())
    assert [
        row[1:]
        for row in sorted(alignment.align(docs, pair, links, max_pairs).collect())
    ] == expected


def test_identity_map_pairs_tokens_with_identical_bytes(pair):
    tokens = pair.vocabulary.tokens.to_pylist()
    pieces = pair.pieces.to_pylist()
    known_pieces = set(pieces)
    for token, piece_id in zip(tokens, pair.identity, strict=True):
        assert pieces[piece_id] == token if piece_id >= 0 else token not in known_pieces


def test_shuffles_only_non_identity_links(spark, pair, monkeypatch):
    captured_dfs = []
    original_stored = alignment.stored
    monkeypatch.setattr(
        alignment,
        "stored",
        lambda df: captured_dfs.append(original_stored(df)) or captured_dfs[-1],
    )
    links = alignment.count_links(
        make_documents(spark, ["the house and the garden", "the 2024"], 1), pair
    )
    shuffled = [
        divmod(row.pair, 2**32)
        for row in captured_dfs[0].filter("pair IS NOT NULL").collect()
    ]
    assert len(shuffled) == 4 and links.count() == 8
    assert all(pair.identity[a] != b for a, b in shuffled)


def test_query_matches_reference(spark, sample_root):
    folder = str(sample_root / "sf0.001")
    rows, _ = reference_alignment(
        collect_column(spark.read.parquet(f"{folder}/documents.parquet"), "text")
    )
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest()) for row in rows
    ]
    assert [
        row[1:] for row in sorted(queries.token_alignment(spark, folder).collect())
    ] == expected


def test_handles_edge_case_rows(spark, pair):
    docs = make_edge_case_documents(spark)
    input_rows = docs.select("doc_id", "text").collect()
    reference_rows, _ = reference_alignment([row.text for row in input_rows])
    expected = [
        (row.doc_id, *values)
        for row, values in zip(input_rows, reference_rows, strict=True)
    ]
    assert Counter(map(tuple, alignment.align(docs, pair).collect())) == Counter(
        expected
    )
    assert alignment.align(docs.limit(0), pair).count() == 0
    assert alignment.align(docs.filter("text IS NULL"), pair).collect() == [
        (0, 0, 0, 0, 0, 0, 0, "")
    ]

from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billsieve.llm import bpe, queries, vocabulary
from billsieve.llm.corpus import default_tokenizer_path
from billsieve.llm.token_files import make_library_encoder
from billsieve.llm.vocabulary import IDS_TYPE, Vocabulary
from tests.llm.helpers import (
    collect_column,
    make_edge_case_documents,
    generate_text,
    count_python_nodes,
)

LIBRARY = Tokenizer.from_file(default_tokenizer_path())
VOCABULARY = Vocabulary.load(default_tokenizer_path())
ENCODERS = [
    bpe.make_tree_encoder(VOCABULARY),
    make_library_encoder(LIBRARY.to_str(), VOCABULARY),
]

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000',.<|a1é😀\u0558\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "aaaa",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def encode_with_library(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_library(texts):
    for encode in ENCODERS:
        assert encode(pa.array(texts)).to_pylist() == [
            encode_with_library(text) for text in texts
        ]


def test_character_classes_match_library():
    texts = [
        f"a{chr(codepoint)}'s {chr(codepoint)}\n\n{chr(codepoint)}1"
        for codepoint in [*range(0x900), *range(0xE000, 0x32000, 97)]
    ]
    assert ENCODERS[0](pa.array(texts)).to_pylist() == [
        encode_with_library(text) for text in texts
    ]


def test_batched_merges_break_ties_leftmost_first(monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 1000)
    rng = Random(1)
    encode = bpe.make_tree_encoder(VOCABULARY)
    for _ in range(3):
        repetitive_text = " ".join(
            "".join(rng.choices("aaao", k=rng.randint(1, 300))) for _ in range(300)
        )
        texts = [generate_text(rng, 2000), repetitive_text + "<|endoftext|>"]
        assert encode(pa.array(texts)).to_pylist() == [
            encode_with_library(text) for text in texts
        ]


@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decoding_matches_library(ids):
    assert VOCABULARY.decode(pa.array([ids], IDS_TYPE)).to_pylist() == [
        LIBRARY.decode(ids, skip_special_tokens=False)
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (encode_with_library(row.text), row.text or "") for row in docs.collect()
    ]
    for result in (
        bpe.round_trip(docs, VOCABULARY),
        bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY),
    ):
        assert [(row.ids, row.decoded) for row in result.collect()] == expected
    assert bpe.round_trip(docs.limit(0), VOCABULARY).count() == 0
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64],)], "ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode(invalid_ids_df, VOCABULARY).collect()
    ] == ["", "a"]


def test_query_digests_match_library(spark, sample_root):
    folder = str(sample_root / "sf0.001")
    result = queries.bpe_round_trip(spark, folder)
    assert count_python_nodes(result) == 1
    texts = collect_column(spark.read.parquet(f"{folder}/documents.parquet"), "text")
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        ids = encode_with_library(text)
        assert row[1:] == (
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
        )

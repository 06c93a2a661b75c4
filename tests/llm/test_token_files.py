import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from billsieve.llm import queries, simple8b
from billsieve.llm.corpus import default_tokenizer_path
from billsieve.llm.token_files import read_token_files, write_token_files
from tests.llm.helpers import (
    collect_column,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_bpe import encode_with_library

RUNS = st.lists(
    st.tuples(
        st.integers(0, 40) | st.integers(0, 2**32 - 1),
        st.sampled_from([1, 1, 2, 7, 300]),
    )
)


def ids_of(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@given(RUNS, st.data())
def test_pack_unpack_round_trips_any_range(runs, data):
    ids = np.array(
        [token_id for token_id, run_length in runs for _ in range(run_length)],
        np.uint32,
    )
    packed = simple8b.pack(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_packed_words_match_reference_greedy_packing():
    ids = np.random.default_rng(1).zipf(1.3, 3000).astype(np.uint32)
    ids[1000:1200] = 1
    packed = simple8b.pack(ids)
    code_by_id = {
        token_id: code for code, token_id in enumerate(packed.dictionary.tolist(), 1)
    }
    words = []
    for offset in range(0, len(ids), simple8b.IDS_PER_BLOCK):
        codes = [
            code_by_id.get(token_id, 0)
            for token_id in ids[offset : offset + simple8b.IDS_PER_BLOCK].tolist()
        ]
        while codes:
            for selector, count in enumerate(simple8b.COUNTS.tolist()):
                if count <= len(codes) and max(codes[:count]) < 2 ** (60 // count):
                    words.append(
                        selector << 60
                        | sum(
                            codes[slot] << slot * (60 // count) for slot in range(count)
                        )
                    )
                    del codes[:count]
                    break
    assert packed.words.tolist() == words
    assert packed.escapes.tolist() == [
        token_id for token_id in ids.tolist() if token_id not in code_by_id
    ]


def test_ids_are_escaped_when_dictionary_is_full():
    ids = np.tile(np.arange(40_000, dtype=np.uint32), 2)
    assert np.array_equal(simple8b.unpack(simple8b.pack(ids), 0, len(ids)), ids)


def test_handles_edge_case_documents(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    write_token_files(
        docs, str(tmp_path / "odd"), default_tokenizer_path(), end_id=50256
    )
    rows = sorted(
        read_token_files(spark, str(tmp_path / "odd")).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == [None, *range(8), 50, 50, 50]
    assert sorted(map(ids_of, rows)) == sorted(
        [*encode_with_library(row.text), 50256] for row in docs.collect()
    )
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()

    write_token_files(docs.limit(0), str(tmp_path / "empty"), default_tokenizer_path())
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("in_ranges", [True, False])
def test_documents_are_sorted_regardless_of_partitioning(
    spark, tmp_path, like_a_cluster, in_ranges
):
    id_expr = "59 - id" if in_ranges else "id * 7 % 60"
    docs = spark.range(60, numPartitions=3).selectExpr(
        f"{id_expr} AS doc_id", "'two words' AS text"
    )
    write_token_files(docs, str(tmp_path), default_tokenizer_path())
    assert collect_column(read_token_files(spark, str(tmp_path)), "start") == list(
        range(0, 180, 3)
    )
    assert (len(list((tmp_path / "shards").iterdir())) == 3) == in_ranges


def test_reads_only_indexed_frames_and_detects_corruption(spark, tmp_path):
    rng, folder = Random(2), str(tmp_path)
    texts = [generate_text(rng, 200) for _ in range(40)]
    write_token_files(
        make_documents(spark, texts).repartition(3), folder, default_tokenizer_path()
    )
    shard = min((tmp_path / "shards").iterdir())
    # Simulate a partial shard left by a lost task and, further down, a shard with a corrupted tail.
    shard.with_name("000000-lost.s8b").write_bytes(b"half a frame")
    rows = sorted(read_token_files(spark, folder, between=(13, 27)).collect())
    assert [ids_of(row) for row in rows] == [
        [*encode_with_library(text), 0] for text in texts[13:28]
    ]

    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, texts), folder, default_tokenizer_path()
        )
    shard.write_bytes(shard.read_bytes()[:-8] + b"damaged!")
    with pytest.raises(Exception, match="damaged frame"):
        read_token_files(spark, folder).collect()


def test_query_matches_library_token_ids(spark, sample_root):
    folder = str(sample_root / "sf0.001")
    expected = []
    start = 0
    for doc_id, text in enumerate(
        collect_column(spark.read.parquet(f"{folder}/documents.parquet"), "text")
    ):
        ids = np.array([*encode_with_library(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.packed_token_files(spark, folder).collect()) == expected

import re
from random import Random

import numpy as np
import pytest

from billsieve.llm import linking, minhash, queries, queries_sql
from billsieve.llm.minhash import CHUNK_SYMBOLS, SYMBOL_BITS, MinHashConfig
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    label_connected_components,
    make_edge_case_documents,
    generate_text,
    run_corpus_sql,
)

SHIFTS = np.arange(CHUNK_SYMBOLS) * SYMBOL_BITS


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(texts: list[str]) -> list[int]:
    shingle_sets = [reference_shingles(text) for text in texts]
    return label_connected_components(
        np.array(
            [
                [bool(a) and 100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets]
                for a in shingle_sets
            ]
        )
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1) + "x"
    return " ".join(words)


def test_shingles_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO\vone two",
        "ÄB\xa0c d\x1ce f g",
        "a b c d e",
        "a b a b a b a b c",
        "b a " * 900_000,
    ]
    assert [len(MinHashConfig().shingles((text or "").encode())) for text in texts] == [
        len(reference_shingles(text)) for text in texts
    ]
    assert (
        MinHashConfig().shingles(b"A\tb").tolist()
        == MinHashConfig().shingles(b" a b ").tolist()
        != MinHashConfig().shingles(b"b a")
    )


def test_signature_symbols_differ_independently_at_jaccard_distance_rate():
    config = MinHashConfig()
    rng = np.random.default_rng(1)
    distances = []
    for _ in range(3000):
        shingles = rng.integers(0, 2**64, 50, np.uint64)
        diff_bits = config.signature(shingles[:45]) ^ config.signature(shingles[5:])
        distances.append(
            np.count_nonzero(diff_bits[:, None] >> SHIFTS & 2**SYMBOL_BITS - 1)
        )
    num_symbols = config.chunks * CHUNK_SYMBOLS
    assert np.mean(distances) == pytest.approx(0.2 * num_symbols, rel=0.02)
    assert np.var(distances) == pytest.approx(0.16 * num_symbols, rel=0.1)
    assert max(distances) <= config.radius


def test_index_finds_all_pairs_within_radius_regardless_of_mismatch_positions(spark):
    rng, num_chunks = np.random.default_rng(2), 6
    symbols = rng.integers(0, 2**SYMBOL_BITS, (200, num_chunks, CHUNK_SYMBOLS))
    variants = symbols.copy()
    for i, variant in enumerate(variants):
        # The worst case is two mismatches in all chunks but one. Odd-indexed variants are just outside the radius.
        mismatch_counts = rng.permutation([1, 2 + i % 2, *[2] * (num_chunks - 2)])
        for chunk, num_mismatches in zip(variant, mismatch_counts, strict=True):
            chunk[
                rng.choice(CHUNK_SYMBOLS, num_mismatches, replace=False)
            ] ^= rng.integers(1, 2**SYMBOL_BITS)
    signatures = (np.concatenate([symbols, variants]) << SHIFTS).sum(axis=2).tolist()
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "node long, signature array<long>"
    )
    clusters = dict(
        minhash.find_hamming_clusters(signatures_df, 2 * num_chunks - 1)
        .select("node", "group")
        .collect()
    )
    assert clusters == {node: node % 200 for node in range(0, 400, 2)}


def test_flood_fill_compares_each_near_duplicate_once():
    comparison_counts = []

    def all_linked(_, candidates):
        comparison_counts.append(len(candidates))
        return np.ones(len(candidates), bool)

    assert not linking.flood_fill(1000, all_linked).any()
    assert sum(comparison_counts) == 999


@pytest.mark.parametrize("tile_rows", [16, 512])
def test_components_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, tile_rows
):
    rng = Random(3)
    base_text = generate_text(rng, 300)
    passage = generate_text(rng, 170)
    boundary_words = generate_text(rng, 104).split()
    texts = [
        apply_random_edits(rng, base_text, rng.choice([1, 2, 6, 9, 14]))
        for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(15, 45))}" for _ in range(80)]
    texts += [" ".join(boundary_words[:length]) for length in (104, 84, 67)] + [
        generate_text(rng, 200)
    ] * 3
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    rng.shuffle(texts)
    expected = reference_components(texts)
    assert 20 < len(set(expected)) < 150
    assert (
        collect_column(
            minhash.find_near_duplicates(
                make_documents(spark, texts), tile_rows=tile_rows
            ),
            "component_id",
        )
        == expected
    )


def test_query_matches_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    actual = sorted(map(tuple, queries.minhash_components(spark, data_dir).collect()))
    assert actual == run_corpus_sql(data_dir, queries_sql.SHINGLE_COMPONENTS)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    expected = [
        (doc_id, len(reference_shingles(text)), doc_id, True)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected += [(50, 1, 50, True)] * 3 + [(None, 1, None, False)]
    assert sorted(
        map(tuple, minhash.find_near_duplicates(docs_df).collect()), key=str
    ) == sorted(expected, key=str)
    assert minhash.find_near_duplicates(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="percent"):
        MinHashConfig(percent=50)

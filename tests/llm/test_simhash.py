import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from billsieve.llm import queries, simhash
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component by comparing all pairs."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels.tolist()


def flip_random_bits(rng: Random, bits: int, num_flips: int) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO\vthree",
        "ÄB\xa0c d\x1ce f g",
        "a b c d",
        "a b c d e",
        "a b a b a b a b c",
    ]
    result_df = make_documents(spark, texts).withColumn("print", simhash.fingerprint())
    assert [bits % 2**64 for bits in collect_column(result_df, "print")] == [
        reference_simhash(text) for text in texts
    ]


def test_hamming_distance_of_encoded_segment_counts_equals_manhattan_distance(spark):
    points_df = spark.range(200).select(
        F.xxhash64("id"), simhash.segment_counts(F.xxhash64("id"))
    )
    rows = [(bits % 2**64, point % 2**64) for bits, point in points_df.collect()]
    for (left, left_point), (right, right_point) in zip(rows, rows[1:], strict=False):
        manhattan = sum(
            abs((left >> shift & 3).bit_count() - (right >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert (
            (left_point ^ right_point).bit_count()
            == manhattan
            <= (left ^ right).bit_count()
        )


@pytest.mark.parametrize("points", [10, 10**7, 10**10])
def test_any_four_axes_are_excluded_by_at_least_one_grid(points):
    rng = Random(1)
    masks = simhash.choose_grids(points, 4)
    for _ in range(2000):
        changed_bits = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(4, 16), (7, 1024)])
def test_components_match_brute_force_for_chains_and_dense_cluster(
    spark, max_distance, cell_rows
):
    rng = Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(rng, bits, max_distance + i % 2)
        for i, bits in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(0, 6)) for _ in range(400)
    ]
    for _ in range(20):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], max_distance))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed)), "doc_id bigint, fingerprint bigint"
    )
    labels = collect_column(
        simhash.group_fingerprints(fingerprints_df, max_distance, cell_rows), "family"
    )
    assert [labels.index(label) for label in labels] == reference_components(
        fingerprints, max_distance
    )


def test_query_matches_brute_force(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    fingerprints = [
        reference_simhash(text)
        for text in collect_column(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
        )
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in enumerate(reference_components(fingerprints, 4))
    ]
    assert (
        sorted(map(tuple, queries.simhash_components(spark, data_dir).collect()))
        == expected
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    rows = simhash.near_duplicates(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert {row.doc_id: row.component_id for row in rows if row.fingerprint == 0} == {
        0: 0,
        1: 0,
        2: 0,
    }
    assert [row.component_id for row in rows if row.doc_id is None] == [None]
    assert simhash.near_duplicates(docs_df.limit(0)).count() == 0


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    text = generate_text(Random(3), 2000)
    rows = [(7, text), (3, text.upper()), (None, text)] + [
        (3, text + " more"),
        (None, "x"),
    ] * 2
    deduplicated = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == ["3", "None"]

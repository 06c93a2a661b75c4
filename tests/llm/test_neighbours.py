import numpy as np
import pytest

from billsieve.llm import neighbours, queries


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        list(vectors), "vec_id bigint, embedding array<float>"
    ).coalesce(3)


def recall(results, vectors: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k against exact search. Also assert that the scores and their ranking are correct."""
    hits = 0
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.lexsort((np.arange(len(vectors)), -scores)).tolist()
            if vec_id != query_id
        ]
        rows = sorted(row for row in results if row.query_id == query_id)
        ids = [row.vec_id for row in rows]
        assert [(row.rank, row.score) for row in rows] == list(
            zip(range(1, k + 1), scores[ids], strict=True)
        )
        assert ids == sorted(ids, key=exact_ranking.index)
        hits += len(set(ids) & set(exact_ranking[:k]))
    return hits / (k * len(query_ids))


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(0.5, 1, (900, 24)) * rng.lognormal(0, 0.5, (900, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 4 = 0"),
        10,
        block_rows=128,
    )
    assert recall(result_df.collect(), vectors, range(0, 900, 4), 10) > 0.99


def test_estimates_are_unbiased_with_calibrated_errors_and_prune_most_exact_scoring(
    spark, monkeypatch
):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(4000, 64))
        .astype(np.float32)
        .astype(float)
    )
    index = neighbours.build_index(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    block = index.rows.toArrow().sort_by("vec_id")
    estimates, std_errors = np.array(
        list(index.quantizer.estimates(vectors[:50], block))
    ).transpose(1, 0, 2)
    z_scores = (estimates - vectors[:50] @ vectors.T) / std_errors
    assert abs(z_scores.mean()) < 0.02
    assert z_scores.std() == pytest.approx(1, abs=0.05)

    scored_counts = []
    monkeypatch.setattr(
        neighbours,
        "_inner_products",
        lambda rows, query: scored_counts.append(len(rows)) or rows @ query,
    )
    neighbours.search_block(index.quantizer, block[:50], block, k=10, confidence=3)
    assert sum(scored_counts) < 0.12 * 50 * 4000


def test_block_size_grows_with_workload_and_shrinks_with_dimension():
    def get_block_rows(dim: int, num_vectors: int) -> int:
        quantizer = neighbours.Quantizer(np.zeros(dim), np.zeros((dim, max(dim, 256))))
        return neighbours.rows_per_block(
            quantizer, num_vectors * num_vectors // 20, cores=1000
        )

    assert (
        get_block_rows(64, 0)
        == get_block_rows(64, 10**5)
        < get_block_rows(64, 10**7)
        < get_block_rows(64, 10**9)
        == get_block_rows(64, 10**11)
    )
    assert get_block_rows(4096, 10**9) * 4096 * 8 < 100 * 2**20


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (1, [2.0]),
        (2, [2.0, 3e38]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 3),
    ]
    embeddings_df = make_embeddings_df(spark, rows).selectExpr(
        "*", "'extra' AS score", "'extra' AS x", "'extra' AS code"
    )
    index = neighbours.build_index(embeddings_df)
    result_df = neighbours.search(index, embeddings_df.filter("vec_id != 2"), 20)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (1, 1, 2, 4.0),
        (1, 2, 0, 2.0),
    ]
    assert neighbours.search(index, embeddings_df.limit(0), 20).count() == 0
    assert (
        neighbours.search(
            neighbours.build_index(embeddings_df.limit(0)), embeddings_df, 20
        ).count()
        == 0
    )


def test_query_meets_recall_target(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
            )
        ]
    )
    assert (
        recall(
            queries.nearest_neighbours(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        > 0.99
    )

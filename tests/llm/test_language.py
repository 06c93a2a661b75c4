from collections import Counter
from math import log2
from random import Random

import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from billsieve.llm import language, queries
from tests.llm.helpers import (
    collect_column,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_python_nodes,
)

CONSONANTS = {"aa": "bdfgk", "bb": "kmnpr", "cc": "rstvß"}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def models(spark):
    rng = Random(1)
    rows = [
        (lang, generate_text(rng, rng.randint(5, 80), letters))
        for lang, letters in [*CONSONANTS.items()] * 400
    ]
    return language.fit(
        make_labelled_df(
            spark, [*rows, (None, "unlabelled"), ("aa", None), ("dd", "123")]
        )
    )


def reference_cross_entropy(train_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = f"{' ' * (order - 1)}{text} "
        return [padded[start : start + order] for start in range(len(text) + 1)]

    level_counts = [
        Counter(ngram for example in train_texts for ngram in extract_ngrams(example))
    ]
    for _ in range(order - 1):
        level_counts.append(Counter(ngram[1:] for ngram in level_counts[-1]))

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        counts = level_counts[order - len(ngram)]
        n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        successor_counts = [
            frequency for other, frequency in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(log2(probability(ngram)) for ngram in extract_ngrams(text)) / (
        len(text) + 1
    )


def test_cross_entropy_matches_reference_kneser_ney(spark):
    rng = Random(2)
    train_texts = [generate_text(rng, 30, "bdé") for _ in range(5)]
    texts = [generate_text(rng, 9, "bdx") for _ in range(5)]
    fitted_models = language.fit(
        make_labelled_df(spark, [("aa", text) for text in train_texts])
    )
    actual = collect_column(
        language.detect_language(
            make_documents(spark, [text.upper() + "!" for text in texts]), fitted_models
        ),
        "cross_entropy",
    )
    assert actual == pytest.approx(
        [reference_cross_entropy(train_texts, text, 4) for text in texts]
    )


def test_detects_known_languages_and_rejects_unknown_ones(spark, models):
    rng = Random(3)
    langs = [*CONSONANTS] * 100
    texts = [
        generate_text(rng, rng.randint(10, 80), CONSONANTS[lang]) for lang in langs
    ]
    unknown_texts = [generate_text(rng, 20, "wxzb") for _ in range(20)] + [
        "совсем другой язык"
    ]
    result_df = language.detect_language(
        make_documents(spark, texts + unknown_texts), models
    )
    assert count_python_nodes(result_df) == 1
    rows = sorted(result_df.collect())
    assert [row.lang_pred for row in rows[:300]] == langs
    assert sum(row.rejected for row in rows[:300]) <= 12
    assert all(row.rejected and row.lang_pred in CONSONANTS for row in rows[300:])


def test_model_size_respects_max_grams(spark):
    rng = Random(4)
    rows = [
        (lang, generate_text(rng, 3000, letters))
        for lang, letters in CONSONANTS.items()
    ]
    capped_models = language.fit(make_labelled_df(spark, rows), max_grams=1200)
    assert (
        sum(len(model.shares.hashes) for model in capped_models.models.values()) <= 1200
    )
    assert collect_column(
        language.detect_language(
            make_documents(spark, [text for _, text in rows]), capped_models
        ),
        "lang_pred",
    ) == [*CONSONANTS]


@pytest.mark.parametrize("max_grams", [0, 400])
def test_table_backed_models_match_in_memory_models(spark, max_grams):
    rng = Random(5)
    edge_case_df = make_edge_case_documents(spark)
    train_df = make_labelled_df(
        spark,
        [
            (lang, generate_text(rng, 300, letters))
            for lang, letters in CONSONANTS.items()
        ],
    )
    texts = [
        generate_text(rng, 30, letters + "x𐐨") for letters in CONSONANTS.values()
    ] * 2 + ["\u0301\u0301"]
    docs_df = edge_case_df.unionByName(
        edge_case_df.limit(1).drop("text").withColumn("text", F.explode(F.lit(texts)))
    )
    table_backed_models = language.fit(train_df, max_grams=max_grams)
    assert table_backed_models.table is not None

    actual, expected = (
        language.detect_language(docs_df, fitted).toPandas()
        for fitted in (table_backed_models, language.fit(train_df))
    )
    actual, expected = (
        pdf.sort_values(["doc_id", "text"], ignore_index=True)
        for pdf in (actual, expected)
    )
    assert_frame_equal(actual, expected, rtol=0, atol=1e-6)


def test_handles_edge_case_rows(spark, models):
    docs_df = make_edge_case_documents(spark)
    rows = language.detect_language(docs_df, models).collect()
    assert len(rows) == docs_df.count()
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 4]
    assert all(0 <= row.score <= 1 and row.measured == "measured" for row in rows)
    assert language.detect_language(docs_df.limit(0), models).count() == 0
    untrained_df = language.detect_language(docs_df, language.fit(docs_df)).select(
        "lang_pred", "score", "rejected"
    )
    assert set(untrained_df.collect()) == {("und", 0.0, True)}


def test_accuracy_on_held_out_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    result_df = queries.identify_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert (
        result_df.where("held_out").selectExpr("avg(int(lang_pred = lang))").first()[0]
        > 0.97
    )

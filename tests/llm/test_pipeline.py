"""The toxic text, secret and benchmark item in this module are synthetic test data."""

from random import Random

import corpus_pipeline
from tests.llm.helpers import make_documents, make_edge_case_documents, generate_text
from tests.llm.test_bpe import encode_with_library

BENCHMARK_ITEM = (
    "Which of these rivers is the longest one that flows through three countries?"
)


def write_corpus(spark, data_dir, docs_df) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame(
        [(0, 0), (4, None)], "doc_id bigint, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_text, long_text, toxic_text, leaked_text, secret_text = (
        generate_text(rng, num_words) for num_words in (80, 3000, 80, 80, 80)
    )
    texts = [
        clean_text,
        f"{toxic_text} stupid 1diot",
        long_text,
        f"{long_text} again",
        long_text,
    ]
    texts += [
        f"{leaked_text} {BENCHMARK_ITEM.replace('three', 'two').upper()}",
        f"{secret_text} password=hunter2hunter2 !",
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, make_documents(spark, texts))
    )
    expected = {0: clean_text, 2: long_text, 6: f"{secret_text} [SECRET] !"}
    assert dict(result_df.select("doc_id", "ids").collect()) == {
        doc_id: encode_with_library(text) for doc_id, text in expected.items()
    }


def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    data_dir = write_corpus(spark, tmp_path, docs_df)
    stage_dfs = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    input_rows, (non_toxic, deduplicated, decontaminated, redacted, encoded) = (
        docs_df.collect(),
        [df.collect() for df in stage_dfs],
    )
    assert non_toxic == decontaminated == input_rows
    assert sorted(deduplicated, key=str) == sorted(
        {row for row in input_rows if row.doc_id not in (1, 2)}, key=str
    )
    assert [row.text for row in redacted] == [
        "[SECRET]" if row.doc_id == 7 else row.text for row in input_rows
    ]
    assert [row.ids for row in encoded] == [
        encode_with_library(row.text or "") for row in input_rows
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark,
            write_corpus(spark, tmp_path, make_edge_case_documents(spark).limit(0)),
        ).count()
        == 0
    )

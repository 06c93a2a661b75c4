"""All benchmark items in this module are synthetic and intentionally corrupted."""

import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from billsieve.llm import decontamination, queries
from billsieve.llm.decontamination import (
    drop_contaminated,
    edit_distance_within,
    with_leaks,
)
from tests.llm.helpers import (
    collect_column,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_python_nodes,
    shuffles_text,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string").coalesce(1)


def reference_edit_distance(pattern: str, text: str) -> int:
    chars = np.array(list(text), "<U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char))]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert edit_distance_within(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "shard_chars"),
    [(0.1, 10**6), (0.25, 10**6), (0.02, 10**6), (0.1, 300)],
)
def test_leaks_near_edit_threshold_match_brute_force(spark, error_rate, shard_chars):
    rng = Random(1)
    items = [generate_text(rng, rng.randint(7, 30), "bdé") for _ in range(8)] + [
        "ab" * 20
    ]
    texts = ["ab" * 300, items[0][:30], items[0][30:]]
    for item in items * 15:
        leak = apply_random_edits(
            rng, item, max(0, int(error_rate * len(item)) + rng.randint(-1, 2))
        )
        prefix, suffix = (generate_text(rng, rng.randrange(9), "bdé") for _ in range(2))
        texts.append(
            prefix
            + rng.choice([" ", " ", ""])
            + leak
            + rng.choice([" ", " ", ""])
            + suffix
        )
    distances = [
        [
            reference_edit_distance(f" {item} ", f" {' '.join(text.split())} ")
            for item in items
        ]
        for text in texts
    ]
    max_edits = [int(error_rate * len(item)) for item in items]
    expected = [
        [
            (item_id, edits)
            for item_id, edits in enumerate(row)
            if edits <= max_edits[item_id]
        ]
        for row in distances
    ]
    result_df = with_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, enumerate(items)),
        error_rate,
        shard_chars=shard_chars,
    )
    assert collect_column(result_df, "leaks") == expected
    assert 30 < sum(map(bool, expected)) < len(texts)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    leaked_text = "Long TEXT, long text; long text!"
    benchmark_df = make_benchmark(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (3, "x"),
            (4, "?" * 40),
        ],
    )
    rows = with_leaks(docs_df, benchmark_df).collect()
    assert len(rows) == docs_df.count()
    assert {row.doc_id: row.leaks for row in rows if row.leaks} == {
        3: [(3, 0)],
        6: [(None, 0), (1, 0)],
    }
    assert drop_contaminated(docs_df, benchmark_df).collect() == [
        row for row in docs_df.collect() if row.doc_id not in (3, 6)
    ]
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).collect() == docs_df.collect()
    )
    assert with_leaks(docs_df.limit(0), benchmark_df).count() == 0


def test_sharded_benchmark_handles_edge_case_rows_without_shuffling_text(spark):
    docs_df = make_edge_case_documents(spark)
    leaked_text = "long text long text long text"
    benchmark_df = make_benchmark(
        spark,
        [
            (1, leaked_text),
            (None, leaked_text.upper()),
            (2, None),
            (3, "nowhere to be found at all"),
        ],
    )
    result_df = with_leaks(docs_df, benchmark_df, shard_chars=10)
    assert not shuffles_text(result_df)
    assert result_df.collect() == with_leaks(docs_df, benchmark_df).collect()


def test_sharded_benchmark_handles_skewed_leaks_in_one_pass_without_shuffling_text(
    spark, like_a_cluster
):
    rng = Random(2)
    items = [generate_text(rng, 12) for _ in range(6)]
    texts = [
        items[0] if doc_id % 3 else generate_text(rng, 12) for doc_id in range(3000)
    ]
    result_df = with_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, enumerate(items)),
        shard_chars=10,
    )
    assert count_python_nodes(result_df) == 1 and not shuffles_text(result_df)
    assert collect_column(result_df, "leaks") == [
        [(0, 0)] if doc_id % 3 else [] for doc_id in range(3000)
    ]


def test_items_of_any_length_match_on_word_boundaries(spark):
    benchmark_df = make_benchmark(
        spark,
        enumerate(
            ["What is 17 * 23?", "Who wrote Emma?", "中国最长的河流是哪一条河", "pi"]
        ),
    )
    leaked_texts = [
        "Quiz: what is 17*23? Go.",
        "WHO WROTE EMMA",
        "请问中国最长的河流是哪一条河呢",
        "about Pi, roughly",
    ]
    clean_texts = ["somewhat is 17 234", "a spirit spins"]
    assert collect_column(
        with_leaks(make_documents(spark, leaked_texts), benchmark_df), "leaks"
    ) == [[(item_id, 0)] for item_id in range(4)]
    assert (
        collect_column(
            drop_contaminated(
                make_documents(spark, leaked_texts + clean_texts), benchmark_df
            ),
            "text",
        )
        == clean_texts
    )


def test_common_item_prefix_does_not_trigger_edit_distance_checks(monkeypatch):
    def edit_distance_spy(pattern: str, text: str) -> int:
        compared_patterns.add(pattern)
        return edit_distance_within(pattern, text)

    rng = Random(3)
    prefix = "Which of the following statements is true about"
    compared_patterns = set()
    items = pa.table(
        {
            "item_id": range(3000),
            "text": [f"{prefix} {generate_text(rng, 25)}" for _ in range(3000)],
        }
    )
    texts = [
        f"{generate_text(rng, 150)} {prefix} {generate_text(rng, 150)}"
        for _ in range(19)
    ] + [items["text"][7].as_py()]
    matcher = decontamination._BenchmarkMatcher(items, 0.1)
    monkeypatch.setattr(decontamination, "edit_distance_within", edit_distance_spy)
    start_time = time.process_time()
    assert matcher.leaks(*decontamination._normalize_texts(pa.array(texts))) == [
        set()
    ] * 19 + [{(7, 0)}]
    assert len(compared_patterns) == 1 and time.process_time() - start_time < 0.1 * len(
        texts
    )


def test_query_flags_all_verbatim_leaks_and_few_other_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    items = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    texts = collect_column(spark.read.parquet(f"{data_dir}/documents.parquet"), "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(item in text for item in items)
    }
    result_df = queries.benchmark_leaks(spark, data_dir)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    assert count_python_nodes(result_df) == 1
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )

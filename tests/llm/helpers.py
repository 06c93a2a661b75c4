"""Small synthetic corpora for the tests."""

import re
from random import Random

import duckdb
import numpy as np
from pyspark.sql import DataFrame

# Texts every operator must handle: null, empty, whitespace, multi-byte and control characters, and very long strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "😀 \u200b\ufeff İß \x00\x1f",
    "long text " * 20_000,
    "a" * 50_000,
]

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "spans",
    "ids",
    "leaks",
    "fingerprint",
    "identity",
    "count",
    "place",
    "measured",
    "digest",
    "a.b",
]


def make_documents(spark, texts, num_partitions: int = 3) -> DataFrame:
    """Build documents from `texts`, with sequential doc ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(num_partitions)


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents from `EDGE_CASE_TEXTS`, plus a duplicate row, a duplicate id and a null id.

    The schema includes all corpus columns and `CONFLICTING_COLUMNS`.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "said twice"),
        (50, "said twice"),
        (50, "same id again"),
        (None, "no id here"),
    ]
    extra_columns_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [
            (doc_id, text, None, None, None, *CONFLICTING_COLUMNS)
            for doc_id, text in rows
        ],
        f"doc_id bigint, text string, lang string, source string, n_chars bigint{extra_columns_ddl}",
    ).coalesce(2)


def generate_text(rng: Random, num_words: int, consonants: str = "bdfgkmnprstv") -> str:
    """Generate random pseudo-words of one to three syllables."""
    return " ".join(
        "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )
        for _ in range(num_words)
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by doc_id."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def shuffles_text(df: DataFrame) -> bool:
    """Return whether the query plan shuffles the `text` column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return bool(re.search(r"\) Exchange\nInput.*\btext#", plan))


def count_python_nodes(df: DataFrame) -> int:
    """Count the physical plan nodes that execute Python code."""
    return len(
        re.findall(
            r"EvalPython|InArrow|InPandas",
            df._jdf.queryExecution().sparkPlan().toString(),
        )
    )


def run_corpus_sql(folder: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against a folder's `documents` and `benchmark` tables and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return sorted(connection.execute(sql).fetchall())


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    adjacency, labels = adjacency | np.eye(len(adjacency), dtype=bool), np.arange(
        len(adjacency)
    )
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels.tolist()

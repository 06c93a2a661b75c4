"""All keys and passwords in this module are synthetic test data."""

import math
import re
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from billsieve.llm import queries, secret_scan
from tests.llm.helpers import (
    collect_column,
    make_documents,
    make_edge_case_documents,
    count_python_nodes,
)

# Maps each secret kind to (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
KEY = "q7Zr2LxV9mKd4TnB8wYc1HsJ6fPa"


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_pattern_spans_match_reference_regexes(spark):
    rng = Random(1)
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        " : ",
        *'="😀 ',
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += ["token=token = abcdefgh", "token=12345678 " * 9000]
    result_df = secret_scan.find_secrets(make_documents(spark, texts))
    assert count_python_nodes(result_df) == 0
    pattern_spans = [
        [span for span in spans if span.kind != "random"]
        for spans in collect_column(result_df, "spans")
    ]
    assert pattern_spans == [reference_spans(text) for text in texts]


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = Random(2)
    tokens = [
        "".join(rng.choices(alphabet, k=120))
        for alphabet in [*secret_scan.ENCODINGS.values()] * 150
    ]
    p_values = np.array(
        collect_column(
            make_documents(spark, tokens).withColumn(
                "p", secret_scan.randomness_p_values(F.col("text"))
            ),
            "p",
        )
    )
    assert np.all(np.abs((p_values < 0.05).mean(axis=0) - 0.05) < 0.025)
    assert np.all(np.abs(p_values.mean(axis=0) - 0.5) < 0.04)


def test_detects_keys_in_every_encoding_and_ignores_structured_tokens(spark):
    rng = Random(3)
    alphabets = [*secret_scan.ENCODINGS.values()] * 50
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64))) for alphabet in alphabets
    ]
    structured_tokens = [
        "AbstractSingletonProxyFactoryBean",
        "get_elements_by_tag_name_v2",
        "usr/local/lib/python3/site-packages",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1a1a1a1a1a1a1a1a1a1a1a1",
        "0f1e2d3c4b5a69780f1e2d3c",
        "Donaudampfschifffahrtsgesellschaft",
        "state-of-the-art-results-in-2024",
        "-" * 40,
        "31415926535897932384626433",
    ]
    spans_by_doc = collect_column(
        secret_scan.find_secrets(
            make_documents(spark, [f"é {token}." for token in keys + structured_tokens])
        ),
        "spans",
    )
    assert sum(
        (2, 2 + len(key), "random") in spans
        for key, spans in zip(keys, spans_by_doc, strict=False)
    ) > 0.96 * len(keys)
    assert spans_by_doc[len(keys) :] == [[]] * len(structured_tokens)


def chi_squared_tail(observed: list[int], expected: list[float]) -> float:
    half_chi2 = (
        sum(
            (obs - exp) ** 2 / exp
            for obs, exp in zip(observed, expected, strict=True)
            if exp
        )
        / 2
    )
    shape = (np.count_nonzero(expected) - 1) / 2
    terms = (
        math.exp(
            (shape + n) * math.log(half_chi2) - half_chi2 - math.lgamma(shape + n + 1)
        )
        for n in range(2000)
    )
    return 1 - sum(terms) if half_chi2 else 1


def reference_p_values(token: str) -> list[float]:
    alphabet = next(
        charset
        for charset in secret_scan.ENCODINGS.values()
        if set(token) <= set(charset)
    )
    z_scores = (
        np.array([*map(alphabet.index, token)]) - (len(alphabet) - 1) / 2
    ) / np.std(range(len(alphabet)))
    p_values = []
    for categories in (alphabet, secret_scan.SYMBOL_CLASSES):
        counts = (
            [sum(symbol in category for symbol in text) for category in categories]
            for text in (token, alphabet)
        )
        p_values.append(
            chi_squared_tail(
                next(counts),
                [size * len(token) / len(alphabet) for size in next(counts)],
            )
        )
    sign_changes = sum((left > 0) != (right > 0) for left, right in pairwise(z_scores))
    statistics = [len(token) - 1 - 2 * sign_changes, z_scores[:-1] @ z_scores[1:]]
    return p_values + [
        math.erfc(abs(statistic) / math.sqrt(2 * (len(token) - 1)))
        for statistic in statistics
    ]


def test_randomness_p_values_and_weighted_benjamini_hochberg_match_reference(spark):
    rng = Random(4)
    alphabets = [*secret_scan.ENCODINGS.values()] * 50
    tokens = [
        "".join(rng.choices(rng.sample(alphabet, 12), k=rng.randint(14, 40)))
        + alphabet[-1]
        for alphabet in alphabets
    ]
    tokens = [
        token + ("7" if token.isalpha() else "A" if token.isdigit() else token[0])
        for token in tokens
    ]
    p_values = np.array(
        collect_column(
            make_documents(spark, tokens).withColumn(
                "p", secret_scan.randomness_p_values(F.col("text"))
            ),
            "p",
        )
    )
    exact = np.array([reference_p_values(token) for token in tokens])
    assert (
        p_values[exact < 0.5] == pytest.approx(exact[exact < 0.5], abs=0.01)
        and (p_values[exact >= 0.5] > 0.49).all()
    )

    tokens_by_doc = [tokens[start : start + 10] for start in range(0, len(tokens), 10)]
    expected = []
    for doc_tokens, min_p_values in zip(
        tokens_by_doc, p_values.min(axis=1).reshape(-1, 10), strict=True
    ):
        weighted = [
            4 * p * len(token) / secret_scan.MIN_LENGTH
            for token, p in zip(doc_tokens, min_p_values, strict=True)
        ]
        significant = [
            p
            for rank, p in enumerate(sorted(weighted), 1)
            if p <= secret_scan.FDR * rank / len(doc_tokens)
        ]
        expected.append(
            [
                token
                for token, p in zip(doc_tokens, weighted, strict=True)
                if p > max(significant, default=-1)
            ]
        )
    spans_by_doc = collect_column(
        secret_scan.find_secrets(make_documents(spark, map(" ".join, tokens_by_doc))),
        "spans",
    )
    for doc_tokens, spans, expected_secrets in zip(
        tokens_by_doc, spans_by_doc, expected, strict=True
    ):
        assert [
            " ".join(doc_tokens)[start:end]
            for start, end, kind in spans
            if kind == "random"
        ] == expected_secrets
    assert 30 < sum(map(len, expected)) < len(tokens) - 30


def test_detects_16_character_keys_by_default_and_shorter_keys_with_min_length(spark):
    docs_df = make_documents(spark, [KEY[:16], KEY[:12]])
    assert collect_column(secret_scan.find_secrets(docs_df), "spans") == [
        [(0, 16, "random")],
        [],
    ]
    assert (
        collect_column(secret_scan.redact_secrets(docs_df, min_length=12), "text")
        == ["[SECRET]"] * 2
    )


def test_filter_not_rejected_applies_benjamini_hochberg_step_up(spark):
    p_values = [(0.5,), (0.029,), (0.015,), (0.028,), (0.041,)]
    p_values_df = spark.createDataFrame(
        [(p_values,)], "tested array<struct<p: double>>"
    )
    assert p_values_df.select(
        secret_scan.filter_not_rejected(F.col("tested"), 0.05)["p"]
    ).first()[0] == [0.5, 0.041]


def test_redaction_merges_overlapping_spans_and_updates_length(spark):
    cases = {
        KEY: "[SECRET]",
        f"\ufeff😀 token = '{'0a' * 20}' and\ufeff {KEY}== é": "\ufeff😀 [SECRET]' and\ufeff [SECRET] é",
        f"AKIA{'A' * 12}{'f' * 32} x": "[SECRET] x",
        "nothing here": "nothing here",
    }
    redacted_df = secret_scan.redact_secrets(
        make_documents(spark, cases).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
    )
    assert [row[1:] for row in sorted(redacted_df.collect())] == [
        (text, len(text)) for text in cases.values()
    ]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert [
        row.spans
        for row in secret_scan.find_secrets(docs_df).collect()
        if row.spans != []
    ] == [[(0, 50_000, "hex")]]
    redacted_df = secret_scan.redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [
        row.text for row in set(redacted_df.collect()) - set(docs_df.collect())
    ] == ["[SECRET]"]
    assert secret_scan.redact_secrets(docs_df.limit(0)).count() == 0


def test_query_reports_pattern_matches(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    texts = collect_column(spark.read.parquet(f"{data_dir}/documents.parquet"), "text")
    for row, text in zip(
        sorted(queries.secret_report(spark, data_dir).collect()), texts, strict=True
    ):
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row[1:5] == (
            *(serialized.count(kind) for kind in SECRET_PATTERNS),
            sha256(serialized.encode()).hexdigest(),
        )
        assert bool(row.spans) == bool(spans)

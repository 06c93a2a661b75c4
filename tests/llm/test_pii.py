"""All names, addresses and numbers in this module are synthetic test data."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from billsieve.llm import crf, pii, queries
from billsieve.llm.pii_examples import invent_example
from tests.llm.helpers import (
    collect_column,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_python_nodes,
)


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(number))
    )
    return sum(map(int, doubled)) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    return pii.fit(
        make_documents(
            spark, [generate_text(rng, 12).capitalize() + "." for _ in range(600)]
        )
    )


def extract_entities(text: str, tagger) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind in pii.tag([text], tagger)[0]]


def test_pattern_spans_match_reference_regexes(tagger):
    rng = Random(2)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2.",
        "0255",
        "256",
        "4111 1111",
        "-1111-1111",
        "+1 (555) ",
        " ",
        "😀",
        "٣",
        "7",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    actual = [
        [span for span in spans if span[2] in PII_PATTERNS]
        for spans in pii.tag(texts, tagger)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[2] for spans in actual for span in spans} == set(PII_PATTERNS)


def test_long_character_runs_are_scanned_once():
    assert (
        pii.find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []
    )


@pytest.mark.parametrize(("skips", "tolerance"), [([[], []], 1e-9), ([[0], [4]], 0.02)])
def test_belief_propagation_is_exact_on_chain_and_approximate_with_skip_edge(
    skips, tolerance
):
    rng = np.random.default_rng(3)
    unary = rng.normal(size=(3, 5))
    pairwise = rng.normal(size=(2, 3, 3))
    edges = [np.array([[0, 1, 2, 3], [1, 2, 3, 4]]), np.array(skips, int)]
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            pairwise[kind, labels[left], labels[right]].sum()
            for kind, (left, right) in enumerate(edges)
        )
        exact[labels, range(5)] += np.exp(
            unary[labels, range(5)].sum() + pairwise_score
        )
    assert crf.propagate_beliefs(unary, pairwise, edges)[0] == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_context_propagates_to_distant_mentions_only_within_document(tagger):
    mentions = f"{generate_text(Random(4), 3000)} and we saw Okafor near Berlin. Okafor left with the Okafors."
    assert [
        name for _, name in extract_entities(f"Dr. Okafor came. {mentions}", tagger)
    ] == ["Okafor"] * 3 + ["Okafors"]
    assert pii.tag(["Dr. Okafor came. Ask Dr.", mentions, "Okafor"], tagger)[1:] == [
        [],
        [],
    ]
    assert extract_entities(
        "Mail jane.roe@example.org today. We think Roe knows.", tagger
    )[1:] == [("name", "Roe")]


def test_distinguishes_pii_from_other_numbers(tagger):
    text = "Call 555-201-3344 or visit 12 Elm Street today. My SSN is 078-05-1120 as before. In 1999 it cost 12.50."
    expected = [
        ("local_phone", "555-201-3344"),
        ("address", "12 Elm Street"),
        ("id_number", "078-05-1120"),
    ]
    assert extract_entities(text, tagger) == expected


def test_name_f1_on_unseen_synthetic_examples(tagger):
    rng = Random(5)
    texts, gold_spans = zip(
        *(invent_example(generate_text(rng, 30), rng) for _ in range(300)), strict=True
    )
    predicted, expected = (
        {
            (doc_index, span)
            for doc_index, spans in enumerate(spans_by_doc)
            for span in spans
            if span[2] == "name"
        }
        for spans_by_doc in (pii.tag(list(texts), tagger), gold_spans)
    )
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.9


def test_skip_edges_link_short_names(tagger):
    assert (
        extract_entities("Dr. Wu came in. Later we spoke with Wu about it.", tagger)
        == [("name", "Wu")] * 2
    )


def test_fit_trains_on_long_paragraphs(spark, monkeypatch):
    rng, train_lines = Random(6), []
    paragraphs = [generate_text(rng, 400) for _ in range(5)] + [
        "".join(rng.choices("日本語", k=1000))
    ]
    monkeypatch.setattr(
        pii,
        "invent_example",
        lambda line, _: train_lines.append(line) or (line + " Roe", []),
    )
    pii.fit(make_documents(spark, paragraphs), examples=60)
    assert sorted("".join(train_lines).replace(" ", "")) == sorted(
        "".join(paragraphs).replace(" ", "")
    )


# Hand-written examples that use none of the tagger's training templates. Brackets mark the names.
ANNOTATED = """
[John Smith] was born in 1980 and works with [Maria Garcia].
hello, my name is [john smith] and i need help
The committee elected [Laura Brennan] as chair. [Brennan] thanked [Omar Haddad] for his years of service.
Yesterday [Priya Raman] presented the Quarterly Review, and afterwards [Raman] took questions.
According to [Thomas Keller], sales in Northern Europe doubled.
[Sarah] and [David] moved to Lisbon last spring.
Please forward the contract to Ms. [Adeyemi]; [Adeyemi] signs for the Finance Department.
Our neighbour [Ingrid Solberg] keeps bees.
When [Kevin O] left, [Nkechi] stayed on.
The goal was scored by [Diego Morales] after a pass from [Tanaka].
Contact Customer Support if the Reset button does not work.
Called when the instance is created. See the section on Special Methods. Returns None otherwise.
If the name is not found in the current scope, a NameError is raised.
The United Nations met in New York on Monday, and the Security Council voted on Friday.
Dear Customer, your Premium Account expires in March.
Python and Java are both taught at Stanford University.
"""


def test_precision_and_recall_on_hand_annotated_text(tagger):
    predicted, expected = Counter(), Counter()
    for line in ANNOTATED.strip().splitlines():
        expected.update((line, name) for name in re.findall(r"\[(.*?)\]", line))
        predicted.update(
            (line, entity)
            for _, entity in extract_entities(re.sub(r"[][]", "", line), tagger)
        )
    true_positives = (predicted & expected).total()
    assert (
        true_positives >= 0.9 * predicted.total()
        and true_positives >= 0.75 * expected.total()
    )
    assert {"John Smith", "Maria Garcia", "john smith"} <= {
        name for _, name in predicted
    }
    assert all("[" in line for line, _ in predicted)


def test_handles_edge_case_rows_and_redacts_pii(spark, tagger):
    docs_df = make_edge_case_documents(spark)
    assert [row.spans for row in pii.find_pii(docs_df, tagger).collect()] == [
        []
    ] * docs_df.count()
    assert pii.redact_pii(docs_df, tagger).collect() == docs_df.collect()
    assert (
        pii.find_pii(docs_df.limit(0), pii.fit(docs_df.limit(0), examples=50)).count()
        == 0
    )
    redacted_df = pii.redact_pii(
        make_documents(spark, ["é, ask Mr. Roe at 10.0.0.1"]), tagger
    )
    assert collect_column(redacted_df, "text") == ["é, ask Mr. [PRIVATE] at [PRIVATE]"]


def test_query_reports_pattern_matches_with_few_false_positives(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    report_df = queries.personal_data_report(spark, data_dir)
    false_positives = 0
    assert count_python_nodes(report_df) == 1
    texts = collect_column(spark.read.parquet(f"{data_dir}/documents.parquet"), "text")
    for row, text in zip(sorted(report_df.collect()), texts, strict=True):
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(text)
        )
        assert row[1:6] == (
            *(serialized.count(kind) for kind in PII_PATTERNS),
            sha256(serialized.encode()).hexdigest(),
        )
        false_positives += bool(row.spans) and not serialized
    assert false_positives <= 0.005 * len(texts)

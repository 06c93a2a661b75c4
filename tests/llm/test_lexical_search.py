import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from billsieve.llm import lexical_search, queries, queries_sql
from billsieve.llm.batches import offsets
from billsieve.llm.term_tree import Ranking, TermTree
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    shuffles_text,
    run_corpus_sql,
)


def reference_terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_search(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    vectors = [
        (doc_id, Counter(reference_terms(text)))
        for doc_id, text in docs
        if reference_terms(text)
    ]
    n_docs = len(vectors)
    n_terms = sum(tfs.total() for _, tfs in vectors)
    doc_freq = Counter(term for _, tfs in vectors for term in tfs)
    query_terms = defaultdict(set)
    rows = Counter()
    for item_id, text in items:
        query_terms[item_id].update(reference_terms(text))

    def score(tfs: Counter, terms: set[str]) -> int:
        length_norm = 50 + 50 * tfs.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tfs[term] // (1000 * tfs[term] + 20 * length_norm))
            for term in terms
        )

    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-score(tfs, terms), doc_id)
            for doc_id, tfs in vectors
            if doc_id is not None
        )
        rows.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score < 0
        )
    return rows


def build_term_tree(paths: list[list[int]]) -> TermTree:
    terms, n_docs = np.concatenate(paths), len(paths)
    return TermTree(
        np.arange(n_docs),
        np.full(n_docs, 100),
        offsets(list(map(len, paths))),
        terms,
        np.ones_like(terms),
    )


def test_documents_with_common_term_prefix_share_tree_path():
    tree = build_term_tree([[0, 1, 2], [4], [0, 1, 3], [0, 5], [0, 1, 2]])

    def to_nested_list(node: int) -> int | list:
        children = tree.children[tree.child_bounds[node] : tree.child_bounds[node + 1]]
        return [to_nested_list(child) for child in children] or node

    assert to_nested_list(tree.root) == [[[[0, 4], 2], 3], 1]


def test_score_bounds_prune_most_nodes(monkeypatch):
    rng = Random(1)
    paths = [sorted({int(200 ** rng.random()) for _ in range(30)}) for _ in range(5000)]
    tree, visited = build_term_tree(paths), []
    terms = np.array([1, 150, 170])
    weights = np.array([1, 900, 900])
    upper_bounds = tree.bounding(terms, weights)
    monkeypatch.setattr(
        tree,
        "bounding",
        lambda *_: lambda nodes: visited.extend(nodes) or upper_bounds(nodes),
    )
    top_k = tree.search(terms, weights, Ranking(), 3)
    ranked_ids = sorted(
        range(5000),
        key=lambda doc: (-len({150, 170} & set(paths[doc])), 1 not in paths[doc], doc),
    )
    assert top_k.doc_ids.tolist() == ranked_ids[:3]
    # Any search must visit the children of internal nodes whose upper bound is at least the k-th best score.
    must_expand = upper_bounds(np.arange(tree.root + 1)) >= top_k.scores[-1]
    assert (
        len(visited)
        < 1.5 * np.diff(tree.child_bounds)[must_expand].sum()
        < tree.root / 4
    )


@pytest.mark.parametrize(("block_bytes", "tree_terms"), [(900, 60), (2**22, 2**19)])
def test_ranking_matches_brute_force_with_many_ties(spark, block_bytes, tree_terms):
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(1, 60), "bd") for _ in range(300)] + [
        "ba be, BI!"
    ] * 40
    rng.shuffle(texts)
    items = [
        (f"q{i}", generate_text(rng, rng.randint(1, 12), "bdk")) for i in range(40)
    ] + [("copies", "bi-ba_be")]
    items_df = spark.createDataFrame(items, "item_id string, text string")
    result_df = lexical_search.search(
        make_documents(spark, texts), items_df, 7, block_bytes, tree_terms
    )
    assert Counter(map(tuple, result_df.collect())) == reference_search(
        list(enumerate(texts)), items, 7
    )
    assert not shuffles_text(result_df)


def test_query_matches_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    actual = sorted(map(tuple, queries.ranked_documents(spark, data_dir).collect()))
    assert actual == run_corpus_sql(data_dir, queries_sql.RANKED_DOCUMENTS)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "said"),
        (20, "said"),
        (20, "again"),
        (None, "ID here"),
        (21, "unheard"),
    ]
    items_df = spark.createDataFrame(
        [(*item, 1, 1) for item in items],
        "item_id long, text string, score int, rank int",
    )
    rows = lexical_search.search(docs_df, items_df).collect()
    assert Counter(map(tuple, rows)) == reference_search(
        docs_df.select("doc_id", "text").collect(), items, 10
    )
    assert lexical_search.search(docs_df.limit(0), items_df).count() == 0
    assert lexical_search.search(docs_df, items_df.limit(0)).count() == 0
    assert lexical_search.search(docs_df, items_df.filter("text IS NULL")).count() == 0

"""Check the search operators that avoid all-pairs comparison against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from billsieve.operators import duplicates, graphs, patterns, similarity, typos
from tests.helpers import assert_rows_equal, executed_plan, make_df, make_invoice_lines


def words(rng: random.Random, alphabet: str, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def make_single_column_df(spark, column_name: str, values: list[str]):
    return make_df(spark, f"{column_name} string", [(value,) for value in values])


def test_wildcard_join_matches_sql_like_without_nested_loop(spark):
    rng = random.Random(1)
    filenames = words(rng, "aab😀\\_%\n", 300, 6)
    like_patterns = words(rng, "aab😀\\__%%", 300, 6)

    def to_regex(pattern: str) -> str:
        return "".join(
            {"_": ".", "%": ".*"}.get(character, re.escape(character))
            for character in pattern
        )

    joined_df = patterns.wildcard_join(
        make_single_column_df(spark, "pattern", like_patterns),
        make_single_column_df(spark, "filename", filenames),
    )
    assert_rows_equal(
        joined_df,
        [
            (pattern, name)
            for pattern in like_patterns
            for name in filenames
            if re.fullmatch(to_regex(pattern), name, re.S)
        ],
    )
    assert not re.search("NestedLoop|Cartesian", executed_plan(joined_df))


def test_single_edit_pairs_include_all_insertions_deletions_and_substitutions(spark):
    rng = random.Random(2)
    unknown_orders = words(rng, "01 😀", 150, 5)
    candidates = words(rng, "01 😀", 150, 5)

    def generate_edits(word: str) -> set[str]:
        splits = [(word[:index], word[index:]) for index in range(len(word) + 1)]
        return {
            head + char + rest
            for head, tail in splits
            for char in ["", *"01 😀"]
            for rest in (tail, tail[1:])
        } - {word}

    pairs_df = typos.find_single_edit_pairs(
        make_single_column_df(spark, "po_number", unknown_orders),
        make_single_column_df(spark, "candidate", candidates),
    )
    assert_rows_equal(
        pairs_df,
        [
            (order, candidate)
            for order in unknown_orders
            for candidate in generate_edits(order) & set(candidates)
        ],
    )


@pytest.mark.parametrize(
    "hash_bits", [64, 4], ids=["full fingerprints", "colliding fingerprints"]
)
def test_identical_file_detection_is_exact(spark, hash_bits):
    rng = random.Random(3)
    values = [("x", None, 0.0), (None, "x", 0.0), ("x", None, -0.0), ("x", "", None)]
    files = {f"f{n:02}": rng.choices(values, k=rng.randint(1, 4)) for n in range(60)}
    files_by_content = defaultdict(list)
    for name, rows in files.items():
        files_by_content[frozenset(Counter(rows).items())].append(name)

    input_rows = [(name, *row) for name, rows in files.items() for row in rows]
    duplicates_df = duplicates.find_identical_files(
        make_df(spark, "filename string, a string, b string, c double", input_rows),
        hash_bits,
    )
    duplicate_groups = [names for names in files_by_content.values() if len(names) > 1]
    assert_rows_equal(
        duplicates_df,
        [
            (name, names[0], len(names), len(files[name]))
            for names in duplicate_groups
            for name in names
        ],
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_near_duplicates_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    base_sets = [
        set(rng.sample(range(40), size)) for size in (3, 4, 5, 5, 8, 9, 10, 20, 30)
    ]
    files = {
        f"f{n:03}": rng.choice(base_sets) ^ set(rng.sample(range(40), rng.randrange(4)))
        for n in range(150)
    }
    for index in range(30):
        start = 1000 * (index + 1)
        files[f"medium{index:02}"] = {*range(100, 190), *range(start, start + index)}
        files[f"vast{index:02}"] = {
            *range(-600, 0),
            *range(start + 100, start + 100 + 8 * index),
        }
    expected = [
        (a, b, len(items_a & items_b), len(items_a & items_b) / len(items_a | items_b))
        for (a, items_a), (b, items_b) in combinations(sorted(files.items()), 2)
        if min(len(items_a), len(items_b)) >= 4
        and Fraction(len(items_a & items_b), len(items_a | items_b))
        >= Fraction(str(threshold))
    ]
    invoices_df = make_invoice_lines(
        spark,
        *(
            {"filename": name, "quantity": item}
            for name, items in files.items()
            for item in items
        ),
    )
    assert_rows_equal(similarity.find_near_duplicates(invoices_df, threshold), expected)


def test_pairs_at_similarity_threshold_are_found_across_set_sizes(spark):
    files, expected = {}, []
    for index, size in enumerate([4, 9, 99, 100] * 25 + [5000] * 2):
        swapped, added = (size // 9, 0) if index % 3 else (0, size // 4)
        items = range(20_000 * index, 20_000 * (index + 1))
        files[f"{index}a"], files[f"{index}b"] = (
            items[:size],
            items[swapped : size + swapped + added],
        )
        files[f"{index}c"], files[f"{index}d"] = (
            items[-size:],
            items[-size - swapped - added - 1 : -swapped - 1],
        )
        expected.append((f"{index}a", f"{index}b", size - swapped))
    invoices_df = make_invoice_lines(
        spark,
        *(
            {"filename": name, "quantity": item}
            for name, items in files.items()
            for item in items
        ),
    )
    assert_rows_equal(
        similarity.find_near_duplicates(invoices_df).drop("similarity"), expected
    )


def test_large_blanket_order_files_produce_no_candidate_pairs(spark):
    rng = random.Random(6)
    invoice_rows = [
        {"filename": f"week{n}", "quantity": item}
        for n in range(60)
        for item in rng.sample(range(1500), 500)
    ]
    item_sets = similarity.build_item_sets(
        make_invoice_lines(spark, *invoice_rows), min_items=4
    )
    assert similarity.find_candidate_pairs(item_sets, Fraction(4, 5)).isEmpty()


def test_linked_order_clustering_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    orders = rng.sample([f"PO{n:03}" for n in range(160)], 160)
    chain = orders[:70]
    hub = orders[70:120]
    tree = orders[120:150]
    isolated = orders[150:]
    linked_groups = [
        *pairwise(chain),
        hub,
        *((order, rng.choice(tree[:n])) for n, order in enumerate(tree) if n),
    ]
    edges = [
        (order, f"I{number}")
        for number, group in enumerate(linked_groups)
        for order in group
    ]
    edges += [(order, rng.choice(["", None])) for order in isolated] + [
        ("Christmas", "I0"),
        ("Christmas", "I69"),
    ]

    invoices_df = make_invoice_lines(
        spark,
        *({"po_number": order, "invoice_number": number} for order, number in edges),
    )
    clusters = [chain, hub, tree, *([order] for order in isolated)]
    assert_rows_equal(
        graphs.cluster_linked_orders(invoices_df),
        [(order, min(c), len(c)) for c in clusters for order in c],
    )


def test_correction_chains_resolve_roots_and_detect_cycles(spark):
    parents = {f"c{n}": f"c{n - 1}" for n in range(1, 70)} | {
        "c0": None,
        "stray": "unseen",
        "behind stray": "stray",
    }
    parents |= {
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "into circle": "x",
        "alone": None,
    }

    def find_root(invoice_number: str) -> tuple:
        for depth in range(len(parents) + 1):
            if parents.get(invoice_number) is None:
                return invoice_number, depth, invoice_number in parents
            invoice_number = parents[invoice_number]
        return None, None, False

    chains_df = graphs.resolve_correction_chains(
        make_df(spark, "invoice_number string, corrects string", parents.items())
    )
    assert_rows_equal(
        chains_df,
        [(number, parent, *find_root(number)) for number, parent in parents.items()],
    )

"""The documents that best match each of some items, by a BM25 score in whole numbers.

One pass over the texts keeps of each document its length and the frequencies of those terms that some item has.
These vectors give the corpus statistics. Each task then puts its vectors, a bounded number at a time, into a
frequent-pattern tree and searches that for every item (see `term_tree`). Neither texts nor postings are shuffled,
only each task's best documents.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns, union_by_name
from billsieve.llm.batches import SPACE, map_texts, offsets, sanitized_text
from billsieve.llm.corpus import split_into_blocks, stored
from billsieve.llm.term_tree import Ranking, TermTree
from billsieve.llm.vocabulary import split_at_offsets, utf8_bytes
from billsieve.operators.skew import get_salt_count

BLOCK_BYTES = 2**22
TERMS_PER_TREE = 2**19

# What each byte is within a term: letters in lower case, digits and all beyond ASCII. Any other parts terms.
_TERM_BYTE_MAP = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)).lower(),
    np.uint8,
)


def extract_terms(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of some texts, one text after the other, and the place of the text that each is in."""
    data, bounds = utf8_bytes(texts)
    lists = pc.ascii_split_whitespace(split_at_offsets(_TERM_BYTE_MAP[data], bounds))
    is_term = pc.not_equal(lists.values, "")
    return (
        lists.values.filter(is_term),
        pc.list_parent_indices(lists).filter(is_term).to_numpy(),
    )


def _build_term_vectors(docs: DataFrame, vocabulary: pa.StringArray) -> DataFrame:
    """Each document's number of terms `n`, and those of its `terms` that are in `vocabulary`, with their `tfs`."""

    def count_terms(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            terms, owners = extract_terms(texts)
            numbers = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            keys, tfs = np.unique(
                (owners << 32 | numbers)[numbers >= 0], return_counts=True
            )
            bounds = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
            lists = (
                pa.ListArray.from_arrays(bounds, values.astype(np.int32))
                for values in (keys, tfs)
            )
            yield pa.StructArray.from_arrays(
                [np.bincount(owners, minlength=len(texts)), *lists],
                ["n", "terms", "tfs"],
            )

    vector = map_texts(
        count_terms, "n long, terms array<int>, tfs array<int>", BLOCK_BYTES
    )
    return docs.select(F.col("doc_id").cast("long"), vector.alias("vector")).select(
        "doc_id", "vector.*"
    )


def _build_trees(
    batches: Iterator[pa.RecordBatch], ranks: np.ndarray, tree_terms: int
) -> Iterator[TermTree]:
    """Trees of about `tree_terms` terms each, which are renumbered by `ranks`."""

    def plant(parts: list[pa.RecordBatch]) -> TermTree:
        rows = pa.concat_batches(parts)
        lengths = rows["terms"].value_lengths().to_numpy()
        terms = ranks[rows["terms"].flatten().to_numpy()]
        order = np.argsort(np.repeat(np.arange(len(rows)) << 32, lengths) | terms)
        tfs = rows["tfs"].flatten().to_numpy()
        return TermTree(
            rows["doc_id"].to_numpy(),
            rows["m"].to_numpy(),
            offsets(lengths),
            terms[order],
            tfs[order],
        )

    parts, room = [], tree_terms
    for batch in batches:
        while len(batch):
            sizes = offsets(batch["terms"].value_lengths().to_numpy())
            taken = min(len(batch), np.searchsorted(sizes, room))
            parts.append(batch[:taken])
            batch, room = batch[taken:], room - sizes[taken]
            if room <= 0:
                yield plant(parts)
                parts, room = [], tree_terms
    if parts:
        yield plant(parts)


def _top_k_per_partition(
    docs: DataFrame, items: pa.Table, id_type: str, k: int, tree_terms: int
) -> DataFrame:
    """For a block of items, the best `k` documents of each task, as `item_id`, `doc_id` and `score`."""
    item_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    words, owners = extract_terms(items["text"].combine_chunks())
    words = words.dictionary_encode()
    vectors = stored(_build_term_vectors(docs, words.dictionary))

    n_docs, n_terms = vectors.selectExpr("count_if(n > 0)", "sum(n)").first()
    held = (
        vectors.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    df = np.zeros(len(words.dictionary), np.int64)
    df[held["term"].to_numpy()] = held["count"].to_numpy()
    by_rank = np.argsort(-df, kind="stable")
    ranks = np.argsort(by_rank)
    weights = np.array(
        [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
            for n in df[by_rank].tolist()
        ],
        int,
    )

    asked = np.unique(
        item_ids.indices.to_numpy()[owners].astype(np.int64) << 32
        | ranks[words.indices.to_numpy()]
    )
    bounds = np.searchsorted(asked >> 32, np.arange(len(item_ids.dictionary) + 1))
    asked, names = asked & 2**32 - 1, item_ids.dictionary

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best = [asked[start:stop] for start, stop in pairwise(bounds)], [
            Ranking()
        ] * len(names)
        for tree in _build_trees(batches, ranks, tree_terms):
            best = [
                tree.search(terms, weights[terms], so_far, k)
                for terms, so_far in zip(queries, best, strict=True)
            ]
        if best:
            scores, doc_ids = map(np.concatenate, zip(*best, strict=True))
            places = np.repeat(
                np.arange(len(best)), [len(ranking.scores) for ranking in best]
            )
            yield pa.record_batch(
                {"item_id": names.take(places), "doc_id": doc_ids, "score": scores}
            )

    m = aliased_columns(
        m=f"50 + (50 * CAST(n AS DECIMAL(19)) * {n_docs}BD) div {n_terms or 1}"
    )
    candidates = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").select(
        "doc_id", *m, "terms", "tfs"
    )
    return candidates.mapInArrow(
        search_trees, f"item_id {id_type}, doc_id long, score long"
    )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    block_bytes: int = BLOCK_BYTES,
    tree_terms: int = TERMS_PER_TREE,
) -> DataFrame:
    """For each `item_id`, the `k` documents with the highest score above zero, as `rank`, `doc_id` and `score`.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z in lower case. N documents have terms,
    L in all, n of them in this one, and df documents hold a term that this one holds tf times. Then

        w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))        m = 50 + (50 * n * N) div L
        score = the sum of w * ((10**9 * tf) div (1000 * tf + 20 * m)) over the item's distinct terms

    Equal scores go by ascending doc_id. Null and empty texts have no terms, and so match nothing. A very long text
    counts whole, and takes memory in proportion to its length. Every row of `docs` is a document, repeated or not, but
    one without doc_id only counts in the statistics. Rows of `items` with the same item_id, null too, are one item
    with all their terms. Other columns are ignored, and if either table is empty there are no rows.

    Items are searched in blocks of about `block_bytes`, each in a pass of its own, and a tree holds about
    `tree_terms` terms. Both bound the memory of a task and never change the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = items.select("item_id", sanitized_text().alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    blocks = split_into_blocks(items, "item_id", block_bytes)
    found = union_by_name(
        *(
            _top_k_per_partition(docs, block.toArrow(), id_type, k, tree_terms)
            for block in blocks
        )
    )

    def best(rows: DataFrame, within: str) -> DataFrame:
        rank = aliased_columns(
            rank=f"row_number() OVER (PARTITION BY {within} ORDER BY score DESC, doc_id)"
        )
        return rows.select("item_id", *rank, "doc_id", "score").filter(f"rank <= {k}")

    # Every task puts documents forward for every item, so an item's are thinned out by several tasks first.
    return best(
        best(found, f"item_id, pmod(xxhash64(doc_id), {get_salt_count(found)})"),
        "item_id",
    )

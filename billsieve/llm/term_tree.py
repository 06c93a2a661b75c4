"""A frequent-pattern tree (FP-tree) over document term vectors, with top-k search.

Terms are numbered by descending document frequency, and each document is stored as the path of its terms in that
order (Han, Pei and Yin, 2000), so documents share common prefixes. Non-branching chains are compressed into one node.
Each node stores the maximum frequency of each term and the minimum length factor in its subtree. These give an upper
bound on all scores in the subtree, which at a leaf equals the document's score. A header table maps each term to the
nodes that contain it.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from billsieve.llm.batches import offsets, concat_ranges

_INITIAL_NODES_PER_BATCH = 8
_NODES_PER_BATCH = 128
_LOW_BITS_MASK = 2**32 - 1


class Ranking(NamedTuple):
    """The current top-k documents, ordered by descending score and then by doc_id."""

    scores: np.ndarray = np.empty(0, np.int64)
    doc_ids: np.ndarray = np.empty(0, np.int64)

    def admits(self, scores: np.ndarray, doc_ids: np.ndarray, k: int) -> np.ndarray:
        """Return a boolean mask of the given documents that would qualify for the top `k`."""
        if len(self.scores) < k:
            return scores > 0
        return (scores > self.scores[-1]) | (scores == self.scores[-1]) & (
            doc_ids < self.doc_ids[-1]
        )

    def with_more(self, scores: np.ndarray, doc_ids: np.ndarray, k: int) -> "Ranking":
        """Return the top `k` of this ranking merged with the given documents."""
        scores = np.concatenate([self.scores, scores])
        doc_ids = np.concatenate([self.doc_ids, doc_ids])
        top_indices = np.lexsort((doc_ids, -scores))[:k]
        return Ranking(scores[top_indices], doc_ids[top_indices])


def _common_prefix_length(path: np.ndarray, other: np.ndarray) -> int:
    length = min(len(path), len(other))
    mismatches = np.flatnonzero(path[:length] != other[:length])
    return mismatches[0] if len(mismatches) else length


class TermTree:
    """An FP-tree over one or more documents. The leaves (documents) are numbered first, and the root is last.

    `doc_offsets` delimits each document's slice of `terms` (in ascending order) and their frequencies `tfs`.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        m: np.ndarray,
        doc_offsets: np.ndarray,
        terms: np.ndarray,
        tfs: np.ndarray,
    ):
        paths = np.split(terms, doc_offsets[1:-1])
        max_tfs = np.split(terms.astype(np.int64) << 32 | tfs, doc_offsets[1:-1])
        min_m = m.tolist()
        min_id = doc_ids.tolist()
        children = [[]] * len(paths)

        def add_internal_node(child_nodes: list[int]) -> int:
            merged = np.sort(np.concatenate([max_tfs[child] for child in child_nodes]))
            max_tfs.append(
                merged[np.append(merged[:-1] >> 32 != merged[1:] >> 32, True)]
            )
            min_m.append(min(min_m[child] for child in child_nodes))
            min_id.append(min(min_id[child] for child in child_nodes))
            children.append(child_nodes)
            return len(children) - 1

        # Visit documents in path order, finalizing pending nodes deeper than the common prefix with the next document.
        order = sorted(
            range(len(paths)), key=lambda leaf: paths[leaf].astype(">u4").tobytes()
        )
        pending_nodes: list[tuple[int, list[int]]] = []
        for node, next_leaf in zip(order, [*order[1:], None], strict=True):
            depth = (
                -1
                if next_leaf is None
                else _common_prefix_length(paths[node], paths[next_leaf])
            )
            while pending_nodes and pending_nodes[-1][0] > depth:
                node = add_internal_node([*pending_nodes.pop()[1], node])
            if not pending_nodes or pending_nodes[-1][0] < depth:
                pending_nodes.append((depth, []))
            pending_nodes[-1][1].append(node)

        entries = np.concatenate(max_tfs)
        self.leaves = len(paths)
        self.root = len(children) - 1
        self.header = offsets(np.bincount(entries >> 32))
        term_order = np.argsort(
            (entries >> 32).astype(np.min_scalar_type(len(self.header))), kind="stable"
        )
        nodes = np.arange(len(max_tfs), dtype=np.min_scalar_type(len(max_tfs)))
        self.holders = np.repeat(nodes, [len(row) for row in max_tfs])[term_order]
        self.tf_max = entries[term_order] & _LOW_BITS_MASK
        self.least_m = np.array(min_m)
        self.least_id = np.array(min_id)
        self.child_bounds = offsets([len(child_nodes) for child_nodes in children])
        self.children = np.array(
            [child for child_nodes in children for child in child_nodes], np.int64
        )

    def bounding(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps nodes to upper bounds on their subtrees' scores for the given query terms."""
        starts, stops = self.header.take([terms, terms + 1], mode="clip")
        entries = concat_ranges(starts, stops - starts)
        entry_nodes, weights = self.holders[entries], np.repeat(weights, stops - starts)
        node_order = np.argsort(entry_nodes, kind="stable")
        counts = np.bincount(entry_nodes, minlength=self.root + 1)
        node_offsets = offsets(counts)

        def compute_bounds(nodes: np.ndarray) -> np.ndarray:
            indices = node_order[concat_ranges(node_offsets[nodes], counts[nodes])]
            tf = self.tf_max[entries[indices]]
            m = np.repeat(self.least_m[nodes], counts[nodes])
            return np.diff(
                offsets(weights[indices] * (10**9 * tf // (1000 * tf + 20 * m)))[
                    offsets(counts[nodes])
                ]
            )

        return compute_bounds

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: Ranking, k: int
    ) -> Ranking:
        """Return `top_k` merged with this tree's best matches, using depth-first branch and bound.

        Branches with the highest upper bounds are pushed last. A subtree is pruned if its upper bound and minimum
        doc_id would not qualify for the top `k`. Once the ranking is full, nodes are expanded in larger batches.
        """
        nodes = np.array([self.root])
        stack = np.empty((2, 0), np.int64)
        compute_bounds = self.bounding(terms, weights)
        while len(nodes) or stack.size:
            upper_bounds = compute_bounds(nodes)
            is_candidate = top_k.admits(upper_bounds, self.least_id[nodes], k)
            if (is_hit := is_candidate & (nodes < self.leaves)).any():
                top_k = top_k.with_more(
                    upper_bounds[is_hit], self.least_id[nodes[is_hit]], k
                )
            branches = np.array([nodes, upper_bounds])[:, is_candidate & ~is_hit]
            stack = np.hstack([stack, branches[:, np.argsort(branches[1])]])

            batch_size = (
                _NODES_PER_BATCH if len(top_k.scores) == k else _INITIAL_NODES_PER_BATCH
            )
            stack, (parents, upper_bounds) = (
                stack[:, :-batch_size],
                stack[:, -batch_size:],
            )
            parents = parents[top_k.admits(upper_bounds, self.least_id[parents], k)]
            starts = self.child_bounds[parents]
            nodes = self.children[
                concat_ranges(starts, self.child_bounds[parents + 1] - starts)
            ]
        return top_k

"""Pairwise conditional random field (CRF) for arbitrary graphs, using loopy belief propagation.

Arrays are indexed by label on the first axis, so operations are vectorized over the nodes or edges of many texts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from billsieve.llm.batches import offsets, lookup_indices

PROPAGATION_ITERATIONS = 8


class Graph(NamedTuple):
    """Hashed node `features` (one row per template), node text IDs (`texts`), and two endpoint rows per edge type."""

    features: np.ndarray
    texts: np.ndarray
    edges: list[np.ndarray]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(logits - logits.max(axis=0), -60))
    return weights / weights.sum(axis=0)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], values.dtype)


def propagate_beliefs(
    unary: np.ndarray,
    pairwise: np.ndarray,
    edges: list[np.ndarray],
    n_iterations: int = PROPAGATION_ITERATIONS,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run synchronous sum-product message passing over all edges in both directions.

    Returns the node beliefs and, per edge type, the cavity beliefs: each endpoint's belief excluding that edge.
    """
    endpoints = np.hstack(edges)
    bounds = offsets([edge_group.shape[1] for edge_group in edges])
    type_slices = list(map(slice, bounds, bounds[1:]))
    n_labels, n_nodes = unary.shape
    # messages[:, side, edge] is the message the edge sends to its endpoint on that side.
    messages = np.zeros((n_labels, *endpoints.shape), unary.dtype)
    log_beliefs = unary
    for _ in range(n_iterations):
        cavity_beliefs = _softmax(log_beliefs.take(endpoints, axis=1) - messages)
        for potential, type_slice in zip(np.exp(pairwise), type_slices, strict=True):
            messages[:, 0, type_slice] = np.log(
                potential @ cavity_beliefs[:, 1, type_slice]
            )
            messages[:, 1, type_slice] = np.log(
                potential.T @ cavity_beliefs[:, 0, type_slice]
            )
        log_beliefs = unary + _sum_by_index(
            endpoints.ravel(), messages.reshape(n_labels, -1), n_nodes
        )
    cavity_beliefs = _softmax(log_beliefs.take(endpoints, axis=1) - messages)
    return _softmax(log_beliefs), [
        cavity_beliefs[:, :, type_slice] for type_slice in type_slices
    ]


@dataclass(frozen=True)
class CrfModel:
    """CRF weights: `unary` per label and feature, and `pairwise` per edge type.

    `features` is sorted. The last column of `unary` is all zeros and is used for unknown features.
    """

    features: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute each node's unary label scores from its own features."""
        return sum(
            self.unary.take(lookup_indices(self.features, row), axis=1)
            for row in features
        )

    def labels(self, scores: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        """Predict the most likely label for each node after belief propagation over `edges`."""
        return propagate_beliefs(scores, self.pairwise, edges)[0].argmax(axis=0)


def train(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_steps: int = 100,
    min_doc_freq: int = 5,
) -> CrfModel:
    """Maximise the likelihood of `labels` with Adam, approximating the marginals by loopy belief propagation.

    Only features that occur in at least `min_doc_freq` texts get weights. Otherwise the model would memorise a
    repeated word instead of learning from its edges. An L1 penalty keeps uninformative feature weights at exactly zero.
    """
    learning_rate = 0.4
    l2_penalty = 0.01
    l1_penalty = 0.3
    doc_freq = (
        pd.Series(np.tile(graph.texts, len(graph.features)))
        .groupby(graph.features.ravel())
        .nunique()
    )
    features = doc_freq.index[doc_freq >= min_doc_freq].to_numpy()
    feature_indices = lookup_indices(features, graph.features) % (len(features) + 1)
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    observed = np.array(
        [one_hot[:, left] @ one_hot[:, right].T for left, right in graph.edges]
    )

    weights = np.zeros(n_labels * (len(features) + 1) + observed.size, np.float32)
    unary = weights[observed.size :].reshape(n_labels, -1)
    pairwise = weights[: observed.size].reshape(observed.shape)
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        beliefs, cavity_beliefs = propagate_beliefs(
            sum(unary.take(row, axis=1) for row in feature_indices),
            pairwise,
            graph.edges,
        )
        expected = []
        for potential, endpoint_beliefs in zip(
            np.exp(pairwise), cavity_beliefs, strict=True
        ):
            left, right = endpoint_beliefs[:, 0], endpoint_beliefs[:, 1]
            expected.append(
                potential
                * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)
            )
        residuals = (one_hot - beliefs).astype(float)
        unary_grad = sum(
            _sum_by_index(row, residuals, unary.shape[1]) for row in feature_indices
        )
        unary_grad[:, -1] = 0
        signs = np.sign(unary)
        unary_grad -= np.where(
            signs, l1_penalty * signs, unary_grad.clip(-l1_penalty, l1_penalty)
        )
        grad = (
            np.concatenate([(observed - expected).ravel(), unary_grad.ravel()])
            - l2_penalty * weights
        )
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        weights += (
            learning_rate
            * (1 - step / (n_steps + 1))
            * moment1
            / (1 - 0.8**step)
            / (np.sqrt(moment2 / (1 - 0.9**step)) + 0.1)
        )
        unary[unary * signs < 0] = 0
    return CrfModel(features, unary.copy(), pairwise.copy())

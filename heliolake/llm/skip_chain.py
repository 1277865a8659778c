"""A skip-chain conditional random field with batched loopy belief propagation.

Chain potentials connect adjacent tokens. Similar tokens within a text form a group, and skip
potentials connect each to the group's anchor: the token whose unary potential is lowest for label 0.
This star topology propagates evidence between any two mentions in two steps, regardless of
distance, and needs no more edges than the group has members. See Sutton and McCallum, "Collective
segmentation and labeling of distant entities in information extraction" (2004).

Label-by-token arrays have one row per label. Label 0 is non-entity text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

# Fixed so that a text's labels do not depend on the other texts in its batch.
_MESSAGE_PASSING_SWEEPS = 6
# Scores are clipped to within this range of the maximum to prevent underflow in products.
_SCORE_RANGE = 20.0
# One per field of Weights. Edge weights that grow too early keep messages from converging.
_LEARNING_RATES = (2.0, 0.2, 0.5, 0.2)
# Keeps weights at zero for words that co-occur with a mention only by chance.
_L1_PENALTY = 1.0


@dataclass(frozen=True)
class Graph:
    """Token features and edge structure for a batch of texts."""

    # Feature ID of each token, with one row per feature template.
    features: np.ndarray
    # Indices of tokens followed by another text, where there is no chain edge.
    breaks: np.ndarray
    # Indices of tokens that appear to form one name with the next, which use the joint potential.
    joints: np.ndarray
    # Indices of tokens eligible for skip edges, and their contiguous, zero-based group IDs.
    mentions: np.ndarray
    groups: np.ndarray


@dataclass(frozen=True)
class Weights:
    """Log potentials per feature and label, and per label pair for each edge type."""

    features: np.ndarray
    chain: np.ndarray
    joint: np.ndarray
    skip: np.ndarray


class Beliefs:
    """The result of sum-product message passing over all edges of a graph."""

    def __init__(self, graph: Graph, weights: Weights) -> None:
        self._breaks = graph.breaks
        self._joints = graph.joints
        self._chain, self._joint, self._skip = np.exp(
            [weights.chain, weights.joint, weights.skip]
        )
        scores = (weights.features.take(row, axis=0) for row in graph.features)
        self._own = _normalise(_stable_exp(np.ascontiguousarray(sum(scores).T)))

        order = np.lexsort([self._own[0, graph.mentions], graph.groups])
        mentions = graph.mentions[order]
        groups = graph.groups[order]
        is_anchor = np.diff(groups, prepend=-1) > 0
        self._repeats = mentions[~is_anchor]
        linked_groups, self._groups, self._sizes = np.unique(
            groups[~is_anchor], return_inverse=True, return_counts=True
        )
        self._anchors = mentions[is_anchor][linked_groups]

        # Each token's unary potential multiplied by its incoming skip-edge messages.
        self._informed = self._own.copy()
        self._from_left, self._from_right = np.ones_like(self._own), np.ones_like(
            self._own
        )
        for _ in range(_MESSAGE_PASSING_SWEEPS):
            self._pass_along_chain()
            self._pass_along_skips()

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _normalise(self._informed * self._from_left * self._from_right)

    def edge_errors(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return observed minus expected label-pair counts for chain, joint and skip edges."""
        one_hot = (labels == np.arange(len(self._chain))[:, None]).astype(np.float32)
        left = self._informed * self._from_left
        right = self._informed * self._from_right
        chain_indices = np.delete(
            np.arange(len(labels) - 1), np.append(self._breaks, self._joints)
        )
        adjacent_errors = [
            one_hot[:, idx] @ one_hot[:, idx + 1].T
            - _sum_pairwise_marginals(left[:, idx], potential, right[:, idx + 1])
            for idx, potential in (
                (chain_indices, self._chain),
                (self._joints, self._joint),
            )
        ]
        skip_counts = (
            one_hot[:, self._anchors[self._groups]] @ one_hot[:, self._repeats].T
        )
        return [
            *adjacent_errors,
            skip_counts - _sum_pairwise_marginals(*self._skip_ends),
        ]

    def _pass_along_chain(self) -> None:
        def compute_messages(
            sender_beliefs: np.ndarray, chain: np.ndarray, joint: np.ndarray
        ) -> np.ndarray:
            messages = chain @ sender_beliefs
            messages[:, self._joints] = joint @ sender_beliefs[:, self._joints]
            return _normalise(messages)

        sender_beliefs = self._informed[:, :-1] * self._from_left[:, :-1]
        self._from_left[:, 1:] = compute_messages(
            sender_beliefs, self._chain.T, self._joint.T
        )
        sender_beliefs = self._informed[:, 1:] * self._from_right[:, 1:]
        self._from_right[:, :-1] = compute_messages(
            sender_beliefs, self._chain, self._joint
        )
        self._from_left[:, self._breaks + 1] = 1
        self._from_right[:, self._breaks] = 1

    def _pass_along_skips(self) -> None:
        anchor_beliefs, repeat_beliefs = (
            _normalise(
                self._own[:, idx] * self._from_left[:, idx] * self._from_right[:, idx]
            )
            for idx in (self._anchors, self._repeats)
        )
        # Repeated mentions are highly correlated, so their edges are reweighted to count as one.
        # Otherwise many uninformative mentions would outweigh a single informative one.
        log_incoming = np.log(self._skip @ repeat_beliefs)
        mean_log_incoming = (
            np.array([np.bincount(self._groups, row) for row in log_incoming])
            / self._sizes
        )
        other_messages = _stable_exp(mean_log_incoming[:, self._groups] - log_incoming)
        cavity_beliefs = anchor_beliefs[:, self._groups] * other_messages
        outgoing = _normalise(self._skip.T @ cavity_beliefs)
        self._informed[:, self._repeats] = self._own[:, self._repeats] * outgoing
        self._informed[:, self._anchors] = self._own[:, self._anchors] * _stable_exp(
            mean_log_incoming
        )
        self._skip_ends = cavity_beliefs, self._skip, repeat_beliefs


def fit_weights(
    batches: Sequence[tuple[Graph, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int = 5,
) -> Weights:
    """Maximise the label likelihood with Adagrad, using beliefs as approximate marginals.

    Weights are averaged over the last epoch because each step is biased towards its own batch.
    """
    shapes = [(n_features, n_labels), *[(n_labels, n_labels)] * 3]
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    squared_grad_sums = [np.ones(shape, np.float32) for shape in shapes]
    weights = Weights(*parameters)
    averages = [np.zeros(shape, np.float32) for shape in shapes]
    for epoch, (graph, labels) in product(range(epochs), batches):
        beliefs = Beliefs(graph, weights)
        errors = (labels == np.arange(n_labels)[:, None]) - beliefs.marginals()
        feature_ids, n_templates = graph.features.ravel(), len(graph.features)
        feature_gradients = [
            np.bincount(feature_ids, np.tile(row, n_templates), n_features)
            for row in errors
        ]
        gradients = np.transpose(feature_gradients), *beliefs.edge_errors(labels)
        for param, squared_grad_sum, gradient, rate in zip(
            parameters, squared_grad_sums, gradients, _LEARNING_RATES
        ):
            squared_grad_sum += gradient**2
            step_size = rate / np.sqrt(squared_grad_sum)
            param += step_size * gradient
            shrinkage = step_size * _L1_PENALTY / len(batches)
            param -= np.clip(param, -shrinkage, shrinkage)
        if epoch == epochs - 1:
            for average, param in zip(averages, parameters):
                average += param / len(batches)
    return Weights(*averages)


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE))


def _normalise(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values


def _sum_pairwise_marginals(
    left: np.ndarray, potential: np.ndarray, right: np.ndarray
) -> np.ndarray:
    normalisers = (left * (potential @ right)).sum(axis=0)
    return potential * ((left / normalisers) @ right.T)

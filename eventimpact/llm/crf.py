"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

import numpy as np

from eventimpact.llm.fitting import minimize

Features = Collection[str]

# Marks transition features, which describe the relationship between an item and its predecessor.
TRANSITION_PREFIX = "bond:"


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF with emission feature weights for label 1 and a matrix of transition scores.

    ``bonds`` holds the transition feature weights, which apply when an item has the same label as its predecessor.
    """

    weights: dict[str, float]
    transitions: list[list[float]]
    bonds: dict[str, float] = field(default_factory=dict)

    def decode(self, items: Sequence[Features]) -> list[bool]:
        """Return the most probable label sequence using the Viterbi algorithm."""
        if not items:
            return []
        (t00, t01), (t10, t11) = self.transitions
        score_0 = 0.0
        score_1 = _total(self.weights, items[0])
        backpointers = []
        for features in items[1:]:
            edge_score = _total(self.bonds, features)
            to_0 = (score_0 + t00 + edge_score, score_1 + t10)
            to_1 = (score_0 + t01, score_1 + t11 + edge_score)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            score_0 = max(to_0)
            score_1 = max(to_1) + _total(self.weights, features)
        labels = [score_1 > score_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[tuple[Sequence[Features], Sequence[bool]]], ridge: float = 0.5
) -> ChainCrf:
    """Fit a CRF to labelled feature sequences by maximising the L2-regularised conditional log-likelihood."""
    sequences = [(items, labels) for items, labels in sequences if items]
    items = [features for seq_items, _ in sequences for features in seq_items]
    labels = np.array(
        [label for _, seq_labels in sequences for label in seq_labels], np.int64
    )
    feature_ids = {
        name: index for index, name in enumerate(sorted(set().union(*items)))
    }
    active_ids = np.array(
        [feature_ids[name] for features in items for name in sorted(features)], np.int64
    )
    item_ids = np.repeat(
        np.arange(len(items)), np.array(list(map(len, items)), np.int64)
    )
    # Weights are summed into two bins per item: the label-1 emission score and the same-label transition score.
    bins = (
        2 * item_ids
        + np.array(
            [name.startswith(TRANSITION_PREFIX) for name in feature_ids], np.int64
        )[active_ids]
    )

    # Forward-backward is vectorised across sequences: each step holds the indices of all items at one position.
    positions = np.array(
        [position for seq_items, _ in sequences for position in range(len(seq_items))],
        np.int64,
    )
    steps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )[1:]
    non_initial = np.flatnonzero(positions)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.column_stack(
        [labels, (positions > 0) & (labels == np.roll(labels, 1))]
    )

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(bins, parameters[4:][active_ids], 2 * len(items)).reshape(
            -1, 2
        )
        emissions = scores[:, :1] * [0.0, 1.0]
        transitions = parameters[:4].reshape(2, 2) + scores[:, 1, None, None] * np.eye(
            2
        )
        forward, backward = _forward_backward(emissions, transitions, steps)
        log_z = np.logaddexp.reduce(forward + backward, axis=1, keepdims=True)

        suffix_scores = (emissions + backward - log_z)[non_initial, None]
        pair_marginals = np.exp(
            forward[non_initial - 1, :, None] + transitions[non_initial] + suffix_scores
        )
        expected = np.zeros(observed.shape)
        expected[:, 0] = np.exp(forward + backward - log_z)[:, 1]
        expected[non_initial, 1] = pair_marginals[:, 0, 0] + pair_marginals[:, 1, 1]
        nll = (
            log_z[positions == 0].sum()
            - np.sum(scores * observed)
            - parameters[:4] @ transition_counts
        )
        feature_gradient = np.bincount(
            active_ids, (expected - observed).ravel()[bins], len(feature_ids)
        )
        gradient = np.concatenate(
            [pair_marginals.sum(axis=0).ravel() - transition_counts, feature_gradient]
        )
        return (
            nll + ridge * (parameters @ parameters) / 2,
            gradient + ridge * parameters,
        )

    fitted = minimize(compute_loss_and_gradient, np.zeros(4 + len(feature_ids)))
    weights = dict(zip(feature_ids, fitted[4:].tolist()))
    transition_weights = {
        name: weights.pop(name)
        for name in feature_ids
        if name.startswith(TRANSITION_PREFIX)
    }
    return ChainCrf(weights, fitted[:4].reshape(2, 2).tolist(), transition_weights)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-space forward and backward scores for each item and label."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for step in steps:
        forward[step] += np.logaddexp.reduce(
            forward[step - 1, :, None] + transitions[step], axis=1
        )
    for step in reversed(steps):
        suffix_scores = emissions[step] + backward[step]
        backward[step - 1] = np.logaddexp.reduce(
            transitions[step] + suffix_scores[:, None], axis=2
        )
    return forward, backward


def _total(weights: dict[str, float], features: Features) -> float:
    return sum(map(weights.get, weights.keys() & features))

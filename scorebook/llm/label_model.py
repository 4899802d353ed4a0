"""A generative label model that combines votes from noisy, correlated labeling functions into label probabilities.

Conditioned on the true label, dependencies between labeling functions (LFs) form a forest: each LF has at
most one parent, so two LFs that usually fire together count as little more than one. The forest (Chow and
Liu, 1968) and the firing rates are fitted by expectation-maximisation (EM) on vote pattern counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior firing rate of an LF for each label, and the strength of that prior as a pseudo-count of rows.
PRIOR_FIRING = np.array([0.001, 0.2])
PRIOR_ROWS = 1.0
# Ignore weaker dependencies: allowing all of them would let the model explain the votes without the label.
MIN_CORRELATION = 0.2


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where `firing[v, y, p]` is P(LF v fires | label y, parent vote p).

    Roots have parent -1. `accuracies` holds the probability that each LF is correct when it fires, and
    `correlations` holds the pairwise LF correlations conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        rates = self.firing[
            np.arange(len(self.parents)), :, _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        return sigmoid(
            log_likelihoods[:, 1]
            - log_likelihoods[:, 0]
            + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    init_weight: float = 0.0,
    n_iter: int = 100,
) -> LabelModel:
    """Fit a label model to vote patterns weighted by their row `counts`. Labels are 0, 1, or NaN if unknown.

    EM is initialised by assuming that any positive vote is probably correct. Each iteration blends these
    initial probabilities back in with weight `init_weight`.
    """
    probs = init_probs = np.where(votes.any(axis=1), 0.95, 0.01)
    for _ in range(n_iter):
        probs = np.where(
            np.isnan(labels),
            init_weight * init_probs + (1 - init_weight) * probs,
            labels,
        )
        model = _fit_weighted_model(
            votes, counts[:, None] * np.column_stack([1 - probs, probs])
        )
        probs = model.posterior(votes)
    return model


def _fit_weighted_model(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, where `weights[i, y]` is the expected number of rows with pattern i and label y."""
    one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
    # Axes: label, first LF, second LF, first LF's vote, second LF's vote.
    joint = (
        np.einsum("ny,nva,nwb->yvwab", weights, one_hot, one_hot, optimize=True) + 1e-12
    )
    totals = joint.sum(axis=(3, 4), keepdims=True)
    independent = (
        joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True) / totals
    )
    covariance = (joint - independent)[..., 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    correlations = covariance / np.outer(std, std)
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
    parents = _maximum_spanning_forest(
        np.where(abs(correlations) >= MIN_CORRELATION, mutual_info, 0)
    )

    firing_counts = votes.T @ weights
    base_rates = (firing_counts + PRIOR_ROWS * PRIOR_FIRING) / (
        weights.sum(axis=0) + PRIOR_ROWS
    )
    parent_one_hot = np.eye(2)[_parent_votes(votes, parents)]
    firing = (
        np.einsum("ny,nv,nvp->vyp", weights, votes, parent_one_hot, optimize=True)
        + PRIOR_ROWS * base_rates[:, :, None]
    ) / (np.einsum("ny,nvp->vyp", weights, parent_one_hot) + PRIOR_ROWS)
    prior = (weights[:, 1].sum() + 1) / (weights.sum() + 10)
    accuracies = base_rates[:, 1] * prior / (base_rates @ [1 - prior, prior])
    return LabelModel(
        prior, parents, firing.clip(1e-15, 1 - 1e-15), accuracies, correlations
    )


def _maximum_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each node's parent in the spanning forest that maximises mutual information."""
    parents = np.full(len(mutual_info), -1)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if mutual_info[parent, child] > 0 else -1
        ), True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0).astype(int)

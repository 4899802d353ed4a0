"""Linear support vector machines for sparse features, with one-vs-one multiclass voting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from scorebook.llm.blocks import RaggedArray

# Grid of scale factors searched by `fit_platt_scale`.
_SCALES = np.geomspace(0.1, 50, 80)


@dataclass
class SparseRows:
    """A CSR-style sparse matrix: `columns` holds each row's non-zero column indices and `amounts` their values."""

    columns: RaggedArray
    amounts: np.ndarray

    def __len__(self) -> int:
        return len(self.columns.lengths)

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.columns.offsets[row], self.columns.offsets[row + 1])
        return self.columns.values[row_slice], self.amounts[row_slice]

    def times(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Multiply the selected rows by a weight matrix or vector."""
        products = [
            values @ weights.take(columns, axis=0)
            for columns, values in map(self.__getitem__, rows)
        ]
        return np.array(products, np.float64).reshape(len(rows), *weights.shape[1:])


def fit_svm(
    features: SparseRows,
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 60,
) -> np.ndarray:
    """Fit weights w that minimise |w|^2 / 2 + cost * sum(max(0, 1 - label * dot(w, x))^2), skipping rows labelled 0.

    Uses dual coordinate descent (Hsieh et al., 2008), shuffling the rows with a fixed seed.
    """
    rows = [(*features[row], float(labels[row])) for row in np.flatnonzero(labels)]
    diagonal_shift = 1 / (2 * cost)
    hessian_diagonal = [
        float(values @ values) + diagonal_shift for _, values, _ in rows
    ]
    weights = np.zeros(n_features)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for row in rng.permutation(len(rows)).tolist():
            columns, values, label = rows[row]
            gradient = (
                label * float(weights[columns] @ values)
                - 1
                + diagonal_shift * duals[row]
            )
            if step := max(-gradient / hessian_diagonal[row], -duals[row]):
                duals[row] += step
                weights[columns] += step * label * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights


def fit_platt_scale(margins: np.ndarray) -> float:
    """Fit the scale factor that converts margins to log-odds (Platt, 1999).

    `margins` should come from held-out rows and be signed so that positive values favour the true class.
    """
    target = (len(margins) + 1) / (len(margins) + 2)
    logits = np.outer(_SCALES, margins)
    losses = target * np.logaddexp(0, -logits) + (1 - target) * np.logaddexp(0, logits)
    return float(_SCALES[losses.sum(axis=1).argmin()]) if len(margins) else 1.0


def vote(log_odds: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and its probability using one-vs-one voting.

    `log_odds` has one column per class pair in `combinations` order; positive values favour the first class.
    The class with the most votes wins, with ties broken by higher probability, then lower class index.
    Probabilities are estimated by pairwise coupling (Price et al., 1995).
    """
    votes = np.zeros((n_classes, len(log_odds)))
    inverse_probs = np.ones((n_classes, len(log_odds)))
    for class_a, class_b, logits in zip(
        *np.triu_indices(n_classes, 1), log_odds.T.clip(-50, 50)
    ):
        votes[class_a] += logits > 0
        votes[class_b] += logits < 0
        inverse_probs[class_a] += np.exp(-logits)
        inverse_probs[class_b] += np.exp(logits)
    probs = 1 / inverse_probs / (1 / inverse_probs).sum(axis=0)
    predictions = (votes + probs / 2).argmax(axis=0)
    return predictions, probs[predictions, np.arange(len(predictions))]

"""A linear classifier trained from positive and unlabelled examples only.

Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017. Unlabelled text is a mixture of
positives (a fraction ``prior``) and negatives, so the loss on negatives can be estimated without negative labels:

    risk = prior * loss(P as positive) + max(0, loss(U as negative) - prior * loss(P as negative))

Without the ``max``, a flexible model drives that difference below zero by overfitting the positives.
"""

from dataclasses import dataclass

import numpy as np

from fleetlake.llm.descent import Adam, sigmoid

_TRAINING_STEPS = 300
# Dropout makes each feature learn a useful weight, even when co-occurring features would suffice.
_DROPOUT = 0.3
# L2 regularization strength for the weights (toward zero) and bias (toward the prior), in misclassified positives.
_WEIGHT_PULL, _BIAS_PULL = 0.1, 3.0


@dataclass(frozen=True)
class Examples:
    """A sparse binary feature matrix in COO format: example ``rows[i]`` has feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log odds of each example. The last weight is the bias."""
        return np.bincount(self.rows, weights[self.columns], self.count) + weights[-1]

    def thinned(self, rng: np.random.Generator) -> "Examples":
        """Return a copy of the examples with feature dropout applied."""
        keep_mask = rng.random(len(self.rows)) >= _DROPOUT
        return Examples(self.rows[keep_mask], self.columns[keep_mask], self.count)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean positive-class probability and its gradient.

        The mean is the sigmoid loss with all examples labelled negative; one minus it is the loss with all positive.
        """
        scores = sigmoid(self.margins(weights))
        margin_grads = scores * (1 - scores) / self.count
        gradient = np.bincount(
            self.columns, margin_grads[self.rows], len(weights)
        ).astype(float)
        gradient[-1] = margin_grads.sum()
        return scores.mean(), gradient


def fit_non_negative_pu(
    positives: Examples, unlabelled: Examples, num_features: int, prior: float
) -> np.ndarray:
    """Fit the classifier and return its feature weights, constrained to be non-negative, followed by the bias.

    While the estimated loss on negatives is below zero, a step does gradient ascent on that term instead.
    """
    initial_weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    l2_strength = (
        np.append(np.full(num_features, _WEIGHT_PULL), _BIAS_PULL)
        * prior
        / positives.count
    )
    weights = initial_weights.copy()
    optimizer = Adam(rate=0.05)
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        positive_score, positive_grad = positives.thinned(rng).mean_score(weights)
        unlabelled_score, unlabelled_grad = unlabelled.thinned(rng).mean_score(weights)
        negative_grad = unlabelled_grad - prior * positive_grad
        is_overfitting = unlabelled_score < prior * positive_score
        gradient = (
            -negative_grad if is_overfitting else negative_grad - prior * positive_grad
        )
        weights -= optimizer.step(gradient + l2_strength * (weights - initial_weights))
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights

"""Linear models for positive-unlabelled (PU) learning, where no labelled negatives are available.

Every feature indicates the negative class, so weights are constrained to be non-positive. This prevents one
defect from offsetting another.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_N_ITERATIONS = 400
_LEARNING_RATE = 0.05

# Maps the positive and unlabelled margins to the gradient of the loss with respect to each margin.
LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class LinearModel(NamedTuple):
    """A linear classifier that predicts the positive class when the margin ``features @ weights + bias`` exceeds 0."""

    weights: np.ndarray
    bias: float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_ranker(positive: np.ndarray, unlabelled: np.ndarray) -> LinearModel:
    """Fit a logistic regression that separates positive from unlabelled examples.

    The model needs no class prior and ranks positives above negatives (Elkan and Noto, 2008).
    """

    def loss_gradient(
        positive_margins: np.ndarray, unlabelled_margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return -sigmoid(-positive_margins) / len(positive), sigmoid(
            unlabelled_margins
        ) / len(unlabelled)

    return _optimize_with_adam(positive, unlabelled, loss_gradient)


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from ranker score histograms, highest bin first.

    Above a threshold that no negative reaches, the unlabelled tail fraction equals the prior times the positive
    tail fraction. The threshold is chosen to minimise the upper confidence bound on that ratio (Garg et al., 2021).
    """
    n_positive = positive_counts.sum()
    n_unlabelled = unlabelled_counts.sum()
    positive_tail = positive_counts.cumsum() / n_positive
    unlabelled_tail = unlabelled_counts.cumsum() / n_unlabelled
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    sampling_error = np.sqrt(2 / n_positive) + np.sqrt(2 / n_unlabelled)
    best_bin = np.argmin((unlabelled_tail + sampling_error) / positive_tail)
    return float(min(1, unlabelled_tail[best_bin] / positive_tail[best_bin]))


def fit_non_negative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LinearModel:
    """Fit a classifier by minimising the non-negative PU risk with the sigmoid loss (Kiryo et al., 2017).

    The negative-class risk is the risk of treating all unlabelled examples as negative, minus the positives'
    contribution. A value below zero indicates overfitting, so that step performs gradient ascent on it instead.
    """

    def loss_gradient(
        positive_margins: np.ndarray, unlabelled_margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_probs = sigmoid(positive_margins)
        unlabelled_probs = sigmoid(unlabelled_margins)
        positive_grad = prior * positive_probs * (1 - positive_probs) / len(positive)
        unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled)
        if unlabelled_probs.mean() - prior * positive_probs.mean() < 0:
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return _optimize_with_adam(positive, unlabelled, loss_gradient)


def _optimize_with_adam(
    positive: np.ndarray, unlabelled: np.ndarray, loss_gradient: LossGradientFn
) -> LinearModel:
    """Run Adam on standardised features, starting from zero. L2 regularisation is stronger with fewer positives."""
    l2_penalty = 1e-4 + 0.2 / len(positive)
    mean = unlabelled.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), 0.1)
    samples = [
        np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
        for rows in (positive, unlabelled)
    ]
    params, first_moment, second_moment = np.zeros((3, len(mean) + 1))
    for step in range(1, _N_ITERATIONS + 1):
        positive_grad, unlabelled_grad = loss_gradient(
            samples[0] @ params, samples[1] @ params
        )
        gradient = (
            positive_grad @ samples[0]
            + unlabelled_grad @ samples[1]
            + l2_penalty * np.append(params[:-1], 0)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = params - _LEARNING_RATE * direction
        params[:-1] = np.minimum(params[:-1], 0)
    weights = params[:-1] / scale
    return LinearModel(weights, float(params[-1] - weights @ mean))

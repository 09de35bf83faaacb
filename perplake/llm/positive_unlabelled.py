"""Positive-unlabelled (PU) learning: train linear classifiers without labelled negative examples.

Unlabelled data is a mixture of both classes, so the loss on negatives can be estimated as the loss on the unlabelled
data minus the class prior times the same loss on the positives. A flexible model overfits by driving that estimate
below zero, which the non-negative risk estimator prevents (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

As in multiple-instance learning, an example is a bag of windows and is positive if any window is. A bag's odds are the
mean of its windows' odds, which assumes each window is equally likely to be the positive one. An isolated feature
therefore has less influence in a longer example.
"""

from typing import NamedTuple

import numpy as np

NUM_CLASSIFIERS = 5
DROPOUT_RATE = 0.3
TRAINING_STEPS = 250
LEARNING_RATE = 0.3
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.99


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Examples(NamedTuple):
    """Bags of windows in sparse format. `sizes` holds the number of windows in each bag.

    Only windows with a feature are indexed, and `bags` maps each one to its bag, in ascending order. Each
    (`windows`, `features`) pair is one occurrence of a feature in a window.
    """

    windows: np.ndarray
    features: np.ndarray
    bags: np.ndarray
    sizes: np.ndarray

    def thinned(self, rng: np.random.Generator) -> "Examples":
        keep_mask = rng.random(len(self.windows)) >= DROPOUT_RATE
        return self._replace(
            windows=self.windows[keep_mask], features=self.features[keep_mask]
        )

    def _pooled(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's margin, and each indexed window's fraction of its bag's odds."""
        num_bags = len(self.sizes)
        logits = np.bincount(self.windows, weights[self.features], len(self.bags))
        empty_counts = self.sizes - np.bincount(self.bags, minlength=num_bags)
        max_logits = np.where(empty_counts > 0, 0, -np.inf)
        np.maximum.at(max_logits, self.bags, logits)
        odds = np.exp(logits - max_logits[self.bags])
        totals = np.bincount(self.bags, odds, num_bags) + empty_counts * np.exp(
            -np.maximum(max_logits, 0)
        )
        return (
            max_logits + np.log(totals / self.sizes) + weights[-1],
            odds / totals[self.bags],
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each bag's log-odds. A window's log-odds is the sum of its feature weights; the last weight is the bias."""
        return self._pooled(weights)[0]

    def negative_loss(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss with every bag labelled negative, and its gradient."""
        margins, odds_fractions = self._pooled(weights)
        losses = sigmoid(margins)
        margin_grads = losses * (1 - losses) / len(self.sizes)
        feature_grads = np.bincount(
            self.features,
            (margin_grads[self.bags] * odds_fractions)[self.windows],
            len(weights) - 1,
        )
        return losses.mean(), np.append(feature_grads, margin_grads.sum())


def non_negative_risk(
    positive: Examples, unlabelled: Examples, prior: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the prior-corrected risk and the gradient to use for descent.

    If the estimated risk on negatives is below zero, it is clamped to zero and its negated gradient is returned, so
    that the next step increases it.
    """
    positive_loss, positive_grad = positive.negative_loss(weights)
    unlabelled_loss, unlabelled_grad = unlabelled.negative_loss(weights)
    positive_risk = prior * (1 - positive_loss)
    negative_risk = unlabelled_loss - prior * positive_loss
    negative_grad = unlabelled_grad - prior * positive_grad
    if negative_risk < 0:
        return positive_risk, -negative_grad
    return positive_risk + negative_risk, negative_grad - prior * positive_grad


def fit_weights(
    positive: Examples,
    unlabelled: Examples,
    num_features: int,
    prior: float,
    l1_penalty: float,
) -> np.ndarray:
    """Train with Adam and L1 regularization. Return the feature weights, which may be negative, followed by the bias."""
    weights = np.zeros(num_features + 1)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, TRAINING_STEPS + 1):
        _, gradient = non_negative_risk(positive, unlabelled, prior, weights)
        gradient[:-1] += l1_penalty * np.sign(weights[:-1])
        first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
        second_moment += (1 - ADAM_BETA2) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - ADAM_BETA1**step)
            / (np.sqrt(second_moment / (1 - ADAM_BETA2**step)) + 1e-12)
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return weights


def fit_ensemble(
    positive: Examples,
    unlabelled: Examples,
    num_features: int,
    prior: float,
    l1_penalty: float,
) -> np.ndarray:
    """Return the mean weights of several classifiers, each trained with its own random feature dropout.

    A single classifier relies on the fewest features that explain its training data, and misses texts that contain
    only other features.
    """
    rng = np.random.default_rng(0)
    subsamples = (
        (positive.thinned(rng), unlabelled.thinned(rng)) for _ in range(NUM_CLASSIFIERS)
    )
    return np.mean(
        [
            fit_weights(*subsample, num_features, prior, l1_penalty)
            for subsample in subsamples
        ],
        axis=0,
    )

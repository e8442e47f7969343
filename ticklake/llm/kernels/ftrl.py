"""Multinomial logistic regression using Follow-the-Regularized-Leader (McMahan et al., 2013)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ticklake.llm.kernels.ngrams import SparseRows


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with a smoothed learning rate and elastic net regularization.

    The state is an array of shape ``[2, feature, class]`` holding the adjusted gradient sums and
    the squared gradient sums. Weights are derived from it in closed form, and are zero where the
    magnitude of the adjusted sum is at most ``l1``.
    """

    rate: float = 2.0
    smoothing: float = 0.02
    l1: float = 0.002
    l2: float = 0.002

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        grad_sums, squared_grad_sums = state
        thresholded = grad_sums.clip(-self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update the state in place, one example at a time."""
        for (start, end), label in zip(pairwise(rows.offsets), labels):
            features = rows.features[start:end]
            values = rows.values[start:end]
            feature_state = state.take(features, axis=1)
            weights = self.weights(feature_state)
            errors = np.exp(log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_grad_sums = feature_state[1] + gradient**2
            sigma = (np.sqrt(squared_grad_sums) - np.sqrt(feature_state[1])) / self.rate
            state[:, features] = (
                feature_state[0] + gradient - sigma * weights,
                squared_grad_sums,
            )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))

"""Logistic regression on sparse examples, trained with FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse vector: unique feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]

MAX_LOGIT = 35


def sigmoid(logits):
    return 1 / (1 + np.exp(-np.clip(logits, -MAX_LOGIT, MAX_LOGIT)))


@dataclass(frozen=True)
class Ftrl:
    """Optimizer with per-coordinate learning rate `alpha / (beta + sqrt(sum(gradient ** 2)))`.

    A weight stays exactly 0 until the magnitude of its accumulated gradient exceeds `l1`.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 10

    def fit(
        self, examples: Sequence[Example], labels: Sequence[int], n_features: int
    ) -> np.ndarray:
        """Fit one weight per feature, shuffling the examples each epoch with a fixed seed."""
        z_sums = np.zeros(n_features)
        squared_grad_sums = np.zeros(n_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values = examples[index]
                z = z_sums[features]
                n = squared_grad_sums[features]
                weights = self._weights(z, n)
                gradient = (sigmoid(weights @ values) - labels[index]) * values
                squared_grad_sums[features] = new_n = n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
                z_sums[features] = z + gradient - sigma * weights
        return self._weights(z_sums, squared_grad_sums)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        inverse_learning_rate = (self.beta + np.sqrt(n)) / self.alpha
        return (np.clip(z, -self.l1, self.l1) - z) / (inverse_learning_rate + self.l2)

"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al. 2013)."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class FtrlOptimiser:
    """Follow-the-regularised-leader with per-weight learning rates and an elastic-net penalty."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def fit(
        self, examples: Iterable[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit a weight per feature and class in one pass. The L1 penalty leaves most at zero."""
        linear, grad_norms = np.zeros((2, num_features, num_classes), np.float32)
        for indices, values, label in examples:
            old_linear = linear.take(indices, axis=0)
            old_norms = grad_norms.take(indices, axis=0)
            weights = self._leader(old_linear, old_norms)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            grad_norms[indices] = new_norms = np.sqrt(old_norms**2 + gradient**2)
            linear[indices] = (
                old_linear + gradient - (new_norms - old_norms) / self.alpha * weights
            )
        return self._leader(linear, grad_norms)

    def _leader(self, linear: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises held-out log loss (Guo et al. 2017).

    Targets are smoothed as in Platt scaling; otherwise a classifier with perfect accuracy would be
    calibrated to 100% confidence.
    """
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    low, high = 1e-2, 1e2
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    while high / low > 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high

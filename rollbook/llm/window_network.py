"""A feed-forward network that predicts a masked word's class from its context window."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import sizes_to_offsets

_ADAM_BETAS = 0.9, 0.99
_ADAM_EPSILON = 1e-14


class _Layers(NamedTuple):
    embedding: np.ndarray
    to_hidden: np.ndarray
    hidden_bias: np.ndarray
    to_group: np.ndarray
    group_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """Network dimensions.

    The input is ``reach`` context words per side, from a vocabulary of size ``inputs``. The output
    has ``branches ** 2`` classes.
    """

    reach: int = 2
    inputs: int = 8192
    width: int = 16
    hidden: int = 32
    branches: int = 32

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        hidden, branches = self.hidden, self.branches
        return [
            (self.inputs, self.width),
            *[(hidden, 2 * self.reach * self.width), (hidden, 1)],
            *[(branches, hidden), (branches, 1)],
            *[(branches, branches, hidden), (branches, branches, 1)],
        ]

    def layers(self, parameters: np.ndarray) -> _Layers:
        """Return per-layer views into a flat parameter vector."""
        parts = np.split(parameters, sizes_to_offsets([*map(prod, self.shapes)])[1:-1])
        return _Layers(*map(np.reshape, parts, self.shapes))


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings, a tanh layer, and a hierarchical softmax over groups, then classes in a group.

    A batch is a context matrix, with one row of input ids per word, and the words' target classes,
    which must be sorted ascending. Activations have one column per word so that NumPy reduces along
    long rows, and are updated in place so that they stay in the CPU cache.
    """

    architecture: Architecture
    parameters: np.ndarray

    @classmethod
    def untrained(cls, architecture: Architecture, class_counts: np.ndarray, seed: int):
        """Initialise a network that predicts the class priors given by ``class_counts``."""
        parameters = np.zeros(sum(map(prod, architecture.shapes)), np.float32)
        layers = architecture.layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        fan_in = layers.to_hidden.shape[1]
        layers.to_hidden[:] = rng.normal(0, fan_in**-0.5, layers.to_hidden.shape)
        counts = np.maximum(class_counts, 1e-9).reshape(layers.class_bias.shape)
        layers.group_bias[:], layers.class_bias[:] = np.log(counts.sum(axis=1)), np.log(
            counts
        )
        return cls(architecture, parameters)

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        probs = self._forward(contexts, classes)[-1]
        tiny = np.finfo(np.float32).tiny
        return np.log(np.maximum(probs[self._targets(classes)], tiny)).sum(axis=0)

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Compute the gradient of the batch's summed negative log-likelihood by backpropagation."""
        gradient = np.zeros_like(self.parameters)
        layers = self._layers
        grads = self.architecture.layers(gradient)
        inputs, hidden, errors = self._forward(contexts, classes)
        errors[self._targets(classes)] -= 1
        grads.to_group[:], grads.group_bias[:, 0] = errors[0] @ hidden.T, errors[0].sum(
            axis=1
        )
        d_hidden = layers.to_group.T @ errors[0]
        for group, cols in self._groups(classes):
            error = errors[1][:, cols]
            grads.to_class[group] = error @ hidden[:, cols].T
            grads.class_bias[group, :, 0] = error.sum(axis=1)
            d_hidden[:, cols] += layers.to_class[group].T @ error
        hidden *= hidden
        d_hidden *= np.subtract(1, hidden, out=hidden)
        grads.to_hidden[:], grads.hidden_bias[:, 0] = d_hidden @ inputs, d_hidden.sum(
            axis=1
        )
        # View the gradients as complex to scatter-add two embedding columns for the cost of one.
        complex_dtype = np.result_type(gradient, np.complex64)
        d_inputs = np.matmul(d_hidden.T, layers.to_hidden, out=inputs).view(
            complex_dtype
        )
        for i, column in enumerate(d_inputs.reshape(contexts.size, -1).T):
            np.add.at(
                grads.embedding.view(complex_dtype)[:, i], contexts.ravel(), column
            )
        return gradient

    def trained(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ):
        """Return a copy trained with one Adam step per batch, and the number of training words."""
        network = WindowNetwork(self.architecture, self.parameters.copy())
        num_words = 0
        first_moment, second_moment = np.zeros((2, len(self.parameters)), np.float32)
        beta1, beta2 = _ADAM_BETAS
        for step, (contexts, classes) in enumerate(batches, 1):
            gradient = network.gradient(contexts, classes)
            gradient *= 1 - beta1
            first_moment *= beta1
            first_moment += gradient
            gradient *= gradient
            second_moment *= beta2
            second_moment += np.add(gradient, _ADAM_EPSILON, out=gradient)
            update = np.divide(
                first_moment, np.sqrt(second_moment, out=gradient), out=gradient
            )
            update *= (
                learning_rate
                * (1 - beta1)
                / (1 - beta1**step)
                * ((1 - beta2**step) / (1 - beta2)) ** 0.5
            )
            np.subtract(network.parameters, update, out=network.parameters)
            num_words += len(classes)
        return network, num_words

    @cached_property
    def _layers(self) -> _Layers:
        return self.architecture.layers(self.parameters)

    def _groups(self, classes: np.ndarray) -> list[tuple[int, slice]]:
        branches = self.architecture.branches
        offsets = np.searchsorted(classes, np.arange(branches + 1) * branches).tolist()
        return [
            (group, slice(a, b))
            for group, (a, b) in enumerate(pairwise(offsets))
            if a < b
        ]

    def _targets(self, classes: np.ndarray) -> tuple:
        return (
            [[0], [1]],
            np.divmod(classes, self.architecture.branches),
            np.arange(len(classes)),
        )

    def _forward(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        layers = self._layers
        inputs = layers.embedding.take(contexts, axis=0).reshape(len(classes), -1)
        hidden = layers.to_hidden @ inputs.T
        np.tanh(np.add(hidden, layers.hidden_bias, out=hidden), out=hidden)
        logits = np.empty((2, self.architecture.branches, len(classes)), hidden.dtype)
        np.add(
            np.matmul(layers.to_group, hidden, out=logits[0]),
            layers.group_bias,
            out=logits[0],
        )
        for group, cols in self._groups(classes):
            weights = layers.to_class[group]
            bias = layers.class_bias[group]
            np.add(weights @ hidden[:, cols], bias, out=logits[1][:, cols])
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs *= 1 / probs.sum(axis=1, keepdims=True)
        return inputs, hidden, probs

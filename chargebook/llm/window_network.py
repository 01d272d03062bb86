"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings are concatenated and passed through one hidden layer and a softmax. All
weights are views of one flat vector, so models can be transferred and averaged as a single array.
"""

import math
from dataclasses import dataclass

import numpy as np

# Adam hyperparameters: learning rate, beta1 and beta2.
_STEP, _DECAY, _SQUARE_DECAY = 0.01, 0.9, 0.99


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``reach`` is the number of context symbols on each side."""

    n_inputs: int = 2048
    n_outputs: int = 64
    reach: int = 2
    n_embedded: int = 8
    n_hidden: int = 32

    def layers(self) -> list[tuple[int, int]]:
        """Return the shapes of the embeddings and of the hidden and output weights and biases."""
        hidden = [(self.n_hidden, 2 * self.reach * self.n_embedded), (self.n_hidden, 1)]
        output = [(self.n_outputs, self.n_hidden), (self.n_outputs, 1)]
        return [(self.n_inputs, self.n_embedded), *hidden, *output]

    def unpacked(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into per-layer views."""
        ends = np.cumsum([math.prod(layer) for layer in self.layers()])
        return list(map(np.reshape, np.split(weights, ends[:-1]), self.layers()))


def initial_weights(
    shape: NetworkShape, output_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return random weights that predict the smoothed output frequencies for any context."""
    n_weights = sum(math.prod(layer) for layer in shape.layers())
    weights = np.random.default_rng(seed).normal(0, 0.3, n_weights).astype(np.float32)
    *_, output_weights, output_bias = shape.unpacked(weights)
    output_weights[:] = 0
    output_bias[:, 0] = np.log((output_counts + 1) / (output_counts + 1).sum())
    return weights


class WindowNetwork:
    """A network initialised with a copy of ``weights``. ``contexts`` has one row per example."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.weights = weights.copy()
        self._shape, self._layers = shape, shape.unpacked(self.weights)
        self._average = np.zeros_like(weights)
        self._square_average = np.zeros_like(weights)
        self._n_steps = 0

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural logarithm of each target's probability."""
        *_, logits = self._forward(contexts)
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the same layout as the weights."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers
        embedded, hidden, logits = self._forward(contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad *= 1 / (logit_grad.sum(axis=0) * len(targets))
        logit_grad[targets, np.arange(len(targets))] -= 1 / len(targets)
        hidden_grad = (output_weights.T @ logit_grad) * (hidden > 0)
        indices = contexts[..., None] * self._shape.n_embedded + np.arange(
            self._shape.n_embedded
        )
        layer_grads = (
            np.bincount(
                indices.ravel(),
                (hidden_grad.T @ hidden_weights).ravel(),
                embeddings.size,
            ),
            hidden_grad @ embedded,
            hidden_grad.sum(axis=1),
            logit_grad @ hidden.T,
            logit_grad.sum(axis=1),
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=self.weights.dtype
        )

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one Adam update on a batch of examples."""
        gradient = self.gradient(contexts, targets)
        self._n_steps += 1
        # The epsilons stop unused weights' moments decaying to subnormals, which are very slow.
        self._average += (1 - _DECAY) * (gradient + 1e-20 - self._average)
        self._square_average += (1 - _SQUARE_DECAY) * (
            gradient**2 + 1e-12 - self._square_average
        )
        step = (
            _STEP
            * math.sqrt(1 - _SQUARE_DECAY**self._n_steps)
            / (1 - _DECAY**self._n_steps)
        )
        self.weights -= step * self._average / np.sqrt(self._square_average)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded inputs, hidden activations and logits.

        The last two have one column per example, which makes summing over outputs fast.
        """
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        embedded = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.maximum(hidden_weights @ embedded.T + hidden_bias, 0)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return embedded, hidden, logits

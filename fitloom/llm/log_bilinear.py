"""A log-bilinear trigram model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding symbols are multiplied by per-position matrices and summed into a predicted vector.
A symbol's logit is the dot product of that vector and its output embedding, plus a bias and its log noise probability.
"""

import math
from typing import NamedTuple

import numpy as np

from fitloom.models.networks import sigmoid

# The end-of-text symbol also pads the context at the start of a text.
BOUNDARY_SYMBOL = 0
CONTEXT_SIZE = 2
INITIAL_SCALE = 0.1
# Examples in a group share noise samples, so their noise logits take one small matrix multiplication.
GROUP_SIZE = 32
GROUPS_PER_STEP = 64
NOISE_SAMPLES = 10
# Adam's beta1, beta2 and epsilon. Epsilon is deliberately large to prevent oversized updates for rare symbols.
MOMENTUM = 0.9
SQUARE_MOMENTUM = 0.99
DAMPING = 2.0


class LogBilinear(NamedTuple):
    """Model parameters, stored as views into one flat vector."""

    contexts: np.ndarray
    outputs: np.ndarray
    positions: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray, n_symbols: int, width: int) -> "LogBilinear":
        """Wrap a flat vector from :func:`initial_parameters` without copying it."""
        *matrices, biases = np.split(
            parameters, [n_symbols * width, 2 * n_symbols * width, -n_symbols]
        )
        return cls(*(matrix.reshape(-1, width) for matrix in matrices), biases)

    def log_probability_tables(self, noise_probs: np.ndarray) -> np.ndarray:
        """Return three lookup tables such that ``log P(c | a, b) = lag2[a, c] + lag1[b, c] - log_normaliser[a, b]``.

        Each logit is the sum of a term in ``a`` and a term in ``b``, so one matrix multiplication gives the softmax
        denominators of all contexts. The probabilities are therefore exactly normalised.
        """
        positions = np.split(self.positions.astype(np.float64), CONTEXT_SIZE)
        lag2, lag1 = (
            self.contexts @ position @ self.outputs.T for position in positions
        )
        lag1 += self.biases + np.log(noise_probs)
        lag2, lag1 = (
            logits - logits.max(axis=1, keepdims=True) for logits in (lag2, lag1)
        )
        return np.array([lag2, lag1, np.log(np.exp(lag2) @ np.exp(lag1).T)])


def initial_parameters(n_symbols: int, width: int, seed: int) -> np.ndarray:
    """Initialise the parameters so that the model predicts the noise distribution for every context."""
    parameters = np.zeros(
        (2 * n_symbols + CONTEXT_SIZE * width) * width + n_symbols, np.float32
    )
    model = LogBilinear.of(parameters, n_symbols, width)
    rng = np.random.default_rng(seed)
    model.contexts[:] = rng.normal(0, INITIAL_SCALE, model.contexts.shape)
    model.positions[:] = np.tile(np.eye(width), (CONTEXT_SIZE, 1))
    return parameters


def trigrams(symbols: np.ndarray) -> np.ndarray:
    """Return a ``(3, n)`` array of two context symbols and the target. Each text must end in ``BOUNDARY_SYMBOL``."""
    padded = np.append(np.full(CONTEXT_SIZE, BOUNDARY_SYMBOL, symbols.dtype), symbols)
    return np.array(
        [
            np.where(padded[1:-1] == BOUNDARY_SYMBOL, BOUNDARY_SYMBOL, padded[:-2]),
            padded[1:-1],
            symbols,
        ]
    )


def log_probabilities(tables: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the natural log probability of each symbol given its context."""
    (lag2, lag1, log_normaliser), (first, second, target) = tables, trigrams(symbols)
    return lag2[first, target] + lag1[second, target] - log_normaliser[first, second]


def train(
    initial_params: np.ndarray,
    symbols: np.ndarray,
    noise_probs: np.ndarray,
    width: int,
    learning_rate: float,
    epochs: int,
    seed: list[int],
) -> np.ndarray:
    """Train on ``symbols`` with Adam, decaying the learning rate linearly to zero, and return the new parameters."""
    rng = np.random.default_rng(seed)
    examples = trigrams(symbols)
    parameters = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    model = LogBilinear.of(parameters, len(noise_probs), width)
    n_groups = math.ceil(epochs * len(symbols) / GROUP_SIZE)
    groups = np.resize(rng.permutation(len(symbols)), (n_groups, GROUP_SIZE))
    noise_samples = rng.choice(
        len(noise_probs), (n_groups, NOISE_SAMPLES), p=noise_probs
    )
    for step, start in enumerate(range(0, n_groups, GROUPS_PER_STEP), 1):
        batch = slice(start, start + GROUPS_PER_STEP)
        gradient = contrastive_gradient(
            model, examples[:, groups[batch]].astype(np.intp), noise_samples[batch]
        )
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SQUARE_MOMENTUM) * (gradient * gradient - second_moment)
        parameters -= (
            learning_rate
            * (1 - start / n_groups)
            * first_moment
            / (np.sqrt(second_moment / (1 - SQUARE_MOMENTUM**step)) + DAMPING)
        )
    return parameters


def contrastive_gradient(
    model: LogBilinear, examples: np.ndarray, noise_samples: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the summed logistic loss for classifying targets against their group's noise samples.

    The log odds that a symbol is the true target equal its logit minus the log of its expected noise count.
    """
    width = model.outputs.shape[1]
    log_n_samples = math.log(noise_samples.shape[1])
    contexts = np.moveaxis(examples[:CONTEXT_SIZE], 0, -1)
    targets = examples[CONTEXT_SIZE]
    context_vectors = model.contexts.take(contexts, axis=0).reshape(
        -1, CONTEXT_SIZE * width
    )
    predicted = (context_vectors @ model.positions).reshape(*targets.shape, width)
    target_vectors = model.outputs.take(targets, axis=0)
    noise_vectors = model.outputs.take(noise_samples, axis=0)
    target_errors = (
        sigmoid(
            np.einsum("gew,gew->ge", predicted, target_vectors)
            + model.biases[targets]
            - log_n_samples
        )
        - 1
    )
    noise_errors = sigmoid(
        predicted @ noise_vectors.mT
        + (model.biases[noise_samples] - log_n_samples)[:, None]
    )

    predicted_grad = (
        target_errors[..., None] * target_vectors + noise_errors @ noise_vectors
    ).reshape(-1, width)
    gradients = (
        _scatter_add_rows(model.contexts, contexts, predicted_grad @ model.positions.T),
        _scatter_add_rows(model.outputs, targets, target_errors[..., None] * predicted)
        + _scatter_add_rows(model.outputs, noise_samples, noise_errors.mT @ predicted),
        (context_vectors.T @ predicted_grad).ravel(),
        _scatter_add_rows(model.biases, targets, target_errors)
        + _scatter_add_rows(model.biases, noise_samples, noise_errors.sum(axis=1)),
    )
    return np.concatenate(gradients, dtype=model.biases.dtype)


def _scatter_add_rows(
    template: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter-add ``values`` into ``rows`` of a zero array shaped like ``template`` and return it flattened."""
    width = template.size // len(template)
    return np.bincount(
        (rows.reshape(-1, 1) * width + np.arange(width)).ravel(),
        values.ravel(),
        template.size,
    )

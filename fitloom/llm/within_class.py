"""The second factor of the log-bilinear model: the probability of a word given its class, for multi-word classes.

The words of a class are hashed into slots, each with an output vector and a bias. As for classes, a slot's logit is
the dot product of its output vector with the vector predicted from the context, plus the bias. Logits are normalized
by a softmax over the slots of the class. Every word in the corpus therefore has an output vector, which it shares
with few other words of significant frequency.
"""

from collections.abc import Iterator

import numpy as np

from fitloom.llm.log_bilinear import (
    CONTEXT_SIZE,
    DAMPING,
    NOISE_SAMPLES,
    LogBilinear,
    trigrams,
)
from fitloom.llm.text_arrays import run_bounds
from fitloom.llm.word_counts import WordClasses
from fitloom.models.networks import sigmoid

TOKENS_PER_MATMUL = 1024


def within_class_log_probs(
    network: LogBilinear,
    output_vectors: np.ndarray,
    classes: WordClasses,
    symbols: np.ndarray,
) -> np.ndarray:
    """Return the natural log of each symbol's within-class probability, per unit of a word's smoothed count."""
    log_probs = -np.log(classes.masses)[classes.of_symbols(symbols)]
    slot_masses = classes.slot_masses
    for class_index, token_indices, predicted, slots in _batches(
        network, classes, symbols
    ):
        logits = output_vectors[class_index].astype(np.float64) @ predicted.T
        logits -= logits.max(axis=0)
        log_probs[token_indices] = logits[slots, np.arange(len(slots))] - np.log(
            slot_masses[class_index] @ np.exp(logits)
        )
    return log_probs


def train(
    initial_vectors: np.ndarray,
    network: LogBilinear,
    classes: WordClasses,
    symbols: np.ndarray,
    learning_rate: float,
    epochs: int,
) -> np.ndarray:
    """Train the output vectors with Adagrad on the noise-contrastive loss. Slots are few, so noise is summed, not sampled."""
    output_vectors = initial_vectors.copy()
    squared_grad_sums = np.zeros_like(initial_vectors)
    noise_weights = (
        NOISE_SAMPLES
        * classes.slot_masses
        / classes.slot_masses.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    for _ in range(epochs):
        for class_index, _, predicted, slots in _batches(network, classes, symbols):
            probs = sigmoid(
                predicted @ output_vectors[class_index].T
                - np.log(NOISE_SAMPLES, dtype=np.float32)
            )
            errors = probs * noise_weights[class_index]
            target_indices = (np.arange(len(slots)), slots)
            errors[target_indices] += probs[target_indices] - 1
            gradient = errors.T @ predicted
            squared_grad_sums[class_index] += gradient * gradient
            output_vectors[class_index] -= (
                learning_rate
                * gradient
                / (np.sqrt(squared_grad_sums[class_index]) + DAMPING)
            )
    return output_vectors


def _batches(
    network: LogBilinear, classes: WordClasses, symbols: np.ndarray
) -> Iterator[tuple]:
    """Yield single-class batches of (index among the shared classes, token indices, predicted vectors, slots)."""
    # Each context position contributes half of the constant that multiplies the bias.
    first_vectors, second_vectors = (
        np.pad(
            network.contexts @ position_weights,
            ((0, 0), (0, 1)),
            constant_values=1 / CONTEXT_SIZE,
        )
        for position_weights in np.split(network.positions, CONTEXT_SIZE)
    )
    first, second, targets = trigrams(classes.of_symbols(symbols))
    order = np.argsort(targets, kind="stable")[
        np.count_nonzero(targets < len(classes.words)) :
    ]
    bounds = run_bounds(targets[order])
    for start, end in zip(bounds, bounds[1:]):
        for token_indices in np.split(
            order[start:end], range(TOKENS_PER_MATMUL, end - start, TOKENS_PER_MATMUL)
        ):
            class_indices, slots = np.divmod(
                symbols[token_indices] - len(classes.words),
                classes.slot_masses.shape[1],
            )
            yield class_indices[0], token_indices, first_vectors.take(
                first[token_indices], axis=0
            ) + second_vectors.take(second[token_indices], axis=0), slots

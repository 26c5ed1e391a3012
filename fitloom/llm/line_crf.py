"""A linear-chain conditional random field that labels lines good or bad (Lafferty et al., 2001).

The score of a labelling is the sum of the unary scores of its good lines, plus a coupling term for each adjacent pair
with the same label. A line's unary score is linear in its own features and those of the previous and next lines. With
two labels, every forward and backward message is a single log-odds value. Messages for all chains in a batch are
computed with one prefix scan, so a million-line document costs no more than a million lines of short documents.
"""

from dataclasses import dataclass

import numpy as np

from fitloom.llm.text_arrays import positions_in_group
from fitloom.models.networks import sigmoid
from fitloom.models.quasi_newton import Evaluation, minimize_together

NEIGHBOURHOOD = 3
TOLERANCE = 1e-3
MAX_STEPS = 2000


@dataclass(frozen=True)
class LineCrf:
    """``weights`` has three columns, for the features of the current, previous and next line."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_good: np.ndarray,
        bounds: np.ndarray,
        penalty: float = 1.0,
    ) -> "LineCrf":
        """Maximise the log likelihood of the labelled chains, minus an L2 term of ``penalty / 2 * ||params||^2``."""

        def build_model(params: np.ndarray) -> LineCrf:
            return cls(params[:-1].reshape(-1, NEIGHBOURHOOD), float(params[-1]))

        def evaluate(points: list[np.ndarray]) -> list[Evaluation]:
            (params,) = points
            loss, gradient = build_model(params).loss(features, is_good, bounds)
            return [
                Evaluation(
                    loss + penalty / 2 * params @ params,
                    gradient + penalty * params,
                    np.ones_like(params),
                )
            ]

        initial_params = np.zeros(features.shape[1] * NEIGHBOURHOOD + 1)
        return build_model(
            minimize_together(evaluate, [initial_params], TOLERANCE, MAX_STEPS)[0]
        )

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good, given its whole chain."""
        unary, forward, backward = self._messages(
            features, _non_initial_indices(bounds)
        )
        return sigmoid(forward + backward - unary)

    def loss(
        self, features: np.ndarray, is_good: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient with respect to the weights and the coupling."""
        next_idx = _non_initial_indices(bounds)
        prev_idx = next_idx - 1
        unary, forward, backward = self._messages(features, next_idx)
        n_agreements = np.sum(is_good[prev_idx] == is_good[next_idx])
        # Marginalising from left to right leaves one factor per line, evaluated with the next line labelled bad.
        bad_to_bad_scores = np.zeros(len(is_good))
        bad_to_bad_scores[prev_idx] = self.coupling
        loss = (
            np.logaddexp(bad_to_bad_scores, forward).sum()
            - unary[is_good].sum()
            - self.coupling * n_agreements
        )

        left = forward[prev_idx]
        right = backward[next_idx]
        agreement_probs = sigmoid(
            self.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        residuals = np.zeros((len(is_good), NEIGHBOURHOOD))
        residuals[:, 0] = sigmoid(forward + backward - unary) - is_good
        residuals[prev_idx, 1], residuals[next_idx, 2] = (
            residuals[next_idx, 0],
            residuals[prev_idx, 0],
        )
        return loss, np.append(
            features.T @ residuals, agreement_probs.sum() - n_agreements
        )

    def _messages(
        self, features: np.ndarray, next_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's unary, forward and backward log odds. The last two include the unary score."""
        unary, as_previous, as_next = self.weights.T @ features.T
        unary[next_idx] += as_previous[next_idx - 1]
        unary[next_idx - 1] += as_next[next_idx]
        # One coupling per gap before, between and after the lines. A zero stops messages at chain boundaries.
        couplings = np.zeros(len(unary) + 1)
        couplings[next_idx] = self.coupling
        forward_messages = _forward_messages(unary, couplings[1:])
        backward_messages = _forward_messages(unary[::-1], couplings[-2::-1])[::-1]
        return unary, unary + forward_messages, unary + backward_messages


def _non_initial_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the indices of the lines that are not first in their chain."""
    return np.flatnonzero(positions_in_group(bounds))


def _forward_messages(unary: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """Return the log-odds message to each line from all preceding lines, given each line's coupling with the next."""
    transitions = np.array(
        [[couplings, unary], [np.zeros(len(unary)), unary + couplings]]
    )
    return _scan_log_odds(transitions)[:-1]


def _scan_log_odds(transitions: np.ndarray) -> np.ndarray:
    """Return an initial 0, then the log odds after each step. ``transitions[new label, old label]`` are log potentials.

    This is a recursive prefix scan: merging adjacent steps gives every second result from a problem of half the size.
    """
    log_odds = np.zeros(transitions.shape[-1] + 1)
    if transitions.shape[-1] > 1:
        first = transitions[..., :-1:2]
        second = transitions[..., 1::2]
        merged = np.logaddexp(second[:, :1] + first[:1], second[:, 1:] + first[1:])
        log_odds[::2] = _scan_log_odds(merged - merged[0, 0])
    log_bad, log_good = np.logaddexp(
        transitions[:, 0, ::2], transitions[:, 1, ::2] + log_odds[:-1:2]
    )
    log_odds[1::2] = log_good - log_bad
    return log_odds

"""A generative label model for labelling functions (LFs) that flag a document or abstain (after Ratner et al., 2016).

Given the latent label, each LF depends on at most one other, following the tree of strongest conditional dependencies
(Chow and Liu, 1968). This avoids double-counting correlated LFs. Expectation maximisation (EM) learns the tree and the
flag rates from the frequency of each vote pattern.

LFs that all miss the same kind of positive should be accompanied by one that combines their terms. The tree needs this
hub to model their abstentions as correlated. Without it, they outweigh the few LFs that detect that kind of positive.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Prior rates at which an LF flags a negative and a positive document, and the prior's strength in documents.
# The prior also determines which of the two latent classes is the positive one.
PRIOR_RATES = np.array([0.01, 0.3])
PRIOR_PSEUDO_COUNT = 2.0
TOLERANCE = 1e-9
NO_PARENT = -1


class _FitResult(NamedTuple):
    model: "LabelModel"
    beliefs: np.ndarray
    merit: float


@dataclass(frozen=True)
class LabelModel:
    """``rates[label, parent's vote, LF]`` is the probability of a flag. An LF without a parent uses vote 0."""

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit on patterns of ``votes`` observed ``counts`` times. ``labels`` holds 0, 1, or NaN where unknown.

        The tree is learned from two initialisations, and the better fit is returned. One assumes independent LFs,
        which is robust to noisy ones. The other uses only the flag count, so abstentions are not negative evidence.
        """
        votes, counts, labels = _add_pseudo_counts(votes, counts, labels)

        def fit_with_tree(posteriors: np.ndarray) -> _FitResult:
            parents = _learn_dependency_tree(
                votes, np.array([1 - posteriors, posteriors]) * counts
            )
            return cls._maximize(votes, counts, labels, posteriors, parents)

        flag_count_probs = np.where(np.isnan(labels), _prior_probability(votes), labels)
        independent_fit = cls._maximize(
            votes, counts, labels, flag_count_probs, np.full(votes.shape[1], NO_PARENT)
        )
        return max(
            map(fit_with_tree, (independent_fit.beliefs, flag_count_probs)),
            key=lambda fit: fit.merit,
        ).model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of votes."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the estimated precision of each LF, or 0 if it never flags."""
        return (self.posterior(votes) * counts) @ votes / np.maximum(counts @ votes, 1)

    @classmethod
    def _maximize(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        posteriors: np.ndarray,
        parents: np.ndarray,
    ) -> _FitResult:
        """Run EM until the objective stops increasing. The objective is bounded, so the loop terminates."""
        parent_votes = _parent_votes(votes, parents)
        parent_states = np.array([~parent_votes, parent_votes])
        prior_rates = PRIOR_RATES[:, None, None]
        best_objective = -np.inf
        while True:
            weights = np.array([1 - posteriors, posteriors]) * counts
            flag_counts, totals = (
                np.einsum("lr,prv->lpv", weights, mask)
                for mask in (parent_states & votes, parent_states)
            )
            rates = (flag_counts + PRIOR_PSEUDO_COUNT * prior_rates) / (
                totals + PRIOR_PSEUDO_COUNT
            )
            model = cls((weights[1].sum() + 1) / (counts.sum() + 2), parents, rates)
            posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
            log_joint = model._log_joint(votes)
            log_likelihood = counts @ np.select(
                [labels == 0, labels == 1], log_joint, np.logaddexp(*log_joint)
            )
            log_prior = (
                PRIOR_PSEUDO_COUNT
                * (
                    prior_rates * np.log(rates) + (1 - prior_rates) * np.log1p(-rates)
                ).sum()
            )
            objective = (
                log_likelihood
                + log_prior
                + np.log(model.prevalence * (1 - model.prevalence))
            )
            if objective - best_objective <= TOLERANCE * abs(objective):
                return _FitResult(
                    model,
                    posteriors,
                    objective
                    - np.sum(parents != NO_PARENT) * _bic_edge_penalty(counts),
                )
            best_objective = objective

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        rates = self.rates[
            :, _parent_votes(votes, self.parents).astype(int), np.arange(votes.shape[1])
        ]
        log_class_priors = np.log([[1 - self.prevalence], [self.prevalence]])
        return log_class_priors + np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)


def _prior_probability(votes: np.ndarray) -> np.ndarray:
    """Return the prior probability of a positive label, where each flag halves the probability of a negative."""
    return 1 - 0.5 ** votes.sum(axis=1)


def _add_pseudo_counts(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add pseudo-counts to each vote pattern, labelled according to :func:`_prior_probability`.

    Agreement rates cannot identify the accuracy of LFs that never overlap with the others. Without smoothing, one or
    two labels would determine it for all their flags.
    """
    patterns = np.unique(votes, axis=0)
    positive_counts = PRIOR_PSEUDO_COUNT * _prior_probability(patterns)
    return (
        np.vstack([votes, patterns, patterns]),
        np.concatenate([counts, PRIOR_PSEUDO_COUNT - positive_counts, positive_counts]),
        np.append(labels, np.repeat([0, 1], len(patterns))),
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents != NO_PARENT)


def _bic_edge_penalty(weights: np.ndarray) -> float:
    """Return the Bayesian information criterion (BIC) penalty for the two extra rates of an LF with a parent."""
    return np.log(weights.sum() + 2)


def _learn_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build a maximum spanning forest (Prim) on conditional mutual information, omitting edges below the BIC penalty."""
    states = np.array([~votes, votes], float)
    joint = (
        np.einsum("lr,ari,brj->labij", weights, states, states, optimize=True) + 1e-12
    )
    expected = (
        joint.sum(2, keepdims=True)
        * joint.sum(1, keepdims=True)
        / joint.sum((1, 2), keepdims=True)
    )
    gains = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2)) - _bic_edge_penalty(
        weights
    )
    parents = np.full(len(gains), NO_PARENT)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents

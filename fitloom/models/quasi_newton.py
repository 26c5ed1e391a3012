"""Preconditioned L-BFGS for objectives that require a full table scan per evaluation.

The search direction depends only on inner products of the gradient and the history vectors (Chen, Wang and Zhou,
2014). These are sums over the weights, so the same algorithm and stopping criterion work for both in-memory and
distributed weights.
"""

import warnings
from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import Any, NamedTuple

import numpy as np

MIN_MEMORY, MAX_MEMORY = 5, 50
MEMORY_BUDGET = 2**26
SUFFICIENT_DECREASE = 1e-4
# Measure convergence over several iterations, because quasi-Newton progress varies widely between steps.
PROGRESS_WINDOW = 5


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit before converging. Use a warnings filter to raise this as an error."""


class Evaluation(NamedTuple):
    """Objective value and gradient at a point. ``scales`` is a positive estimate of the Hessian diagonal."""

    value: float
    gradient: np.ndarray
    scales: np.ndarray


class SearchState(NamedTuple):
    """Current iterate: opaque weights and history, objective value, search direction and directional derivative."""

    state: Any
    value: float
    direction: np.ndarray
    slope: float


class TrialStep(NamedTuple):
    """A line search candidate. ``move`` is a multiple of the search direction at ``state``."""

    state: Any
    move: np.ndarray


class _InMemoryState(NamedTuple):
    point: np.ndarray
    gradient: np.ndarray
    history: list[tuple[np.ndarray, np.ndarray]]


def get_history_size(n_weights: int) -> int:
    """Return the number of correction pairs to keep in the L-BFGS history."""
    return max(MIN_MEMORY, min(MAX_MEMORY, MEMORY_BUDGET // (2 * max(n_weights, 1))))


def inner_products(
    scales: np.ndarray, gradient_terms: np.ndarray, updates: np.ndarray
) -> list[np.ndarray]:
    """Return the update-gradient inner products and the preconditioned Gram matrix of the gradient terms.

    ``updates`` holds the weight updates, most recent first. ``gradient_terms`` holds the current gradient, followed
    by the gradient difference for each update.
    """
    scaled = gradient_terms / np.sqrt(scales)
    return [updates @ gradient_terms.T, scaled @ scaled.T]


def compute_direction_coefficients(
    cross: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute the search direction and its directional derivative from the output of :func:`inner_products`.

    The direction is returned as coefficients of the preconditioned gradient terms, followed by those of the updates.
    """
    products = np.vstack([gram, cross])
    gradient_basis = np.eye(len(gram))
    history = list(zip(np.eye(len(products))[len(gram) :], gradient_basis[1:]))
    return _two_loop_direction(
        gradient_basis[0],
        history,
        lambda grad: np.pad(grad, (0, len(cross))),
        lambda update, grad: update @ products @ grad,
    )


def minimize_in_lockstep(
    evaluate_trials: Callable[[list[TrialStep]], list[SearchState]],
    starts: Sequence[SearchState],
    tolerance: float,
    max_steps: int,
) -> list[Any]:
    """Minimise several convex objectives in lockstep and return their final states.

    Each call to ``evaluate_trials`` covers all active searches. A search stops when the relative decrease over its
    recent steps falls below ``tolerance``, or with a :class:`ConvergenceWarning` after ``max_steps``.
    """
    searches = {
        index: _run_lbfgs(start, tolerance, max_steps)
        for index, start in enumerate(starts)
    }
    final_states = [None] * len(starts)
    trial_results = dict.fromkeys(searches)
    while True:
        trials = {}
        for index, result in trial_results.items():
            try:
                trials[index] = searches[index].send(result)
            except StopIteration as stop:
                final_states[index] = stop.value
        if not trials:
            return final_states
        trial_results = dict(zip(trials, evaluate_trials(list(trials.values()))))


def minimize_together(
    evaluate: Callable[[list[np.ndarray]], list[Evaluation]],
    starts: Sequence[np.ndarray],
    tolerance: float,
    max_steps: int,
) -> list[np.ndarray]:
    """Run :func:`minimize_in_lockstep` on in-memory weight arrays."""

    def build_search_state(
        point: np.ndarray, result: Evaluation, previous: _InMemoryState | None = None
    ) -> SearchState:
        history = (
            [
                (point - previous.point, result.gradient - previous.gradient),
                *previous.history,
            ]
            if previous
            else []
        )
        state = _InMemoryState(
            point, result.gradient, history[: get_history_size(point.size)]
        )
        direction_and_slope = _two_loop_direction(
            result.gradient, state.history, lambda grad: grad / result.scales, np.vdot
        )
        return SearchState(state, result.value, *direction_and_slope)

    def evaluate_trials(trials: list[TrialStep]) -> list[SearchState]:
        points = [trial.state.point + trial.move for trial in trials]
        return list(
            map(
                build_search_state,
                points,
                evaluate(points),
                (trial.state for trial in trials),
            )
        )

    initial_states = list(map(build_search_state, starts, evaluate(list(starts))))
    return [
        state.point
        for state in minimize_in_lockstep(
            evaluate_trials, initial_states, tolerance, max_steps
        )
    ]


def _run_lbfgs(
    current: SearchState, tolerance: float, max_steps: int
) -> Generator[TrialStep, SearchState, Any]:
    recent_values = deque([np.inf, current.value], maxlen=PROGRESS_WINDOW + 1)
    for _ in range(max_steps):
        slope, step_size = current.slope, 1.0
        if (
            recent_values[0] - current.value <= tolerance * current.value
            or -slope <= 1e-4 * tolerance * current.value
        ):
            return current.state
        while True:
            candidate = yield TrialStep(current.state, step_size * current.direction)
            if (
                candidate.value
                <= current.value + SUFFICIENT_DECREASE * step_size * slope
            ):
                break
            step_size = _backtrack_step(
                step_size, slope, candidate.value - current.value
            )
            if not -slope * step_size > np.spacing(current.value):
                return current.state
        current = candidate
        recent_values.append(current.value)
    warnings.warn(
        f"The objective was still falling after {max_steps} steps.",
        ConvergenceWarning,
        stacklevel=2,
    )
    return current.state


def _backtrack_step(step_size: float, slope: float, value_change: float) -> float:
    """Shrink a rejected step by quadratic interpolation, clamped to between 0.1 and 0.5 times its size."""
    return step_size * min(
        0.5, max(0.1, -slope * step_size / (2 * (value_change - slope * step_size)))
    )


def _two_loop_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Callable[[np.ndarray], np.ndarray],
    dot: Callable[[np.ndarray, np.ndarray], float],
) -> tuple[np.ndarray, float]:
    """Compute the search direction and its directional derivative with the L-BFGS two-loop recursion.

    ``history`` holds (weight update, gradient difference) pairs, most recent first. Pairs without positive
    curvature are skipped.
    """
    valid_pairs = [
        (update, grad_diff, curvature)
        for update, grad_diff in history
        if (curvature := dot(update, grad_diff)) > 0
    ]
    residual, alphas = -gradient, []
    for update, grad_diff, curvature in valid_pairs:
        alphas.append(dot(update, residual) / curvature)
        residual -= alphas[-1] * grad_diff
    direction = precondition(residual)
    for _, grad_diff, curvature in valid_pairs[:1]:
        direction *= curvature / dot(precondition(grad_diff), grad_diff)
    for update, grad_diff, curvature in reversed(valid_pairs):
        direction += (alphas.pop() - dot(direction, grad_diff) / curvature) * update
    return direction, dot(direction, gradient)

"""Gradient descent optimizers for a distributed objective.

Each optimizer is a generator that yields ``(weights, n_rows)``: first for ``start`` (zeros by default), then after each
step. ``n_rows`` is the number of rows used for that step's gradients. :func:`run_descent` runs one and records a trace.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.arrow import create_local_df
from fitloom.models.objectives import Objective

Steps = Iterator[tuple[np.ndarray, int]]
InitialWeights = np.ndarray | None

PROGRESS_SCHEMA = "iteration int, seconds double, data_passes double, objective double"
TRACE_SCHEMA = f"{PROGRESS_SCHEMA}, weights array<double>"


@dataclass(frozen=True)
class Trace:
    """Optimization history, recorded at the start, at regular step intervals and at the last step."""

    iterations: list[int]
    seconds: list[float]
    data_passes: list[float]
    objectives: np.ndarray
    points: np.ndarray
    out_of_time: bool

    @property
    def weights(self) -> np.ndarray:
        """The final weights."""
        return self.points[-1]

    @property
    def objective(self) -> float:
        """The objective value over all rows at the final weights."""
        return self.objectives[-1]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per recorded step. The last row holds the final weights."""
        columns = (
            self.iterations,
            self.seconds,
            self.data_passes,
            self.objectives,
            self.points,
        )
        return create_local_df(spark, zip(*columns), TRACE_SCHEMA).coalesce(1)


def run_descent(
    objective: Objective,
    optimizer: Steps,
    n_steps: int,
    every: int = 10,
    seconds: float = math.inf,
    first_step: int = 0,
) -> Trace:
    """Run ``n_steps`` steps, stopping early and setting ``out_of_time`` if a step ends past the ``seconds`` limit.

    Step numbers start at ``first_step`` so a run can be resumed. Recorded points are evaluated in one pass at the end.
    """
    start_time = time.perf_counter()
    rows_processed = 0
    records = []
    last_step = first_step + n_steps
    for step, (weights, n_rows) in enumerate(
        islice(optimizer, n_steps + 1), first_step
    ):
        rows_processed += n_rows
        elapsed = time.perf_counter() - start_time if records else 0.0
        if step % every == 0 or step in (first_step, last_step) or elapsed > seconds:
            records.append(
                (step, elapsed, rows_processed / objective.rows.count, weights)
            )
        if elapsed > seconds:
            break
    iterations, times, passes, points = map(list, zip(*records))
    points = np.array(points)
    return Trace(
        iterations,
        times,
        passes,
        objective.values(points),
        points,
        iterations[-1] < last_step,
    )


def concat_progress(first: Trace, resumed: Trace) -> list[tuple]:
    """Concatenate a trace and its continuation into ``PROGRESS_SCHEMA`` rows with cumulative time and data passes."""
    seconds = np.add(resumed.seconds, first.seconds[-1])
    passes = np.add(resumed.data_passes, first.data_passes[-1])
    resumed_rows = list(zip(resumed.iterations, seconds, passes, resumed.objectives))
    return [
        *zip(first.iterations, first.seconds, first.data_passes, first.objectives),
        *resumed_rows[1:],
    ]


def soft_threshold(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Shrink each weight towards 0 by ``threshold``, clamping at exactly 0."""
    return weights - np.clip(weights, -threshold, threshold)


def subgradient(
    objective: Objective, step_size: float, start: InitialWeights = None
) -> Steps:
    """Run full-batch subgradient descent, adding ``l1 * sign(weights)`` to the gradient (a no-op if ``l1`` is 0)."""
    weights = _get_initial_weights(objective, start)
    yield weights, 0
    while True:
        weights = weights - step_size * objective.subgradient(weights)
        yield weights, objective.rows.count


def proximal(
    objective: Objective,
    step_size: float,
    momentum: float = 0.0,
    start: InitialWeights = None,
) -> Steps:
    """Run proximal gradient descent: a full-batch step followed by soft thresholding, which yields sparse weights."""
    weights = lookahead = _get_initial_weights(objective, start)
    yield weights, 0
    while True:
        updated = soft_threshold(
            lookahead - step_size * objective.gradient(lookahead),
            step_size * objective.l1,
        )
        weights, lookahead = updated, updated + momentum * (updated - weights)
        yield weights, objective.rows.count


def fista(
    objective: Objective, smoothness: float, start: InitialWeights = None
) -> Steps:
    """Run FISTA with the step size and constant momentum suited to a condition number of ``smoothness / l2``."""
    sqrt_condition = math.sqrt(smoothness / objective.l2)
    return proximal(
        objective, 1 / smoothness, (sqrt_condition - 1) / (sqrt_condition + 1), start
    )


def minibatch(
    objective: Objective,
    step_size: float,
    fraction: float,
    decay: float = 1.0,
    decay_every: int = 1,
    start: InitialWeights = None,
) -> Steps:
    """Run proximal minibatch SGD, multiplying the step size by ``decay`` every ``decay_every`` steps."""
    weights = _get_initial_weights(objective, start)
    yield weights, 0
    for step in count():
        decayed_step_size = step_size * decay ** (step // decay_every)
        (gradient,), n_rows = objective.batch_gradients(weights[None], step, fraction)
        weights = soft_threshold(
            weights - decayed_step_size * gradient, decayed_step_size * objective.l1
        )
        yield weights, n_rows


def variance_reduced(
    objective: Objective,
    step_size: float,
    fraction: float,
    anchor: str | np.ndarray = "periodic",
    seed: int = 0,
    start: InitialWeights = None,
) -> Steps:
    """Run SVRG, which reduces minibatch variance using the same batch's gradient at an anchor point.

    A ``periodic`` anchor is reset to the current weights every ``2 / fraction`` steps, and a ``random`` anchor with
    probability ``fraction`` per step. An anchor passed as an array (a known optimum) stays fixed.
    """
    rng = np.random.default_rng(seed)
    period = round(2 / fraction)
    schedules = {
        "periodic": lambda step: (step + 1) % period == 0,
        "random": lambda _: rng.random() < fraction,
    }
    weights = _get_initial_weights(objective, start)
    yield weights, 0
    should_reset, snapshot = (
        (schedules[anchor], weights)
        if isinstance(anchor, str)
        else (lambda _: False, np.asarray(anchor))
    )
    full_grad = None
    for step in count():
        (grad, snapshot_grad), n_rows = objective.batch_gradients(
            np.array([weights, snapshot]), step, fraction
        )
        n_rows *= 2
        if full_grad is None:
            full_grad = objective.gradient(snapshot)
            n_rows = n_rows + objective.rows.count
        weights = soft_threshold(
            weights - step_size * (grad - snapshot_grad + full_grad),
            step_size * objective.l1,
        )
        if should_reset(step):
            snapshot, full_grad = weights, None
        yield weights, n_rows


def coupled(
    objective: Objective,
    smoothness: float,
    damping: float,
    fraction: float,
    start: InitialWeights = None,
) -> Steps:
    """Run accelerated minibatch descent by linear coupling of a short gradient step and a growing mirror step."""
    weights = mirror_weights = _get_initial_weights(objective, start)
    yield weights, 0
    for step in count():
        coupling = 2 / (step + 2)
        interpolated = coupling * mirror_weights + (1 - coupling) * weights
        (gradient,), n_rows = objective.batch_gradients(
            interpolated[None], step, fraction
        )
        weights = interpolated - gradient / (smoothness * damping)
        mirror_weights = mirror_weights - gradient / (
            coupling * smoothness * damping**2
        )
        yield weights, n_rows


def _get_initial_weights(objective: Objective, start: InitialWeights) -> np.ndarray:
    return (
        np.zeros(objective.rows.width)
        if start is None
        else np.array(start, float).reshape(objective.rows.width)
    )

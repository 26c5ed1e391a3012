"""Linear models that predict the robot's reward from its state, fitted with different optimizers.

The squared loss model predicts the reward; the elastic-net logistic model predicts whether it is positive. Training
jobs save one optimization trace per loss, with the final weights in its last row.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.arrow import create_local_df
from fitloom.functions.arrays import is_finite_vector
from fitloom.functions.draws import Draws
from fitloom.functions.numbers import is_finite
from fitloom.models import descent
from fitloom.models.objectives import (
    LogisticLoss,
    Objective,
    SquaredLoss,
    TrainingRows,
    training_rows,
)
from fitloom.operators.trajectories.replay import STEP_KEYS
from fitloom.plans.agents.log import STATE_WIDTH, load_distinct_steps
from fitloom.session import map_concurrently
from fitloom.storage import new_scratch_path

OBJECTIVES = {
    "squared": SquaredLoss,
    "logistic": partial(LogisticLoss, l1=0.01, l2=0.01),
}
BATCH_FRACTION = 0.1
TRIAL_STEP_SIZES = (0.0, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)

Optimizer = Callable[[Objective], descent.Steps]


def linear_objectives(
    spark: SparkSession, data_dir: str, weights: tuple[float, ...] = ()
) -> DataFrame:
    """Evaluate both objectives and their gradients at ``weights`` (default: evenly spaced from -0.9 to 0.9)."""
    point = (
        np.array(weights)
        if weights
        else (np.arange(STATE_WIDTH) - STATE_WIDTH // 2) / 10
    )
    results = []
    with _load_reward_training_rows(spark, data_dir) as rows:
        for loss in OBJECTIVES if rows.count else ():
            objective = OBJECTIVES[loss](rows)
            (value,), gradient = objective.values(point[None]), objective.subgradient(
                point
            )
            results += [
                (loss, index, value, derivative)
                for index, derivative in enumerate(gradient)
            ]
    return create_local_df(
        spark, results, "loss string, feature_no int, objective double, gradient double"
    )


def loss_along_direction(
    spark: SparkSession, data_dir: str, step_sizes: tuple[float, ...] = TRIAL_STEP_SIZES
) -> DataFrame:
    """Evaluate the smooth logistic loss and its slope at line search steps from zero along the negative gradient."""
    results = []
    with _load_reward_training_rows(spark, data_dir) as rows:
        if rows.count:
            objective = OBJECTIVES["logistic"](rows)
            origin = np.zeros(STATE_WIDTH)
            losses, slopes = objective.along(
                origin, -objective.gradient(origin), step_sizes
            )
            results = zip(range(len(step_sizes)), step_sizes, losses, slopes)
    return create_local_df(
        spark, results, "trial_no int, step_size double, loss double, slope double"
    )


def logistic_subgradient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 30,
    step_size: float = 1.0,
) -> DataFrame:
    """Fit the logistic model by full-batch subgradient descent."""
    optimizer = partial(descent.subgradient, step_size=step_size)
    return _fit(spark, data_dir, {"logistic": optimizer}, steps, output_dir).drop(
        "loss"
    )


def logistic_proximal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 30,
    step_size: float = 1.0,
) -> DataFrame:
    """Fit the logistic model by full-batch proximal gradient descent, which sets uninformative weights to exactly 0."""
    optimizer = partial(descent.proximal, step_size=step_size)
    return _fit(spark, data_dir, {"logistic": optimizer}, steps, output_dir).drop(
        "loss"
    )


def logistic_fista(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 30,
    smoothness: float = 1.0,
) -> DataFrame:
    """Fit the logistic model by accelerated proximal gradient descent (FISTA)."""
    optimizer = partial(descent.fista, smoothness=smoothness)
    return _fit(spark, data_dir, {"logistic": optimizer}, steps, output_dir).drop(
        "loss"
    )


def minibatch_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Fit both models by mini-batch SGD, with a constant step size for squared loss and step decay for logistic."""
    optimizers = {
        "squared": partial(descent.minibatch, step_size=0.2, fraction=BATCH_FRACTION),
        "logistic": partial(
            descent.minibatch,
            step_size=2.0,
            fraction=BATCH_FRACTION,
            decay=0.5,
            decay_every=10,
        ),
    }
    return _fit(spark, data_dir, optimizers, steps, output_dir, seed)


def variance_reduced_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Fit both models by SVRG, updating the snapshot periodically for squared loss and at random for logistic."""
    svrg = partial(descent.variance_reduced, fraction=BATCH_FRACTION, seed=seed)
    optimizers = {
        "squared": partial(svrg, step_size=0.4, anchor="periodic"),
        "logistic": partial(svrg, step_size=2.0, anchor="random"),
    }
    return _fit(spark, data_dir, optimizers, steps, output_dir, seed)


def coupled_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 40,
    smoothness: float = 2.0,
    damping: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Fit the least-squares model by accelerated mini-batch SGD."""
    optimizer = partial(
        descent.coupled, smoothness=smoothness, damping=damping, fraction=BATCH_FRACTION
    )
    return _fit(spark, data_dir, {"squared": optimizer}, steps, output_dir, seed).drop(
        "loss"
    )


def solver_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 45,
    step_size: float = 0.1,
) -> DataFrame:
    """Trace gradient descent's convergence to the exact least-squares optimum by iteration, data passes and time."""
    results = []
    with _load_reward_training_rows(spark, data_dir) as rows:
        if rows.count:
            objective = SquaredLoss(rows)
            trace = descent.run_descent(
                objective, descent.subgradient(objective, step_size), steps
            )
            optimum = objective.optimum()
            gaps = trace.objectives - objective.values(optimum[None])
            squared_distances = ((trace.points - optimum) ** 2).sum(axis=1)
            results = zip(
                trace.iterations,
                trace.data_passes,
                gaps,
                squared_distances,
                trace.seconds,
                trace.points,
            )
    schema = "iteration int, data_passes double, objective_gap double, squared_distance double, seconds double"
    trace_df = create_local_df(spark, results, f"{schema}, weights array<double>")
    trace_df.coalesce(1).write.parquet(
        output_dir or new_scratch_path(spark, "solver-trace")
    )
    return trace_df.drop("weights")


def _load_reward_training_rows(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> AbstractContextManager[TrainingRows]:
    is_valid = is_finite("reward") & is_finite_vector("state_vec", STATE_WIDTH)
    steps = load_distinct_steps(spark, data_dir, "state_vec", "reward", where=is_valid)
    return training_rows(
        steps, "state_vec", "reward", STATE_WIDTH, Draws(seed, *STEP_KEYS)
    )


def _fit(
    spark: SparkSession,
    data_dir: str,
    optimizers: Mapping[str, Optimizer],
    steps: int,
    output_dir: str | None,
    seed: int = 0,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "descent")

    def fit_model(loss: str, rows: TrainingRows) -> list[tuple]:
        objective = OBJECTIVES[loss](rows)
        trace = descent.run_descent(objective, optimizers[loss](objective), steps)
        trace.to_frame(spark).write.parquet(f"{output_dir}/{loss}")
        return [
            (loss, index, weight, trace.objective)
            for index, weight in enumerate(trace.weights)
        ]

    with _load_reward_training_rows(spark, data_dir, seed) as rows:
        results_by_loss = map_concurrently(
            spark, partial(fit_model, rows=rows), optimizers if rows.count else ()
        )
    results = (row for weight_rows in results_by_loss.values() for row in weight_rows)
    return create_local_df(
        spark, results, "loss string, feature_no int, weight double, objective double"
    )

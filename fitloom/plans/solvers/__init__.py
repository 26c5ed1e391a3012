"""Jobs that compare gradient-based optimizers on the same dataset."""

from fitloom.plans.solvers.linear import (
    coupled_descent,
    linear_objectives,
    logistic_fista,
    logistic_proximal,
    logistic_subgradient,
    loss_along_direction,
    minibatch_descent,
    solver_trace,
    variance_reduced_descent,
)

__all__ = [
    "coupled_descent",
    "linear_objectives",
    "logistic_fista",
    "logistic_proximal",
    "logistic_subgradient",
    "loss_along_direction",
    "minibatch_descent",
    "solver_trace",
    "variance_reduced_descent",
]

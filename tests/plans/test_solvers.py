import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.plans import solvers
from tests.support import assert_rows, finite, finite_vector, read_table, runs_job


class ReferenceProblem:
    """In-memory NumPy reference for the least-squares and logistic objectives."""

    def __init__(self, folder):
        steps = read_table(folder, "transitions", "episode_id", "step_no")
        valid = [
            step
            for step in steps
            if finite(step.reward) and finite_vector(step.state_vec, 19)
        ]
        self.x = np.array([step.state_vec for step in valid])
        self.reward = np.array([step.reward for step in valid])
        self.signed = self.x * np.where(self.reward > 0, 1, -1)[:, None]

    def smooth(self, loss, w):
        if loss == "squared":
            errors = self.x @ w - self.reward
            return (errors**2).mean() / 2, errors @ self.x / len(self.x)
        margins = self.signed @ w
        return (
            np.logaddexp(0, -margins).mean() + 0.005 * w @ w,
            0.01 * w - 1 / (1 + np.exp(margins)) @ self.signed / len(self.x),
        )

    def objective(self, loss, w):
        return self.smooth(loss, w)[0] + (loss == "logistic") * 0.01 * np.abs(w).sum()

    def proximal(self, steps, momentum=0.0):
        w = lookahead = np.zeros(19)
        for _ in range(steps):
            prox_input = lookahead - self.smooth("logistic", lookahead)[1]
            w_next = np.sign(prox_input) * np.maximum(np.abs(prox_input) - 0.01, 0)
            w, lookahead = w_next, w_next + momentum * (w_next - w)
        return w

    def optimum(self, loss):
        return (
            np.linalg.lstsq(self.x, self.reward)[0]
            if loss == "squared"
            else self.proximal(500, 9 / 11)
        )

    def rows(self, w):
        return [
            (i, weight, self.objective("logistic", w)) for i, weight in enumerate(w)
        ]


@pytest.fixture(scope="module")
def problem(tables):
    return ReferenceProblem(tables)


@pytest.fixture(scope="module")
def large_problem(large_tables):
    return ReferenceProblem(large_tables)


@runs_job(solvers.linear_objectives)
def test_objectives_and_gradients(ran, problem):
    w = (np.arange(19) - 9) / 10
    expected = [
        (
            loss,
            i,
            problem.objective(loss, w),
            (
                problem.objective(loss, w + perturbation)
                - problem.objective(loss, w - perturbation)
            )
            / 2e-5,
        )
        for loss in ("squared", "logistic")
        for i, perturbation in enumerate(1e-5 * np.eye(19))
    ]
    assert_rows(ran.rows, expected, tolerance=1e-8)


@runs_job(solvers.loss_along_direction)
def test_loss_along_initial_descent_direction(ran, problem):
    direction = -problem.smooth("logistic", np.zeros(19))[1]
    expected = []
    for trial in range(9):
        step_size = 2.0 ** (trial - 3) if trial else 0.0
        loss, gradient = problem.smooth("logistic", step_size * direction)
        expected.append((trial, step_size, loss, gradient @ direction))
    assert expected[0][2] == pytest.approx(math.log(2))
    assert_rows(ran.rows, expected)


@runs_job(solvers.logistic_subgradient)
def test_subgradient_descent_and_saved_trace(ran, problem):
    w = np.zeros(19)
    for _ in range(30):
        w = w - problem.smooth("logistic", w)[1] - 0.01 * np.sign(w)
    assert_rows(ran.rows, problem.rows(w))
    trace = pq.read_table(f"{ran.out}/logistic").to_pydict()
    assert trace["iteration"] == trace["data_passes"] == [0, 10, 20, 30]
    assert trace["weights"][-1] == pytest.approx(w)


@runs_job(solvers.logistic_proximal)
def test_proximal_descent(ran, problem):
    assert_rows(ran.rows, problem.rows(problem.proximal(30)))


@runs_job(solvers.logistic_fista)
def test_accelerated_proximal_descent(ran, problem):
    assert_rows(ran.rows, problem.rows(problem.proximal(30, 9 / 11)))


@runs_job(solvers.solver_trace)
def test_trace_records_convergence_to_optimum(ran, problem):
    w_opt = problem.optimum("squared")
    w = np.zeros(19)
    expected = []
    for step in range(46):
        if step % 10 == 0 or step == 45:
            gap = problem.objective("squared", w) - problem.objective("squared", w_opt)
            expected.append((step, float(step), gap, ((w - w_opt) ** 2).sum()))
        w = w - 0.1 * problem.smooth("squared", w)[1]
    rows = sorted(ran.rows)
    assert_rows([row[:4] for row in rows], expected)
    assert rows[0].seconds == 0 and (np.diff([row.seconds for row in rows]) >= 0).all()


@pytest.mark.parametrize(
    ("losses", "excess"),
    [
        pytest.param(
            ["logistic", "squared"],
            1e-2,
            marks=runs_job(solvers.minibatch_descent, on="large_tables"),
        ),
        pytest.param(
            ["logistic", "squared"],
            1e-3,
            marks=runs_job(solvers.variance_reduced_descent, on="large_tables"),
        ),
        pytest.param(
            ["squared"],
            1e-2,
            marks=runs_job(solvers.coupled_descent, on="large_tables"),
        ),
    ],
)
def test_stochastic_descent_converges_within_tolerance(
    ran, large_problem, losses, excess
):
    rows = sorted(ran.rows)
    for loss, result in zip(
        losses,
        np.reshape([(row.weight, row.objective) for row in rows], (-1, 19, 2)),
        strict=True,
    ):
        assert result[0, 1] == pytest.approx(
            large_problem.objective(loss, result[:, 0])
        )
        assert result[0, 1] < (1 + excess) * large_problem.objective(
            loss, large_problem.optimum(loss)
        )

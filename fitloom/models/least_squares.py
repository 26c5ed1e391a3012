"""Closed-form linear fits. One pass aggregates the second moments; the remaining work depends only on model size."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import to_matrix
from fitloom.functions.arrays import dot, is_finite_vector
from fitloom.functions.numbers import ColumnOrName, finite_or_default
from fitloom.models.blocks import sum_batches
from fitloom.models.networks import DenseNetwork, Layer
from fitloom.operators.features import assemble_features
from fitloom.persistence import Saveable

# After scaling each input column to unit norm, eigenvalues up to this threshold are treated as rounding noise.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares: sums over ``n`` rows of inputs x, targets y and their products."""

    n: int
    x: np.ndarray
    y: np.ndarray
    xx: np.ndarray
    xy: np.ndarray
    yy: np.ndarray

    @staticmethod
    def terms(x: np.ndarray, y: np.ndarray) -> list:
        """Compute the partial sums for one block of rows, in field order."""
        return [
            len(x),
            x.sum(axis=0),
            y.sum(axis=0),
            x.T @ x,
            x.T @ y,
            (y * y).sum(axis=0),
        ]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        inputs: ColumnOrName,
        targets: ColumnOrName,
        shape: tuple[int, int] = (0, 1),
    ) -> "Moments":
        """Aggregate the moments of two columns of finite vectors. ``shape`` gives their widths if ``df`` is empty."""

        def compute_batch_terms(batch: pa.RecordBatch) -> list:
            return cls.terms(to_matrix(batch["x"]), to_matrix(batch["y"]))

        sums = sum_batches(
            df.select(inputs, targets).toDF("x", "y"), compute_batch_terms
        )
        return cls(
            *(sums or cls.terms(np.zeros((0, shape[0])), np.zeros((0, shape[1]))))
        )

    def with_constant(self) -> "Moments":
        """Return the moments with a constant feature of 1 appended to the inputs."""
        xx = np.block([[self.xx, self.x[:, None]], [self.x, self.n]])
        return Moments(
            self.n,
            np.append(self.x, self.n),
            self.y,
            xx,
            np.vstack([self.xy, self.y]),
            self.yy,
        )

    def solve(self, intercept: bool = False) -> Layer:
        """Return the minimum-norm least-squares solution. The intercept is excluded from the norm."""
        mean_x, mean_y = (
            total * intercept / max(self.n, 1) for total in (self.x, self.y)
        )
        norms = np.sqrt(np.where(self.xx.diagonal() > 0, self.xx.diagonal(), 1.0))
        eigvals, eigvecs = np.linalg.eigh(
            (self.xx - np.outer(self.x, mean_x)) / np.outer(norms, norms)
        )
        nonzero = eigvals > RANK_TOLERANCE
        eigvecs = eigvecs / norms[:, None]
        weights = (eigvecs[:, nonzero] / eigvals[nonzero]) @ (
            eigvecs[:, nonzero].T @ (self.xy - np.outer(self.x, mean_y))
        )
        # Project out the null space to get the minimum-norm solution in the original units.
        null_basis = np.linalg.qr(eigvecs[:, ~nonzero]).Q
        weights -= null_basis @ (null_basis.T @ weights)
        return Layer(weights, mean_y - mean_x @ weights)


def fit_ols(
    df: DataFrame, features: list[str], label: str, intercept: bool = False
) -> tuple[np.ndarray, float]:
    """Fit ordinary least squares on numeric columns. Return the weights and the intercept (0 unless requested)."""
    inputs = F.array(*features).cast("array<double>")
    fitted = Moments.of(df, inputs, F.array(label), (len(features), 1)).solve(intercept)
    return fitted.weights[:, 0], float(fitted.bias[0])


@dataclass(frozen=True)
class LinearFit(Saveable):
    """A model that wraps :func:`fit_ols` for use as a pipeline stage."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        intercept: bool = True,
    ) -> "LinearFit":
        """Fit on the rows whose features and label are all finite."""
        valid_rows = train.filter(
            is_finite_vector(assemble_features([*features, label]))
        )
        weights, bias = fit_ols(valid_rows, list(features), label, intercept)
        return cls(list(features), weights.tolist(), bias)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null where a feature is missing."""
        prediction = (
            dot(assemble_features(self.features), self.weights) + self.intercept
        )
        return df.withColumn("prediction", finite_or_default(prediction))


def fit_linear_map(
    pairs: DataFrame,
    inputs: str,
    targets: str,
    shape: tuple[int, int],
    intercept: bool = True,
) -> DenseNetwork:
    """Fit a least-squares linear map from one vector column to another."""
    return DenseNetwork([Moments.of(pairs, inputs, targets, shape).solve(intercept)])


def fit_linear_head(
    pairs: DataFrame, inputs: str, targets: str, shape: tuple[int, int]
) -> DenseNetwork:
    """Like :func:`fit_linear_map`, but include the intercepts in the norm when choosing the minimum-norm solution."""
    weights = Moments.of(pairs, inputs, targets, shape).with_constant().solve().weights
    return DenseNetwork([Layer(weights[:-1], weights[-1])])


def fit_procrustes(
    pairs: DataFrame, inputs: str, targets: str, width: int
) -> DenseNetwork:
    """Fit the orthogonal map (rotation or reflection) that best aligns one vector column with another."""
    u, _, vt = np.linalg.svd(Moments.of(pairs, inputs, targets, (width, width)).xy)
    return DenseNetwork([Layer(u @ vt, np.zeros(width))])

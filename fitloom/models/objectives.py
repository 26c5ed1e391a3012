"""Training objectives for linear models without an intercept, evaluated as distributed sums over a DataFrame."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitloom.functions.draws import Draws
from fitloom.models.blocks import CachedBlocks, DesignMatrix, pack_features, select_rows
from fitloom.models.least_squares import Moments

# Each pass precomputes moments for up to BATCHES_PER_PASS minibatches, limited by MOMENT_BUDGET matrix elements.
BATCHES_PER_PASS = 64
MOMENT_BUDGET = 2**22


@dataclass(frozen=True)
class TrainingRows:
    """Cached blocks of features, labels and per-row random seeds used for minibatch sampling."""

    blocks: CachedBlocks
    count: int
    width: int
    is_sparse: bool


@contextmanager
def training_rows(
    df: DataFrame, features: str, label: str, width: int, draws: Draws
) -> Iterator[TrainingRows]:
    """Cache the training data for the duration of the context.

    Each row must have ``width`` finite features and a finite label. The ``features`` column holds numeric arrays
    or, for sparse rows, arrays of ``(index, value)``.
    """

    def to_block(batch: pa.RecordBatch) -> tuple:
        return (
            pack_features(batch[0]),
            batch[1].to_numpy().astype(float),
            batch[2].to_numpy().view(np.uint64),
        )

    training_df = df.select(features, label, draws.bits("lot").alias("_lot"))
    with CachedBlocks(training_df, to_block) as blocks:
        (count,) = blocks.sum(lambda block: [len(block[1])]) or [0]
        yield TrainingRows(
            blocks,
            count,
            width,
            isinstance(training_df.schema[0].dataType.elementType, StructType),
        )


class Objective(ABC):
    """Regularised objective: ``mean loss + l2 / 2 * ||w||^2`` (the smooth part) plus ``l1 * ||w||_1``.

    Methods that accept ``points`` take one weight vector per matrix row and evaluate them all in a single pass.
    """

    def __init__(self, rows: TrainingRows, l1: float = 0.0, l2: float = 0.0):
        self.rows, self.l1, self.l2 = rows, l1, l2

    def values(self, points: np.ndarray) -> np.ndarray:
        """Return the full objective, including the L1 penalty, at each point."""
        return self.smooth(points)[0] + self.l1 * np.abs(points).sum(axis=1)

    def smooth(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values and gradients of the smooth part over all rows."""
        _, losses, gradients = self._sums(points, None)
        values = losses / self.rows.count + self.l2 / 2 * (points**2).sum(axis=1)
        return values, gradients / self.rows.count + self.l2 * points

    def gradient(self, point: np.ndarray) -> np.ndarray:
        """Return the gradient of the smooth part at a single point."""
        return self.smooth(point[None])[1][0]

    def subgradient(self, point: np.ndarray) -> np.ndarray:
        """Return a subgradient of the full objective, using 0 as the derivative of ``|w|`` at 0."""
        return self.gradient(point) + self.l1 * np.sign(point)

    def batch_gradients(
        self, points: np.ndarray, step: int, fraction: float
    ) -> tuple[np.ndarray, int]:
        """Return the gradients of the smooth part on the minibatch sampled for ``step``, and the minibatch size."""
        count, _, gradients = self._sums(points, (step, fraction))
        return gradients / max(count, 1) + self.l2 * points, count

    def along(
        self, start: np.ndarray, direction: np.ndarray, steps: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smooth part and its directional derivative at ``start + step * direction`` for each step."""
        values, gradients = self.smooth(start + np.outer(steps, direction))
        return values, gradients @ direction

    @staticmethod
    @abstractmethod
    def _losses(
        scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's loss and its derivative with respect to the score."""

    def _sums(self, points: np.ndarray, batch: tuple[int, float] | None) -> Sequence:
        """Return the row count, loss sums and gradient sums over a minibatch, or all rows if ``batch`` is None."""
        width, loss_fn = self.rows.width, self._losses

        def compute_partial_sums(block: tuple) -> list:
            packed_features, labels = _select_minibatch(block, batch)
            design = DesignMatrix(packed_features, width)
            losses, derivatives = loss_fn(design.times(points), labels)
            return [
                len(labels),
                losses.sum(axis=1),
                design.transposed_times(derivatives),
            ]

        return self.rows.blocks.sum(compute_partial_sums, max(points.size, 1))


class LogisticLoss(Objective):
    """Logistic loss ``ln(1 + exp(-y * x.w))``, where y is 1 for a positive label and -1 otherwise."""

    @staticmethod
    def _losses(
        scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        signs = np.where(labels > 0, 1.0, -1.0)
        losses = np.logaddexp(0, -signs * scores)
        return losses, signs * np.expm1(-losses)


class SquaredLoss(Objective):
    """Squared loss ``(x.w - y)^2 / 2``. Dense rows are aggregated into moments, so new points need no extra pass."""

    def __init__(self, rows: TrainingRows, l1: float = 0.0, l2: float = 0.0):
        super().__init__(rows, l1, l2)
        self._all_rows = None if rows.is_sparse else self._moments([None])[None]
        self._batches: dict[tuple[int, float], Moments] = {}

    def optimum(self) -> np.ndarray:
        """Return the minimum-norm weights that minimise the unregularised loss."""
        if self.rows.is_sparse:
            raise ValueError("The optimum in closed form needs dense rows.")
        return self._all_rows.solve().weights[:, 0]

    @staticmethod
    def _losses(
        scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (scores - labels) ** 2 / 2, scores - labels

    def _sums(self, points: np.ndarray, batch: tuple[int, float] | None) -> Sequence:
        if self.rows.is_sparse:
            return super()._sums(points, batch)
        if batch is not None and batch not in self._batches:
            step, fraction = batch
            n_prefetch = max(
                1, min(BATCHES_PER_PASS, MOMENT_BUDGET // self.rows.width**2)
            )
            self._batches = self._moments(
                [(step + offset, fraction) for offset in range(n_prefetch)]
            )
        moments = self._all_rows if batch is None else self._batches[batch]
        gradients = points @ moments.xx - moments.xy.T
        return (
            moments.n,
            (((gradients - moments.xy.T) * points).sum(axis=1) + moments.yy) / 2,
            gradients,
        )

    def _moments(self, batches: list) -> dict:
        def compute_partial_moments(block: tuple) -> list:
            minibatches = (_select_minibatch(block, batch) for batch in batches)
            return [
                np.array(field)
                for field in zip(
                    *(Moments.terms(x, y[:, None]) for x, y in minibatches)
                )
            ]

        return {
            batch: Moments(*fields)
            for batch, *fields in zip(
                batches, *self.rows.blocks.sum(compute_partial_moments)
            )
        }


def _select_minibatch(block: tuple, batch: tuple[int, float] | None) -> tuple:
    """Sample a minibatch from a block. Each row seeds its own SplitMix64 stream, which yields one value per step."""
    x, labels, row_seeds = block
    if batch is None:
        return x, labels
    step, fraction = batch
    bits = row_seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    is_sampled = (bits >> 11) < fraction * 2**53
    return select_rows(x, is_sampled), labels[is_sampled]

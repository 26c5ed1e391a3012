"""Logistic regression with an L2 penalty on unscaled features.

MLlib always optimises over standardised features. With a penalty on raw word counts or term weights, that problem
is ill-conditioned: on 500 word-count features it was still 0.5% above the minimum after 200 passes, whereas a damped
diagonal preconditioner (Hsia, Chiang and Lin, 2018) gets within 0.02% in 100 passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fitloom.arrow import from_matrix
from fitloom.functions.arrays import argmax, constant_array
from fitloom.functions.numbers import ColumnOrName, as_column
from fitloom.models.blocks import (
    CachedBlocks,
    DesignMatrix,
    pack_features,
    pack_batches,
)
from fitloom.models.quasi_newton import Evaluation, minimize_together
from fitloom.models.sliced_search import minimize_in_slices
from fitloom.persistence import Saveable
from fitloom.storage import get_checkpoint_dir

MAX_CLASSES = 10_000
# Maximum number of weights to broadcast to every task. Larger models are stored as tables; see table_logistic.
MAX_BROADCAST_WEIGHTS = 2**23
# The optimizer stores up to 100 values per weight, so models with more weights than this are optimised on executors.
MAX_DRIVER_WEIGHTS = 2**17
PRECONDITIONER_DAMPING = 0.01
MIN_SCALE = 1e-12


class ModelTooLargeError(ValueError):
    """Raised when a model is too large to broadcast to every task."""


@dataclass(frozen=True)
class Classes:
    """The sorted class labels seen in training."""

    labels: list
    kind: DataType

    @classmethod
    def of(cls, train: DataFrame, label: str) -> "Classes":
        """Collect the distinct non-null labels. Raise ``ValueError`` if there are more than ``MAX_CLASSES``."""
        labels = sorted(
            row[0]
            for row in train.select(label).dropna().distinct().take(MAX_CLASSES + 1)
        )
        if len(labels) > MAX_CLASSES:
            raise ValueError(f"Column {label} has more than {MAX_CLASSES} classes.")
        return cls(labels, train.schema[label].dataType)

    def n_scores(self, multinomial: bool) -> int:
        """Return the number of logits: one per class if multinomial, else one for the second class versus the first."""
        if not multinomial and len(self.labels) > 2:
            raise ValueError(
                f"A binary model cannot tell {len(self.labels)} classes apart."
            )
        return len(self.labels) if multinomial else max(len(self.labels) - 1, 0)

    def number(self, label: ColumnOrName) -> Column:
        """Encode a label as its zero-based class index."""
        return (
            F.array_position(
                constant_array(self.labels, self.kind), as_column(label)
            ).cast("int")
            - 1
        )

    def label(self, index: Column) -> Column:
        """Decode a class index to its label. This is the inverse of :meth:`number`."""
        return F.get(constant_array(self.labels, self.kind), index.cast("int"))

    def likeliest(self, probabilities: ColumnOrName) -> Column:
        """Return the label with the highest probability, or null if the training set was empty."""
        return self.label(argmax(probabilities))

    def probability_of(self, label: object, probabilities: ColumnOrName) -> Column:
        """Return the probability of ``label``, or 0 if it was not seen in training."""
        return (
            F.get(probabilities, self.labels.index(label))
            if label in self.labels
            else F.lit(0.0)
        )


@dataclass(frozen=True)
class LogisticModel(Saveable):
    """A fitted model with one row of ``weights`` per logit (intercept last) and the final ``objective`` value."""

    classes: Classes
    weights: np.ndarray
    objective: float | None = None

    def probabilities(self, features: ColumnOrName) -> Column:
        """Return each row's class probabilities, in the order of ``classes.labels``."""
        weights = self.weights
        n_classes = len(self.classes.labels)
        if n_classes < 2:
            return F.array_repeat(F.lit(1.0), n_classes)

        @F.arrow_udf("array<double>")
        def score(column: pa.Array) -> pa.Array:
            design = DesignMatrix(pack_features(column), weights.shape[1] - 1)
            return from_matrix(np.exp(_log_probabilities(design, weights, n_classes)).T)

        return score(features)


def fit_logistic(
    train: DataFrame, features: str, label: str, width: int, **options
) -> LogisticModel:
    """Fit a single model. ``options`` are passed to :func:`fit_nested_logistic`."""
    return fit_nested_logistic(train, features, label, [width], **options)[0]


def fit_nested_logistic(
    train: DataFrame,
    features: str,
    label: str,
    widths: Sequence[int],
    penalty: float = 1.0,
    multinomial: bool = True,
    tolerance: float = 5e-5,
    max_steps: int = 1000,
) -> list[LogisticModel]:
    """Fit one model per width, using that many leading features. Small models share their passes over the data.

    Each minimises the total log loss plus ``penalty / 2`` times its squared weights; intercepts are not penalised.
    ``features`` holds numeric arrays or, for sparse rows, arrays of ``(index, value)``.
    """
    classes = Classes.of(train, label)
    labels = classes.labels
    n_scores = classes.n_scores(multinomial)
    if n_scores * sum(widths) > MAX_BROADCAST_WEIGHTS:
        raise ModelTooLargeError(
            f"Use fit_table_logistic for more than {MAX_BROADCAST_WEIGHTS} weights."
        )
    if len(labels) < 2:
        return [
            LogisticModel(classes, np.zeros((n_scores, width + 1))) for width in widths
        ]

    def pack_batch(batch: pa.RecordBatch) -> tuple:
        return (
            pack_features(batch[0]),
            pc.index_in(batch[1], pa.array(labels, batch[1].type)).to_numpy(),
        )

    rows, fits = train.select(features, label).dropna(subset=label), {}
    for width in {width for width in widths if n_scores * width > MAX_DRIVER_WEIGHTS}:
        get_checkpoint_dir(train.sparkSession)
        fits[width] = minimize_in_slices(
            pack_batches(rows, pack_batch),
            (n_scores, width + 1),
            lambda block, point: _compute_loss_terms(block, point, len(labels)),
            lambda point, *sums: _apply_l2_penalty(point, penalty, *sums),
            tolerance,
            max_steps,
        )
    if small_widths := [width for width in widths if width not in fits]:
        initial_weights = [np.zeros((n_scores, width + 1)) for width in small_widths]
        with CachedBlocks(rows, pack_batch) as blocks:
            evaluate = partial(_evaluate_points, blocks, len(labels), penalty)
            optima = minimize_together(evaluate, initial_weights, tolerance, max_steps)
            fits |= {
                width: (point, float(result.value))
                for width, point, result in zip(small_widths, optima, evaluate(optima))
            }
    return [LogisticModel(classes, *fits[width]) for width in widths]


def _evaluate_points(
    blocks: CachedBlocks, n_classes: int, penalty: float, points: list[np.ndarray]
) -> list[Evaluation]:
    def compute_block_terms(block: tuple) -> list:
        return [
            term
            for point in points
            for term in _compute_loss_terms(block, point, n_classes)
        ]

    sums = blocks.sum(
        compute_block_terms, n_values=2 * sum(point.size for point in points)
    )
    return [
        _apply_l2_penalty(point, penalty, *sums[3 * i : 3 * i + 3])
        for i, point in enumerate(points)
    ]


def _log_probabilities(
    design: DesignMatrix, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    logits = np.pad(
        design.times(weights[:, :-1]) + weights[:, -1:],
        ((n_classes - len(weights), 0), (0, 0)),
    )
    logits -= logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def _compute_loss_terms(block: tuple, weights: np.ndarray, n_classes: int) -> list:
    """Compute a block's total loss, gradient and Hessian diagonal. The diagonal is averaged over the classes."""
    packed_features, label_indices = block
    design = DesignMatrix(packed_features, weights.shape[1] - 1)
    log_probs = _log_probabilities(design, weights, n_classes)
    one_hot = label_indices == np.arange(n_classes)[:, None]
    probs = np.exp(log_probs[-len(weights) :])

    def sum_over_rows(values: np.ndarray, power: int) -> np.ndarray:
        return np.column_stack(
            [design.transposed_times(values, power), values.sum(axis=1)]
        )

    curvature = (probs * (1 - probs)).mean(axis=0, keepdims=True)
    return [
        -log_probs[one_hot].sum(),
        sum_over_rows(probs - one_hot[-len(weights) :], 1),
        sum_over_rows(curvature, 2),
    ]


def _apply_l2_penalty(
    point: np.ndarray,
    penalty: float,
    loss: float,
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    intercept: bool = True,
) -> Evaluation:
    weights = np.pad(point[:, :-1], ((0, 0), (0, 1))) if intercept else point
    preconditioner = PRECONDITIONER_DAMPING * hessian_diag + max(penalty, MIN_SCALE)
    return Evaluation(
        loss + penalty / 2 * np.vdot(weights, weights),
        gradient + penalty * weights,
        preconditioner,
    )

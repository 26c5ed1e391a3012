"""Batch inference with trained neural networks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import from_matrix, create_local_df, to_matrix
from fitloom.functions.numbers import ColumnOrName


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


ACTIVATIONS = {
    "identity": lambda x: x,
    "relu": lambda x: np.maximum(x, 0),
    "elu": lambda x: np.maximum(x, 0) + np.expm1(np.minimum(x, 0)),
    "sigmoid": sigmoid,
    "tanh": np.tanh,
}
_LAYER_SCHEMA = (
    "layer_no int, activation string, weights array<array<double>>, bias array<double>"
)


def score_batches(
    features: ColumnOrName, load_model: Callable[[], Callable[[np.ndarray], np.ndarray]]
) -> Column:
    """Score ``features`` in batches with any matrix-to-matrix function. ``load_model`` is called once per task."""

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        for batch in batches:
            yield from_matrix(np.asarray(predict(to_matrix(batch)), float))

    return score(features)


@dataclass(frozen=True)
class Layer:
    """A dense layer that computes ``activation(x @ weights + bias)``, with one row of weights per input."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str = "identity"

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"Unknown activation {self.activation!r}.")
        if self.weights.ndim != 2 or self.weights.shape[1:] != self.bias.shape:
            raise ValueError(
                f"Weights of shape {self.weights.shape} do not fit a bias of shape {self.bias.shape}."
            )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return ACTIVATIONS[self.activation](inputs @ self.weights + self.bias)


@dataclass(frozen=True)
class DenseNetwork:
    """A stack of fully connected layers. A single layer with the identity activation is a linear map."""

    layers: Sequence[Layer]

    def __post_init__(self):
        for layer, next_layer in pairwise(self.layers):
            if len(layer.bias) != len(next_layer.weights):
                raise ValueError(
                    f"{len(layer.bias)} units cannot feed {len(next_layer.weights)} inputs."
                )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        for layer in self.layers:
            inputs = layer(inputs)
        return inputs

    def apply(self, features: ColumnOrName) -> Column:
        """Run a double-precision forward pass on each row's input vector, which must be finite."""
        return score_batches(features, lambda: self)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network as a Parquet table with one row per layer."""
        rows = (
            (index, layer.activation, layer.weights.tolist(), layer.bias.tolist())
            for index, layer in enumerate(self.layers)
        )
        create_local_df(spark, rows, _LAYER_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DenseNetwork":
        """Load a network written by :meth:`save`."""
        rows = sorted(spark.read.schema(_LAYER_SCHEMA).parquet(path).collect())
        return cls(
            [
                Layer(np.array(row.weights), np.array(row.bias), row.activation)
                for row in rows
            ]
        )

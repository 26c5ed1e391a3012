"""Linear regression by full-batch gradient descent, as a ``pyspark.ml`` estimator."""

from typing import Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from fitloom.functions.arrays import dot, is_finite_vector
from fitloom.functions.numbers import is_finite
from fitloom.models.least_squares import Moments


class _RegressionParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasTol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    learningRate = Param(
        Params._dummy(),
        "learningRate",
        "size of a descent step",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(learningRate=1e-3, tol=1e-4, maxIter=200)
        self.setParams(**params)

    def setParams(self, **params) -> Self:
        """Set any of ``featuresCol``, ``labelCol``, ``predictionCol``, ``learningRate``, ``tol``, ``maxIter``."""
        return self._set(**params)

    def setFeaturesCol(self, value: str) -> Self:
        """Set the name of the features column, which must hold vectors or numeric arrays."""
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str) -> Self:
        """Set the name of the prediction column."""
        return self._set(predictionCol=value)

    def _features(self, dataset: DataFrame) -> Column:
        features_col = self.getFeaturesCol()
        data_type = dataset.schema[features_col].dataType
        if isinstance(data_type, VectorUDT):
            return F.when(
                F.col(features_col).isNotNull(), vector_to_array(F.col(features_col))
            )
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            return F.col(features_col).cast("array<double>")
        raise TypeError(
            f"Column {features_col} must be a vector or an array of numbers, not {data_type.simpleString()}."
        )


class GradientRegression(_RegressionParams, Estimator):
    """Minimises the mean squared error from zero weights, stopping when the norm of an update is at most ``tol``.

    The gradient of this loss depends only on the data's second moments, so the input is scanned once regardless of
    the number of steps. Rows with a missing feature or label are dropped.
    """

    def setLabelCol(self, value: str) -> Self:
        """Set the name of the label column, which must be numeric."""
        return self._set(labelCol=value)

    def setLearningRate(self, value: float) -> Self:
        """Set the gradient descent step size."""
        return self._set(learningRate=value)

    def _fit(self, dataset: DataFrame) -> "LinearModel":
        features = self._features(dataset)
        label = self.getLabelCol()
        if not isinstance(dataset.schema[label].dataType, NumericType):
            raise TypeError(
                f"Column {label} must be numeric, not {dataset.schema[label].dataType.simpleString()}."
            )
        valid_rows = dataset.filter(is_finite_vector(features) & is_finite(label))
        moments = Moments.of(valid_rows, features, F.array(label)).with_constant()
        weights, n_steps = np.zeros(len(moments.x)), 0
        while moments.n and n_steps < self.getMaxIter():
            update = (
                self.getOrDefault(self.learningRate)
                * (moments.xx @ weights - moments.xy[:, 0])
                / moments.n
            )
            weights, n_steps = weights - update, n_steps + 1
            if np.linalg.norm(update) <= self.getTol():
                break
        return self._copyValues(
            LinearModel(
                weights=weights[:-1], intercept=float(weights[-1]), stepsTaken=n_steps
            )
        )


class LinearModel(_RegressionParams, Model):
    """Predicts ``dot(features, weights) + intercept``, or null where a feature is missing."""

    weights = Param(
        Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat
    )
    intercept = Param(
        Params._dummy(), "intercept", "prediction at the origin", TypeConverters.toFloat
    )
    stepsTaken = Param(
        Params._dummy(),
        "stepsTaken",
        "descent steps behind the weights",
        TypeConverters.toInt,
    )

    def getWeights(self) -> list[float]:
        """Return the fitted weights, or an empty list if there were no training rows."""
        return self.getOrDefault(self.weights)

    def getIntercept(self) -> float:
        """Return the fitted intercept."""
        return self.getOrDefault(self.intercept)

    def getStepsTaken(self) -> int:
        """Return the number of gradient descent steps taken."""
        return self.getOrDefault(self.stepsTaken)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self._features(dataset)
        weights = self.getWeights()
        is_valid = is_finite_vector(features, len(weights) or None)
        return dataset.withColumn(
            self.getPredictionCol(),
            F.when(is_valid, dot(features, weights) + self.getIntercept()),
        )

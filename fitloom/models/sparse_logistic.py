"""L1-regularised logistic regression over an unbounded vocabulary of named features, such as words.

The magnitude of the loss gradient for a weight is bounded by the mean absolute value of its feature. A zero weight
therefore stays at zero unless that mean exceeds the L1 penalty, so such features can be screened out before training
without changing the result. The number of features that pass screening is less than the mean L1 norm of a row divided
by the penalty, regardless of vocabulary size.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.draws import Draws
from fitloom.functions.numbers import softplus
from fitloom.models import descent
from fitloom.models.logistic import MAX_BROADCAST_WEIGHTS, ModelTooLargeError
from fitloom.models.objectives import LogisticLoss, training_rows
from fitloom.models.text_classifier import with_term_vectors
from fitloom.operators.joins import lookup_join
from fitloom.session import run_concurrently
from fitloom.sources.state import read_state, write_state

WEIGHT_SCHEMA = "token string, weight double"


@dataclass(frozen=True)
class SparseFit:
    """Training state: non-zero weights, cumulative step count, and whether the last run hit its time limit."""

    weights: dict[str, float]
    steps: int = 0
    out_of_time: bool = False

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with columns ``token`` and ``weight``."""
        return create_local_df(spark, self.weights.items(), WEIGHT_SCHEMA)

    def mean_loss(
        self, docs_df: DataFrame, features_df: DataFrame, key: str, label: str
    ) -> float | None:
        """Return the mean log loss, or ``None`` if there are no documents. Inputs match :func:`fit_sparse_logistic`."""
        weighted_df = lookup_join(
            features_df, self.to_frame(docs_df.sparkSession), "token", small=True
        )
        scores_df = weighted_df.groupBy(key).agg(
            F.sum(F.col("value") * F.col("weight")).alias("score")
        )
        margin = F.zeroifnull("score") * F.when(F.col(label) > 0, 1).otherwise(-1)
        return (
            docs_df.join(scores_df, key, "left")
            .agg(F.avg(softplus(-margin)))
            .first()[0]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``weights`` as Parquet and ``progress`` as JSON under ``path``."""
        run_concurrently(
            spark,
            lambda: self.to_frame(spark).coalesce(1).write.parquet(f"{path}/weights"),
            lambda: write_state(
                spark,
                {"steps": self.steps, "out_of_time": self.out_of_time},
                f"{path}/progress",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparseFit":
        """Load a fit written by :meth:`save`."""
        weights_df = spark.read.schema(WEIGHT_SCHEMA).parquet(f"{path}/weights")
        return cls(dict(weights_df.collect()), **read_state(spark, f"{path}/progress"))


def fit_sparse_logistic(
    docs_df: DataFrame,
    features_df: DataFrame,
    key: str,
    label: str,
    initial_fit: SparseFit,
    steps: int,
    step_size: float,
    l1: float,
    max_seconds: float = math.inf,
) -> tuple[SparseFit, descent.Trace]:
    """Resume proximal gradient descent from ``initial_fit`` for ``steps`` steps or until ``max_seconds`` elapse.

    ``docs_df`` must be non-empty, with a ``label`` for each row. ``features_df`` holds the document features in long
    format, as ``token`` and ``value``.
    """
    l1_norms_df = features_df.groupBy("token").agg(F.sum(F.abs("value")).alias("size"))
    active_tokens = (
        l1_norms_df.filter(F.col("size") > l1 * docs_df.count())
        .limit(MAX_BROADCAST_WEIGHTS + 1)
        .toArrow()["token"]
    )
    if len(active_tokens) > MAX_BROADCAST_WEIGHTS:
        raise ModelTooLargeError(
            f"A penalty of {l1} leaves over {MAX_BROADCAST_WEIGHTS} weights free to move."
        )
    tokens = sorted({*active_tokens.to_pylist(), *initial_fit.weights})
    vocabulary_df = create_local_df(
        docs_df.sparkSession, enumerate(tokens), "token_id int, token string"
    )
    vectors_df = with_term_vectors(
        docs_df, key, features_df, "value", vocabulary_df, features_df.count()
    )
    with training_rows(vectors_df, "terms", label, len(tokens), Draws(0, key)) as rows:
        objective = LogisticLoss(rows, l1)
        initial_weights = np.array(
            [initial_fit.weights.get(token, 0.0) for token in tokens]
        )
        optimizer = descent.proximal(objective, step_size, start=initial_weights)
        trace = descent.run_descent(
            objective,
            optimizer,
            steps,
            seconds=max_seconds,
            first_step=initial_fit.steps,
        )
    weights = {
        token: weight for token, weight in zip(tokens, trace.weights.tolist()) if weight
    }
    return SparseFit(weights, trace.iterations[-1], trace.out_of_time), trace

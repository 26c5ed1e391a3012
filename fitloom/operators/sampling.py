"""Reproducible splits, shuffles and samples. Random values are hashed from a unique row key, never row position."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax, indices
from fitloom.functions.draws import Draws
from fitloom.functions.numbers import floor_div
from fitloom.operators.ordering import with_row_index


def random_split(
    df: DataFrame,
    key: str,
    fractions: Mapping[str, float],
    seed: int = 0,
    name: str = "data_split",
) -> DataFrame:
    """Assign each row independently to one of the splits in ``fractions``, without a shuffle."""
    return df.withColumn(name, Draws(seed, key).category("split", fractions))


def assign_shuffled_batches(
    df: DataFrame, key: str, batch_size: int, seed: int = 0
) -> DataFrame:
    """Assign each row a ``batch_no`` and ``slot_no`` in random order. Only the last batch can be incomplete."""
    indexed_df = with_row_index(
        df, [Draws(seed, key).bits("shuffle"), key], name="_index"
    )
    index = F.col("_index")
    return indexed_df.select(
        floor_div(index, batch_size).alias("batch_no"),
        (index % batch_size).cast("int").alias("slot_no"),
        *df.columns,
    )


def undersample_majority(
    df: DataFrame, label_col: str, key: str, seed: int = 0
) -> DataFrame:
    """Downsample only the largest class to the size of the smallest. Rows with a null label are dropped."""
    labeled_df = df.filter(F.col(label_col).isNotNull())
    class_counts = labeled_df.groupBy(label_col).count()
    majority_label, min_count = class_counts.agg(
        F.min_by(label_col, F.struct(-F.col("count"), label_col)), F.min("count")
    ).first()
    if min_count is None:
        return labeled_df
    is_majority = F.col(label_col) == majority_label
    shuffled_df = with_row_index(
        labeled_df.filter(is_majority),
        [Draws(seed, key).bits("keep"), key],
        name="_index",
    )
    return labeled_df.filter(~is_majority).unionByName(
        shuffled_df.filter(F.col("_index") < min_count).drop("_index")
    )


def sample_without_replacement(
    df: DataFrame, by: Sequence[str], keys: Sequence[str], n: int, seed: int = 0
) -> DataFrame:
    """Sample ``n`` distinct rows per group, or all rows of a smaller group, numbered by ``draw_no``.

    Spark applies the rank limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    window = Window.partitionBy(*by).orderBy(Draws(seed, *keys).bits("lottery"), *keys)
    sampled_df = df.withColumn("draw_no", F.row_number().over(window)).filter(
        F.col("draw_no") <= n
    )
    return sampled_df.withColumn("draw_no", F.col("draw_no") - 1)


def sample_with_replacement(
    indexed_df: DataFrame,
    by: Sequence[str],
    index_col: str,
    size_col: str,
    n: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n`` rows per group with replacement. Rows need a dense 0-based index and their group's size."""
    sampled_indices = (
        indexed_df.filter(F.col(index_col) == 0)
        .select(*by, size_col, F.explode(indices(F.lit(n))).alias("draw_no"))
        .select(
            *by,
            "draw_no",
            Draws(seed, *by, "draw_no").below("draw", F.col(size_col)).alias(index_col),
        )
    )
    return indexed_df.join(sampled_indices, [*by, index_col])


def sample_labels(
    df: DataFrame,
    keys: Sequence[str],
    scores_col: str,
    temperature: Column,
    seed: int = 0,
) -> DataFrame:
    """Return each row's argmax class (``best``), its probability (``best_chance``) and a sampled class (``drawn``).

    Scores must be finite. Uses the Gumbel-max trick: the argmax of the temperature-scaled scores plus Gumbel noise
    follows the softmax distribution.
    """
    scored_df = df.withColumns(
        {
            "best": argmax(scores_col),
            "top": F.array_max(scores_col),
            "heat": temperature,
        }
    )
    exploded_df = scored_df.select(
        *keys,
        "best",
        "top",
        "heat",
        F.posexplode(scores_col).alias("class_no", "score"),
    )
    logit = (F.col("score").cast("double") - F.col("top")) / F.col("heat")
    gumbel = -F.log(-F.log(Draws(seed, *keys, "class_no").uniform("gumbel")))
    return exploded_df.groupBy(*keys, "best").agg(
        (1 / F.sum(F.exp(logit))).alias("best_chance"),
        F.max_by("class_no", logit + gumbel).alias("drawn"),
    )


def make_regression(
    ids_df: DataFrame, key: str, weights: Sequence[float], noise: float, seed: int = 0
) -> DataFrame:
    """Generate uniform features ``x1, x2, ...`` and a linear target ``y`` with uniform noise for each key."""
    draws = Draws(seed, key)
    feature_names = [f"x{i}" for i in range(1, len(weights) + 1)]
    features_df = ids_df.select(
        key, *(draws.uniform(name).alias(name) for name in feature_names)
    )
    signal = sum(F.col(name) * weight for name, weight in zip(feature_names, weights))
    return features_df.withColumn("y", signal + draws.uniform("noise", 0.0, noise))

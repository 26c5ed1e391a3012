"""Random forests with fully grown trees.

The node count is roughly the number of trees times the number of rows, and MLlib would have to hold every node on the
driver. Here the nodes are stored in a DataFrame throughout; see :mod:`fitloom.models.trees` for the schema.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import is_finite_vector
from fitloom.functions.numbers import is_finite
from fitloom.models.logistic import Classes
from fitloom.models.trees.bags import build_bags, picks
from fitloom.models.trees.crowns import TreeTops, compute_bin_edges, grow_tree_tops
from fitloom.models.trees.splits import TreeParams
from fitloom.models.trees.subtrees import grow_subtrees
from fitloom.models.trees.walking import split_gains, verdicts
from fitloom.operators.joins import with_group_aggregates
from fitloom.operators.ordering import with_row_index
from fitloom.parcels import deliver, get_num_partitions
from fitloom.persistence import Saveable
from fitloom.storage import materialize, store

# A single task grows a node's entire subtree once its sample count times the feature count is within this limit.
SUBTREE_VALUES = 2**20
# Node numbers increase in small increments, so they benefit from delta encoding, which requires Parquet v2.
_NODE_WRITE_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}


@dataclass(frozen=True)
class Forest(Saveable):
    """A fitted random forest. ``nodes`` holds all trees; ``features`` names a column of arrays of length ``width``.

    Each tree's bootstrap sample can be reproduced from ``seed``, so the samples do not need to be stored.
    """

    nodes: DataFrame
    features: str
    width: int
    classes: Classes | None = None
    seed: int | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column: the mean leaf value, or the majority class with ties going to the first.

        The prediction is null if a feature is missing or the training set was empty.
        """
        indexed = materialize(df.withColumn("_row_no", F.monotonically_increasing_id()))
        valid_rows = indexed.filter(is_finite_vector(self.features, self.width)).select(
            "_row_no", self.features
        )
        scored = verdicts(
            valid_rows.toDF("row_no", "features"),
            self.nodes,
            self.width,
            bool(self.classes),
        )
        predictions = scored.select(
            F.col("row_no").alias("_row_no"), self._prediction()
        ).hint("merge")
        return (
            indexed.drop("prediction")
            .join(predictions, "_row_no", "left")
            .drop("_row_no")
        )

    def out_of_bag(self, train: DataFrame, key: str, label: str) -> DataFrame:
        """Add each row's out-of-bag ``prediction`` and ``n_trees``, the number of trees that did not sample it.

        ``train`` must be the exact data used for fitting. Fully grown trees memorise their own samples, so out-of-bag
        predictions are what estimate the error on new rows without a holdout set.
        The prediction is null for rows that were excluded from the fit or sampled by every tree.
        """
        labeled = train.select(
            key, self.features, self.classes.number(label) if self.classes else label
        )
        indexed, n_rows, _ = _index_training_rows(labeled)
        trees, n_sampled = (
            self.nodes.filter(F.col("node_no") == 0)
            .agg(F.count("*"), F.max("n_rows"))
            .first()
        )
        if self.seed is None or n_rows != (n_sampled or 0):
            raise ValueError(
                f"Repeating the draws takes the forest's seed and its {n_sampled} rows; got {n_rows}."
            )
        rows = materialize(
            indexed.select(F.col("row_index").alias("row_no"), "features", "key")
        )
        get_in_bag = partial(picks, rows, n_rows, trees, self.seed)
        scored = verdicts(
            rows.drop("key"), self.nodes, self.width, bool(self.classes), get_in_bag
        ).hint("merge")
        predictions = scored.join(rows, "row_no").select(
            F.col("key").alias(key), self._prediction(), "n_trees"
        )
        return (
            train.drop("prediction", "n_trees")
            .join(predictions, key, "left")
            .fillna(0, "n_trees")
        )

    def importances(self) -> DataFrame:
        """Return ``n_splits`` and ``importance`` (share of the squared error reduction) for each ``feature`` index.

        ``importance`` is null if the forest has no splits, and for classifiers, whose nodes store only the majority
        label. The result is empty if the training set was empty.
        """
        sums = (F.sum(name).alias(name) for name in ("n_splits", "gain"))
        split_stats = split_gains(self.nodes).groupBy("feature").agg(*sums)
        width = 0 if self.nodes.isEmpty() else self.width
        all_features = self.nodes.sparkSession.range(width).select(
            F.col("id").cast("int").alias("feature")
        )
        gains = with_group_aggregates(
            all_features.join(split_stats, "feature", "left").fillna(0),
            total=F.sum("gain"),
        )
        importance = F.when(F.lit(self.classes is None), F.try_divide("gain", "total"))
        return gains.select("feature", "n_splits", importance.alias("importance"))

    def _prediction(self) -> Column:
        prediction = (
            self.classes.label(F.col("value")) if self.classes else F.col("value")
        )
        return prediction.alias("prediction")


def fit_forest_regressor(
    train: DataFrame,
    key: str,
    features: str,
    label: str,
    trees: int = 500,
    min_split_rows: int = 2,
    tried_features: int | None = None,
    seed: int = 0,
    keep_draws: bool = False,
    path: str | None = None,
) -> Forest:
    """Fit a regression forest on full-size bootstrap samples and store its nodes, under ``path`` if given.

    Only ``min_split_rows`` limits tree growth. By default each split considers all features. Rows with a missing
    feature or label are dropped. Sampling depends on the unique ``key``, not on the partitioning. With ``keep_draws``,
    each leaf lists the keys of its sampled rows in the ``drawn`` column.
    """
    rows, n_rows, width = _index_training_rows(train.select(key, features, label))
    params = TreeParams(False, min_split_rows, tried_features or width, seed)
    return Forest(
        _grow_forest(rows, n_rows, width, trees, params, keep_draws, path),
        features,
        width,
        seed=seed,
    )


def fit_forest_classifier(
    train: DataFrame,
    key: str,
    features: str,
    label: str,
    trees: int = 90,
    min_split_rows: int = 15,
    tried_features: int | None = None,
    seed: int = 0,
    keep_draws: bool = False,
    path: str | None = None,
) -> Forest:
    """Fit a classification forest on labels of any type. See :func:`fit_forest_regressor` for the options.

    ``tried_features`` defaults to the square root of the number of features.
    """
    classes = Classes.of(train, label)
    rows, n_rows, width = _index_training_rows(
        train.select(key, features, classes.number(label))
    )
    params = TreeParams(True, min_split_rows, tried_features or math.isqrt(width), seed)
    return Forest(
        _grow_forest(rows, n_rows, width, trees, params, keep_draws, path),
        features,
        width,
        classes,
        seed,
    )


def _index_training_rows(train: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a ``row_index`` column, the row count and the feature count."""
    rows = train.toDF("key", "features", "label").withColumn(
        "label", F.col("label").cast("double")
    )
    indexed = with_row_index(
        rows.filter(is_finite_vector("features") & is_finite("label")), ["key"]
    )
    size = F.array_size("features")
    n_rows, min_width, width = indexed.agg(
        F.count("*"), F.min(size), F.max(size)
    ).first()
    if min_width != width:
        raise ValueError(f"Rows have from {min_width} to {width} features.")
    return indexed, n_rows, width or 1


def _grow_forest(
    rows: DataFrame,
    n_rows: int,
    width: int,
    trees: int,
    params: TreeParams,
    keep_draws: bool,
    path: str | None,
) -> DataFrame:
    max_task_rows = max(SUBTREE_VALUES // width, 1)
    key_type = dict(rows.dtypes)["key"] if keep_draws else None
    bags = build_bags(rows, n_rows, width, trees, params.seed, keep_draws)
    tree_tops = TreeTops([], [{}] * trees)
    if n_rows > max_task_rows:
        bags = materialize(bags)
        tree_tops = grow_tree_tops(
            bags, compute_bin_edges(rows, params.seed), trees, params, max_task_rows
        )
    samples = deliver(
        tree_tops.handed_down(bags),
        get_num_partitions(rows, 4 * trees * n_rows * (width + 1)),
    )
    nodes = grow_subtrees(samples, trees, params, key_type)
    return store(
        (
            tree_tops.table(bags, key_type).unionByName(nodes)
            if tree_tops.nodes
            else nodes
        ),
        path,
        **_NODE_WRITE_OPTIONS,
    )

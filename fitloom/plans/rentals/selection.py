"""Price model selection by cross-validation.

Folds are grouped by host. A host often has several near-duplicate listings, so a random split would leak data
between the training and validation sets.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.numbers import is_finite
from fitloom.models.forests import fit_forest_regressor
from fitloom.models.least_squares import LinearFit
from fitloom.models.stages import LearnedStep, Step
from fitloom.models.trials import (
    learning_curve,
    predict_out_of_fold,
    successive_halving,
)
from fitloom.models.tuning import Setting, cross_validate, fold_of
from fitloom.operators.features import Imputer, assemble_features
from fitloom.operators.metrics import mape, rmse
from fitloom.plans.rentals.pricing import FOREST_FEATURES, ROOM_FEATURES
from fitloom.plans.rentals.tables import in_split
from fitloom.sources.tables import load_table
from fitloom.storage import new_scratch_path


def learn_fills(
    train: DataFrame, features: Sequence[str], fill: str = "median"
) -> Imputer:
    """Fit an imputer that uses the same strategy for all ``features``."""
    return Imputer.fit(train, dict.fromkeys(features, fill))


def with_features(listings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the given columns into a ``features`` array column."""
    return listings.withColumn("features", assemble_features(features))


def price_feature_screening(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = tuple(ROOM_FEATURES),
    fills: tuple[str, ...] = ("median", "mean"),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate a univariate linear price model for each feature and imputation strategy.

    The loss is RMSE on held-out hosts. Imputation values are also computed from the training folds only.
    """
    candidates = list(product(fills, features))
    listings = _load_priced_listings(spark, data_dir, features)
    loss = rmse("price", "prediction")
    report = cross_validate(
        *_build_univariate_grid(features, candidates), listings, "host_id", folds, loss
    )
    return _join_settings(report, candidates, "fill string, feature string")


def price_feature_race(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = tuple(ROOM_FEATURES),
    fills: tuple[str, ...] = ("median", "mean"),
    folds: int = 3,
    factor: int = 2,
) -> DataFrame:
    """Compare the :func:`price_feature_screening` models by successive halving over hosts, validating on fold 0."""
    candidates = list(product(fills, features))
    loss = rmse("price", "prediction")
    train, test = _split_by_host(
        _load_priced_listings(spark, data_dir, features), folds
    )
    report = successive_halving(
        *_build_univariate_grid(features, candidates),
        train,
        test,
        "host_id",
        loss,
        factor,
    )
    return _join_settings(report, candidates, "fill string, feature string")


def price_learning_curve(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = tuple(ROOM_FEATURES),
    shares: tuple[float, ...] = (0.125, 0.25, 0.5, 1.0),
    folds: int = 3,
) -> DataFrame:
    """Return the linear price model's training and validation (fold 0) RMSE for each fraction of training hosts."""
    train, test = _split_by_host(
        _load_priced_listings(spark, data_dir, features), folds
    )
    return learning_curve(
        _build_linear_pipeline(features),
        train,
        test,
        "host_id",
        rmse("price", "prediction"),
        shares,
    )


def price_out_of_fold(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = tuple(ROOM_FEATURES),
    folds: int = 5,
) -> DataFrame:
    """Return each priced listing's out-of-fold linear prediction and residual (``premium``), with folds by host."""
    columns = (
        "listing_id",
        "price",
        "prediction",
        (F.col("price") - F.col("prediction")).alias("premium"),
    )
    scored_df = predict_out_of_fold(
        _build_linear_pipeline(features),
        _load_priced_listings(spark, data_dir, features),
        "host_id",
        folds,
        *columns,
    )
    return scored_df.select("listing_id", "fold_no", "price", "prediction", "premium")


def price_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_split_rows: tuple[int, ...] = (2, 50),
    tried_features: tuple[int, ...] = (2, len(FOREST_FEATURES)),
    trees: int = 90,
    folds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Grid search the random forest's minimum split size and number of candidate features per split, using MAPE.

    The best pipeline, including preprocessing, is refitted on all priced training listings and saved.
    """
    columns = {"key": "listing_id", "features": "features", "label": "price"}
    forest = LearnedStep(fit_forest_regressor, **columns, trees=trees, seed=seed)
    preprocessing = LearnedStep(learn_fills, features=FOREST_FEATURES), Step(
        with_features, features=FOREST_FEATURES
    )
    pipeline = Pipeline(stages=[*preprocessing, forest])
    candidates = list(product(min_split_rows, tried_features))
    grid = [
        {forest.min_split_rows: min_rows, forest.tried_features: n_features}
        for min_rows, n_features in candidates
    ]
    listings = _load_priced_listings(spark, data_dir, FOREST_FEATURES)
    report = cross_validate(
        pipeline,
        grid,
        listings,
        "host_id",
        folds,
        mape("price", "prediction"),
        side_by_side=False,
    )
    if best := report.filter("is_best").first():
        pipeline.fit(listings, grid[best.setting_no]).save(
            output_dir or new_scratch_path(spark, "price-chain")
        )
    return _join_settings(report, candidates, "min_split_rows int, tried_features int")


def price_with_saved_chain(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    """Score all listings, even those with missing features, using the pipeline saved by :func:`price_forest_search`."""
    listings = load_table(spark, data_dir, "listings").select(
        "listing_id", *FOREST_FEATURES
    )
    return (
        PipelineModel.load(model_path)
        .transform(listings)
        .select("listing_id", "prediction")
    )


def _build_linear_pipeline(features: Sequence[str]) -> Pipeline:
    regressor = LearnedStep(LinearFit.fit, features=features, label="price")
    return Pipeline(stages=[LearnedStep(learn_fills, features=features), regressor])


def _build_univariate_grid(
    features: Sequence[str], candidates: Sequence[tuple[str, str]]
) -> tuple[Pipeline, list[Setting]]:
    pipeline = _build_linear_pipeline(features)
    imputer, regressor = pipeline.getStages()
    return pipeline, [
        {imputer.fill: strategy, regressor.features: [feature]}
        for strategy, feature in candidates
    ]


def _split_by_host(listings: DataFrame, folds: int) -> tuple[DataFrame, DataFrame]:
    is_test = fold_of("host_id", folds) == 0
    return listings.filter(~is_test), listings.filter(is_test)


def _load_priced_listings(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    listings = load_table(spark, data_dir, "listings").filter(
        in_split("train") & is_finite("price")
    )
    return listings.select("listing_id", "host_id", "price", *features)


def _join_settings(
    report: DataFrame, candidates: Sequence[tuple], schema: str
) -> DataFrame:
    setting_rows = ((index, *candidate) for index, candidate in enumerate(candidates))
    settings = create_local_df(
        report.sparkSession, setting_rows, f"setting_no int, {schema}"
    )
    return settings.join(report, "setting_no").drop("setting_no")

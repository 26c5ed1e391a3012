"""Price models: least squares, gradient descent, random forest regression and random forest classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.arrays import dot, is_finite_vector
from fitloom.functions.numbers import clip, is_finite
from fitloom.models.forests import fit_forest_classifier, fit_forest_regressor
from fitloom.models.gradient_regression import GradientRegression, LinearModel
from fitloom.models.least_squares import fit_ols
from fitloom.operators.features import MinMax, assemble_features
from fitloom.operators.joins import with_group_aggregates
from fitloom.operators.metrics import mape, rmse
from fitloom.operators.ordering import is_in_leading_fraction
from fitloom.operators.sampling import random_split, undersample_majority
from fitloom.plans.rentals.features import ListingFeatures, load_listing_features
from fitloom.plans.rentals.tables import in_split
from fitloom.session import run_concurrently, map_concurrently
from fitloom.sources.delimited import read_delimited, write_delimited
from fitloom.sources.tables import load_table
from fitloom.storage import materialize, new_scratch_path, store

ROOM_FEATURES = ["accommodates", "bathrooms", "bedrooms", "beds"]
FOREST_FEATURES = [
    "accommodates",
    "guests_included",
    "bathrooms",
    "bedrooms",
    "beds",
    "latitude",
    "longitude",
]
FOREST_COLUMNS = ("listing_id", "features", "target")
HOUSE_SCHEMA = "listing_id bigint, accommodates int, bathrooms double, bedrooms double, beds double, price double"
FIT_FRACTION = 0.8
TARGET_RANGE = (10_000.0, 110_000.0)


def fit_price_files(
    spark: SparkSession, train_path: str, test_path: str, output_dir: str
) -> DataFrame:
    """Fit a linear model on the first 80% of a training CSV, validate it on the rest and score a test CSV.

    Writes the test ``predictions`` and a ``report`` with the mean price and RMSE for each split (``role``).
    """

    def read_listings(path: str) -> DataFrame:
        listings = read_delimited(spark, path, HOUSE_SCHEMA)
        return materialize(
            listings.filter(is_finite_vector(assemble_features(ROOM_FEATURES)))
        )

    features = assemble_features(ROOM_FEATURES)
    dfs_by_path = map_concurrently(spark, read_listings, [train_path, test_path])
    train = dfs_by_path[train_path].filter(is_finite("price"))
    test = dfs_by_path[test_path]
    is_fit = is_in_leading_fraction(train, "listing_id", FIT_FRACTION)
    weights, _ = fit_ols(train.filter(is_fit), ROOM_FEATURES, "price")
    combined_df = train.withColumn(
        "role", F.when(is_fit, "fit").otherwise("valid")
    ).unionByName(test.withColumns({"role": F.lit("test"), "price": F.lit(None)}))
    predictions = combined_df.select(
        "listing_id", "role", "price", dot(features, weights).alias("prediction")
    )
    scored_df = with_group_aggregates(
        predictions, ["role"], is_saved=True, role_rmse=rmse("price", "prediction")
    )
    report = scored_df.groupBy("role").agg(
        F.avg("price").alias("mean_price"), F.max("role_rmse").alias("rmse")
    )
    _write_results(
        report,
        scored_df.filter(_has_role("test")).select("listing_id", "prediction"),
        output_dir,
    )
    return scored_df.drop("price")


def house_price_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listings as training and test CSVs, then fit and apply the linear price model."""
    output_dir = output_dir or new_scratch_path(spark, "least-squares")
    listings = load_table(spark, data_dir, "listings")

    def export_split(split: str) -> None:
        write_delimited(
            listings.filter(in_split(split)).to(StructType.fromDDL(HOUSE_SCHEMA)),
            f"{output_dir}/{split}",
        )

    map_concurrently(spark, export_split, ("train", "test"))
    return fit_price_files(
        spark, f"{output_dir}/train", f"{output_dir}/test", output_dir
    )


def gradient_regression_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    learning_rate: float = 1e-3,
) -> DataFrame:
    """Fit a price model by gradient descent, save it, and score every listing with the reloaded model."""
    model_path = model_path or new_scratch_path(spark, "gradient-regression")
    listings = load_table(spark, data_dir, "listings").withColumn(
        "features", assemble_features(ROOM_FEATURES)
    )
    estimator = GradientRegression().setLabelCol("price").setLearningRate(learning_rate)
    estimator.fit(listings.filter(in_split("train"))).save(model_path)
    model = LinearModel.load(model_path)
    steps_taken = F.lit(model.getStepsTaken()).alias("steps_taken")
    return model.transform(listings).select(
        "listing_id", "price", "prediction", steps_taken
    )


def price_forest_regression(
    spark: SparkSession,
    data_dir: str,
    trees: int = 500,
    min_split_rows: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Predict the scaled price with a random forest regressor and report MAPE for the fit and test splits."""
    listings = _prepare_forest_data(spark, data_dir, seed)
    forest = fit_forest_regressor(
        listings.filter(_has_role("fit")),
        *FOREST_COLUMNS,
        trees,
        min_split_rows,
        seed=seed,
    )
    predictions = (
        forest.transform(listings)
        .drop("features")
        .withColumn("prediction", clip("prediction", *TARGET_RANGE))
    )
    return with_group_aggregates(
        predictions, ["role"], role_mape=mape("target", "prediction", percent=True)
    )


def price_forest_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 500,
    min_split_rows: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Fit a fully grown random forest on prices and return its nodes, with each leaf's bootstrap-sampled listings.

    :class:`fitloom.models.forests.Forest` scores listings using the node table written to ``output_dir``.
    """
    train = _prepare_forest_data(spark, data_dir, seed).filter(_has_role("fit"))
    options = {"seed": seed, "keep_draws": True, "path": output_dir}
    return fit_forest_regressor(
        train, *FOREST_COLUMNS, trees, min_split_rows, **options
    ).nodes.select(
        "tree_no",
        "node_no",
        "n_rows",
        F.col("value").alias("mean_target"),
        F.get(F.lit(FOREST_FEATURES), F.col("feature")).alias("feature"),
        "threshold",
        "left_no",
        (F.col("left_no") + 1).alias("right_no"),
        F.col("drawn").alias("listing_ids"),
    )


def price_forest_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    trees: int = 500,
    min_split_rows: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return out-of-bag predictions and their MAPE for the listings in the fit split.

    Unlike the training error reported by :func:`price_forest_regression`, this estimates the error on unseen listings.
    """
    train = _prepare_forest_data(spark, data_dir, seed).filter(_has_role("fit"))
    forest = fit_forest_regressor(
        train, *FOREST_COLUMNS, trees, min_split_rows, seed=seed
    )
    oob_predictions = forest.out_of_bag(train, "listing_id", "target").drop(
        "role", "features"
    )
    return with_group_aggregates(
        oob_predictions, out_of_bag_mape=mape("target", "prediction", percent=True)
    )


def price_forest_importances(
    spark: SparkSession,
    data_dir: str,
    trees: int = 500,
    min_split_rows: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the random forest regressor's feature importances: split count and error reduction per feature."""
    train = _prepare_forest_data(spark, data_dir, seed).filter(_has_role("fit"))
    importances = fit_forest_regressor(
        train, *FOREST_COLUMNS, trees, min_split_rows, seed=seed
    ).importances()
    return importances.withColumn(
        "feature", F.get(F.lit(FOREST_FEATURES), F.col("feature"))
    )


def listing_price_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 90,
    min_split_rows: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Train and validate a random forest classifier from raw listings, and predict prices for the test split.

    Prices cluster on a few common values, so each price is treated as a class and the majority class is undersampled.
    Writes the test ``predictions`` and a ``report`` with the training and validation MAPE.
    """
    output_dir = output_dir or new_scratch_path(spark, "price-forest")
    features_df = load_listing_features(spark, data_dir).filter(
        in_split("train") | in_split("test")
    )
    is_fit = is_in_leading_fraction(
        features_df.filter(in_split("train")), "listing_id", FIT_FRACTION
    )
    listings = features_df.withColumn(
        "role", F.when(in_split("test"), "test").when(is_fit, "fit").otherwise("valid")
    )
    featurizer = ListingFeatures.fit(listings.filter(_has_role("fit")))
    train = featurizer.training_table(listings.filter(_has_role("fit"))).withColumn(
        "role", F.lit("fit")
    )
    holdout = featurizer.scoring_table(
        listings.filter(~_has_role("fit")), "role", "price"
    )

    balanced_df = undersample_majority(train, "price", "listing_id", seed)
    # Materialize the feature vectors so the forest's missing-value check does not recompute each one repeatedly.
    balanced_df = store(
        balanced_df.select("listing_id", "price", featurizer.vector().alias("features"))
    )
    forest = fit_forest_classifier(
        balanced_df, "listing_id", "features", "price", trees, min_split_rows, seed=seed
    )
    combined_df = train.unionByName(holdout).select(
        "listing_id", "role", "price", featurizer.vector().alias("features")
    )
    valid_mape = mape(F.when(_has_role("valid"), F.col("price")), "prediction")
    scored_df = with_group_aggregates(
        forest.transform(combined_df).drop("features"), valid_mape=valid_mape
    )

    report = (
        scored_df.filter(~_has_role("test"))
        .groupBy("role")
        .agg(mape("price", "prediction").alias("mape"))
    )
    predictions = (
        scored_df.filter(~_has_role("fit"))
        .withColumnRenamed("prediction", "predicted_price")
        .drop("price")
    )
    _write_results(
        report,
        predictions.filter(_has_role("test")).select("listing_id", "predicted_price"),
        output_dir,
    )
    return predictions


def _prepare_forest_data(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Return complete listings with a split ``role`` and a ``target`` price min-max scaled by the fit split's range.

    Scaling ``features`` would produce the same trees, so features and split thresholds keep their original units.
    """
    is_complete = is_finite_vector(assemble_features([*FOREST_FEATURES, "price"]))
    listings = load_table(spark, data_dir, "listings").filter(is_complete)
    listings = random_split(
        listings,
        "listing_id",
        {"fit": FIT_FRACTION, "test": 1 - FIT_FRACTION},
        seed,
        name="role",
    )
    target = MinMax.fit(listings.filter(_has_role("fit")), ["price"]).scaled(
        "price", *TARGET_RANGE
    )
    features = assemble_features(FOREST_FEATURES)
    return listings.select(
        "listing_id", "role", target.alias("target"), features.alias("features")
    )


def _has_role(role: str) -> Column:
    return F.col("role") == role


def _write_results(report: DataFrame, predictions: DataFrame, output_dir: str) -> None:
    run_concurrently(
        report.sparkSession,
        lambda: write_delimited(report, f"{output_dir}/report"),
        lambda: write_delimited(predictions, f"{output_dir}/predictions"),
    )

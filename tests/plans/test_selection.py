import numpy as np
import pandas as pd
import pytest

from fitloom.arrow import create_local_df
from fitloom.models.forests import fit_forest_regressor
from fitloom.plans import rentals
from fitloom.plans.rentals.pricing import FOREST_FEATURES, ROOM_FEATURES
from tests.support import assert_rows, plain_draw, reference_fold, runs_job

NUM_TREES = 5


@runs_job(
    rentals.price_forest_search,
    on="medium_tables",
    tried_features=(3,),
    trees=NUM_TREES,
)
def test_grid_search_losses_and_saved_model_match_standalone_forest(ran, spark):
    listings = pd.read_parquet(f"{ran.folder}/listings.parquet").set_index("listing_id")
    priced = listings[(listings.data_split == "train") & listings.price.notna()]
    (best,) = [row for row in ran.rows if row.is_best]
    assert len({row.mean_loss for row in ran.rows}) == 2 and best.mean_loss == min(
        row.mean_loss for row in ran.rows
    )

    def fit_predict(train, test):
        def build_imputed_df(rows):
            features = (
                rows[FOREST_FEATURES]
                .fillna(train[FOREST_FEATURES].median())
                .to_numpy()
                .tolist()
            )
            return create_local_df(
                spark,
                zip(rows.index, features, rows.price),
                "id bigint, x array<double>, y double",
            )

        forest = fit_forest_regressor(
            build_imputed_df(train),
            "id",
            "x",
            "y",
            NUM_TREES,
            best.min_split_rows,
            best.tried_features,
        )
        return pd.Series(
            dict(
                forest.transform(build_imputed_df(test))
                .select("id", "prediction")
                .collect()
            )
        )

    fold = priced.host_id.map(lambda host: reference_fold(host, 3))
    held_out = priced[(fold == 1) & (priced.price != 0)]
    errors = np.abs(fit_predict(priced[fold != 1], held_out) / held_out.price - 1)
    assert None not in best.fold_losses and best.fold_losses[1] == pytest.approx(
        errors.mean()
    )
    assert_rows(
        rentals.price_with_saved_chain(spark, ran.folder, ran.out),
        fit_predict(priced, listings).items(),
    )


def read_priced_listings(data_dir):
    listings = pd.read_parquet(f"{data_dir}/listings.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return listings[(listings.data_split == "train") & listings.price.notna()]


def predict_linear_prices(train, test):
    def build_design_matrix(rows):
        return (
            rows[ROOM_FEATURES]
            .fillna(train[ROOM_FEATURES].median())
            .assign(constant=1)
            .to_numpy(float)
        )

    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train.price)[0]
    )


@runs_job(rentals.price_out_of_fold)
def test_out_of_fold_predictions_exclude_same_host_from_training(ran):
    priced = read_priced_listings(ran.folder)
    expected = []
    for fold, held_out in priced.groupby(
        priced.host_id.map(lambda host: reference_fold(host, 5))
    ):
        predictions = predict_linear_prices(priced.drop(held_out.index), held_out)
        expected += zip(
            held_out.listing_id,
            [fold] * len(held_out),
            held_out.price,
            predictions,
            held_out.price - predictions,
        )
    assert_rows(ran.rows, expected, 1e-6)


@runs_job(rentals.price_learning_curve, on="medium_tables")
def test_learning_curve_matches_reference_fit_for_each_host_fraction(ran):
    priced = read_priced_listings(ran.folder)
    is_test = priced.host_id.map(lambda host: reference_fold(host, 3) == 0)

    def compute_curve_point(fraction):
        train = priced[~is_test & (priced.host_id.map(plain_draw) < fraction)]
        errors = (
            rows.price - predict_linear_prices(train, rows)
            for rows in (train, priced[is_test])
        )
        return fraction, len(train), *(np.sqrt(np.mean(error**2)) for error in errors)

    assert_rows(ran.rows, map(compute_curve_point, (0.125, 0.25, 0.5, 1.0)), 1e-6)

"""Short-term rental listings: statistics, features, price models and review texts."""

from fitloom.plans.rentals.features import (
    build_training_table,
    listing_amenity_flags,
    listing_category_codes,
    listing_neighbourhood,
    listing_scaled_numbers,
    listing_scoring_features,
    listing_training_features,
)
from fitloom.plans.rentals.pricing import (
    fit_price_files,
    gradient_regression_model,
    house_price_least_squares,
    listing_price_forest,
    price_forest_importances,
    price_forest_nodes,
    price_forest_out_of_bag,
    price_forest_regression,
)
from fitloom.plans.rentals.selection import (
    price_feature_race,
    price_feature_screening,
    price_forest_search,
    price_learning_curve,
    price_out_of_fold,
    price_with_saved_chain,
)
from fitloom.plans.rentals.statistics import (
    calendar_popularity,
    feature_medians_approx,
    listing_review_activity,
    price_mean_variance,
    rank_correlations,
    rate_calendar_files,
    summarise_price_files,
    warehouse_top_rankings,
)

__all__ = [
    "build_training_table",
    "calendar_popularity",
    "feature_medians_approx",
    "fit_price_files",
    "gradient_regression_model",
    "house_price_least_squares",
    "listing_amenity_flags",
    "listing_category_codes",
    "listing_neighbourhood",
    "listing_price_forest",
    "listing_review_activity",
    "listing_scaled_numbers",
    "listing_scoring_features",
    "listing_training_features",
    "price_feature_race",
    "price_feature_screening",
    "price_forest_importances",
    "price_forest_nodes",
    "price_forest_out_of_bag",
    "price_forest_regression",
    "price_forest_search",
    "price_learning_curve",
    "price_mean_variance",
    "price_out_of_fold",
    "price_with_saved_chain",
    "rank_correlations",
    "rate_calendar_files",
    "summarise_price_files",
    "warehouse_top_rankings",
]

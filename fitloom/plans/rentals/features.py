"""Feature engineering for the listing price model. All transformers are fitted on training listings only."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fitloom.functions.arrays import constant_array
from fitloom.functions.geometry import haversine_km
from fitloom.functions.numbers import finite_or_default, is_finite
from fitloom.functions.text import keyword_flags, postcode_district, tokenize
from fitloom.operators.aggregates import event_span, exact_medians
from fitloom.operators.features import CategoryEncoder, Imputer, MinMax, RareFlagPruner
from fitloom.operators.relational import filter_rows, passes
from fitloom.operators.spatial import assign_region
from fitloom.plans.rentals.amenities import AMENITY_KEYWORDS
from fitloom.plans.rentals.tables import in_split
from fitloom.session import run_concurrently
from fitloom.sources.delimited import read_delimited, write_delimited
from fitloom.sources.state import read_state, write_state
from fitloom.sources.tables import SCHEMAS, load_table
from fitloom.storage import materialize, new_scratch_path

# Latitude and longitude of the city centre.
CITY_CENTRE = (51.49757, -0.13585)
IMPUTATION_STRATEGIES = {"bathrooms": "median", "bedrooms": "mean", "beds": "mean"}
AVERAGE_STRATEGIES = ("mean", "median")
NUMERIC_COLUMNS = (
    "guests_included",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "distance_km",
)
ACTIVITY_COLUMNS = ("frequency", "days_active")
REVIEW_COUNT_THRESHOLD = 3
# Train only on listings with enough review activity to suggest that guests actually pay the listed price.
TRAINING_FILTERS = (
    ("price", "!=", 0),
    ("frequency", ">", REVIEW_COUNT_THRESHOLD),
    ("days_active", "!=", 0),
)
FEATURE_COLUMNS = (
    "scaled",
    "flags",
    "tokens",
    "frequency_scaled",
    "days_active_scaled",
)
REVIEW_SCHEMA = "review_id bigint, listing_id bigint, review_date date"
# Every token in a room type or neighbourhood name becomes a feature, so the vocabulary size is capped.
MAX_CATEGORY_TOKENS = 10_000


@dataclass(frozen=True)
class ScaledNumbers:
    """Imputes missing room counts, then min-max scales the six numeric columns using their training ranges."""

    fills: Imputer
    ranges: MinMax

    @classmethod
    def fit(cls, train: DataFrame) -> "ScaledNumbers":
        """Fit the imputer and scaler concurrently, since imputing a mean or median cannot change a column's range."""
        fit_tasks = (
            lambda: Imputer.fit(train, IMPUTATION_STRATEGIES),
            lambda: MinMax.fit(train, NUMERIC_COLUMNS),
        )
        return cls(*run_concurrently(train.sparkSession, *fit_tasks))

    def transform(self, listings: DataFrame) -> DataFrame:
        """Impute missing values and add the ``scaled`` array column."""
        return self.fills.transform(listings).withColumn("scaled", self.ranges.vector())


@dataclass(frozen=True)
class ListingFeatures:
    """Fitted preprocessing state, applied to the output of :func:`build_listing_features`."""

    numbers: ScaledNumbers
    flags: RareFlagPruner
    tokens: list[str]
    activity_medians: Imputer
    activity_ranges: MinMax

    @classmethod
    def fit(cls, train: DataFrame) -> "ListingFeatures":
        """Fit on all training listings, except that activity ranges use only the rows :meth:`training_table` keeps."""
        mean_columns, median_columns = (
            [
                name
                for name in IMPUTATION_STRATEGIES
                if IMPUTATION_STRATEGIES[name] == strategy
            ]
            for strategy in AVERAGE_STRATEGIES
        )
        summaries = train.agg(
            F.count("*"),
            F.struct(
                *(
                    F.count_if(F.array_contains("flags", flag)).alias(flag)
                    for flag in AMENITY_KEYWORDS
                )
            ),
            F.struct(
                *(F.avg(finite_or_default(name)).alias(name) for name in mean_columns)
            ),
            MinMax.summary(NUMERIC_COLUMNS),
            MinMax.summary(
                ACTIVITY_COLUMNS,
                _has_price_and_neighbourhood() & passes(train, TRAINING_FILTERS),
            ),
        )
        (n_rows, *structs), medians, tokens = run_concurrently(
            train.sparkSession,
            summaries.first,
            lambda: exact_medians(train, [*median_columns, *ACTIVITY_COLUMNS]),
            lambda: _collect_category_tokens(train),
        )
        flag_counts, means, ranges, activity_ranges = (
            struct.asDict() for struct in structs
        )
        return cls(
            ScaledNumbers(
                Imputer(means | {name: medians[name] for name in median_columns}),
                MinMax(ranges),
            ),
            RareFlagPruner.from_counts("flags", n_rows, flag_counts),
            tokens,
            Imputer({name: medians[name] for name in ACTIVITY_COLUMNS}),
            MinMax(activity_ranges),
        )

    def training_table(self, train: DataFrame) -> DataFrame:
        """Return features and price for listings that have a price and neighbourhood and pass ``TRAINING_FILTERS``."""
        eligible = filter_rows(
            train.filter(_has_price_and_neighbourhood()), TRAINING_FILTERS
        )
        return self._features(eligible).select("listing_id", "price", *FEATURE_COLUMNS)

    def scoring_table(self, listings: DataFrame, *extra_columns: str) -> DataFrame:
        """Return features for every listing, imputing low review activity values with the training median."""
        imputed = self.activity_medians.replace(
            listings,
            frequency=F.col("frequency") < REVIEW_COUNT_THRESHOLD,
            days_active=F.col("days_active") == 0,
        )
        return self._features(imputed).select(
            "listing_id", *extra_columns, *FEATURE_COLUMNS
        )

    def vector(self) -> Column:
        """Assemble the feature columns of the training or scoring table into a single numeric array."""

        def count_occurrences(token: Column) -> Column:
            return F.array_size("tokens") - F.array_size(
                F.array_remove("tokens", token)
            )

        token_counts = F.transform(
            constant_array(self.tokens, StringType()), count_occurrences
        )
        activity = F.array(*(f"{column}_scaled" for column in ACTIVITY_COLUMNS))
        return F.concat(
            "scaled",
            self.flags.indicators(),
            token_counts.cast("array<double>"),
            activity,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state as JSON."""
        write_state(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ListingFeatures":
        """Load the fitted state written by :meth:`save`."""
        state = read_state(spark, path)
        return cls(
            ScaledNumbers(
                Imputer(**state["numbers"]["fills"]),
                MinMax(**state["numbers"]["ranges"]),
            ),
            RareFlagPruner(**state["flags"]),
            state["tokens"],
            Imputer(**state["activity_medians"]),
            MinMax(**state["activity_ranges"]),
        )

    def _features(self, listings: DataFrame) -> DataFrame:
        vocabulary = constant_array(self.tokens, StringType())
        with_known_tokens = listings.withColumn(
            "tokens",
            F.filter("tokens", lambda token: F.array_contains(vocabulary, token)),
        )
        return self.activity_ranges.transform(
            self.flags.transform(self.numbers.transform(with_known_tokens))
        )


def build_listing_features(
    listings: DataFrame, reviews: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Build the features that need no fitting: distance, amenity flags, neighbourhood, tokens and review activity."""
    distinct_reviews = reviews.select(
        "review_id", "listing_id", "review_date"
    ).distinct()
    activity = event_span(distinct_reviews, "listing_id", "review_date")
    with_neighbourhood = assign_region(
        listings, "listing_id", "longitude", "latitude", shapes, "shape_no", "rings"
    )
    tokens = F.sort_array(
        F.concat(
            tokenize("room_type", "long_words"), tokenize("neighbourhood", "long_words")
        )
    )
    base_features = _with_amenity_flags(_with_distance(with_neighbourhood)).select(
        "listing_id",
        "data_split",
        "price",
        *NUMERIC_COLUMNS,
        "flags",
        "neighbourhood",
        tokens.alias("tokens"),
    )
    return materialize(
        base_features.join(
            activity.select("listing_id", *ACTIVITY_COLUMNS), "listing_id", "left"
        )
    )


def load_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables and apply :func:`build_listing_features`."""
    table_names = ("listings", "listing_reviews", "neighbourhoods")
    return build_listing_features(
        *(load_table(spark, data_dir, name) for name in table_names)
    )


def build_training_table(
    spark: SparkSession,
    listings_path: str,
    reviews_path: str,
    shapes_path: str,
    state_path: str,
    multiline: bool = True,
) -> DataFrame:
    """Build the training table from CSV listings and reviews and JSON shapes, and save the fitted state."""
    train = build_listing_features(
        read_delimited(
            spark, listings_path, SCHEMAS["listings"], multiline=multiline
        ).filter(in_split("train")),
        read_delimited(spark, reviews_path, REVIEW_SCHEMA),
        spark.read.json(shapes_path, SCHEMAS["neighbourhoods"], mode="FAILFAST"),
    )
    features = ListingFeatures.fit(train)
    features.save(spark, state_path)
    return features.training_table(train)


def listing_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export listings, reviews and neighbourhood shapes, and build the price model's training table from the files."""
    output_dir = output_dir or new_scratch_path(spark, "listing-features")
    listings_path, reviews_path, shapes_path, state_path = (
        f"{output_dir}/{name}" for name in ("listings", "reviews", "shapes", "state")
    )
    review_dates = load_table(spark, data_dir, "listing_reviews").select(
        "review_id", "listing_id", "review_date"
    )
    run_concurrently(
        spark,
        lambda: write_delimited(load_table(spark, data_dir, "listings"), listings_path),
        lambda: write_delimited(review_dates, reviews_path),
        lambda: load_table(spark, data_dir, "neighbourhoods").write.json(shapes_path),
    )
    return build_training_table(
        spark, listings_path, reviews_path, shapes_path, state_path
    )


def listing_scoring_features(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Build features for all test listings, loading state from ``state_path`` or else fitting on the training split."""
    base_features = load_listing_features(spark, data_dir)
    if state_path:
        features = ListingFeatures.load(spark, state_path)
    else:
        features = ListingFeatures.fit(base_features.filter(in_split("train")))
    return features.scoring_table(base_features.filter(in_split("test")))


def listing_scaled_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's distance to the centre and numeric features, imputed and scaled with training statistics."""
    listings = _with_distance(load_table(spark, data_dir, "listings"))
    scaler = ScaledNumbers.fit(listings.filter(in_split("train")))
    return scaler.transform(listings).select("listing_id", "distance_km", "scaled")


def listing_amenity_flags(
    spark: SparkSession, data_dir: str, min_share: float = 0.1
) -> DataFrame:
    """Return each listing's amenity flags, excluding flags that are rare in the training split."""
    listings = _with_amenity_flags(load_table(spark, data_dir, "listings"))
    pruner = RareFlagPruner.fit(listings.filter(in_split("train")), "flags", min_share)
    return pruner.transform(listings).select("listing_id", "flags")


def listing_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first neighbourhood whose polygon contains each listing, or nulls if there is no match."""
    listings = load_table(spark, data_dir, "listings")
    shapes = load_table(spark, data_dir, "neighbourhoods")
    with_neighbourhood = assign_region(
        listings, "listing_id", "longitude", "latitude", shapes, "shape_no", "rings"
    )
    return with_neighbourhood.select("listing_id", "shape_no", "neighbourhood")


def listing_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each listing's postcode district and one-hot encode its property type."""
    listings = load_table(spark, data_dir, "listings").withColumn(
        "district", postcode_district("zipcode")
    )
    train = listings.filter(in_split("train"))
    district_encoder, property_type_encoder = run_concurrently(
        spark,
        lambda: CategoryEncoder.fit(train, "district"),
        lambda: CategoryEncoder.fit(train, "property_type", first_seen_by="listing_id"),
    )
    encoded = property_type_encoder.one_hot(
        district_encoder.transform(listings), "property_one_hot"
    )
    return encoded.select("listing_id", "district", "district_id", "property_one_hot")


def _with_distance(listings: DataFrame) -> DataFrame:
    return listings.withColumn(
        "distance_km", haversine_km("latitude", "longitude", CITY_CENTRE)
    )


def _with_amenity_flags(listings: DataFrame) -> DataFrame:
    return listings.withColumn("flags", keyword_flags("amenities", AMENITY_KEYWORDS))


def _has_price_and_neighbourhood() -> Column:
    return is_finite("price") & F.col("neighbourhood").isNotNull()


def _collect_category_tokens(train: DataFrame) -> list[str]:
    tokens = sorted(
        row[0]
        for row in train.select(F.explode("tokens"))
        .distinct()
        .take(MAX_CATEGORY_TOKENS + 1)
    )
    if len(tokens) > MAX_CATEGORY_TOKENS:
        raise ValueError(
            f"Room types and districts are no categories: they hold over {MAX_CATEGORY_TOKENS} words."
        )
    return tokens

"""Queries for feature engineering, model training and earnings estimates.

Fitting on multiple partitions runs one Spark job per level of each tree, so training with the
default settings takes thousands of jobs, and a default grid search takes far more. Pass
``settings`` or ``grid`` for faster experiments. Trained models are reused across queries.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.models import estimates, features, training
from staylake.models.encoding import Encoding
from staylake.models.regressor import Boosting
from staylake.models.store import ModelStore
from staylake.models.training import OCCUPANCY, PRICE, Target
from staylake.models.tuning import DEFAULT_GRIDS, Grid, cross_validate
from staylake.plans.neighbourhoods import price_boxes
from staylake.plans.warehouse import EARNINGS_MART
from staylake.queries.workspace import get_builder, get_model_store, get_table
from staylake.scratch import materialize
from staylake.sources.inputs import Inputs


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's distance to its market centre, in degrees."""
    distances = features.with_distance(get_table(spark, data_dir, EARNINGS_MART))
    return distances.select("id", "season", "city_name", "distance_to_center")


def outlier_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and bedroom z-scores with row-level and listing-level outlier flags."""
    flagged = features.mark_outlier_listings(get_table(spark, data_dir, EARNINGS_MART))
    return flagged.select(
        "id", "season", "price_z", "bedrooms_z", "row_outlier", "listing_outlier"
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled examples for the price model."""
    return features.price_examples(_candidates(spark, data_dir))


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incomplete rows excluded from training and the values missing from each."""
    return features.incomplete_examples(_candidates(spark, data_dir))


def occupancy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled examples for the occupancy model."""
    return features.occupancy_examples(_candidates(spark, data_dir))


def occupancy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label balance between nearly vacant and booked occupancy examples."""
    return features.label_balance(occupancy_features(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price example's one-hot encoding as digits, with the active indicator names."""
    examples = price_features(spark, data_dir)
    encoding = Encoding.fit(examples, features.NUMERIC, features.CATEGORICAL)
    return encoding.with_positions(examples).select(
        *features.ROW_KEY,
        encoding.indicator_digits().alias("indicators"),
        F.array_join(encoding.active_indicators(), "|").alias("active"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each price example to the train or test split, both by row and grouped by listing."""
    return price_features(spark, data_dir).select(
        *features.ROW_KEY,
        features.assign_split().alias("split"),
        features.assign_split(key=["id"]).alias("listing_split"),
    )


def train_price_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Train and save the price model, then score every example."""
    return _predictions(get_model_store(spark, data_dir, settings), PRICE)


def train_occupancy_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Train and save the occupancy model, then score every example."""
    return _predictions(get_model_store(spark, data_dir, settings), OCCUPANCY)


def tune_price_model(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRIDS[PRICE.name]
) -> DataFrame:
    """Rank the price model's hyperparameter combinations by cross-validation error."""
    return cross_validate(materialize(_candidates(spark, data_dir)), PRICE, grid)


def tune_occupancy_model(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRIDS[OCCUPANCY.name]
) -> DataFrame:
    """Rank the occupancy model's hyperparameter combinations by cross-validation error."""
    return cross_validate(materialize(_candidates(spark, data_dir)), OCCUPANCY, grid)


def model_error_report(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare both models' test set errors with a baseline that predicts the mean."""
    store = get_model_store(spark, data_dir, settings)
    store.models(PRICE, OCCUPANCY)
    reports = (
        training.error_report(_predictions(store, target)).select(
            F.lit(name).alias("model"), "*"
        )
        for name, target in training.TARGETS.items()
    )
    return reduce(DataFrame.union, reports)


def score_saved_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare each listing's actual price with the reloaded price model's prediction."""
    store = get_model_store(spark, data_dir, settings)
    return training.price_gaps(store.warehouse.table(EARNINGS_MART), store.model(PRICE))


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for each host scenario and season, and flag whether they can be scored."""
    examples = occupancy_features(spark, data_dir)
    encoding = Encoding.fit(examples, OCCUPANCY.numeric, features.CATEGORICAL)
    known_locations = estimates.known_places(get_builder(spark, data_dir).warehouse)
    return estimates.model_inputs(
        _scenarios(spark, data_dir), known_locations, encoding
    )


def forecast_seasons(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Predict price, occupancy and monthly earnings for each host scenario and season."""
    estimator = get_model_store(spark, data_dir, settings).estimator()
    return estimator.forecast(_scenarios(spark, data_dir))


def estimate_earnings(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Estimate each host scenario's earnings range, alongside its neighbourhood's statistics."""
    estimator = get_model_store(spark, data_dir, settings).estimator()
    return estimator.estimate(_scenarios(spark, data_dir))


def forecast_price_standing(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare each host scenario's predicted prices with its neighbourhood's price distribution."""
    estimator = get_model_store(spark, data_dir, settings).estimator()
    box_plot_stats = price_boxes(get_table(spark, data_dir, EARNINGS_MART))
    return estimator.price_standing(_scenarios(spark, data_dir), box_plot_stats)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.candidate_rows(get_table(spark, data_dir, EARNINGS_MART))


def _scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("host_scenarios")


def _predictions(store: ModelStore, target: Target) -> DataFrame:
    return training.predict_examples(store.candidates(), target, store.model(target))

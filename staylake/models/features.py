"""Feature tables for the price and occupancy models, built from the earnings mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.geometry import CITY_CENTERS, Centers, distance_to_center
from staylake.functions.numeric import DEFAULT_SEED, uniform_draw
from staylake.operators.keys import any_null
from staylake.operators.outliers import flag_outliers
from staylake.plans.availability import with_occupancy
from staylake.schemas import LONG, TEXT, build_schema

ROW_KEY = ("id", "season")
CATEGORICAL = ("city_name", "room_type", "season")
NUMERIC = (
    "neighbourhood_id",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "latitude",
    "longitude",
    "host_is_superhost",
    "host_identity_verified",
    "distance_to_center",
)
PRICE_COLUMNS = (*ROW_KEY, "city_name", "room_type", *NUMERIC, "price_float")
INCOMPLETE_EXAMPLES = build_schema(id=LONG, season=TEXT, city_name=TEXT, missing=TEXT)

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
NEARLY_EMPTY_OCCUPANCY = 0.05


def with_distance(earnings: DataFrame, centers: Centers = CITY_CENTERS) -> DataFrame:
    return earnings.withColumn("distance_to_center", distance_to_center(centers))


def mark_outlier_listings(earnings: DataFrame) -> DataFrame:
    """Add mart-wide z-scores for price and bedrooms, and flag listings with any outlier row."""
    flagged = flag_outliers(
        earnings, {"price_z": "price_float", "bedrooms_z": "bedrooms"}, "id"
    )
    return flagged.withColumnRenamed("entity_outlier", "listing_outlier")


def candidate_rows(earnings: DataFrame, centers: Centers = CITY_CENTERS) -> DataFrame:
    """Return the features and labels of non-outlier listings, as candidate examples."""
    inliers = mark_outlier_listings(earnings).filter(~F.col("listing_outlier"))
    return with_occupancy(with_distance(inliers, centers)).select(
        *PRICE_COLUMNS, "occupancy_rate"
    )


def price_examples(candidates: DataFrame) -> DataFrame:
    """Return the candidates with no nulls in ``PRICE_COLUMNS``; ``price_float`` is the label."""
    return candidates.filter(~any_null(PRICE_COLUMNS)).select(*PRICE_COLUMNS)


def occupancy_examples(candidates: DataFrame) -> DataFrame:
    """Return the price examples that have calendar data; ``occupancy_rate`` is the label."""
    return candidates.filter(~any_null(candidates.columns))


def incomplete_examples(candidates: DataFrame) -> DataFrame:
    """Return the rows rejected by ``price_examples``, listing their null columns in ``missing``."""
    missing = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in PRICE_COLUMNS)
    )
    rejected = candidates.filter(any_null(PRICE_COLUMNS))
    return rejected.select(*ROW_KEY, "city_name", missing.alias("missing"))


def assign_split(
    key: Sequence[str] = ROW_KEY,
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign ``train`` or ``test`` deterministically by key; ``id`` keeps a listing in one split."""
    return F.when(uniform_draw("split", seed, *key) < test_fraction, TEST).otherwise(
        TRAIN
    )


def label_balance(
    examples: DataFrame, threshold: float = NEARLY_EMPTY_OCCUPANCY
) -> DataFrame:
    """Return a one-row summary of the class balance between low and high occupancy examples."""
    low_count = F.count_if(F.col("occupancy_rate") <= threshold)
    high_count = F.count_if(F.col("occupancy_rate") > threshold)
    return examples.agg(
        low_count.alias("low_rows"),
        high_count.alias("high_rows"),
        F.try_divide(low_count, high_count).alias("balance"),
        F.avg("occupancy_rate").alias("mean_occupancy"),
        F.avg("price_float").alias("mean_price"),
    )

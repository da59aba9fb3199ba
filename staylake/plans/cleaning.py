"""Clean bronze snapshots: parse fields, impute room counts and prices, and categorize amenities.

Two small aggregates are computed over the whole table. Every later step is row-wise, so the wide
rows are never shuffled.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.parsing import (
    fill_unknown,
    parse_bathrooms,
    parse_iso_date,
    parse_price,
)
from staylake.functions.periods import period_label, season_of
from staylake.functions.text import normalize_place_name, sanitize_text
from staylake.operators.amenities import Categorizer
from staylake.operators.imputation import (
    approximate_group_medians,
    fill_from_medians,
    group_medians,
)
from staylake.operators.lookups import prepare_lookup
from staylake.operators.outliers import IqrBounds, approximate_fences, exact_fences
from staylake.plans.bronze import KEY, snapshot_table
from staylake.session import run_concurrently

ROOM_COLUMNS = ["bedrooms", "bathrooms"]

CLEAN_COLUMNS = [
    "id",
    "name",
    "description",
    "listing_url",
    "picture_url",
    "latitude",
    "longitude",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "maximum_nights",
    "city",
    "neighbourhood",
    "season",
    "review_missing",
    "review_scores_rating",
    "categorized_amenities",
    "host_id",
    "host_name",
    "host_about",
    "host_since",
    "host_response_time",
    "host_is_superhost",
    "host_identity_verified",
    "host_picture_url",
    "date",
    "price_float",
]


def parse_snapshots(bronze: DataFrame) -> DataFrame:
    """Parse the bronze rows that have a non-null price, without imputing outliers or room counts.

    This is the input to the silver layer. Column pruning skips the fields a caller does not select.
    """
    return bronze.filter(F.isnotnull("price")).withColumns(
        {
            "name": sanitize_text("name"),
            "description": sanitize_text("description"),
            "neighbourhood": normalize_place_name("neighbourhood_cleansed"),
            "season": season_of("quarter"),
            "date": period_label(),
            "host_since": parse_iso_date("host_since"),
            "host_response_time": fill_unknown("host_response_time"),
            "host_is_superhost": fill_unknown("host_is_superhost"),
            "review_missing": F.isnull("review_scores_rating").cast("int"),
            "bathrooms": parse_bathrooms("bathrooms_text"),
            "parsed_price": parse_price("price"),
        }
    )


def room_medians(snapshots: DataFrame, exact: bool = True) -> DataFrame:
    """Return a lookup table of median bedrooms and bathrooms per guest count."""
    compute_medians = group_medians if exact else approximate_group_medians
    return prepare_lookup(compute_medians(snapshots, ROOM_COLUMNS, by="accommodates"))


def impute_room_counts(snapshots: DataFrame, medians: DataFrame) -> DataFrame:
    """Impute missing room counts from ``room_medians`` and truncate all counts to integers."""
    imputed = fill_from_medians(snapshots, medians, ROOM_COLUMNS, by="accommodates")
    return imputed.withColumns(
        {name: F.col(name).try_cast("int") for name in ROOM_COLUMNS}
    )


def price_fences(snapshots: DataFrame, exact: bool = True) -> IqrBounds:
    """Compute the IQR outlier bounds for prices across all cities and periods."""
    compute_bounds = exact_fences if exact else approximate_fences
    return compute_bounds(snapshots, "parsed_price")


def impute_price_outliers(snapshots: DataFrame, bounds: IqrBounds) -> DataFrame:
    """Add ``price_float``, with outliers set to the median and flagged as ``replaced``."""
    price = F.col("parsed_price")
    return snapshots.withColumns(
        {"price_float": bounds.repair(price), "replaced": bounds.is_outside(price)}
    )


@dataclass(frozen=True)
class ImputationStats:
    """Table-wide statistics used to impute room counts and price outliers."""

    medians: DataFrame
    fences: IqrBounds

    @classmethod
    def learn(cls, snapshots: DataFrame, exact: bool = True) -> Self:
        """Compute exact or approximate statistics. Approximation needs fewer stages."""
        medians, bounds = run_concurrently(
            snapshots.sparkSession,
            lambda compute: compute(snapshots, exact),
            [room_medians, price_fences],
        )
        return cls(medians, bounds)

    def apply(self, snapshots: DataFrame) -> DataFrame:
        return impute_price_outliers(
            impute_room_counts(snapshots, self.medians), self.fences
        )


def clean_snapshots(
    snapshots: DataFrame, amenity_rules: DataFrame, stats: ImputationStats
) -> DataFrame:
    """Clean parsed snapshots into ``CLEAN_COLUMNS``. ``stats`` may come from a superset of them."""
    imputed = stats.apply(snapshots)
    int_columns = ["accommodates", "minimum_nights", "maximum_nights"]
    typed = imputed.withColumns(
        {name: F.col(name).try_cast("int") for name in int_columns}
    )
    categorized = Categorizer(amenity_rules).with_category_map(
        typed, "categorized_amenities", KEY
    )
    return categorized.select(CLEAN_COLUMNS)


def clean_export(path: str, amenity_rules: DataFrame, exact: bool = True) -> DataFrame:
    """Clean an exported bronze snapshot using its own statistics, without the warehouse.

    The export is not modified. Raises ``FileNotFoundError`` if it is missing or incomplete.
    """
    snapshots = parse_snapshots(snapshot_table(amenity_rules.sparkSession, path).read())
    return clean_snapshots(
        snapshots, amenity_rules, ImputationStats.learn(snapshots, exact)
    )

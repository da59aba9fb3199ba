"""Gold: the three marts behind the price map, the earnings estimate and the listing search.

Each mart starts from ``facts`` that ``named_listings`` has shuffled by listing, and moves those
wide rows no further. A listing has at most one row per period, so none of them is a large group.
``tasks`` is the number of partitions of that shuffle; ``layout.tasks_to_sort`` gives one that keeps
each within memory.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake import schemas
from staylake.functions.numeric import round_half_even
from staylake.functions.parsing import SUPERHOST_CODES, encode_flag
from staylake.functions.periods import SEASONS
from staylake.functions.pricing import price_band
from staylake.operators.dimensions import join_dimensions
from staylake.operators.joins import left_join_by_entity
from staylake.operators.layout import repartition_by_key
from staylake.operators.lookups import broadcast_if_small, fits_broadcast
from staylake.plans.availability import seasonal_availability

# Which of a listing's snapshots speaks for it where they disagree.
SnapshotPreference = Literal["oldest", "newest"]

_SNAPSHOT_COLUMNS = [
    "neighbourhood_id",
    "neighbourhood",
    "city_name",
    "property_type",
    "room_type",
    "listing_url",
    "picture_url",
    "categorized_amenities",
]
_MEAN_COLUMNS = ["latitude", "longitude", "review_scores_rating", "price_float"]
_INTEGER_MEAN_COLUMNS = [
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "maximum_nights",
    "review_missing",
]
_DAY_COUNTS = ["unavailable_days", "available_days"]
_AMENITIES = "categorized_amenities"


def _snapshot_sort_key(pick: SnapshotPreference) -> Column:
    """Lowest for the snapshot to be picked."""
    return F.col("date_id") * {"oldest": 1, "newest": -1}[pick]


def repartition_by_listing(facts: DataFrame, tasks: int | None) -> DataFrame:
    """The facts dealt out by listing, with their amenities packed as JSON text.

    In a row, a map of arrays pads every token and gives it an offset, which compresses badly.
    """
    return repartition_by_key(
        facts.withColumn(_AMENITIES, F.to_json(_AMENITIES)), tasks, "id"
    )


def _decode_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """The rows in a mart's ``schema``. They are cast first, as a cast would copy every map."""
    types = {field.name: field.dataType for field in schema} | {
        _AMENITIES: schemas.TEXT
    }
    packed = rows.to(schemas.build_schema(**types))
    return packed.withColumn(_AMENITIES, F.from_json(_AMENITIES, schemas.AMENITIES))


def _join_host_activity(
    listings: DataFrame,
    host_activity: DataFrame,
    *columns: str,
    tasks: int | None = None
) -> DataFrame:
    """Add columns of the activity row of the same listing, period and host."""
    within = ["date_id", "host_id"]
    details = host_activity.select(F.col("listing_id").alias("id"), *within, *columns)
    return left_join_by_entity(listings, details, "id", within, tasks)


def denormalize_listings(
    listings: DataFrame,
    cities: DataFrame,
    property_types: DataFrame,
    room_types: DataFrame,
    neighbourhoods: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """The facts ``by_listing``, with the names behind their keys; every mart starts from these.

    Names that can be broadcast are added after the shuffle, which then carries only their keys.
    """
    dimensions = {
        "city_id": cities,
        "property_id": property_types,
        "room_type_id": room_types,
        "neighbourhood_id": neighbourhoods.select("neighbourhood_id", "neighbourhood"),
    }
    small = {key: names for key, names in dimensions.items() if fits_broadcast(names)}
    large = {key: names for key, names in dimensions.items() if key not in small}
    return join_dimensions(
        repartition_by_listing(join_dimensions(listings, **large), tasks), **small
    )


def map_mart(facts: DataFrame, pick: SnapshotPreference = "oldest") -> DataFrame:
    """One row per listing, from a single aggregation: picked attributes, means, seasonal prices."""
    preference = _snapshot_sort_key(pick)

    def picked(value: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), preference))

    seasons = sorted(SEASONS)
    prices = [
        picked(F.when(F.col("season") == season, F.col("price_float")))
        for season in seasons
    ]
    known_prices = F.map_filter(
        F.map_from_arrays(F.lit(seasons), F.array(*prices)),
        lambda _, price: price.isNotNull(),
    )
    listings = facts.groupBy("id").agg(
        *(picked(F.col(name)).alias(name) for name in _SNAPSHOT_COLUMNS),
        *(F.avg(name).alias(name) for name in _MEAN_COLUMNS),
        *(
            round_half_even(F.avg(name)).cast("int").alias(name)
            for name in _INTEGER_MEAN_COLUMNS
        ),
        F.when(F.size(known_prices) > 0, known_prices).alias("seasonal_prices"),
    )
    return _decode_to_schema(listings, schemas.LISTINGS_AGGREGATED)


def earnings_mart(
    facts: DataFrame,
    host_activity: DataFrame,
    calendar: DataFrame,
    pick: SnapshotPreference = "oldest",
    tasks: int | None = None,
) -> DataFrame:
    """One row per listing and season whose host's identity flag is known, with day counts."""
    flags = ["host_is_superhost", "host_identity_verified"]
    in_season = Window.partitionBy("id", "season").orderBy(_snapshot_sort_key(pick))
    seasons = (
        _join_host_activity(
            facts, host_activity, *flags, "host_response_time", tasks=tasks
        )
        .filter(F.isnotnull("season") & F.isnotnull("host_identity_verified"))
        .withColumn("preference", F.row_number().over(in_season))
        .filter(F.col("preference") == 1)
    )
    counts = repartition_by_key(
        calendar.filter(F.col("season").isin(*SEASONS)), tasks, "id"
    )
    days = seasonal_availability(counts).select("id", "season", *_DAY_COUNTS)
    return (
        left_join_by_entity(seasons, days, "id", ["season"], tasks)
        .fillna(0, _DAY_COUNTS)
        .withColumns(
            {
                "host_is_superhost": encode_flag("host_is_superhost", SUPERHOST_CODES),
                "host_identity_verified": encode_flag("host_identity_verified"),
            }
        )
        .transform(_decode_to_schema, schemas.EARNINGS_SUMMARY)
    )


def search_mart(
    facts: DataFrame,
    host_details: DataFrame,
    host_activity: DataFrame,
    pick: SnapshotPreference = "oldest",
    tasks: int | None = None,
) -> DataFrame:
    """One offer per listing and season, with its texts, host profile and price band.

    All offers of a listing show the same picture, and one without amenities borrows them from
    another snapshot.
    """
    history = Window.partitionBy("id").orderBy("season", _snapshot_sort_key(pick))
    whole_history = history.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def picked(name: str) -> Column:
        return F.min_by(name, F.when(F.isnotnull(name), _snapshot_sort_key(pick))).over(
            whole_history
        )

    offers = facts.withColumns(
        {
            "picture_url": picked("picture_url"),
            _AMENITIES: F.coalesce(_AMENITIES, picked(_AMENITIES)),
            "opens_season": ~F.equal_null("season", F.lag("season").over(history)),
        }
    ).filter(F.col("opens_season") & F.isnotnull("season"))

    # Large hosts make host_id a hot key, so nothing but keys is joined on it.
    keys = host_activity.select("listing_id", "date_id", "host_id")
    names = keys.join(broadcast_if_small(host_details), "host_id")
    profile = ["host_about", "host_response_time", "host_picture_url"]
    with_profile = _join_host_activity(offers, host_activity, *profile, tasks=tasks)
    return (
        _join_host_activity(with_profile, names, "host_name", tasks=tasks)
        .withColumn("price_range", price_band(F.col("price_float")))
        .transform(_decode_to_schema, schemas.RECOMMENDATIONS_SUMMARY)
    )

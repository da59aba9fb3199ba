"""Explicit schemas for the raw inputs and all warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()

AMENITIES = MapType(TEXT, ArrayType(TEXT))
SEASONAL_PRICES = MapType(TEXT, DOUBLE)
# Nesting order: polygons, rings, vertices, [longitude, latitude].
GEOMETRY = ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``schema``."""
    return StructType(schema.fields + build_schema(**columns).fields)


LISTINGS_RAW = build_schema(
    id=LONG,
    listing_url=TEXT,
    scrape_id=LONG,
    last_scraped=TEXT,
    source=TEXT,
    name=TEXT,
    description=TEXT,
    neighborhood_overview=TEXT,
    picture_url=TEXT,
    host_id=LONG,
    host_url=TEXT,
    host_name=TEXT,
    host_since=TEXT,
    host_location=TEXT,
    host_about=TEXT,
    host_response_time=TEXT,
    host_response_rate=TEXT,
    host_acceptance_rate=TEXT,
    host_is_superhost=TEXT,
    host_thumbnail_url=TEXT,
    host_picture_url=TEXT,
    host_neighbourhood=TEXT,
    host_listings_count=DOUBLE,
    host_total_listings_count=DOUBLE,
    host_verifications=TEXT,
    host_has_profile_pic=TEXT,
    host_identity_verified=TEXT,
    neighbourhood=TEXT,
    neighbourhood_cleansed=TEXT,
    neighbourhood_group_cleansed=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    property_type=TEXT,
    room_type=TEXT,
    accommodates=LONG,
    bathrooms=DOUBLE,
    bathrooms_text=TEXT,
    bedrooms=DOUBLE,
    beds=DOUBLE,
    amenities=TEXT,
    price=TEXT,
    minimum_nights=LONG,
    maximum_nights=LONG,
    minimum_minimum_nights=LONG,
    maximum_minimum_nights=LONG,
    minimum_maximum_nights=LONG,
    maximum_maximum_nights=LONG,
    minimum_nights_avg_ntm=DOUBLE,
    maximum_nights_avg_ntm=DOUBLE,
    calendar_updated=TEXT,
    has_availability=TEXT,
    availability_30=LONG,
    availability_60=LONG,
    availability_90=LONG,
    availability_365=LONG,
    calendar_last_scraped=TEXT,
    number_of_reviews=INT,
    number_of_reviews_ltm=INT,
    number_of_reviews_l30d=INT,
    first_review=TEXT,
    last_review=TEXT,
    review_scores_rating=DOUBLE,
    review_scores_accuracy=DOUBLE,
    review_scores_cleanliness=DOUBLE,
    review_scores_checkin=DOUBLE,
    review_scores_communication=DOUBLE,
    review_scores_location=DOUBLE,
    review_scores_value=DOUBLE,
    license=TEXT,
    instant_bookable=TEXT,
    calculated_host_listings_count=INT,
    calculated_host_listings_count_entire_homes=INT,
    calculated_host_listings_count_private_rooms=INT,
    calculated_host_listings_count_shared_rooms=INT,
    reviews_per_month=DOUBLE,
    city=TEXT,
    quarter=TEXT,
    year=INT,
)

CALENDAR_RAW = build_schema(
    listing_id=LONG, season=TEXT, available=TEXT, date=LONG, city=TEXT
)

BOUNDARIES_RAW = build_schema(
    src_order=LONG,
    neighbourhood=TEXT,
    neighbourhood_group=TEXT,
    geometry=TEXT,
    city=TEXT,
)

AMENITY_RULES = build_schema(priority=LONG, category=TEXT, keyword=TEXT)

BLOCKED_LISTINGS = build_schema(id=LONG, city=TEXT)

HOST_SCENARIOS = build_schema(
    scenario_id=LONG,
    city_name=TEXT,
    neighbourhood=TEXT,
    room_type=TEXT,
    accommodates=INT,
    bedrooms=INT,
    bathrooms=INT,
    host_is_superhost=INT,
    host_identity_verified=INT,
)

SEARCH_REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TimestampNTZType(),
    city_name=TEXT,
    neighbourhood=TEXT,
    season=TEXT,
    room_type=TEXT,
    guests=INT,
    nights=INT,
    price_range=TEXT,
    sort_by=TEXT,
    page_offset=INT,
    page_size=INT,
)

CALENDAR = build_schema(id=LONG, season=TEXT, available=INT, count=LONG)

CITY = build_schema(city_id=INT, city_name=TEXT)

PROPERTY_TYPES = build_schema(property_id=INT, property_type=TEXT)

ROOM_TYPES = build_schema(room_type_id=INT, room_type=TEXT)

DATES = build_schema(date_id=INT, date=TEXT)

NEIGHBOURHOODS = build_schema(
    neighbourhood_id=INT,
    neighbourhood=TEXT,
    neighbourhood_group=TEXT,
    city_id=INT,
    is_multipolygon=BOOLEAN,
    geometry=GEOMETRY,
)

HOST_DETAILS = build_schema(host_id=LONG, host_name=TEXT, host_since=DATE)

HOST_ACTIVITY = build_schema(
    host_id=LONG,
    date_id=INT,
    listing_id=LONG,
    host_about=TEXT,
    host_picture_url=TEXT,
    host_is_superhost=TEXT,
    host_identity_verified=TEXT,
    host_response_time=TEXT,
)

LISTINGS = build_schema(
    id=LONG,
    name=TEXT,
    description=TEXT,
    listing_url=TEXT,
    picture_url=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    accommodates=INT,
    bedrooms=INT,
    bathrooms=INT,
    minimum_nights=INT,
    maximum_nights=INT,
    season=TEXT,
    review_missing=INT,
    review_scores_rating=DOUBLE,
    categorized_amenities=AMENITIES,
    host_id=LONG,
    price_float=DOUBLE,
    property_id=INT,
    room_type_id=INT,
    city_id=INT,
    neighbourhood_id=INT,
    date_id=INT,
)

UNMATCHED_LISTINGS = build_schema(
    id=LONG, date=TEXT, city=TEXT, neighbourhood=TEXT, reason=TEXT
)

LISTINGS_AGGREGATED = build_schema(
    id=LONG,
    neighbourhood_id=INT,
    neighbourhood=TEXT,
    city_name=TEXT,
    property_type=TEXT,
    room_type=TEXT,
    accommodates=INT,
    bedrooms=INT,
    bathrooms=INT,
    minimum_nights=INT,
    maximum_nights=INT,
    listing_url=TEXT,
    picture_url=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    review_missing=INT,
    review_scores_rating=DOUBLE,
    categorized_amenities=AMENITIES,
    price_float=DOUBLE,
    seasonal_prices=SEASONAL_PRICES,
)

EARNINGS_SUMMARY = build_schema(
    id=LONG,
    neighbourhood_id=INT,
    neighbourhood=TEXT,
    city_name=TEXT,
    season=TEXT,
    property_type=TEXT,
    room_type=TEXT,
    accommodates=INT,
    bedrooms=INT,
    bathrooms=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    host_is_superhost=INT,
    host_identity_verified=INT,
    host_response_time=TEXT,
    review_missing=INT,
    review_scores_rating=DOUBLE,
    categorized_amenities=AMENITIES,
    unavailable_days=INT,
    available_days=INT,
    price_float=DOUBLE,
)

RECOMMENDATIONS_SUMMARY = build_schema(
    id=LONG,
    name=TEXT,
    description=TEXT,
    listing_url=TEXT,
    picture_url=TEXT,
    season=TEXT,
    city_name=TEXT,
    neighbourhood=TEXT,
    room_type=TEXT,
    accommodates=INT,
    bedrooms=INT,
    bathrooms=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    host_name=TEXT,
    host_about=TEXT,
    host_response_time=TEXT,
    host_picture_url=TEXT,
    minimum_nights=INT,
    maximum_nights=INT,
    review_scores_rating=DOUBLE,
    categorized_amenities=AMENITIES,
    price_float=DOUBLE,
    price_range=TEXT,
)

"""Single-request queries on the search mart, and the facet values for the search form."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.periods import all_seasons
from staylake.functions.pricing import all_price_bands, stay_quote
from staylake.operators.lookups import broadcast_if_small
from staylake.operators.ranking import number_rows, number_rows_within

# Sentinel value that the form uses to disable a filter.
ALL = "All"
TEXT_FILTERS = ("city_name", "neighbourhood", "season", "room_type", "price_range")
RESULT_COLUMNS = (
    "id",
    "season",
    "name",
    "neighbourhood",
    "host_name",
    "review_scores_rating",
    "price_float",
)


def allows_stay(nights: Column) -> Column:
    """Check whether ``nights`` is between a listing's minimum and maximum nights, inclusive."""
    return nights.between(F.col("minimum_nights"), F.col("maximum_nights"))


@dataclass(frozen=True)
class StayFilter:
    """Search criteria for a stay. None or ``All`` disables a filter.

    ``nights`` must be within the listing's limits; all other filters match exactly.
    """

    city_name: str | None = None
    neighbourhood: str | None = None
    season: str | None = None
    room_type: str | None = None
    price_range: str | None = None
    guests: int | None = None
    nights: int | None = None

    def apply(self, listings: DataFrame) -> DataFrame:
        filters = {name: getattr(self, name) for name in TEXT_FILTERS}
        filters["accommodates"] = self.guests
        predicates = [
            F.col(name) == val
            for name, val in filters.items()
            if val not in (None, ALL)
        ]
        if self.nights is not None:
            predicates.append(allows_stay(F.lit(self.nights)))
        return listings.filter(reduce(and_, predicates)) if predicates else listings


def sort_keys() -> dict[str, Column]:
    """Map each sort option in the form to its ascending numeric sort key."""
    return {"price": F.col("price_float"), "rating": -F.col("review_scores_rating")}


def result_order(sort_key: Column | None) -> list[Column]:
    """Return the result ordering: ``sort_key`` if given (nulls last), id descending, season."""
    primary_order = [] if sort_key is None else [sort_key.asc_nulls_last()]
    return [*primary_order, F.desc("id"), F.asc("season")]


def search_offers(
    offers: DataFrame,
    filters: StayFilter,
    sort_by: str | None = None,
    columns: Sequence[str] = RESULT_COLUMNS,
) -> DataFrame:
    """Return all matching offers with ``position``, ``total_matches`` and a quote for the stay."""
    matches = filters.apply(offers).select(*dict.fromkeys([*columns, *RESULT_COLUMNS]))
    ranked = number_rows(
        matches, result_order(sort_keys().get(sort_by)), total="total_matches"
    )
    quote = stay_quote(F.col("price_float"), F.lit(filters.nights))
    return ranked.withColumns(quote).select(
        "position", "total_matches", *columns, *quote
    )


def search_page(
    offers: DataFrame,
    filters: StayFilter,
    sort_by: str | None = None,
    offset: int = 0,
    page_size: int = 10,
    columns: Sequence[str] = RESULT_COLUMNS,
) -> DataFrame:
    """Return one page of ``search_offers`` at any offset. An out-of-range page ranks no rows."""
    matches = filters.apply(offers)
    if offset >= matches.count():
        matches = matches.limit(0)
    ranked = search_offers(matches, filters, sort_by, columns)
    return ranked.filter(F.col("position").between(offset + 1, offset + page_size))


def search_with_amenities(
    offers: DataFrame,
    keywords: Sequence[str],
    min_bedrooms: int,
    nights: int,
    budget: float,
) -> DataFrame:
    """Return offers within a total budget whose amenities contain every keyword.

    Results are ranked by rating within each city and season.
    """
    tokens = F.flatten(F.map_values("categorized_amenities"))

    def has_amenity(keyword: str) -> Column:
        return F.exists(tokens, lambda token: token.contains(keyword.lower()))

    total = stay_quote(F.col("price_float"), F.lit(nights))["total_price"]
    predicate = (
        (F.col("bedrooms") >= min_bedrooms)
        & allows_stay(F.lit(nights))
        & (total <= budget)
    )
    market_keys = ["city_name", "season"]
    detail_columns = [
        "id",
        "neighbourhood",
        "bedrooms",
        "review_scores_rating",
        "total_price",
    ]
    matches = offers.filter(reduce(and_, map(has_amenity, keywords), predicate))
    quoted = matches.withColumn("total_price", total).select(
        *market_keys, *detail_columns
    )
    ranked = number_rows_within(
        quoted, market_keys, result_order(sort_keys()["rating"])
    )
    return ranked.select(*market_keys, "position", *detail_columns)


def amenity_display_rows(offers: DataFrame) -> DataFrame:
    """Return one row per offer and amenity category, or one empty row if it has no amenities."""
    entries = F.explode_outer("categorized_amenities").alias("category", "tokens")
    return offers.select("id", "season", entries).select(
        "id",
        "season",
        "category",
        F.coalesce(F.array_size("tokens"), F.lit(0)).alias("item_count"),
        F.array_join("tokens", ", ").alias("items"),
    )


def form_choices(
    cities: DataFrame, room_types: DataFrame, listings: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the distinct values of each facet in the search and map forms, in display order."""

    def build_facet(
        facet: str, value_column: str, rank: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(facet).alias("facet"),
            F.col(value_column).cast("string").alias("value"),
            (F.lit(0) if rank is None else rank).cast("long").alias("rank"),
        )

    def explode_facets(df: DataFrame, *structs: Column) -> DataFrame:
        return df.select(F.inline(F.array(*structs)))

    listing_values = listings.select(
        "room_type_id", "accommodates", "season"
    ).distinct()
    season_rank = F.array_position(all_seasons(), F.col("season"))
    band_rank = F.array_position(all_price_bands(), F.col("price_range"))
    sources = [
        explode_facets(cities, build_facet("city", "city_name")),
        explode_facets(room_types, build_facet("room_type", "room_type")),
        explode_facets(
            listing_values.join(broadcast_if_small(room_types), "room_type_id"),
            build_facet("map_room_type", "room_type"),
            build_facet("accommodates", "accommodates", F.col("accommodates")),
            build_facet("season", "season", season_rank),
        ),
        explode_facets(offers, build_facet("price_range", "price_range", band_rank)),
    ]
    facet_values = (
        reduce(DataFrame.union, sources).filter(F.isnotnull("value")).distinct()
    )
    ranked = number_rows_within(facet_values, ["facet"], ["rank", "value"])
    return ranked.select("facet", "value", F.col("position").cast("int"))


def neighbourhoods_by_city(neighbourhoods: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the neighbourhood names and ids for each city that has listings."""
    joined = neighbourhoods.join(broadcast_if_small(cities), "city_id")
    return joined.select("city_name", "neighbourhood", "neighbourhood_id")

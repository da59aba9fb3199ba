"""Compare listings that share a city, season, room type and guest capacity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.keys import any_null
from staylake.operators.lookups import prepare_lookup
from staylake.operators.nearest_points import nearest_points

COMPARISON_KEY = ["city_name", "season", "room_type", "accommodates"]
NUM_COMPETITORS = 5


def value_for_money(offers: DataFrame) -> DataFrame:
    """Flag Pareto-optimal rated offers as ``best_value``; link the rest to a dominating offer.

    An offer dominates a comparable one if it is no worse on price and rating and better on either.
    It is therefore enough to check the cheapest offer with an equal or higher rating. This is a
    running aggregate over each group's distinct ratings, which have low cardinality at any scale.
    """
    price = F.col("price_float")
    rating = F.col("review_scores_rating")
    join_key = [*COMPARISON_KEY, "review_scores_rating"]
    rated = offers.filter((price > 0) & ~any_null(join_key))

    sort_key = F.struct(-price, rating, "id", price)
    window = Window.partitionBy(COMPARISON_KEY).orderBy(rating.desc())
    best_offers = rated.groupBy(join_key).agg(
        F.max(F.max(sort_key)).over(window).alias("rival")
    )

    cheapest = F.col("rival")
    is_dominated = (cheapest["price_float"] < price) | (
        cheapest["review_scores_rating"] > rating
    )
    return rated.join(prepare_lookup(best_offers), join_key).select(
        "id",
        "season",
        "city_name",
        "neighbourhood",
        "room_type",
        "accommodates",
        price,
        rating,
        (~is_dominated).alias("best_value"),
        F.when(is_dominated, cheapest["id"]).alias("better_id"),
        F.when(is_dominated, price - cheapest["price_float"]).alias("saving"),
    )


def closest_competitors(earnings: DataFrame, count: int = NUM_COMPETITORS) -> DataFrame:
    """Find each listing's nearest competitors per season, by Euclidean distance in degrees."""
    x, y = F.col("longitude"), F.col("latitude")
    has_finite_coords = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
    points = earnings.filter(
        has_finite_coords & ~any_null([*COMPARISON_KEY, "price_float"])
    ).select(*COMPARISON_KEY, "id", "price_float", x.alias("x"), y.alias("y"))
    competitor = F.col("neighbour")
    return nearest_points(points, COMPARISON_KEY, count, carry=["price_float"]).select(
        "id",
        "season",
        "position",
        competitor["id"].alias("competitor_id"),
        competitor["distance"].alias("distance"),
        competitor["price_float"].alias("competitor_price"),
        (F.col("price_float") - competitor["price_float"]).alias("price_gap"),
    )

"""Market analytics: listing earnings, pricing, seasonal trends and host portfolios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.pricing import all_price_bands, earnings_range, monthly_earnings
from staylake.operators.lookups import prepare_lookup, broadcast_if_small
from staylake.operators.quantiles import discrete_quantiles
from staylake.plans.availability import with_occupancy


def seasonal_earnings(earnings: DataFrame) -> DataFrame:
    """Add ``monthly_earnings``, dropping mart rows with a null price or occupancy rate."""
    monthly = monthly_earnings(F.col("price_float"), F.col("occupancy_rate"))
    valid_rows = with_occupancy(earnings).dropna(
        subset=["price_float", "occupancy_rate"]
    )
    return valid_rows.withColumn("monthly_earnings", monthly)


def listing_earnings(earnings: DataFrame) -> DataFrame:
    """Compute each listing's earnings range from its own prices and occupancy."""
    metrics = earnings_range("price_float", "occupancy_rate", "monthly_earnings")
    return (
        seasonal_earnings(earnings)
        .groupBy("id")
        .agg(F.count("*").alias("seasons"), *metrics)
    )


def neighbourhood_ranking(earnings: DataFrame) -> DataFrame:
    """Rank neighbourhoods by median monthly earnings within each city and room type."""
    group_keys = ["city_name", "room_type", "neighbourhood"]
    rows = seasonal_earnings(earnings).filter(F.isnotnull("room_type"))
    medians = discrete_quantiles(
        rows, ["monthly_earnings"], {"median_monthly": 0.5}, group_keys
    )
    means = rows.groupBy(group_keys).agg(
        F.count_distinct("id").alias("listings"),
        F.avg("price_float").alias("mean_price"),
        F.avg("occupancy_rate").alias("mean_occupancy"),
    )
    rank_window = Window.partitionBy("city_name", "room_type").orderBy(
        F.desc("median_monthly"), F.desc("listings"), "neighbourhood"
    )
    return means.join(medians, group_keys).select(
        *group_keys,
        F.row_number().over(rank_window).alias("position"),
        "listings",
        "median_monthly",
        "mean_price",
        "mean_occupancy",
    )


def seasonal_trends(earnings: DataFrame) -> DataFrame:
    """Aggregate price and occupancy by city, room type and season.

    ``price_index`` is the seasonal mean price divided by the yearly mean.
    """
    segment_keys = ["city_name", "room_type"]
    total_days = F.sum("unavailable_days") + F.sum("available_days")
    season_totals = (
        earnings.filter(F.isnotnull("room_type"))
        .groupBy(*segment_keys, "season")
        .agg(
            F.count("*").alias("listings"),
            F.count("price_float").alias("priced"),
            F.sum("price_float").alias("price_sum"),
            F.try_divide(F.sum("unavailable_days"), total_days).alias("occupancy"),
        )
    )
    window = Window.partitionBy(segment_keys)
    seasonal_mean = F.try_divide("price_sum", "priced")
    yearly_mean = F.try_divide(
        F.sum("price_sum").over(window), F.sum("priced").over(window)
    )
    return season_totals.select(
        *segment_keys,
        "season",
        "listings",
        seasonal_mean.alias("mean_price"),
        F.try_divide(seasonal_mean, yearly_mean).alias("price_index"),
        "occupancy",
    )


def band_mix(offers: DataFrame) -> DataFrame:
    """Return the offer distribution per city and season over all six price bands, even if empty."""
    market_keys = ["city_name", "season"]
    band_stats = (
        offers.filter(F.isnotnull("price_range"))
        .groupBy(*market_keys, "price_range")
        .agg(
            F.count("*").alias("listings"),
            F.avg("review_scores_rating").alias("mean_rating"),
        )
    )
    entries = F.collect_list(
        F.struct("price_range", F.struct("listings", "mean_rating"))
    )
    band = F.try_element_at("bands", "price_range")
    listing_count = F.coalesce(band["listings"], F.lit(0))
    return (
        band_stats.groupBy(market_keys)
        .agg(
            F.sum("listings").alias("total"), F.map_from_entries(entries).alias("bands")
        )
        .select("*", F.posexplode(all_price_bands()).alias("index", "price_range"))
        .select(
            *market_keys,
            "price_range",
            (F.col("index") + 1).alias("band_rank"),
            listing_count.alias("listings"),
            (listing_count / F.col("total")).alias("share"),
            band["mean_rating"].alias("mean_rating"),
        )
    )


def portfolios(
    listings: DataFrame, host_details: DataFrame, host_activity: DataFrame
) -> DataFrame:
    """Summarize each host's listings, geographic coverage and market share per period."""
    superhost_listings = host_activity.filter(F.col("host_is_superhost") == "t").select(
        F.col("listing_id").alias("id"), "date_id", F.lit(True).alias("superhost")
    )
    host_stats = (
        listings.filter(F.isnotnull("host_id"))
        .join(superhost_listings, ["id", "date_id"], "left")
        .groupBy("host_id", "date_id")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("city_id").alias("cities"),
            F.count_distinct("neighbourhood_id").alias("neighbourhoods"),
            F.avg("price_float").alias("mean_price"),
            F.count("superhost").alias("superhost_listings"),
        )
    )
    totals = prepare_lookup(
        listings.groupBy("date_id").agg(F.count("*").alias("market_size"))
    )
    return (
        host_stats.join(broadcast_if_small(host_details), "host_id", "left")
        .join(totals, "date_id")
        .withColumn("market_share", F.col("listings") / F.col("market_size"))
        .select(
            "host_id", "date_id", "host_name", *host_stats.columns[2:], "market_share"
        )
    )


def price_changes(listings: DataFrame) -> DataFrame:
    """Compute price changes between a listing's consecutive snapshots, skipping null prices."""
    listing_window = Window.partitionBy("id").orderBy("date_id")
    return (
        listings.filter(F.isnotnull("price_float"))
        .select(
            "id",
            "date_id",
            "price_float",
            F.lag("date_id").over(listing_window).alias("previous_date_id"),
            F.lag("price_float").over(listing_window).alias("previous_price"),
        )
        .withColumn("price_change", F.col("price_float") - F.col("previous_price"))
        .withColumn("change_ratio", F.try_divide("price_change", "previous_price"))
    )

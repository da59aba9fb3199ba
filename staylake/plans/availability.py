"""The availability calendar: day counts by listing, season and availability flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.parsing import encode_flag
from staylake.functions.pricing import occupancy_rate


def calendar_counts(calendar_raw: DataFrame) -> DataFrame:
    """Encode the flag numerically and rename ``date``, which holds a day count, to ``count``."""
    return calendar_raw.select(
        F.col("listing_id").alias("id"),
        "season",
        encode_flag("available").alias("available"),
        F.col("date").alias("count"),
    )


def with_occupancy(day_counts: DataFrame) -> DataFrame:
    """Add ``occupancy_rate``, which is null when no days are recorded."""
    rate = occupancy_rate(F.col("unavailable_days"), F.col("available_days"))
    return day_counts.withColumn("occupancy_rate", rate)


def seasonal_availability(calendar: DataFrame) -> DataFrame:
    """Aggregate unavailable and available days per listing and season, in batch or streaming.

    Rows with the same listing, season and flag cover the same days, so their counts are averaged.
    """

    def average_days(flag: int) -> Column:
        mean = F.avg(F.when(F.col("available") == flag, F.col("count")))
        return F.coalesce(mean, F.lit(0)).try_cast("int")

    return with_occupancy(
        calendar.filter(F.isnotnull("season"))
        .groupBy("id", "season")
        .agg(
            F.count("*").alias("calendar_rows"),
            average_days(0).alias("unavailable_days"),
            average_days(1).alias("available_days"),
        )
    )

"""Audit reports on the load: row count reconciliation, data quality and amenity rule coverage."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.periods import period_label
from staylake.operators.amenities import UNCATEGORIZED, Categorizer, join_matching_rules
from staylake.operators.dimensions import join_dimensions
from staylake.operators.keys import find_key_violations, find_orphans
from staylake.operators.layout import (
    scale_shuffle_partitions,
    limit_scan_partition_size,
)
from staylake.operators.outliers import approximate_fences
from staylake.operators.ranking import number_rows
from staylake.plans import bronze
from staylake.plans.warehouse import (
    CALENDAR,
    CITIES,
    DATES,
    LISTINGS,
    UNMATCHED,
    Warehouse,
)
from staylake.sources.inputs import Inputs

FUNNEL_STAGES = (
    "raw_rows",
    "blocked_rows",
    "repeated_rows",
    "rejected_rows",
    "unpriced_rows",
    "unmatched_rows",
    "loaded_rows",
)
# Reasons an id is missing from the listing facts, indexed by the number of stages it passed.
_ORPHAN_REASONS = ["not_delivered", "not_loaded", "no_price", "no_boundary"]


def delivery_key_violations(delivery: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return the null and duplicate keys in a delivery, excluding blocked rows."""
    unblocked = bronze.without_nans(bronze.drop_blocked(delivery, blocked))
    return find_key_violations(
        unblocked, bronze.KEY, distinct_counts={"cities": "city"}
    )


def funnel(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Count raw rows, rows dropped at each stage and loaded rows per city and period.

    Each stage is counted from its own table, so the total reconciles the whole load. It equals the
    raw row count if bronze was loaded only from the raw listings, with one delivery per period.
    """

    def sum_by_city_period(df: DataFrame, **counts: Column) -> DataFrame:
        sums = (F.sum(count.cast("long")).alias(name) for name, count in counts.items())
        return df.groupBy("city", "date").agg(*sums)

    listings, cities, dates, unmatched = warehouse.tables(
        LISTINGS, CITIES, DATES, UNMATCHED
    )
    loaded = join_dimensions(listings, city_id=cities, date_id=dates)
    raw = inputs.read("listings_raw").withColumn("date", period_label())
    blocked = bronze.select_blocked(raw, inputs.read("blocked_listings"))
    is_accepted = F.col("verdict") == bronze.ACCEPTED
    one = F.lit(1)
    stage_counts = [
        raw.groupBy("city", "date", "year", "quarter").agg(
            F.count("*").alias("raw_rows")
        ),
        sum_by_city_period(blocked, blocked_rows=one),
        sum_by_city_period(
            warehouse.bronze.ledger().withColumn("date", period_label()),
            repeated_rows=F.col("copies") - 1,
            rejected_rows=~is_accepted,
            unpriced_rows=is_accepted & F.isnull("price"),
        ),
        sum_by_city_period(unmatched, unmatched_rows=one),
        sum_by_city_period(
            loaded.withColumnRenamed("city_name", "city"), loaded_rows=one
        ),
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stage_counts)
        .groupBy("city", "date")
        .agg(
            *(F.max(name).alias(name) for name in ("year", "quarter")),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FUNNEL_STAGES),
        )
        .drop("date")
    )


def orphaned_calendars(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return the calendar ids with no listing fact, and the stage at which each was dropped."""
    calendar, listings = warehouse.tables(CALENDAR, LISTINGS)
    calendar_stats = calendar.groupBy("id").agg(
        F.count("*").alias("calendar_rows"), F.count_distinct("season").alias("seasons")
    )
    delivered = inputs.read("listings_raw").select("id", F.lit(1).alias("passed"))
    loaded = warehouse.bronze.read().select(
        "id", F.when(F.isnull("price"), 2).otherwise(3)
    )
    last_stage = (
        delivered.union(loaded).groupBy("id").agg(F.max("passed").alias("passed"))
    )
    reason = F.get(F.lit(_ORPHAN_REASONS), F.coalesce("passed", F.lit(0)))
    return (
        find_orphans(calendar_stats, listings, ["id"])
        .join(last_stage, "id", "left")
        .select(
            F.col("id").alias("listing_id"),
            "calendar_rows",
            "seasons",
            reason.alias("reason"),
        )
    )


def approx_price_bounds(snapshots: DataFrame) -> DataFrame:
    """Return one row with approximate price quartiles, IQR bounds and an exact outlier count."""
    price = F.col("parsed_price")
    bounds = approximate_fences(snapshots, "parsed_price")
    stats = {
        "q1": bounds.q1,
        "median": bounds.median,
        "q3": bounds.q3,
        "lower_fence": bounds.lower,
        "upper_fence": bounds.upper,
    }
    return snapshots.agg(
        F.count(price).alias("n"),
        *(F.lit(value).cast("double").alias(name) for name, value in stats.items()),
        F.count_if(bounds.is_outside(price)).alias("outliers"),
    )


def uncategorized_tokens(snapshots: DataFrame, amenity_rules: DataFrame) -> DataFrame:
    """Return the amenity tokens that match no rule, ranked by descending listing count.

    A task holds every (token, listing) pair it reads in memory, so partition sizes are capped.
    """
    with limit_scan_partition_size(snapshots.sparkSession), scale_shuffle_partitions(
        snapshots
    ):
        counts = (
            Categorizer(amenity_rules)
            .token_rows(snapshots, keep=["id"])
            .filter(F.col("category") == UNCATEGORIZED)
            .groupBy("token")
            .agg(
                F.count("*").alias("occurrences"),
                F.count_distinct("id").alias("listings"),
            )
        )
        return number_rows(counts, [F.desc("listings"), F.desc("occurrences"), "token"])


def rule_usage(snapshots: DataFrame, amenity_rules: DataFrame) -> DataFrame:
    """Count token occurrences per rule: ``matched``, ``won``, ``diverted`` to another category."""
    tokens = Categorizer(amenity_rules).token_rows(snapshots, keep=[])
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("occurrences"))
    winning_rule = F.min(F.struct("priority", "category")).over(
        Window.partitionBy("token")
    )
    outcomes = {
        "matched": F.lit(True),
        "won": F.col("priority") == F.col("winner.priority"),
        "diverted": F.col("category") != F.col("winner.category"),
    }
    occurrences = F.col("occurrences")
    usage = (
        join_matching_rules(token_counts, amenity_rules)
        .withColumn("winner", winning_rule)
        .groupBy("priority")
        .agg(
            *(
                F.sum(F.when(cond, occurrences)).alias(name)
                for name, cond in outcomes.items()
            )
        )
    )
    status = (
        F.when(F.col("matched") == 0, "unused")
        .when(F.col("won") == 0, "hidden")
        .otherwise("active")
    )
    rule_counts = amenity_rules.join(usage, "priority", "left").fillna(
        0, list(outcomes)
    )
    return rule_counts.withColumn("status", status)

"""Streaming jobs for listing snapshots and calendar counts.

Snapshots can arrive several quarters late and must still be processed, so no job sets a watermark.
State is stored in RocksDB and, like the output tables, grows with the number of listings.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake import schemas
from staylake.functions.parsing import parse_price
from staylake.functions.periods import QUARTERS, period_label
from staylake.functions.text import normalize_place_name
from staylake.plans.availability import calendar_counts, seasonal_availability
from staylake.plans.bronze import BronzeTable, drop_blocked
from staylake.schemas import DOUBLE, INT, LONG, TEXT
from staylake.sources.tables import KeyedTable
from staylake.streaming.arrivals import FileStreamSource, make_idempotent_writer

# Order matters: these fields are compared in sequence to determine a listing's latest state.
_STATE_FIELDS = {
    "year": INT,
    "quarter": TEXT,
    "last_scraped": TEXT,
    "city": TEXT,
    "host_id": LONG,
    "price": TEXT,
}
_MARKET_KEY_FIELDS = {"city": TEXT, "neighbourhood": TEXT, "year": INT, "quarter": TEXT}

# Snapshot columns read by the current listings and neighbourhood prices jobs.
SNAPSHOT_SUMMARY = schemas.build_schema(
    id=LONG, **_STATE_FIELDS, neighbourhood_cleansed=TEXT
)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow record batch, without a shuffle.

    Adaptive skew handling does not apply to stateful streams, so all copies of a heavily
    duplicated row would otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start_bronze_load(
    source: FileStreamSource, blocked_df: DataFrame, bronze: BronzeTable
) -> StreamingQuery:
    """Stream snapshots into bronze, producing the same result as a single batch load.

    Loads skip rows that were already ingested, so replaying a batch is idempotent.
    """
    snapshots_df = source.read(schemas.LISTINGS_RAW)
    return source.start(
        snapshots_df, lambda df, _: bronze.load(df, blocked_df, withdraw=True)
    )


def current_listings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        schemas.build_schema(id=LONG, **_STATE_FIELDS, periods=LONG),
        ["id"],
    )


def start_current_listings(
    source: FileStreamSource, blocked_df: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Upsert each listing's latest state and period count into ``current_listings_table``."""
    is_valid = F.isnotnull("id") & F.col("quarter").isin(*QUARTERS)
    states_df = (
        source.read(SNAPSHOT_SUMMARY).filter(is_valid).select("id", *_STATE_FIELDS)
    )
    latest_df = (
        drop_blocked(deduplicate_within_batches(states_df), blocked_df)
        .groupBy("id")
        .agg(
            F.max(F.struct(*_STATE_FIELDS)).alias("state"),
            F.size(F.collect_set(period_label())).alias("periods"),
        )
        .select("id", "state.*", "periods")
    )
    return source.start(latest_df, make_idempotent_writer(table, table.upsert))


def neighbourhood_prices_table(spark: SparkSession, path: str) -> KeyedTable:
    metrics = {
        "offers": LONG,
        "mean_price": DOUBLE,
        "min_price": DOUBLE,
        "max_price": DOUBLE,
    }
    return KeyedTable(
        spark,
        path,
        schemas.build_schema(**_MARKET_KEY_FIELDS, **metrics),
        list(_MARKET_KEY_FIELDS),
    )


def start_neighbourhood_prices(
    source: FileStreamSource, blocked_df: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Upsert asking price statistics into ``neighbourhood_prices_table``.

    Offers are deduplicated by listing, city, neighbourhood, year, quarter and price.
    """
    offers_df = (
        source.read(SNAPSHOT_SUMMARY)
        .withColumn("neighbourhood", normalize_place_name("neighbourhood_cleansed"))
        .select("id", *_MARKET_KEY_FIELDS, parse_price("price").alias("price"))
        .dropna()
    )
    price_stats_df = (
        drop_blocked(deduplicate_within_batches(offers_df), blocked_df)
        .dropDuplicates()
        .groupBy(*_MARKET_KEY_FIELDS)
        .agg(
            F.count("*").alias("offers"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return source.start(price_stats_df, make_idempotent_writer(table, table.upsert))


def availability_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = schemas.build_schema(
        id=LONG,
        season=TEXT,
        calendar_rows=LONG,
        unavailable_days=INT,
        available_days=INT,
        occupancy_rate=DOUBLE,
    )
    return KeyedTable(spark, path, schema, ["id", "season"])


def start_availability(source: FileStreamSource, table: KeyedTable) -> StreamingQuery:
    """Upsert day counts and occupancy into ``availability_table``, reusing the batch logic."""
    availability_df = seasonal_availability(
        calendar_counts(source.read(schemas.CALENDAR_RAW))
    )
    return source.start(availability_df, make_idempotent_writer(table, table.upsert))

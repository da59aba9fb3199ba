"""Load bronze incrementally by quarter and compare its versions."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.periods import period_label
from staylake.operators.dimensions import join_dimensions
from staylake.plans.bronze import ACCEPTED, KEY, BronzeTable
from staylake.plans.warehouse import DATES, LISTINGS, Warehouse
from staylake.session import create_small_df

_LOAD_LOG_SCHEMA = schemas.build_schema(
    load_no=schemas.INT,
    year=schemas.INT,
    quarter=schemas.TEXT,
    delivered_rows=schemas.LONG,
    appended_rows=schemas.LONG,
    table_rows=schemas.LONG,
)


class Delivery(NamedTuple):
    year: int
    quarter: str
    row_count: int
    rows: DataFrame


def quarterly_deliveries(listings: DataFrame) -> Iterator[Delivery]:
    """Yield the raw listings one period at a time, oldest first, for incremental backfills."""
    periods = listings.groupBy("year", "quarter").count().orderBy("year", "quarter")
    for year, quarter, row_count in periods.toLocalIterator():
        in_period = (F.col("year") == year) & (F.col("quarter") == quarter)
        yield Delivery(year, quarter, row_count, listings.filter(in_period))


def load_deliveries(
    bronze: BronzeTable, deliveries: Iterable[Delivery], blocked: DataFrame
) -> DataFrame:
    """Append each delivery atomically and return its delivered, appended and total row counts.

    Safe to rerun if interrupted: deliveries that are already loaded add no rows.
    """
    loads = []
    for delivery in deliveries:
        version_before = bronze.version()
        bronze.load(delivery.rows, blocked)
        loads.append((delivery, version_before, bronze.version()))

    counts_by_commit = _count_accepted_by_version(bronze) if loads else {}

    def count_as_of(version: int) -> int:
        return sum(
            count for commit, count in counts_by_commit.items() if commit <= version
        )

    log_rows = [
        (
            load_no,
            *delivery[:3],
            count_as_of(after) - count_as_of(before),
            count_as_of(after),
        )
        for load_no, (delivery, before, after) in enumerate(loads, start=1)
    ]
    return create_small_df(blocked.sparkSession, log_rows, _LOAD_LOG_SCHEMA)


def snapshot_lag(bronze: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare row counts between bronze and an exported snapshot, per period and city."""
    group_key = ["year", "quarter", "city"]
    is_exported = F.col("exported")
    return (
        bronze.select(*group_key, F.lit(False).alias("exported"))
        .union(snapshot.select(*group_key, F.lit(True)))
        .groupBy(group_key)
        .agg(
            F.count_if(~is_exported).alias("bronze_rows"),
            F.count_if(is_exported).alias("snapshot_rows"),
        )
    )


def get_stored_prices(warehouse: Warehouse) -> DataFrame:
    """Return each bronze row's key and city with its current price in the listing facts."""
    listings, dates = warehouse.tables(LISTINGS, DATES)
    prices = join_dimensions(listings, date_id=dates).select(
        "id", "date", "price_float"
    )
    bronze_rows = warehouse.bronze.read().select(
        *KEY, "city", period_label().alias("date")
    )
    return bronze_rows.join(prices, ["id", "date"], "left").select(
        *KEY, "city", "price_float"
    )


def diff_stored_prices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``get_stored_prices`` results, labelling each row withdrawn, released or kept."""
    old = before.toDF(*KEY, "old_city", "old_price")
    new = after.toDF(*KEY, "new_city", "new_price")
    change = (
        F.when(F.isnull("new_city"), "withdrawn")
        .when(F.isnull("old_city"), "released")
        .otherwise("kept")
    )
    city = F.coalesce("new_city", "old_city").alias("city")
    return old.join(new, KEY, "full").select(
        *KEY, city, change.alias("change"), "old_price", "new_price"
    )


def _count_accepted_by_version(bronze: BronzeTable) -> dict[int, int]:
    accepted = bronze.ledger().filter(F.col("verdict") == ACCEPTED)
    return dict(accepted.groupBy("commit").count().collect())

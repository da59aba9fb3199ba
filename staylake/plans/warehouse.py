"""Warehouse table definitions and read access to the latest commit of each table."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake import schemas
from staylake.operators.keys import validate_keys
from staylake.operators.layout import limit_scan_partition_size
from staylake.plans.bronze import BronzeTable
from staylake.plans.cleaning import ImputationStats, parse_snapshots
from staylake.plans.gold import SnapshotPreference
from staylake.sources.commits import CommitFolder
from staylake.sources.files import Folder
from staylake.sources.tables import ParquetTable, WriteMode

BRONZE = "bronze.listings_raw"
CALENDAR = "silver.calendar"
CITIES = "silver.city"
PROPERTY_TYPES = "silver.property_types"
ROOM_TYPES = "silver.room_types"
DATES = "silver.dates"
NEIGHBOURHOODS = "silver.neighbourhoods"
HOST_DETAILS = "silver.host_details"
HOST_ACTIVITY = "silver.host_activity"
LISTINGS = "silver.listings"
MAP_MART = "gold.listings_aggregated"
EARNINGS_MART = "gold.earnings_summary"
SEARCH_MART = "gold.recommendations_summary"
UNMATCHED = "rejects.unmatched_listings"

_OPTIONS_FILE = "options.json"


@dataclass(frozen=True)
class BuildOptions:
    """Options that control how the tables are built, persisted with the warehouse."""

    # Which snapshot represents a listing in the marts.
    pick: SnapshotPreference = "oldest"
    # Whether neighbourhood names are deduplicated per city. If not, only the first record with
    # each name is kept across all cities.
    names_per_city: bool = False
    # Whether room medians and price outlier bounds are exact or approximated with sketches.
    exact_statistics: bool = True

    def learn_repairs(self, snapshots: DataFrame) -> ImputationStats:
        return ImputationStats.learn(snapshots, self.exact_statistics)

    def save(self, spark: SparkSession, root: str) -> None:
        def write_options(location: str) -> None:
            Folder(spark, location).write_text(_OPTIONS_FILE, json.dumps(asdict(self)))

        CommitFolder(spark, f"{root}/options").publish(write_options, replaces=True)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self | None:
        """Load the options saved at ``root``; return None if no silver or gold table exists yet."""
        commits = CommitFolder(spark, f"{root}/options")
        if latest_commit := commits.latest():
            folder = Folder(spark, commits.location(latest_commit))
            return cls(**json.loads(folder.read_text(_OPTIONS_FILE)))
        return None


@dataclass(frozen=True)
class Table:
    """A table's schema, storage layout and the key constraints validated before publishing."""

    schema: StructType
    key: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    if_exists: WriteMode = "fail"


TABLES = {
    CALENDAR: Table(schemas.CALENDAR),
    CITIES: Table(schemas.CITY, ["city_id"]),
    PROPERTY_TYPES: Table(schemas.PROPERTY_TYPES, ["property_id"]),
    ROOM_TYPES: Table(schemas.ROOM_TYPES, ["room_type_id"]),
    DATES: Table(schemas.DATES, ["date_id"]),
    NEIGHBOURHOODS: Table(
        schemas.NEIGHBOURHOODS, ["neighbourhood_id"], {"city_id": CITIES}
    ),
    HOST_DETAILS: Table(schemas.HOST_DETAILS, ["host_id"], if_exists="replace"),
    HOST_ACTIVITY: Table(
        schemas.HOST_ACTIVITY,
        key=["listing_id", "date_id"],
        foreign_keys={"host_id": HOST_DETAILS, "date_id": DATES},
        if_exists="replace",
    ),
    LISTINGS: Table(
        schemas.LISTINGS,
        key=["id", "date_id"],
        foreign_keys={
            "city_id": CITIES,
            "property_id": PROPERTY_TYPES,
            "room_type_id": ROOM_TYPES,
            "neighbourhood_id": NEIGHBOURHOODS,
            "date_id": DATES,
        },
    ),
    UNMATCHED: Table(schemas.UNMATCHED_LISTINGS, ["id", "date"]),
    MAP_MART: Table(
        schemas.LISTINGS_AGGREGATED,
        ["id"],
        partition_by=["city_name"],
        sorted_by=["accommodates"],
    ),
    EARNINGS_MART: Table(schemas.EARNINGS_SUMMARY, ["id", "season"]),
    SEARCH_MART: Table(
        schemas.RECOMMENDATIONS_SUMMARY,
        key=["id", "season"],
        partition_by=["city_name"],
        sorted_by=["accommodates"],
    ),
}


class Warehouse:
    """Read access to the latest commit of each bronze, silver and gold table under ``root``.

    Reads do not need the raw files and never build or modify a table, even if it is stale. A
    missing table raises ``FileNotFoundError``. Use ``building.WarehouseBuilder`` to write tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze = BronzeTable(spark, self.path(BRONZE))
        self._opened: dict[str, tuple[object, DataFrame]] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table. Files are listed once per commit, as listing is slow on object stores."""
        if name == BRONZE:
            return self.bronze.read()
        parquet_table = self.stored(name)
        commit_stamp = parquet_table.commits.stamp()
        if name not in self._opened or self._opened[name][0] != commit_stamp:
            self._opened[name] = commit_stamp, parquet_table.read()
        return self._opened[name][1]

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def snapshots(self) -> DataFrame:
        """Parse the bronze rows that have a price. The result is not persisted."""
        return parse_snapshots(self.bronze.read())

    def row_counts(self) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` per bronze, silver and gold table."""

        def count_rows(name: str) -> DataFrame:
            return self.table(name).agg(*map(F.lit, name.split(".")), F.count("*"))

        counts = [count_rows(name) for name in [BRONZE, *TABLES] if name != UNMATCHED]
        return reduce(DataFrame.union, counts).toDF("layer", "table_name", "row_count")

    def out_of_date(self) -> list[str]:
        """List the stale tables: those built from an earlier bronze version."""
        bronze_version = self.bronze.version()
        return [
            name
            for name in TABLES
            if self.stored(name).progress() not in (None, bronze_version)
        ]

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def stored(self, name: str) -> ParquetTable:
        table_spec = TABLES[name]
        layout = table_spec.partition_by, table_spec.sorted_by
        return ParquetTable(self.spark, self.path(name), table_spec.schema, *layout)


def publish_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    parent_table: Callable[[str], DataFrame],
    mode: WriteMode | None = None,
    bronze_version: int = 0,
) -> None:
    """Write ``df`` to a table, committing only if its primary and foreign keys are valid.

    Unless ``mode`` is given, the host tables are overwritten and writing to any other existing
    table fails. ``bronze_version`` is the version of bronze that ``df`` was derived from.
    """
    table_spec = TABLES[name]

    def validate_constraints(staged_df: DataFrame) -> None:
        parent_tables = {
            column: parent_table(parent)
            for column, parent in table_spec.foreign_keys.items()
        }
        validate_keys(staged_df, table_spec.key, parent_tables)

    parquet_table = warehouse.stored(name)
    with limit_scan_partition_size(warehouse.spark):
        parquet_table.write(
            df,
            mode or table_spec.if_exists,
            validate_constraints if table_spec.key else None,
            progress=bronze_version,
        )

"""Read raw tables from the input directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from staylake import schemas
from staylake.sources.boundary_csv import read_boundary_csv
from staylake.sources.files import Folder

INPUT_SCHEMAS = {
    "listings_raw": schemas.LISTINGS_RAW,
    "calendar_raw": schemas.CALENDAR_RAW,
    "boundaries_raw": schemas.BOUNDARIES_RAW,
    "amenity_rules": schemas.AMENITY_RULES,
    "blocked_listings": schemas.BLOCKED_LISTINGS,
    "host_scenarios": schemas.HOST_SCENARIOS,
    "search_requests": schemas.SEARCH_REQUESTS,
}


class Inputs:
    """Reader for raw tables stored as ``<folder>/<table>.parquet``.

    Boundaries are published as CSV; set ``boundary_csv`` to read that file instead of Parquet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, boundary_csv: str | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._boundary_csv = boundary_csv

    def read(self, table: str) -> DataFrame:
        """Read a table using its schema from ``INPUT_SCHEMAS``."""
        if table == "boundaries_raw" and self._boundary_csv:
            return read_boundary_csv(self.spark, self._boundary_csv)
        reader = self.spark.read.schema(INPUT_SCHEMAS[table])
        return reader.parquet(f"{self._folder.path}/{table}.parquet")

    def fingerprint(self) -> str:
        """Return a hash that changes when a Parquet input is added, removed or rewritten."""
        expected_names = {f"{table}.parquet" for table in INPUT_SCHEMAS}
        existing_names = sorted(expected_names.intersection(self._folder.names()))
        signatures = {name: self._folder.signature(name) for name in existing_names}
        return hashlib.sha256(
            repr((self._folder.path, signatures)).encode()
        ).hexdigest()[:16]

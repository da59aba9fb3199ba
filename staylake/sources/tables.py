"""Parquet tables with explicit schemas and atomic writes."""

from collections.abc import Callable, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake import schemas
from staylake.operators.columns import conform_to_schema
from staylake.session import default_setting
from staylake.sources.commits import CommitFolder
from staylake.sources.files import Folder

WriteMode = Literal["fail", "ignore", "replace", "append"]
COMPACT_AFTER = 20

# Placeholder for an empty partition value, which Spark would otherwise read back as null.
_EMPTY_STRING_SENTINEL = "~"

# A task that writes to more partitions than this limit falls back to sorting its remaining rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16
# Each open file buffers one row group in memory.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


class ParquetTable:
    """A Parquet table with an explicit schema.

    Filters benefit from partition pruning on the ``partition_by`` columns and from data skipping
    within files on the ``sorted_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sorted_by = list(sorted_by)
        self.commits = CommitFolder(spark, path)

    def exists(self) -> bool:
        return self.commits.latest() is not None

    def progress(self) -> int | None:
        """Return the latest commit's ``progress``, or None if there are no commits."""
        latest = self.commits.latest()
        return latest.progress if latest else None

    def read(self) -> DataFrame:
        return self.read_with_commit().drop("commit")

    def read_with_commit(self) -> DataFrame:
        """Read the table with a ``commit`` column holding each row's commit number."""
        locations = [self.commits.location(commit) for commit in self.commits.live()]
        if not locations:
            raise FileNotFoundError(f"No table has been written to {self.commits.path}")
        return self._scan(locations)

    def has_partition(self, value: str) -> bool:
        """Check whether the first partition column contains ``value``, without opening any files.

        ``value`` is matched against directory names as is, so it must not require encoding.
        """
        folders = (
            Folder(self.spark, self.commits.location(c)) for c in self.commits.live()
        )
        return any(
            f"{self.partition_by[0]}={value}" in folder.names() for folder in folders
        )

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = "fail",
        check: Callable[[DataFrame], bool | None] | None = None,
        progress: int = 0,
    ) -> None:
        """Write ``df``, cast to the table schema; ``mode`` controls handling of an existing table.

        ``check`` validates the written data before it is committed. If it raises or returns False,
        the table is left unchanged.
        """
        if mode not in get_args(WriteMode):
            raise ValueError(
                f"Unknown write mode {mode!r}; use one of {get_args(WriteMode)}"
            )
        if mode == "fail" and self.exists():
            raise FileExistsError(f"A table is already stored at {self.commits.path}")
        if mode == "ignore" and self.exists():
            return

        def write_and_validate(location: str) -> bool | None:
            self._write_files(df, location)
            return check(self._scan([location]).drop("commit")) if check else True

        self.commits.publish(
            write_and_validate, replaces=mode != "append", progress=progress
        )

    def append_compacting(
        self, df: DataFrame, progress: int = 0, compact_after: int = COMPACT_AFTER
    ) -> None:
        """Append ``df`` and compact the table if it exceeds ``compact_after`` live commits."""
        self.write(df, "append", progress=progress)
        if len(self.commits.live()) > compact_after:
            self.write(self.read(), "replace", progress=progress)

    def _write_files(self, df: DataFrame, location: str) -> None:
        """Write the files; unsorted partitioned tables use concurrent writers to avoid a sort."""
        output_df = self._with_folder_texts(
            conform_to_schema(df, self.schema), _encode_partition_value
        )
        if self.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sorted_by
            )
        writer = output_df.write.option("compression", "zstd")
        if self.sorted_by or not self.partition_by:
            writer.parquet(location, partitionBy=self.partition_by or None)
            return
        with default_setting(df.sparkSession, _OPEN_FILES_SETTING, str(_OPEN_FILES)):
            writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(location, partitionBy=self.partition_by)

    def _with_folder_texts(
        self, df: DataFrame, convert: Callable[[str], Column]
    ) -> DataFrame:
        string_columns = [
            c for c in self.partition_by if self.schema[c].dataType == schemas.TEXT
        ]
        return (
            df.withColumns({c: convert(c) for c in string_columns})
            if string_columns
            else df
        )

    def _scan(self, locations: Sequence[str]) -> DataFrame:
        schema = schemas.extend_schema(self.schema, commit=schemas.INT)
        df = self.spark.read.schema(schema).load(
            list(locations), format="parquet", basePath=self.commits.path
        )
        # Spark puts partition columns last; restore the schema's column order.
        conformed_df = conform_to_schema(df, schema) if self.partition_by else df
        return self._with_folder_texts(conformed_df, _decode_partition_value)


def _encode_partition_value(column: str) -> Column:
    """Encode a partition value as ASCII so it round-trips on any file system and locale."""
    return F.when(F.col(column) == "", _EMPTY_STRING_SENTINEL).otherwise(
        F.url_encode(column)
    )


def _decode_partition_value(column: str) -> Column:
    return F.url_decode(F.replace(column, F.lit(_EMPTY_STRING_SENTINEL)))


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads return the latest row for each key. The table is compacted every ``compact_after``
    upserts to limit the number of stale rows that readers must skip.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        self.key = list(key)
        self.compact_after = compact_after
        self._changes = ParquetTable(spark, path, schema)

    def progress(self) -> int | None:
        return self._changes.progress()

    def read(self) -> DataFrame:
        value_columns = [
            name for name in self._changes.schema.names if name not in self.key
        ]
        return (
            self._changes.read_with_commit()
            .groupBy(*self.key)
            .agg(F.max_by(F.struct(*value_columns), "commit").alias("newest"))
            .select(*self.key, "newest.*")
        )

    def upsert(self, df: DataFrame, progress: int = 0) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""
        self._changes.write(df, "append", progress=progress)
        if len(self._changes.commits.live()) > self.compact_after:
            self._changes.write(self.read(), "replace", progress=progress)

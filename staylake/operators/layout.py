"""Table size estimation and partitioning helpers."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from staylake.session import default_setting

_MIN_BYTES_PER_TASK = 1024 * 1024
_SMALL_BYTES_PER_CORE = 8 * 1024 * 1024

TASK_BYTES_SETTING = "spark.staylake.storedBytesPerTask"
# Rows are many times larger in memory than in Parquet.
DEFAULT_TASK_BYTES = 4 * 1024 * 1024

PARTITION_BYTES_SETTING = "spark.staylake.storedBytesPerPartition"
DEFAULT_PARTITION_BYTES = 16 * 1024 * 1024

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SCAN_BYTES = 16 * 1024 * 1024

_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# The size Spark's optimizer reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a file-backed DataFrame."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_sort_partitions(df: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed to sort ``copies`` of a stored table in memory on all cores.

    Adaptive query execution (AQE) only coalesces the session's fixed number of shuffle partitions,
    so with that number each partition would grow with the table until it spills.
    """
    spark = df.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) * copies // task_bytes + 1,
    )


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the scan partition size, unless the session sets it explicitly.

    A map task that writes to many shuffle partitions buffers all its rows first. Spark's default
    of 128 MB expands to gigabytes in memory, which would spill before the shuffle.
    """
    return default_setting(spark, _SCAN_BYTES_SETTING, str(_SCAN_BYTES))


def scale_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale up the shuffle partition count to match the input file size of ``rows``.

    Unlike ``repartition_by_key``, this preserves map-side partial aggregation.
    AQE coalesces any partitions that turn out small.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    tables = (source for source in sources if source.nodeName() == "LogicalRelation")
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    partition_bytes = int(
        spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    num_partitions = (
        sum(size for size in sizes if size != _UNKNOWN_BYTES) // partition_bytes + 1
    )
    if num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return nullcontext()
    return default_setting(spark, _PARTITIONS_SETTING, str(num_partitions))


@contextmanager
def shuffled_once(rows: DataFrame) -> Iterator[None]:
    """Cache the shuffled ``rows`` so that all queries within the context reuse one shuffle.

    The cache is memory-only: partitions that do not fit are re-read from the shuffle files.
    """
    rows.persist(StorageLevel.MEMORY_ONLY)
    try:
        # Spark only knows a cached DataFrame's partitioning once it has been materialized.
        rows.count()
        yield
    finally:
        rows.unpersist()


def repartition_by_key(
    rows: DataFrame, num_partitions: int | None, *key: str
) -> DataFrame:
    """Repartition by ``key`` if ``num_partitions`` is set; otherwise return ``rows`` unchanged."""
    return rows.repartition(num_partitions, *key) if num_partitions else rows


def repartition_if_small(rows: DataFrame, size_bytes: int, *key: str) -> DataFrame:
    """Repartition by ``key`` if ``size_bytes`` implies too few row groups to use all cores.

    A large table already has enough row groups and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    is_small = size_bytes < cores * _SMALL_BYTES_PER_CORE
    return (
        rows.repartition(num_partitions, *key)
        if is_small and num_partitions > 1
        else rows
    )


def repartition_before_explode(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small table by ``key`` across all cores before its rows are exploded.

    AQE uses the pre-explode size and would otherwise coalesce the data into too few partitions.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *key)

"""Join strategies for lookup tables: broadcast if the estimated size allows, otherwise shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.layout import estimate_size_bytes
from staylake.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.staylake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to broadcast."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def hint_shuffle_hash(keys: DataFrame) -> DataFrame:
    """Broadcast narrow, file-backed ``keys`` if they fit; otherwise hint a shuffle hash join.

    Either strategy avoids sorting the wide side of the join.
    """
    return F.broadcast(keys) if fits_broadcast(keys) else keys.hint("shuffle_hash")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for joining back to its source rows, and broadcast it if small.

    In a direct join, Spark would shuffle the large side before knowing the aggregate's size, and
    could not split skewed keys because the aggregate's partitioning is reused. Once materialized,
    the aggregate is either broadcast or reshuffled, which lets AQE handle the skew.
    """
    return broadcast_if_small(materialize(df))

"""Persist intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from functools import cache
from typing import Self

from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SETUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    with _SETUP_LOCK:
        return _init_checkpoint_dir(
            spark.sparkContext, spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        )


@cache
def _init_checkpoint_dir(context: SparkContext, configured: str | None) -> str:
    """Set the checkpoint directory if needed; Spark only reads the setting at context startup."""
    set_after_startup = configured not in (
        None,
        context.getConf().get(_CHECKPOINT_DIR_SETTING),
    )
    if set_after_startup or context.getCheckpointDir() is None:
        context.setCheckpointDir(configured or _create_temp_dir(context.master))
    return context.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="staylake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitions and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to get size statistics and column pruning."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Cache each iteration's RDD and checkpoint every ``interval`` iterations.

    Each RDD must be materialized before the next is passed to ``keep``. Caches and checkpoints
    created by this instance are removed once superseded, and the rest are removed on exit.
    """

    def __init__(self, spark: SparkSession, interval: int):
        get_checkpoint_dir(spark)
        self._spark = spark
        self._interval = interval
        self._count = 0
        self._cached: list[RDD] = []
        self._written: list[RDD] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._drop_all_but(0)

    def keep(self, rdd: RDD) -> None:
        self._drop_all_but(1)
        self._count += 1
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        if (
            self._interval > 0
            and self._count % self._interval == 0
            and not rdd.isCheckpointed()
        ):
            rdd.checkpoint()
            self._written.append(rdd)

    def _drop_all_but(self, num_to_keep: int) -> None:
        while len(self._cached) > num_to_keep:
            self._cached.pop(0).unpersist()
        while len(self._written) > num_to_keep:
            if checkpoint_file := self._written.pop(0).getCheckpointFile():
                path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                    checkpoint_file
                )
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )

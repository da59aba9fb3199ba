"""Spark session setup for the CLI and helpers for running jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column expression slows down planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS_LOCK = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``; ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("staylake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with the config of ``spark`` plus ``overrides``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    # A builder can add core configs to a running session, which ``set`` would otherwise reject.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value if it is not already set, and unset it when the last thread exits."""
    key = spark, name
    with _DEFAULTS_LOCK:
        use_default = key in _default_ref_counts or spark.conf.get(name, None) is None
        if use_default:
            spark.conf.set(name, value)
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        if use_default:
            with _DEFAULTS_LOCK:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run ``job`` for each item concurrently, so straggler tasks do not leave cores idle.

    Threads inherit the caller's job group and tags, so cancelling by group or tag also cancels
    their jobs. If a job fails, queued jobs are not started.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]

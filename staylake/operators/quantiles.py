"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts
each distinct value first and assigns it to a narrow histogram bucket. Cumulative bucket counts
identify the bucket that contains a target rank, and only that bucket is sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets per factor of e: each has a relative width of 0.1%, and 1.5 million cover all doubles.
_BUCKET_RESOLUTION = 1024

RankFunction = Callable[[Column, float], tuple[Column, Column]]


def discrete_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the observed value at ascending rank ``ceil(p * n)`` for each probability ``p``.

    The result has one row per group and ``measure`` with at least one non-null value. Each row
    holds the non-null count ``n`` and one column per entry in ``quantiles``.
    """

    def get_ranks(n: Column, p: float) -> tuple[Column, Column]:
        rank = F.greatest(F.ceil(n * p), F.lit(1))
        return rank, rank

    bounds = _values_at_ranks(df, measures, quantiles, by, get_ranks)
    return bounds.select(
        "_group.*", "n", *(F.col(f"{name}.low").alias(name) for name in quantiles)
    )


def interpolated_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``discrete_quantiles``, but interpolate linearly at 0-based position ``p * (n - 1)``."""

    def get_ranks(n: Column, p: float) -> tuple[Column, Column]:
        return F.floor((n - 1) * p) + 1, F.ceil((n - 1) * p) + 1

    def interpolate(name: str) -> Column:
        low = F.col(f"{name}.low")
        high = F.col(f"{name}.high")
        return (low + (F.col("n") - 1) * quantiles[name] % 1 * (high - low)).alias(name)

    bounds = _values_at_ranks(df, measures, quantiles, by, get_ranks)
    return bounds.select("_group.*", "n", *map(interpolate, quantiles))


def _histogram(df: DataFrame, measures: Sequence[str], by: Sequence[str]) -> DataFrame:
    value = F.col("value")
    bucket = F.signum(value) * F.rint(F.log1p(F.abs(value)) * _BUCKET_RESOLUTION)
    return (
        df.select(*by, *(F.col(name).cast("double") for name in measures))
        .unpivot(list(by), list(measures), "measure", "value")
        .filter(value.isNotNull())
        .groupBy(*by, "measure", "value")
        .agg(F.count("*").alias("copies"))
        .select(
            F.struct(*by, "measure").alias("_group"),
            bucket.alias("bucket"),
            "value",
            "copies",
        )
    )


def _values_at_ranks(
    df: DataFrame,
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str],
    rank_fn: RankFunction,
) -> DataFrame:
    """Return a struct of the ``low`` and ``high`` values at each quantile's ranks, per group."""
    histogram = _histogram(df, measures, by)
    target_ranks = {name: rank_fn(F.col("n"), p) for name, p in quantiles.items()}
    all_ranks = F.array(*(rank for pair in target_ranks.values() for rank in pair))

    group_window = Window.partitionBy("_group")
    offset, size = F.col("before"), F.col("size")
    target_buckets = (
        histogram.groupBy("_group", "bucket")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "before": F.sum(size).over(group_window.orderBy("bucket")) - size,
                "n": F.sum(size).over(group_window),
            }
        )
        .filter(
            F.exists(all_ranks, lambda rank: (rank > offset) & (rank <= offset + size))
        )
    )

    bucket_window = Window.partitionBy("_group", "bucket").orderBy("value")
    candidates = histogram.join(target_buckets, ["_group", "bucket"]).withColumn(
        "last_rank", offset + F.sum("copies").over(bucket_window)
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("last_rank") >= rank, F.col("value")))

    return candidates.groupBy("_group", "n").agg(
        *(
            F.struct(value_at(low).alias("low"), value_at(high).alias("high")).alias(
                name
            )
            for name, (low, high) in target_ranks.items()
        )
    )

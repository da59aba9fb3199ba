"""Distributed row numbering that avoids moving a table or large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.numeric import collection_literal
from staylake.operators.joins import null_safe_join
from staylake.operators.lookups import prepare_lookup
from staylake.scratch import checkpoint

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33
# Up to this rank, Spark applies a window group limit map-side, before the shuffle.
_WINDOW_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    position: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number as ``position``, sorted by ``order``, which should have no ties.

    Rows are sorted globally, and each partition's numbers are offset by the sizes of the preceding
    partitions. ``total`` optionally names an extra column for the total row count.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(position, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(position, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = collection_literal(
        list(accumulate(ordered_sizes, initial=1)), "array<bigint>"
    )

    columns = {
        position: F.get(offsets, partition_id) + F.col(position) % (1 << _ROW_BITS)
    }
    if total:
        columns[total] = F.lit(sum(sizes.values())).cast("long")
    return sorted_df.withColumns(columns)


def number_rows_within(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    position: str = "position",
) -> DataFrame:
    """Compute ``row_number`` partitioned by ``group_cols``, for groups of any size."""
    numbered = number_rows(rows, [*group_cols, *order], position)
    offsets = prepare_lookup(
        numbered.groupBy(*group_cols).agg(F.min(position).alias("_start"))
    )
    return (
        null_safe_join(numbered, offsets, group_cols, "inner")
        .withColumn(position, F.col(position) - F.col("_start") + 1)
        .drop("_start")
    )


class RankLimits(NamedTuple):
    """The largest ``depth`` that Spark can limit map-side, and whether any depth exceeds it."""

    cut_in_tasks: int
    any_deeper: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        in_limit = F.col("depth") <= int(
            rows.sparkSession.conf.get(_WINDOW_LIMIT_SETTING)
        )
        max_depth, exceeded = rows.agg(
            F.max(F.when(in_limit, rows.depth)), F.bool_or(~in_limit)
        ).first()
        return cls(max_depth or 0, bool(exceeded))


def first_rows(
    rows: DataFrame, group_cols: Sequence[str], order: str, limits: RankLimits
) -> DataFrame:
    """Return the first ``depth`` rows of each group with their ``position``.

    ``depth`` must be constant within a group. No task receives an entire large group: it is either
    limited before the shuffle or, if its depth is too large for that, sorted across partitions.
    """
    in_limit = F.col("depth") <= limits.cut_in_tasks
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(order))
    ranked = rows.filter(in_limit).withColumn("position", position)
    ranked = ranked.filter(F.col("position") <= limits.cut_in_tasks)
    if limits.any_deeper:
        ranked = ranked.unionByName(
            number_rows_within(rows.filter(~in_limit), group_cols, [order])
        )
    return ranked.filter(F.col("position") <= F.col("depth"))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation keeps hot keys cheap."""
    value_cols = [name for name in rows.columns if name not in key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order))
    return rows.groupBy(*key).agg(first_row.alias("_first")).select(*key, "_first.*")

"""Outlier detection using interquartile range (IQR) bounds and z-scores."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.lookups import prepare_lookup
from staylake.operators.quantiles import QUARTILES, discrete_quantiles

IQR_MULTIPLIER = 1.5
Z_SCORE_THRESHOLD = 2.5


@dataclass(frozen=True)
class IqrBounds:
    """A column's quartiles and IQR bounds (Tukey's fences); all None if it has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def from_quartiles(
        cls, q1: float, median: float, q3: float, width: float = IQR_MULTIPLIER
    ) -> Self:
        return cls(q1, median, q3, q1 - width * (q3 - q1), q3 + width * (q3 - q1))

    def is_outside(self, value: Column) -> Column:
        """Return whether ``value`` is strictly outside the bounds; false for null."""
        return F.coalesce((value < self.lower) | (value > self.upper), F.lit(False))

    def repair(self, value: Column) -> Column:
        """Replace values outside the bounds with the median."""
        return F.when(self.is_outside(value), self.median).otherwise(value)


def exact_fences(
    rows: DataFrame, column: str, width: float = IQR_MULTIPLIER
) -> IqrBounds:
    quartile_rows = discrete_quantiles(rows, [column]).select(*QUARTILES).collect()
    return (
        IqrBounds.from_quartiles(*quartile_rows[0], width)
        if quartile_rows
        else IqrBounds()
    )


def approximate_fences(
    rows: DataFrame,
    column: str,
    width: float = IQR_MULTIPLIER,
    rank_error: float = 0.001,
) -> IqrBounds:
    """Estimate IQR bounds in one pass, using a quantile sketch accurate to ``rank_error``."""
    sketch = F.percentile_approx(column, list(QUARTILES.values()), int(1 / rank_error))
    quartiles = rows.agg(sketch).first()[0]
    return IqrBounds.from_quartiles(*quartiles, width) if quartiles else IqrBounds()


def with_z_scores(rows: DataFrame, score_cols: Mapping[str, str]) -> DataFrame:
    """Add z-score columns; ``score_cols`` maps each output name to its source column.

    Uses the population standard deviation. A constant column gets null scores.
    """
    stats = rows.agg(
        *(
            F.struct(F.avg(column), F.stddev_pop(column))
            for column in score_cols.values()
        )
    ).first()
    return rows.withColumns(
        {
            name: F.try_divide(F.col(column) - mean, F.lit(stddev).cast("double"))
            for (name, column), (mean, stddev) in zip(score_cols.items(), stats)
        }
    )


def flag_outliers(
    rows: DataFrame,
    score_cols: Mapping[str, str],
    key: str,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Add z-scores and row-level and entity-level outlier flags.

    ``row_outlier`` is true if any of the row's absolute z-scores exceeds ``threshold``.
    ``entity_outlier`` is true if any row with the same ``key`` is an outlier.
    """
    max_abs_score = F.greatest(F.lit(0.0), *(F.abs(name) for name in score_cols))
    scored = with_z_scores(rows, score_cols).withColumn(
        "row_outlier", max_abs_score > threshold
    )
    outlier_keys = scored.filter("row_outlier").select(
        key, F.lit(True).alias("entity_outlier")
    )
    flagged = scored.join(prepare_lookup(outlier_keys.distinct()), key, "left")
    return flagged.withColumn("entity_outlier", F.isnotnull("entity_outlier"))

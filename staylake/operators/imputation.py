"""Impute missing numeric values with group medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.quantiles import discrete_quantiles

# The sketch's rank error is at most the number of values divided by this.
SKETCH_ACCURACY = 20_000


def group_medians(rows: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute each column's exact lower median as ``median_<column>``, per non-null ``by`` key."""
    medians = discrete_quantiles(
        rows.filter(F.isnotnull(by)), columns, {"median": 0.5}, [by]
    )
    return medians.groupBy(by).agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
                f"median_{name}"
            )
            for name in columns
        )
    )


def approximate_group_medians(
    rows: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Approximate ``group_medians`` in one pass, adding non-null counts as ``known_<column>``."""
    non_null_counts = [F.count(name).alias(f"known_{name}") for name in columns]
    medians = [
        F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias(f"median_{name}")
        for name in columns
    ]
    return rows.filter(F.isnotnull(by)).groupBy(by).agg(*non_null_counts, *medians)


def fill_from_medians(
    rows: DataFrame, medians: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Impute nulls in ``columns`` with group medians and flag them in ``<column>_imputed``.

    A value remains null if its group has no median.
    """
    column_exprs = {}
    for name in columns:
        column_exprs[f"{name}_imputed"] = F.isnull(name) & F.isnotnull(f"median_{name}")
        column_exprs[name] = F.coalesce(name, f"median_{name}")
    helper_cols = [name for name in medians.columns if name != by]
    return rows.join(medians, by, "left").withColumns(column_exprs).drop(*helper_cols)

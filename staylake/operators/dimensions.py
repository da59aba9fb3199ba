"""Assign surrogate keys, build dimension tables and join them to facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import null_safe_join
from staylake.operators.lookups import broadcast_if_small
from staylake.operators.ranking import number_rows


def assign_surrogate_keys(
    members: DataFrame, key_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add consecutive integer keys starting at 0, independent of the input row order."""
    return number_rows(members, order_by, key_col).withColumn(
        key_col, (F.col(key_col) - 1).cast("int")
    )


def build_dimension(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Build a dimension of a column's distinct values, keyed in sort order; null is keyed last."""
    members = df.select(value_col).distinct()
    return assign_surrogate_keys(
        members, key_col, [F.asc_nulls_last(value_col)]
    ).select(key_col, value_col)


def replace_with_surrogate_key(
    facts: DataFrame, dimension: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with the dimension's surrogate key, using a null-safe join."""
    return null_safe_join(
        facts, broadcast_if_small(dimension), [value_col], "left"
    ).drop(value_col)


def join_dimensions(facts: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left join each dimension to ``facts``, using its keyword argument name as the join key."""
    for key_col, dimension in dimensions.items():
        facts = facts.join(broadcast_if_small(dimension), key_col, "left")
    return facts

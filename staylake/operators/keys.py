"""Primary and foreign key validation, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import split_by_keys

MAX_ERROR_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when rows violate a primary or foreign key constraint."""


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.isnull(name) for name in columns))


def count_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``key``, flagging null or duplicate keys as ``broken``."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return key_counts.withColumn("broken", (F.col("row_count") > 1) | any_null(key))


def find_key_violations(
    df: DataFrame, key: Sequence[str], distinct_counts: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each null or duplicate key with its row count and distinct row count (``versions``).

    ``problem`` is ``null_key``, ``conflict`` (differing rows) or ``repeat`` (exact duplicates).
    ``distinct_counts`` maps extra output column names to columns whose distinct values are counted.
    """
    invalid_df, _ = split_by_keys(df, count_keys(df, key).filter("broken"), key)
    versions = invalid_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    violation_type = (
        F.when(any_null(key), "null_key")
        .when(F.col("versions") > 1, "conflict")
        .otherwise("repeat")
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("versions"),
            *(
                F.count_distinct(col).alias(name)
                for name, col in (distinct_counts or {}).items()
            ),
        )
        .withColumn("problem", violation_type)
    )


def find_orphans(
    child: DataFrame,
    parent: DataFrame,
    key: Sequence[str],
    parent_key: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``child`` rows whose non-null key has no match in ``parent``."""
    parent_keys_df = parent.select(*(parent_key or key)).toDF(*key)
    return child.filter(~any_null(key)).join(parent_keys_df, list(key), "left_anti")


def find_constraint_violations(
    df: DataFrame, key: Sequence[str], parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the ``constraint`` and key ``value`` of each primary or foreign key violation.

    ``parents`` maps each foreign key column to its parent table, which uses the same column name.
    """

    def format_violations(
        keys: DataFrame, kind: str, columns: Sequence[str]
    ) -> DataFrame:
        name = F.lit(f"{kind} ({', '.join(columns)})")
        return keys.select(
            name.alias("constraint"), F.to_json(F.struct(*columns)).alias("value")
        )

    violations = [
        format_violations(count_keys(df, key).filter("broken"), "primary key", key)
    ]
    for column, parent in (parents or {}).items():
        orphan_keys = find_orphans(df.select(column).distinct(), parent, [column])
        violations.append(format_violations(orphan_keys, "foreign key", [column]))
    return reduce(DataFrame.union, violations)


def validate_keys(
    df: DataFrame, key: Sequence[str], parents: Mapping[str, DataFrame] | None = None
) -> None:
    """Raise ``KeyViolationError`` if ``find_constraint_violations`` returns any rows."""
    examples = find_constraint_violations(df, key, parents).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise KeyViolationError(
            "; ".join(f"{row.constraint}: {row.value}" for row in examples)
        )

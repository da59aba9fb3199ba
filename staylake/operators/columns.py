"""Conform DataFrames to a table's declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``df.to(schema)``, or a plain select if the schema is nullable and the types match.

    ``DataFrame.to`` rebuilds every map and array, even when no cast is needed.
    """
    dtypes = dict(df.dtypes)
    types_match = all(
        dtypes.get(field.name) == field.dataType.simpleString() for field in schema
    )
    if types_match and schema == schema.toNullable():
        return df.select([f"`{name.replace('`', '``')}`" for name in schema.names])
    return df.to(schema)

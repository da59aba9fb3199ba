"""Read and write neighbourhood boundaries as CSV with an unnamed index column and WKT geometry."""

from pyspark.sql import DataFrame, SparkSession

from staylake import schemas

# Fields are quoted and never trimmed: leading and trailing whitespace is significant in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NON_NULL_COLUMNS = ["neighbourhood", "geometry", "city"]


def read_boundary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the boundary CSV, naming its index column ``src_order``."""
    df = spark.read.csv(
        path, schema=schemas.BOUNDARIES_RAW, multiLine=True, **_CSV_OPTIONS
    )
    # CSV does not distinguish empty strings from nulls.
    return df.fillna("", _NON_NULL_COLUMNS)


def write_boundary_csv(boundaries_df: DataFrame, path: str) -> None:
    """Write boundaries to a new directory in the format expected by ``read_boundary_csv``."""
    output_df = boundaries_df.to(schemas.BOUNDARIES_RAW).withColumnRenamed(
        "src_order", ""
    )
    output_df.write.csv(path, quoteAll=True, **_CSV_OPTIONS)

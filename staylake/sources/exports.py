"""JSON exports for downstream systems: GeoJSON features and tables with maps as JSON strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from staylake import schemas
from staylake.functions.geometry import from_geojson, to_geojson_struct
from staylake.functions.json_text import decode_json, maps_as_json

_PROPERTIES_SCHEMA = schemas.build_schema(
    neighbourhood_id=schemas.INT, neighbourhood=schemas.TEXT
)


def write_geojson(neighbourhoods_df: DataFrame, path: str) -> None:
    """Write one GeoJSON feature per line to a new directory, with null for missing geometries."""
    features_df = neighbourhoods_df.select(
        F.lit("Feature").alias("type"),
        F.struct(*_PROPERTIES_SCHEMA.names).alias("properties"),
        to_geojson_struct(F.col("geometry")).alias("geometry"),
    )
    features_df.write.json(path, ignoreNullFields=False)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_geojson`` output, returning both raw ``geojson`` and parsed ``geometry``."""
    features_df = spark.read.json(
        path, schemas.build_schema(properties=_PROPERTIES_SCHEMA, geometry=schemas.TEXT)
    )
    geojson_df = features_df.select("properties.*", F.col("geometry").alias("geojson"))
    return geojson_df.withColumn("geometry", from_geojson("geojson"))


def write_flat_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory, serializing map columns as JSON strings."""
    maps_as_json(df).write.json(path)


def read_flat_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read flat JSON records into ``schema``, parsing map columns with ``decode_json``."""
    map_types = {f.name: f.dataType for f in schema if isinstance(f.dataType, MapType)}
    flat_types = {
        f.name: schemas.TEXT if f.name in map_types else f.dataType for f in schema
    }
    decoded_columns = {
        name: decode_json(F.col(name), dtype) for name, dtype in map_types.items()
    }
    return spark.read.json(path, schemas.build_schema(**flat_types)).withColumns(
        decoded_columns
    )

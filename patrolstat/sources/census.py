"""Census block documents (GeoJSON FeatureCollections).

Each document holds an array of features; each feature carries a ``properties`` struct and
a polygon geometry. The reports need the properties only, so the geometry is never
projected, and Parquet's nested-column pruning skips reading the coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Properties of one census block as they appear in the documents.
BLOCK_PROPERTIES = T.StructType(
    [
        T.StructField("objectid", T.LongType()),
        T.StructField("ct20", T.StringType()),
        T.StructField("bg20", T.StringType()),
        T.StructField("cb20", T.StringType()),
        T.StructField("ctcb20", T.StringType()),
        T.StructField("feat_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("comm", T.StringType()),
        T.StructField("zcta20", T.StringType()),
        T.StructField("housing20", T.LongType()),
        T.StructField("pop20", T.LongType()),
        T.StructField("shape_area", T.DoubleType()),
    ]
)
# A properties-only document schema: reading GeoJSON with it skips the geometry, and it
# avoids inferring mixed Polygon/MultiPolygon coordinates as strings.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("id", T.LongType()),
                        T.StructField("properties", BLOCK_PROPERTIES),
                    ]
                )
            ),
        ),
    ]
)


def _document_schema(found: T.StructType) -> T.StructType:
    """``DOCUMENT_SCHEMA`` with the further block properties that the documents have."""
    feature = getattr(found["features"].dataType, "elementType", None) if "features" in found.names else None
    own = feature["properties"].dataType if isinstance(feature, T.StructType) and "properties" in feature.names else None
    further = [f for f in own if f.name not in BLOCK_PROPERTIES.names] if isinstance(own, T.StructType) else []
    properties = T.StructType([*BLOCK_PROPERTIES, *further])
    features = T.StructType().add("type", T.StringType()).add("id", T.LongType()).add("properties", properties)
    others = [f for f in DOCUMENT_SCHEMA if f.name != "features"]
    return T.StructType([*others, T.StructField("features", T.ArrayType(features))])


def read_census_blocks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads census block documents from Parquet, or from multi-line GeoJSON files.

    Both read with a properties-only schema, to which properties found in the documents are
    added (for GeoJSON, by a first pass over the files). Spark does not prune nested fields through
    ``explode`` of an array, so without it every polygon ring would be read and dropped;
    with it the Parquet reader never requests the geometry column chunks. A multi-line JSON
    file is parsed whole by one task, so its parallelism comes from having several files.
    """
    if fmt == "parquet":
        return spark.read.schema(_document_schema(spark.read.parquet(path).schema)).parquet(path)
    if fmt == "geojson":
        reader = spark.read.option("multiLine", True)
        return reader.schema(_document_schema(reader.json(path).schema)).json(path).drop("doc_id")
    raise ValueError(f"unknown census block format: {fmt!r}")


def flatten_census_blocks(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per feature, one column per property; geometry, feature type and id dropped.

    ``keep`` names document-level columns to carry along (e.g. ``doc_id``). The property
    columns are found from the schema, so extra properties pass through unchanged. An
    empty or NULL feature list gives no rows.
    """
    exploded = docs.select(*keep, F.explode("features").alias("f"))
    prop_type = exploded.schema["f"].dataType["properties"].dataType
    return exploded.select(
        *keep, *[F.col("f.properties").getField(n).alias(n) for n in prop_type.fieldNames()]
    )


def geojson_properties(spark: SparkSession, path: str) -> DataFrame:
    """Census blocks from multi-line GeoJSON FeatureCollection files, one row per feature,
    one column per property."""
    return flatten_census_blocks(read_census_blocks(spark, path, "geojson"))

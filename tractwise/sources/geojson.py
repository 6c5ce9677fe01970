"""Write boundaries as GeoJSON features, and read saved features and feature collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import outlines
from tractwise.functions.parsing import parse_json
from tractwise.schema import NEIGHBORHOOD, TRACT

PROPERTIES = ("name", NEIGHBORHOOD, "tract_int", "object_id")


def build_feature_json() -> Column:
    """Serialize a numbered tract as a Feature, closing rings and nulling invalid geometries."""
    geometry = F.col("the_geom")
    geometry_type = outlines.geometry_type(geometry)

    def to_feature_json(geometry_struct: Column) -> Column:
        feature = F.struct(
            F.lit("Feature").alias("type"),
            F.col(TRACT).alias("id"),
            F.struct(*PROPERTIES).alias("properties"),
            geometry_struct.alias("geometry"),
        )
        return F.to_json(feature, {"ignoreNullFields": "false"})

    def serialize(polygons: Column) -> Column:
        polygon, multipolygon = (
            F.when(
                polygons.isNotNull(),
                F.struct(geometry_type.alias("type"), coordinates.alias("coordinates")),
            )
            for coordinates in (polygons[0], polygons)
        )
        return F.when(geometry_type == "Polygon", to_feature_json(polygon)).otherwise(
            to_feature_json(multipolygon)
        )

    return F.transform(
        F.array(outlines.close_rings(outlines.parse_outline(geometry))), serialize
    )[0]


def write_features(tracts: DataFrame, folder: str, *partition_by: str) -> None:
    """Write numbered tracts to a new folder as newline-delimited GeoJSON.

    With one feature per line, no task has to hold an entire feature collection in memory.
    """
    features_df = tracts.select(*partition_by, build_feature_json().alias("feature"))
    features_df.write.partitionBy(*partition_by).text(folder)


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's features with their properties, geometry type, vertex count and raw JSON."""
    lines_df = spark.read.text(folder).withColumnRenamed("value", "feature")
    polygons = outlines.parse_outline(F.col("geometry"))
    return _flatten(lines_df).select(
        F.col("id").alias(TRACT),
        "object_id",
        "tract_int",
        "name",
        NEIGHBORHOOD,
        "geometry_type",
        F.array_size(outlines.positions(polygons)).cast("bigint").alias("positions"),
        "feature",
    )


def parse_feature_collections(files_df: DataFrame) -> DataFrame:
    """Extract the ``features`` of each ``.geojson`` file, given ``file_name`` and ``content``.

    Features remain JSON strings, so one malformed feature cannot invalidate the others.
    ``features`` is null for files that cannot be parsed.
    """
    features = parse_json(F.col("content"), "struct<features: array<string>>")[
        "features"
    ]
    geojson_df = files_df.filter(F.col("file_name").endswith(".geojson"))
    return geojson_df.select("file_name", features.alias("features"))


def flatten_features(collections_df: DataFrame) -> DataFrame:
    """Explode parsed feature collections into one row per feature."""
    features_df = collections_df.select(
        "file_name", F.posexplode("features").alias("feature_no", "feature")
    )
    return _flatten(features_df).select(
        "file_name", "feature_no", "id", "geometry_type", *PROPERTIES
    )


def select_unreadable_collections(collections_df: DataFrame) -> DataFrame:
    """Return the file names of feature collections that failed to parse, with a ``reason``."""
    reason = F.lit("not a complete JSON object with a features array").alias("reason")
    return collections_df.filter("features IS NULL").select("file_name", reason)


def _flatten(features_df: DataFrame) -> DataFrame:
    feature_keys = ("id", "geometry", "properties")
    return (
        features_df.select(
            "*", F.json_tuple("feature", *feature_keys).alias(*feature_keys)
        )
        .select("*", F.json_tuple("properties", *PROPERTIES).alias(*PROPERTIES))
        .withColumn("geometry_type", outlines.geometry_type(F.col("geometry")))
        .withColumn("tract_int", F.col("tract_int").try_cast("bigint"))
    )

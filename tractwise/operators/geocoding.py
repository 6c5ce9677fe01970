"""Geocode requests with missing coordinates by looking up their addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.addresses import can_be_looked_up
from tractwise.functions.sphere import has_valid_coordinates
from tractwise.operators.joins import lookup_join


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows with valid ``lat`` and ``long`` values."""
    return df.filter(has_valid_coordinates(F.col("lat"), F.col("long")))


def needs_geocoding() -> Column:
    """Build a predicate for rows with a near-zero placeholder latitude and a geocodable address.

    A null latitude does not count as a placeholder, and the longitude is not checked.
    """
    lat = F.col("lat")
    return lat.isNotNull() & (lat > -1) & (lat < 1) & can_be_looked_up(F.col("address"))


def candidate_addresses(requests: DataFrame) -> DataFrame:
    """Return the distinct addresses that need geocoding, with their row counts in ``records``."""
    return (
        requests.filter(needs_geocoding())
        .groupBy("address")
        .agg(F.count("*").alias("records"))
    )


def address_positions(address_points: DataFrame) -> DataFrame:
    """Return each address's ``lat`` and ``long`` from its valid point with the lowest id."""
    valid_points = filter_valid_coordinates(address_points).filter(
        F.col("address").isNotNull()
    )
    return valid_points.groupBy("address").agg(
        F.min_by("lat", "point_id").alias("lat"),
        F.min_by("long", "point_id").alias("long"),
    )


def resolve_addresses(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Left-join candidate addresses to ``positions``, leaving null coordinates if unmatched."""
    return candidate_addresses(requests).join(positions, "address", "left")


def repair_coordinates(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Fill in coordinates for rows that need geocoding and add a ``repaired`` flag.

    ``positions`` has one row per address, so the row count is preserved. Only the few rows that
    need geocoding are joined; the rest are never shuffled.
    """
    lookup = positions.select("address", F.struct("lat", "long").alias("_patch"))
    geocoded = lookup_join(
        requests.filter(needs_geocoding()), lookup, ["address"]
    ).withColumns(
        {
            "lat": F.coalesce("_patch.lat", "lat"),
            "long": F.coalesce("_patch.long", "long"),
            "repaired": F.col("_patch").isNotNull(),
        }
    )
    unchanged = requests.filter(~needs_geocoding()).withColumn("repaired", F.lit(False))
    return unchanged.unionByName(geocoded.drop("_patch"))

"""Choropleth values, numbered map features and area rankings for every category choice.

All are derived from :func:`compute_area_totals`, which has one row per category and area. They sum
the geographic mart's counts, so a request whose versions fall into two mart cells is counted twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.analytics.choices import (
    CATEGORY,
    explode_category_choices,
    unpivot_columns,
)
from tractwise.functions.outlines import parse_outline
from tractwise.functions.parsing import parse_code
from tractwise.operators.columns import union_batches
from tractwise.operators.numbering import add_row_numbers
from tractwise.operators.series import VALUE_COLUMN, aggregate
from tractwise.schema import REQUEST_COUNT, NEIGHBORHOOD, TRACT, TRACT_COLUMNS
from tractwise.workspace import materialize

AREA_LEVEL = "area_level"
AREA_LEVELS = (TRACT, NEIGHBORHOOD)
MAP_KEYS = [CATEGORY, AREA_LEVEL]


def compute_area_totals(geo_mart: DataFrame) -> DataFrame:
    """Sum the mart's counts by category choice, tract and neighborhood, keeping null keys."""
    grouped = explode_category_choices(geo_mart).groupBy(CATEGORY, TRACT, NEIGHBORHOOD)
    return materialize(grouped.agg(F.sum(REQUEST_COUNT).alias(REQUEST_COUNT)))


def assign_feature_ids(
    boundaries: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the boundaries with a numeric tract code and add ``tract_int`` and ``object_id``.

    ``object_id`` is zero-based, ordered by the code's numeric value and then its text.
    ``partition_cols`` identify separate maps. Each window partition is one boundary layer, so its
    size does not grow with request volume.
    """
    sort_cols = ["tract_int", TRACT]
    numeric_tracts = boundaries.withColumn(
        "tract_int", parse_code(F.col(TRACT))
    ).dropna(subset=sort_cols)
    if partition_cols:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        numbered = numeric_tracts.withColumn("object_id", F.row_number().over(window))
    else:
        numbered = add_row_numbers(numeric_tracts, sort_cols, "object_id")
    return numbered.withColumn("object_id", (F.col("object_id") - 1).cast("string"))


def build_map_features(
    totals: DataFrame, boundaries: DataFrame, levels: Sequence[str] = AREA_LEVELS
) -> DataFrame:
    """Return the boundary features and their ids for each category choice and area level.

    A map includes only tracts that have requests. At neighborhood level, the tract's neighborhood
    in the boundary layer must also have requests in some tract with a numeric code.
    """
    numeric_totals = totals.filter(parse_code(F.col(TRACT)).isNotNull())
    with_requests = boundaries.join(
        numeric_totals.select(CATEGORY, TRACT).distinct(), TRACT
    )
    features_by_level = {
        TRACT: with_requests,
        NEIGHBORHOOD: with_requests.join(
            numeric_totals, [CATEGORY, NEIGHBORHOOD], "left_semi"
        ),
    }
    all_features = union_batches(
        features_by_level[level].withColumn(AREA_LEVEL, F.lit(level))
        for level in levels
    )
    return materialize(assign_feature_ids(all_features, MAP_KEYS))


def build_choropleth(totals: DataFrame, features: DataFrame, level: str) -> DataFrame:
    """Return each tract's choropleth value, with its ``object_id`` if it is on the map.

    At neighborhood level, a tract gets the total of each neighborhood it appears with in ``totals``.
    Rows with a non-numeric tract code or a null area are dropped.
    """
    area_cols = list(dict.fromkeys([TRACT, level]))
    values = (
        totals.select(CATEGORY, *area_cols)
        .distinct()
        .join(_sum_by_level(totals, level, "sum_requests"), [CATEGORY, level], "left")
        .select(CATEGORY, F.lit(level).alias(AREA_LEVEL), *area_cols, "sum_requests")
        .withColumns({"id": F.col(level), "tract_int": parse_code(F.col(TRACT))})
        .dropna()
    )
    join_keys = [*MAP_KEYS, TRACT]
    with_ids = values.join(features.select(*join_keys, "object_id"), join_keys, "left")
    return with_ids.select(*values.columns, "object_id")


def rank_areas(totals: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank areas by volume, optionally keeping the ``top_n``, and add the maximum for bar scaling."""
    areas = totals.select(
        CATEGORY, unpivot_columns(AREA_LEVELS, AREA_LEVEL, "area"), REQUEST_COUNT
    )
    window = Window.partitionBy(*MAP_KEYS).orderBy(F.desc("sum_requests"), "area")
    ranking = (
        aggregate(areas, [*MAP_KEYS, "area"], "sum", REQUEST_COUNT)
        .withColumnRenamed(VALUE_COLUMN, "sum_requests")
        .withColumn("position", F.row_number().over(window).cast("bigint"))
        .withColumn("max_requests", F.max("sum_requests").over(window))
    )
    return ranking if top_n is None else ranking.filter(F.col("position") <= top_n)


def summarize_boundaries(totals: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the boundaries that have requests, with totals for their tract and neighborhood."""
    has_valid_geometry = parse_outline(F.col("the_geom")).isNotNull()
    per_neighborhood = _sum_by_level(totals, NEIGHBORHOOD, "neighborhood_requests")
    return (
        boundaries.select(*TRACT_COLUMNS, has_valid_geometry.alias("usable"))
        .join(_sum_by_level(totals, TRACT, "tract_requests"), TRACT)
        .join(per_neighborhood, [CATEGORY, NEIGHBORHOOD], "left")
        .select(
            CATEGORY,
            *TRACT_COLUMNS,
            "tract_requests",
            "neighborhood_requests",
            "usable"
        )
    )


def _sum_by_level(totals: DataFrame, level: str, output_col: str) -> DataFrame:
    return aggregate(totals, [CATEGORY, level], "sum", REQUEST_COUNT).withColumnRenamed(
        VALUE_COLUMN, output_col
    )

"""Resolve the map selections of saved dashboard views and build their drill-down trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.analytics.choices import (
    CATEGORY,
    explode_category_choices,
    unpivot_columns,
)
from tractwise.analytics.maps import AREA_LEVELS, AREA_LEVEL, MAP_KEYS
from tractwise.analytics.trends import TREND_SLICES
from tractwise.operators.joins import broadcast_if_few
from tractwise.operators.series import VALUE_COLUMN, aggregate, moving_average
from tractwise.schema import REQUEST_COUNT, DATE, NEIGHBORHOOD, TRACT
from tractwise.workspace import materialize

_CITY = "city"


def normalize_area_level(views: DataFrame) -> DataFrame:
    """Default any area level other than tract to neighborhood."""
    return views.withColumn(
        AREA_LEVEL, F.when(F.col(AREA_LEVEL) == TRACT, TRACT).otherwise(NEIGHBORHOOD)
    )


def resolve_selections(
    views: DataFrame, features: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return one row per view, selected tract and neighborhood that the tract has in ``totals``.

    Null, duplicate and unknown object ids are ignored.
    """
    selected_ids = normalize_area_level(views).select(
        "selection_id",
        *MAP_KEYS,
        F.explode(F.array_distinct("object_ids")).alias("object_id"),
    )
    return (
        selected_ids.join(
            features.select(*MAP_KEYS, "object_id", TRACT), [*MAP_KEYS, "object_id"]
        )
        .join(totals, [CATEGORY, TRACT], "left")
        .select("selection_id", "object_id", TRACT, NEIGHBORHOOD)
    )


def build_drilldown_trends(
    views: DataFrame, selections: DataFrame, geo_mart: DataFrame
) -> DataFrame:
    """Build each view's trend over its selected tracts or their entire neighborhoods.

    ``selections`` comes from :func:`resolve_selections`. A view with no selection covers the whole
    city. The mart is pre-aggregated by the areas and slices used in any view, so additional views
    do not add scans.
    """
    area = (
        F.when(F.col(AREA_LEVEL) == _CITY, _CITY)
        .when(F.col(AREA_LEVEL) == TRACT, F.col(TRACT))
        .otherwise(F.col(NEIGHBORHOOD))
    )
    scopes = materialize(
        normalize_area_level(views.filter(F.col("window_size") >= 1))
        .join(selections, "selection_id", "left")
        .withColumn(
            AREA_LEVEL,
            F.when(F.col(TRACT).isNull(), _CITY).otherwise(F.col(AREA_LEVEL)),
        )
        .select(
            "selection_id", "trend_slice", "window_size", *MAP_KEYS, area.alias("area")
        )
        .distinct()
    )
    n_scopes = scopes.count()
    slice_value = F.coalesce(
        *(F.when(F.col("trend_slice") == s, F.col(s)) for s in TREND_SLICES)
    )
    scope_keys = [*MAP_KEYS, "area", "trend_slice"]
    in_scope = (
        explode_category_choices(geo_mart.withColumn(_CITY, F.lit(_CITY)))
        .select("*", unpivot_columns((*AREA_LEVELS, _CITY), AREA_LEVEL, "area"))
        .join(
            broadcast_if_few(scopes.select(*scope_keys).distinct(), n_scopes),
            [*MAP_KEYS, "area"],
        )
        .withColumn("slice_value", slice_value)
    )
    by_area = aggregate(
        in_scope, [*scope_keys, "slice_value", DATE], "sum", REQUEST_COUNT
    )
    by_view = by_area.join(broadcast_if_few(scopes, n_scopes), scope_keys)
    series_keys = ["selection_id", "slice_value"]
    moving_avg = moving_average(series_keys, F.col("window_size")).alias(
        f"{VALUE_COLUMN}_ma"
    )
    totals = aggregate(
        by_view, [*series_keys, "window_size", DATE], "sum", VALUE_COLUMN
    )
    return totals.select(*series_keys, DATE, VALUE_COLUMN, moving_avg)

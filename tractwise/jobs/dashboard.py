"""Build and write the dashboard datasets from the stored marts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.analytics import maps, selections, trends
from tractwise.analytics.choices import (
    ALL_CATEGORIES,
    CATEGORY,
    explode_category_choices,
    build_picker_values,
)
from tractwise.concurrency import side_by_side
from tractwise.jobs.marts import read_mart
from tractwise.operators.categories import OTHER
from tractwise.operators.columns import create_local_dataframe, union_batches
from tractwise.schema import AGENCY_CATEGORY, SERVICE_CATEGORY, TRACT
from tractwise.sources import geojson
from tractwise.sources.database import Database
from tractwise.sources.snapshot import TABLES
from tractwise.workspace import materialize

MAX_CATEGORIES = 1_000


@dataclass(frozen=True)
class DashboardView:
    """Options for one dashboard view. ``object_ids`` identifies the clicked map features."""

    category: str = ALL_CATEGORIES
    area_level: str = TRACT
    trend_slice: str = AGENCY_CATEGORY
    window_size: int = 1
    object_ids: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.area_level not in maps.AREA_LEVELS:
            raise ValueError(f"The area level must be one of {maps.AREA_LEVELS}.")
        if self.trend_slice not in trends.TREND_SLICES:
            raise ValueError(f"The trend slice must be one of {trends.TREND_SLICES}.")
        if self.window_size < 1:
            raise ValueError("A moving average spans at least one row.")

    def as_selection(self, spark: SparkSession) -> DataFrame:
        """Return this view as a single-row DataFrame with the ``map_selections`` schema."""
        options = (self.category, self.area_level, self.trend_slice, self.window_size)
        return create_local_dataframe(
            spark, [(1, *options, list(self.object_ids))], TABLES["map_selections"]
        )


def refresh_dashboard(
    spark: SparkSession,
    mart_database: str | Database,
    boundaries_df: DataFrame,
    views_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the ``map``, ``trend``, ``ranking``, ``weekday`` and ``pickers`` datasets as Parquet.

    All views are computed together and keyed by ``selection_id``; the pickers are shared across
    views. Each view's datasets are filtered by its category. The geometries of each map are written
    once, to ``features``. Returns the number of rows written per dataset and view.

    The marts come from the catalog or a relational database; database marts are materialized so
    they are read only once. The weekday dataset has a column per service category in the marts.

    Use a new ``output_dir`` for each refresh, so the dashboard can serve the previous output until
    the new one is complete.
    """
    geo_df, daily_df = (
        read_mart(spark, mart_database, n) for n in ("daily_by_geo", "daily_total")
    )
    if isinstance(mart_database, Database):
        geo_df = materialize(geo_df)
        daily_df = materialize(daily_df)
    totals_df = maps.compute_area_totals(geo_df)
    features_df = maps.build_map_features(totals_df, boundaries_df)
    selected_areas_df = selections.resolve_selections(views_df, features_df, totals_df)
    view_keys_df = selections.normalize_area_level(views_df).select(
        "selection_id", *maps.MAP_KEYS
    )

    choropleth_df = union_batches(
        maps.build_choropleth(totals_df, features_df, level)
        for level in maps.AREA_LEVELS
    )
    weekday_df = trends.compute_weekday_profile(
        explode_category_choices(daily_df), _collect_categories(daily_df), by=[CATEGORY]
    )
    datasets = {
        "map": view_keys_df.join(choropleth_df, maps.MAP_KEYS),
        "trend": selections.build_drilldown_trends(views_df, selected_areas_df, geo_df),
        "ranking": view_keys_df.join(maps.rank_areas(totals_df), maps.MAP_KEYS),
        "weekday": view_keys_df.drop(maps.AREA_LEVEL).join(weekday_df, CATEGORY),
        "pickers": build_picker_values(geo_df),
    }
    visible_features_df = features_df.join(view_keys_df, maps.MAP_KEYS, "left_semi")
    write_tasks = [
        partial(
            geojson.write_features,
            visible_features_df,
            f"{output_dir}/features",
            *maps.MAP_KEYS,
        )
    ]
    for name, df in datasets.items():
        write_tasks.append(partial(df.write.parquet, f"{output_dir}/{name}"))
    side_by_side(spark, write_tasks)

    reader = spark.read.schema("selection_id bigint")
    written_dfs = (
        reader.parquet(f"{output_dir}/{n}").withColumn("dataset", F.lit(n))
        for n in datasets
    )
    per_view = union_batches(written_dfs).groupBy("dataset", "selection_id")
    return per_view.agg(F.count("*").alias("row_count"))


def _collect_categories(mart_df: DataFrame) -> list[str]:
    """Return the mart's sorted service categories, always including the ``OTHER`` fallback."""
    rows = mart_df.select(SERVICE_CATEGORY).dropna().distinct().take(MAX_CATEGORIES + 1)
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"A heatmap cannot show more than {MAX_CATEGORIES} service categories."
        )
    return sorted({OTHER, *(row[0] for row in rows)})

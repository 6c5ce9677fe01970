"""Datasets for the dashboard's map, trend lines, ranking, heatmap and pickers."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.analytics import maps, selections, trends
from tractwise.analytics.choices import CATEGORY, build_picker_values
from tractwise.jobs.dashboard import refresh_dashboard
from tractwise.jobs.marts import build_mart, refresh_marts
from tractwise.plans import inputs
from tractwise.schema import NEIGHBORHOOD, TRACT
from tractwise.sources import geojson
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace, materialize


def choropleth_tracts(
    spark: SparkSession, data_dir: str, features_folder: str | None = None
) -> DataFrame:
    """Build tract-level map values for each category choice and write the GeoJSON features."""
    return _build_choropleth(spark, data_dir, TRACT, features_folder)


def choropleth_neighborhoods(
    spark: SparkSession, data_dir: str, features_folder: str | None = None
) -> DataFrame:
    """Build map values giving each tract its neighborhood total and write the GeoJSON features."""
    return _build_choropleth(spark, data_dir, NEIGHBORHOOD, features_folder)


def trend_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals with 7- and 30-row moving averages per category choice and slice."""
    return trends.build_trend_lines(inputs.cells(Snapshot(spark, data_dir)))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap of each service category's daily volume by weekday, as z-scores."""
    daily_totals = build_mart(
        inputs.staged_requests(Snapshot(spark, data_dir)), "daily_total"
    )
    return trends.compute_weekday_profile(daily_totals).orderBy("map_index")


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tracts and all neighborhoods by volume for each category choice."""
    return maps.rank_areas(
        maps.compute_area_totals(inputs.cells(Snapshot(spark, data_dir)))
    )


def category_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the boundaries with requests and their area totals for each category choice."""
    snapshot = Snapshot(spark, data_dir)
    return maps.summarize_boundaries(
        maps.compute_area_totals(inputs.cells(snapshot)), snapshot.tracts
    )


def resolve_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each saved view's clicked map positions to tracts and neighborhoods."""
    snapshot = Snapshot(spark, data_dir)
    return _resolve_map_selections(snapshot, inputs.cells(snapshot))


def drilldown_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved view's trend, filtered to its selected tracts or their neighborhoods."""
    snapshot = Snapshot(spark, data_dir)
    cells = materialize(inputs.cells(snapshot))
    return selections.build_drilldown_trends(
        snapshot.table("map_selections"),
        _resolve_map_selections(snapshot, cells),
        cells,
    )


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tracts that have requests as numbered GeoJSON features, and read them back."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = Workspace.fresh(spark, "geojson").path("features")
    tracts_with_requests = snapshot.tracts.join(
        snapshot.warehouse.select(TRACT).distinct(), TRACT, "left_semi"
    )
    geojson.write_features(maps.assign_feature_ids(tracts_with_requests), output_dir)
    return geojson.read_features(spark, output_dir)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every saved view's datasets from the stored marts and return their row counts."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace.fresh(spark, "dashboard")
    warehouse = inputs.named(snapshot.warehouse, workspace, "warehouse")
    database = workspace.open_database()
    refresh_marts(
        spark, warehouse, database, snapshot.rules, ["daily_total", "daily_by_geo"]
    )
    saved_views = snapshot.table("map_selections")
    return refresh_dashboard(
        spark, database, snapshot.tracts, saved_views, workspace.path("dashboard")
    )


def slice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values for the pickers and chart lines, with the size of each list."""
    return build_picker_values(inputs.staged_requests(Snapshot(spark, data_dir)))


def month_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily volume by neighborhood, month of year and weekday, for seasonal staffing."""
    return trends.compute_month_weekday_means(inputs.cells(Snapshot(spark, data_dir)))


def daily_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily geographic counts to one column per service category."""
    return trends.pivot_categories(inputs.cells(Snapshot(spark, data_dir)))


def standardize_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tract's daily volume to z-scores so large and small tracts are comparable."""
    return trends.standardize_series(inputs.cells(Snapshot(spark, data_dir)))


def _build_choropleth(
    spark: SparkSession, data_dir: str, level: str, output_dir: str | None
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    totals = maps.compute_area_totals(inputs.cells(snapshot))
    features = maps.build_map_features(totals, snapshot.tracts, [level])
    output_dir = output_dir or Workspace.fresh(spark, "map").path("features")
    geojson.write_features(features, output_dir, CATEGORY)
    return maps.build_choropleth(totals, features, level).drop(maps.AREA_LEVEL)


def _resolve_map_selections(snapshot: Snapshot, cells: DataFrame) -> DataFrame:
    totals = maps.compute_area_totals(cells)
    features = maps.build_map_features(totals, snapshot.tracts.drop("the_geom"))
    return selections.resolve_selections(
        snapshot.table("map_selections"), features, totals
    )

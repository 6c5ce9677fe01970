"""Load audits and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.analytics.places import count_containing_tracts
from tractwise.functions import dates
from tractwise.functions.addresses import can_be_looked_up, normalize_address
from tractwise.functions.parsing import nan_to_null
from tractwise.operators.categories import CATEGORY_COLUMNS, OTHER, CategoryRules
from tractwise.operators.columns import create_local_dataframe, union_batches
from tractwise.operators.copies import fingerprint
from tractwise.operators.cursors import after_id, id_cursor, time_cursor
from tractwise.operators.geocoding import repair_coordinates
from tractwise.operators.polygons import PolygonIndex
from tractwise.schema import (
    AGENCY_CATEGORY,
    DATE,
    REQUEST_ID,
    MONTH,
    NEIGHBORHOOD,
    REQUESTED_AT,
    SERVICE_CATEGORY,
    TRACT,
)

_SECONDS_PER_DAY = 86_400


def get_load_status(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return one row with both cursors and the number of rows and requests pending sync."""
    max_synced_id = id_cursor(warehouse)
    return after_id(lake, max_synced_id).agg(
        F.lit(time_cursor(lake)).cast("string").alias("time_cursor"),
        F.lit(max_synced_id).cast("bigint").alias("id_cursor"),
        F.count("*").alias("pending_rows"),
        F.count_distinct(REQUEST_ID).alias("pending_requests"),
    )


def find_missed_by_cursor(
    fetched: DataFrame, lake: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Return fetched requests that are behind the time cursor and missing from both tables.

    ``lookback_days`` is the lookback window needed to ingest each request. It is null for requests
    without a timestamp, which no lookback can recover.
    """
    cursor = dates.timestamp_ntz_literal(time_cursor(lake))
    requests = fetched.groupBy(REQUEST_ID).agg(
        F.max(REQUESTED_AT).alias(REQUESTED_AT),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count("*").alias("records"),
    )
    requested_at = F.col(REQUESTED_AT)
    lookback_days = F.ceil(
        dates.seconds_between(requested_at, cursor) / _SECONDS_PER_DAY
    )
    return (
        requests.filter(
            cursor.isNotNull() & (requested_at.isNull() | (requested_at < cursor))
        )
        .join(
            lake.select(REQUEST_ID).union(warehouse.select(REQUEST_ID)).distinct(),
            REQUEST_ID,
            "left_anti",
        )
        .withColumn("lookback_days", lookback_days.cast("int"))
    )


def reconcile_lake_with_warehouse(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return lake requests with at least one version missing from the warehouse.

    ``finding`` is ``incomplete`` if the warehouse has other versions, ``pending`` if the next sync
    will load the request, or ``skipped`` if it is behind the id cursor and will never be synced.
    """
    max_synced_id = F.lit(id_cursor(warehouse)).cast("bigint")
    # Most warehouse history predates the lake, so this filter lets the scan skip it.
    overlapping = warehouse.filter(
        F.col(REQUEST_ID) >= lake.agg(F.min(REQUEST_ID)).first()[0]
    )

    def select_versions(df: DataFrame, in_lake: bool) -> DataFrame:
        return df.select(
            REQUEST_ID, fingerprint().alias("version"), F.lit(in_lake).alias("in_lake")
        )

    version_presence = (
        select_versions(lake, True)
        .union(select_versions(overlapping, False))
        .groupBy(REQUEST_ID, "version")
        .agg(
            F.bool_or("in_lake").alias("landed"),
            F.bool_or(~F.col("in_lake")).alias("stored"),
        )
    )
    version_counts = version_presence.groupBy(REQUEST_ID).agg(
        F.count_if("landed").alias("lake_versions"),
        F.count_if("stored").alias("warehouse_versions"),
        F.count_if(~F.col("stored")).alias("missing_versions"),
    )
    finding = (
        F.when(F.col("warehouse_versions") > 0, "incomplete")
        .when(F.col(REQUEST_ID) <= max_synced_id, "skipped")
        .otherwise("pending")
    )
    unsynced = version_counts.filter("missing_versions > 0")
    return unsynced.select(
        REQUEST_ID, finding.alias("finding"), *version_counts.columns[1:]
    )


def check_mart_additivity(staged: DataFrame) -> DataFrame:
    """Compare each date's distinct request count with the sums of both daily marts."""
    category_cols = [SERVICE_CATEGORY, AGENCY_CATEGORY]
    per_request = (
        staged.select(DATE, REQUEST_ID, *category_cols, TRACT, NEIGHBORHOOD)
        .distinct()
        # Rows are now unique per request and mart cell. The next two aggregations share a shuffle.
        .repartition(DATE, REQUEST_ID)
        .groupBy(DATE, REQUEST_ID, *category_cols)
        .agg(F.count("*").alias("cells"))
        .groupBy(DATE, REQUEST_ID)
        .agg(F.count("*").alias("total_cells"), F.sum("cells").alias("geo_cells"))
    )
    per_date = per_request.groupBy(DATE).agg(
        F.count("*").alias("requests"),
        F.sum("total_cells").alias("daily_total_sum"),
        F.sum("geo_cells").alias("daily_by_geo_sum"),
        F.count_if(F.col("geo_cells") > 1).alias("split_requests"),
    )
    return per_date.withColumn("additive", F.col("split_requests") == 0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and distinct counts per column, plus length and skew statistics for strings.

    The input is scanned once. Value counts are partially aggregated per column before the shuffle,
    and the profile is derived from those counts.
    """

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so they count as the same value.
        normalized = nan_to_null(df[name]) + 0.0 if dtype == "double" else df[name]
        return normalized.cast("string").alias(name)

    value, frequency = F.col("value"), F.col("count")
    profiles = (
        df.select(*(cast_to_string(*column) for column in df.dtypes))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(value == "", frequency)).alias("empty_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct(-frequency, value))
            ).alias("top_value"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
        )
    )
    schema = {"column_name": "string", "kind": "string"}
    column_types = create_local_dataframe(df.sparkSession, df.dtypes, schema)
    string_metrics = ("empty_count", "max_length", "top_value", "top_count")
    return (
        column_types.join(profiles, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "empty_count"])
        .withColumns(
            {
                name: F.when(F.col("kind") == "string", F.col(name))
                for name in string_metrics
            }
        )
        .drop("kind")
    )


def compute_location_coverage(
    requests: DataFrame, geocode_lookup: DataFrame, tract_index: PolygonIndex
) -> DataFrame:
    """Count all records and those inside a tract, by month, source and geocoding outcome."""
    lat = F.col("lat")
    outcome = (
        F.when(F.col("repaired"), "repaired")
        .when(lat.isNull(), "no_coordinates")
        .when(F.abs(lat) >= 1, "given")
        .when(can_be_looked_up(F.col("address")), "unresolved")
        .otherwise("skipped")
    )
    month = dates.month_end_date(dates.request_date(F.col(REQUESTED_AT)))
    point_counts = (
        repair_coordinates(requests, geocode_lookup)
        .groupBy(month.alias(MONTH), "source", outcome.alias("outcome"), "lat", "long")
        .agg(F.count("*").alias("records"))
    )
    return (
        count_containing_tracts(point_counts, tract_index)
        .groupBy(MONTH, "source", "outcome")
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.when(F.col("tracts") > 0, F.col("records")).otherwise(0)).alias(
                "in_tract"
            ),
        )
    )


def find_uncategorized_values(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the service and agency names categorized as ``other``, to help maintain the rules.

    ``likely_category`` is the category a name would match if case and whitespace were ignored.
    """
    exact_rules = CategoryRules(rules)
    normalized_rules = CategoryRules(
        rules.withColumn("match_text", normalize_address(F.col("match_text")))
    )

    def find_unmatched(source_col: str, category_col: str) -> DataFrame:
        counts = (
            exact_rules.apply(requests.select(REQUEST_ID, source_col).dropna())
            .filter(F.col(category_col) == OTHER)
            .groupBy(
                F.lit(source_col).alias("applies_to"), F.col(source_col).alias("value")
            )
            .agg(F.count_distinct(REQUEST_ID).alias("requests"))
        )
        recategorized = normalized_rules.apply(
            counts.withColumn(source_col, normalize_address(F.col("value")))
        )
        likely_category = F.nullif(F.col(category_col), F.lit(OTHER))
        return recategorized.select(
            *counts.columns, likely_category.alias("likely_category")
        )

    return union_batches(
        find_unmatched(*column_pair) for column_pair in CATEGORY_COLUMNS.items()
    )

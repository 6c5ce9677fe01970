"""The staging model and the three request count marts.

Distinct counts are not additive, because versions of the same request can fall into different
groups. Each mart is therefore aggregated from the staging model, never from another mart.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.concurrency import side_by_side
from tractwise.functions import dates
from tractwise.operators.categories import CategoryRules
from tractwise.operators.columns import conform_to_schema, partition_filter
from tractwise.schema import (
    AGENCY_CATEGORY,
    REQUEST_COUNT,
    DATE,
    REQUEST_ID,
    MONTH,
    NEIGHBORHOOD,
    REQUESTED_AT,
    SERVICE_CATEGORY,
    TRACT,
    TRACT_COLUMNS,
    UPDATED_AT,
    WEEK,
    WEEKDAY,
)
from tractwise.sources import catalog, lake
from tractwise.sources.database import Database
from tractwise.workspace import materialize

STAGING_VIEW = "stage_requests"
STAGED_COLUMNS = (
    *(
        REQUEST_ID,
        REQUESTED_AT,
        UPDATED_AT,
        DATE,
        WEEKDAY,
        WEEK,
        MONTH,
        SERVICE_CATEGORY,
        AGENCY_CATEGORY,
    ),
    *("status_description", "status_notes", "agency_responsible"),
    *("service_name", "service_subtype", "service_details"),
    *(
        "supervisor_district",
        "neighborhoods_sffind_boundaries",
        "police_district",
        "source",
    ),
    *(*TRACT_COLUMNS, "lat", "long"),
)

# Dimension columns of each mart, in output order. The count column follows them.
MARTS = {
    "daily_total": (DATE, SERVICE_CATEGORY, AGENCY_CATEGORY, WEEKDAY),
    "daily_by_geo": (
        DATE,
        TRACT,
        NEIGHBORHOOD,
        SERVICE_CATEGORY,
        WEEKDAY,
        AGENCY_CATEGORY,
    ),
    "weekly_by_geo": (WEEK, TRACT, NEIGHBORHOOD, SERVICE_CATEGORY, AGENCY_CATEGORY),
}


def add_calendar_columns(requests: DataFrame) -> DataFrame:
    """Add the date of ``requested_datetime``, its weekday, and the end of its week and month."""
    date = dates.request_date(F.col(REQUESTED_AT))
    return requests.withColumns(
        {
            DATE: date,
            WEEKDAY: dates.weekday_name(date),
            WEEK: dates.week_end_date(date),
            MONTH: dates.month_end_date(date),
        }
    )


def stage(
    warehouse: DataFrame, rules: CategoryRules, view: str | None = None
) -> DataFrame:
    """Build the staging model by adding calendar and category columns. Nothing is persisted.

    If ``view`` is given, the result is also registered as a temporary view for downstream models.
    """
    staged_df = rules.apply(add_calendar_columns(conform_to_schema(warehouse))).select(
        *STAGED_COLUMNS
    )
    if view is not None:
        staged_df.createOrReplaceTempView(view)
    return staged_df


def build_mart(staged_df: DataFrame, name: str) -> DataFrame:
    """Build the named mart with exact distinct request counts per group, including null groups."""
    dimensions = MARTS[name]
    group_keys = [column for column in dimensions if column != WEEKDAY]
    counts = staged_df.groupBy(*group_keys).agg(
        F.count_distinct(REQUEST_ID).alias(REQUEST_COUNT)
    )
    if WEEKDAY in dimensions:
        counts = counts.withColumn(WEEKDAY, dates.weekday_name(F.col(DATE)))
    return counts.select(*dimensions, REQUEST_COUNT)


def refresh_marts(
    spark: SparkSession,
    warehouse_table: str,
    database: str,
    rules: CategoryRules,
    names: Iterable[str] = tuple(MARTS),
    by_date: bool = False,
) -> dict[str, DataFrame]:
    """Rebuild the named marts (all by default) in ``database`` and return the written tables.

    With ``by_date``, tables are partitioned by date so :func:`update_mart` can overwrite
    individual partitions.
    """
    names = _validate_mart_names(names)
    staged_df = stage(catalog.open_table(spark, warehouse_table), rules, STAGING_VIEW)

    def write_mart(name: str) -> DataFrame:
        mart = build_mart(staged_df, name)
        table = f"{database}.{name}"
        date_col = MARTS[name][0]
        if by_date:
            return catalog.replace_table(
                _repartition_by_date(mart, date_col), table, partition_by=date_col
            )
        return catalog.replace_table(mart, table)

    return dict(
        zip(names, side_by_side(spark, (partial(write_mart, name) for name in names)))
    )


def publish_marts(
    warehouse: DataFrame,
    database: Database,
    rules: CategoryRules,
    names: Iterable[str] = tuple(MARTS),
) -> dict[str, int]:
    """Rebuild the named marts (all by default) in a relational database and return row counts.

    All marts are materialized before any table is replaced. Each table is replaced in its own
    transaction.
    """
    staged_df, names = stage(warehouse, rules), _validate_mart_names(names)
    tasks = (partial(materialize, build_mart(staged_df, name)) for name in names)
    materialized_marts = side_by_side(warehouse.sparkSession, tasks)
    return {
        name: database.replace(mart, name)
        for name, mart in zip(names, materialized_marts)
    }


def read_mart(spark: SparkSession, database: str | Database, name: str) -> DataFrame:
    """Read a mart from a Spark catalog database or a relational database."""
    if isinstance(database, Database):
        return database.scan(name, split_by=MARTS[name][0])
    return catalog.open_table(spark, f"{database}.{name}")


def update_mart(
    spark: SparkSession,
    warehouse_table: str,
    database: str,
    rules: CategoryRules,
    new_rows: DataFrame,
    name: str = "daily_by_geo",
) -> DataFrame:
    """Recompute only the date partitions affected by ``new_rows`` in a mart built ``by_date``.

    The warehouse must already contain the new rows. Counts are recomputed rather than incremented,
    so the update is idempotent and safe to retry after an interruption. Returns the full mart with
    a ``refreshed`` flag column.
    """
    table = f"{database}.{name}"
    date_col = MARTS[name][0]
    if not catalog.discover_table(spark, table) or catalog.partition_columns(
        spark, table
    ) != [date_col]:
        raise ValueError(
            f"{table} is not stored by date; rebuild it with by_date=True."
        )
    is_affected = partition_filter(date_col, add_calendar_columns(new_rows))
    staged_df = stage(catalog.open_table(spark, warehouse_table), rules).filter(
        is_affected
    )
    mart = build_mart(staged_df, name)
    table_path = catalog.get_table_location(spark, table)
    lake.replace_partitions(_repartition_by_date(mart, date_col), table_path, date_col)
    catalog.register_folder(spark, table, table_path, dict(mart.dtypes))
    return spark.table(table).select(*mart.columns, is_affected.alias("refreshed"))


def _validate_mart_names(names: Iterable[str]) -> list[str]:
    names = list(dict.fromkeys(names))
    if unknown := sorted(set(names) - set(MARTS)):
        raise ValueError(f"Unknown marts {unknown}; choose from {list(MARTS)}.")
    return names


def _repartition_by_date(mart: DataFrame, date_col: str) -> DataFrame:
    """Repartition to write one file per date using all cores.

    Files stay small because each date has at most one row per area and category.
    """
    return mart.repartition(mart.sparkSession.sparkContext.defaultParallelism, date_col)

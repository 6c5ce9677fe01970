"""Plans that import and export requests using Parquet batches, CSV, GeoJSON and a database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.dates import batch_name
from tractwise.operators.columns import conform_to_schema
from tractwise.operators.cursors import after_id
from tractwise.schema import BUSINESS_COLUMNS, BUSINESS_TYPES
from tractwise.sources import geojson, lake
from tractwise.sources.csv_files import (
    CsvExports,
    select_malformed_records,
    read_csv,
    select_valid_records,
    write_csv_batch,
)
from tractwise.sources.quarantine import quarantine
from tractwise.sources.snapshot import Snapshot
from tractwise.workspace import Workspace, materialize


def parquet_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake as timestamped batches, retry the latest, and summarize the stored batches."""
    lake_path = Workspace.fresh(spark, "batches").path("lake")
    batch_col = batch_name(F.col("landed_at")).alias(lake.BATCH_COLUMN)
    df = Snapshot(spark, data_dir).lake.select(*BUSINESS_COLUMNS, batch_col)
    lake.write_batches(df, lake_path)
    latest_batch = df.agg(F.max(lake.BATCH_COLUMN)).first()[0]
    lake.write_batches(df.filter(F.col(lake.BATCH_COLUMN) == latest_batch), lake_path)
    return lake.describe_batches(lake.read_batches(spark, lake_path, BUSINESS_TYPES))


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all CSV exports, parsing each by its own header, and quarantine malformed records."""
    exports = CsvExports(Snapshot(spark, data_dir).table("bucket_files"))
    entries_df = materialize(exports.entries())
    quarantine(
        select_malformed_records(entries_df),
        Workspace.fresh(spark, "csv_scan").path("quarantine"),
    )
    return select_valid_records(entries_df)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in the CSV exports from all of its values."""
    return CsvExports(Snapshot(spark, data_dir).table("bucket_files")).infer_types()


def csv_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as CSV to a directory named by the run timestamp and read it back."""
    prefix = Workspace.fresh(spark, "csv_export").path("exports")
    export_path = write_csv_batch(Snapshot(spark, data_dir).warehouse, prefix)
    return read_csv(spark, export_path, BUSINESS_TYPES)


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the GeoJSON files to one row per feature and report unreadable files by name."""
    collections_df = materialize(
        geojson.parse_feature_collections(
            Snapshot(spark, data_dir).table("bucket_files")
        )
    )
    quarantine(
        geojson.select_unreadable_collections(collections_df),
        Workspace.fresh(spark, "maps").path("unreadable"),
    )
    return geojson.flatten_features(collections_df)

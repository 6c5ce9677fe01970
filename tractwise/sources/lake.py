"""Parquet datasets partitioned by batch name, with one subfolder per batch.

A batch is written to a staging location and then moved into place. Reusing a name overwrites only
that batch. Object stores move files one at a time, so a marker file flags the batch as uncommitted
during the write, and readers skip the batch until the marker is removed.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.operators.columns import conform_to_schema, create_local_dataframe
from tractwise.schema import REQUEST_ID, LAKE_TYPES, REQUESTED_AT, to_ddl
from tractwise.sources import files

BATCH_COLUMN = "batch_name"
_BATCH_NAME_FORMAT = "%Y-%m-%d_%H-%M-%S"
_UNCOMMITTED_PREFIX = ".unfinished-"
_RECURSIVE_PARQUET_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.parquet",
}


def get_current_run_time() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to the second."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def format_batch_name(run_time: datetime) -> str:
    """Format a run time as a batch name."""
    return run_time.strftime(_BATCH_NAME_FORMAT)


def parse_batch_name(name: str) -> datetime:
    """Parse the run time from a batch name."""
    return datetime.strptime(name, _BATCH_NAME_FORMAT)


def is_run_name(name: str) -> bool:
    """Return whether a batch is named after a run time, unlike streaming batches."""
    return name[:1].isdigit()


def get_batch_path(folder: str, name: str) -> str:
    """Return the partition path of the named batch."""
    return f"{folder}/{BATCH_COLUMN}={name}"


def replace_partitions(rows: DataFrame, folder: str, column: str) -> None:
    """Overwrite the ``column`` partitions present in ``rows``, leaving the others unchanged."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy=column)


def write_batch(rows: DataFrame, folder: str, name: str) -> None:
    """Write the rows as one atomically committed batch. Empty input creates no batch."""
    with files.marker(rows.sparkSession, f"{folder}/{_UNCOMMITTED_PREFIX}{name}"):
        replace_partitions(
            rows.withColumn(BATCH_COLUMN, F.lit(name)), folder, BATCH_COLUMN
        )


def list_uncommitted_batches(spark: SparkSession, folder: str) -> list[str]:
    """List the batches whose write is in progress or was interrupted."""
    return files.list_name_suffixes(spark, folder, _UNCOMMITTED_PREFIX)


def list_committed_batches(spark: SparkSession, folder: str) -> list[str]:
    """List the committed batches, sorted by name."""
    names = files.list_name_suffixes(spark, folder, f"{BATCH_COLUMN}=")
    uncommitted = list_uncommitted_batches(spark, folder)
    return [name for name in names if name not in uncommitted]


def has_batch(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named batch exists and is committed."""
    batch_exists = files.exists(spark, get_batch_path(folder, name))
    return batch_exists and name not in list_uncommitted_batches(spark, folder)


def write_batches(rows: DataFrame, folder: str) -> None:
    """Bulk-write rows partitioned by their ``batch_name``. If interrupted, retry the whole call.

    Large batches are split across multiple tasks.
    """
    replace_partitions(rows.hint("rebalance", BATCH_COLUMN), folder, BATCH_COLUMN)


def read_batches(
    spark: SparkSession, folder: str, types: Mapping[str, str] = LAKE_TYPES
) -> DataFrame:
    """Read all committed rows with their ``batch_name``. A missing folder yields no rows.

    Files outside any batch, such as those written by another tool, are included with an empty name.
    """
    if not files.exists(spark, folder):
        return create_local_dataframe(spark, [], {**types, BATCH_COLUMN: "string"})
    uncommitted = list_uncommitted_batches(spark, folder)
    df = spark.read.schema(to_ddl(types)).parquet(folder, **_RECURSIVE_PARQUET_OPTIONS)
    batch_name = F.regexp_extract(
        "_metadata.file_path", f"/{BATCH_COLUMN}=([^/]*)/[^/]*$", 1
    )
    committed_df = df.withColumn(BATCH_COLUMN, batch_name).filter(
        ~F.col(BATCH_COLUMN).isin(uncommitted)
    )
    return conform_to_schema(committed_df, {**types, BATCH_COLUMN: "string"})


def count_batch_rows(spark: SparkSession, folder: str, name: str) -> int:
    """Return the row count of the named batch, or 0 if it does not exist."""
    location = get_batch_path(folder, name)
    if not files.exists(spark, location):
        return 0
    return spark.read.schema(StructType()).parquet(location).count()


def scan_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """Recursively read all ``.parquet`` files under a prefix, merging their schemas.

    Columns are aligned by name and are null for rows from files that lack them. If there are no
    Parquet files, the result has no rows or columns.
    """
    try:
        df = spark.read.parquet(prefix, mergeSchema=True, **_RECURSIVE_PARQUET_OPTIONS)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.range(0).select()
    return conform_to_schema(df, dict(df.dtypes))


def describe_batches(rows: DataFrame) -> DataFrame:
    """Summarize the row and request counts, ID range and latest request time of each batch."""
    return rows.groupBy(BATCH_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(REQUEST_ID).alias("requests"),
        F.min(REQUEST_ID).alias("min_id"),
        F.max(REQUEST_ID).alias("max_id"),
        F.max(REQUESTED_AT).alias("latest_requested"),
    )

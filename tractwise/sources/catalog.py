"""Register Parquet directories as catalog tables.

The files are the source of truth and all tables are external: registration never modifies data,
and a session-scoped catalog can rediscover the tables from their directories.
"""

import json
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tractwise.schema import to_ddl, quoted
from tractwise.sources import files
from tractwise.sources.lake import BATCH_COLUMN, list_uncommitted_batches, write_batch

UNLISTED_MARKER = "@"
# Metadata file that commits a table version. It stores the schema and the partition column.
_LAYOUT = "_LAYOUT"


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's registered location, or else its default path under the database."""
    if spark.catalog.tableExists(table):
        return files.qualify_path(spark, _describe_table(spark, table)["location"])
    return _default_location(spark, table)


def register_folder(
    spark: SparkSession, table: str, folder: str, types: Mapping[str, str] | None = None
) -> None:
    """Create an external table over ``folder``, or refresh it with new files and columns.

    The schema is ``types`` if given, and is otherwise inferred from the files. Subdirectories named
    ``column=value`` become partitions, except for uncommitted batches. Any other directory layout
    is read recursively. An empty directory is assumed to be partitioned by batch.
    """
    folder = files.qualify_path(spark, folder)
    entries = files.list_data_entries(spark, folder)
    partition = _infer_partition_column(entries)
    if types is None:
        reader = spark.read.options(**_scan_options(partition))
        types = dict(reader.parquet(folder, mergeSchema=True).dtypes)
    elif partition is not None and partition not in types:
        types = {**types, partition: "string"}

    if spark.catalog.tableExists(table):
        _add_missing_columns(spark, table, folder, types)
    else:
        _create_table(spark, table, folder, types, partition)
    if registered_partition_columns := partition_columns(spark, table):
        if entries and registered_partition_columns != [partition]:
            raise ValueError(f"{folder} has data outside the partitions of {table}.")
        _sync_partitions(spark, table, folder)
    spark.catalog.refreshTable(table)


def discover_table(spark: SparkSession, table: str) -> bool:
    """Return whether the table exists, first registering any unregistered data or newer version."""
    latest_version = _find_latest_version(spark, table)
    if latest_version is not None and latest_version != get_table_location(
        spark, table
    ):
        _switch_table_version(spark, table, latest_version)
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
        return True
    folder = _default_location(spark, table)
    if not files.list_data_entries(spark, folder):
        return False
    register_folder(spark, table, folder)
    return True


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the table's current rows, raising an error if it does not exist."""
    discover_table(spark, table)
    return spark.table(table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the partition columns of a registered table."""
    return _describe_table(spark, table).get("partition_columns", [])


def replace_table(
    df: DataFrame, table: str, partition_by: str | None = None
) -> DataFrame:
    """Create or replace the table with ``df`` and return the rows read back from storage.

    The data is written to a new directory under ``<table>.versions``, and the table switches to it
    only after it is committed. Until then, or if the write fails, readers see the previous version.
    Older versions are left to expire. Columns prefixed with ``UNLISTED_MARKER`` are written and
    returned but excluded from the table schema.
    """
    spark = df.sparkSession
    versions_path = _versions_location(df.sparkSession, table)
    version_number = (
        int(max(files.list_data_entries(spark, versions_path), default=0)) + 1
    )
    folder = f"{versions_path}/{version_number:08d}"
    df.write.parquet(folder, partitionBy=partition_by)
    metadata = {"types": dict(df.dtypes), "partition": partition_by}
    files.write_text_atomic(spark, f"{folder}/{_LAYOUT}", json.dumps(metadata))
    _switch_table_version(spark, table, folder)
    return spark.read.schema(df.schema).parquet(folder).select(*map(quoted, df.columns))


def append_batch(df: DataFrame, table: str, batch: str) -> None:
    """Append ``df`` as one atomic batch, creating the table if it does not exist.

    An existing table without a batch column is appended to in its own format, with only that
    format's guarantees.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(table)
        and BATCH_COLUMN not in spark.table(table).columns
    ):
        df.select(*spark.table(table).columns).write.insertInto(table)
        return
    folder = get_table_location(spark, table)
    write_batch(df, folder, batch)
    register_folder(spark, table, folder, dict(df.dtypes))


def _default_location(spark: SparkSession, table: str) -> str:
    database, _, name = table.rpartition(".")
    database_info = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    )
    return f"{unquote(database_info.locationUri)}/{name}"


def _versions_location(spark: SparkSession, table: str) -> str:
    return files.qualify_path(spark, f"{_default_location(spark, table)}.versions")


def _find_latest_version(spark: SparkSession, table: str) -> str | None:
    versions_path = _versions_location(spark, table)
    folders = (
        f"{versions_path}/{name}"
        for name in reversed(files.list_data_entries(spark, versions_path))
    )
    return next(
        (folder for folder in folders if files.exists(spark, f"{folder}/{_LAYOUT}")),
        None,
    )


def _switch_table_version(spark: SparkSession, table: str, version: str) -> None:
    """Point the table at a version, atomically if unpartitioned and the schema is unchanged."""
    metadata = json.loads(files.read_text(spark, f"{version}/{_LAYOUT}"))
    types = {
        name: dtype
        for name, dtype in metadata["types"].items()
        if not name.startswith(UNLISTED_MARKER)
    }
    sql_args = {"table": table, "folder": version}
    if spark.catalog.tableExists(table):
        details = _describe_table(spark, table)
        if details["type"] != "EXTERNAL":
            raise ValueError(
                f"{table} belongs to the catalog, which would delete its files."
            )
        is_unpartitioned = not (
            metadata["partition"] or details.get("partition_columns")
        )
        if is_unpartitioned and spark.table(table).dtypes == list(types.items()):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder", args=sql_args
            )
            return
        spark.sql("DROP TABLE IDENTIFIER(:table)", args=sql_args)
    _create_table(spark, table, version, types, metadata["partition"])
    if metadata["partition"]:
        _sync_partitions(spark, table, version)


def _scan_options(partition: str | None) -> dict[str, str]:
    return {
        "pathGlobFilter": "*.parquet",
        "recursiveFileLookup": str(partition is None),
    }


def _create_table(
    spark: SparkSession,
    table: str,
    folder: str,
    types: Mapping[str, str],
    partition: str | None,
) -> None:
    options = ", ".join(
        f"{key} '{value}'" for key, value in _scan_options(partition).items()
    )
    partition_clause = f"PARTITIONED BY ({quoted(partition)})" if partition else ""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({to_ddl(types)}) USING parquet "
        f"OPTIONS ({options}) {partition_clause} LOCATION :folder",
        args={"table": table, "folder": folder},
    )


def _describe_table(spark: SparkSession, table: str) -> dict:
    details_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args={"table": table}
    )
    return json.loads(details_df.collect()[0][0])


def _infer_partition_column(entries: list[str]) -> str | None:
    columns = {name.partition("=")[0] if "=" in name else None for name in entries} or {
        BATCH_COLUMN
    }
    return columns.pop() if len(columns) == 1 else None


def _add_missing_columns(
    spark: SparkSession, table: str, folder: str, types: Mapping[str, str]
) -> None:
    if (registered_location := get_table_location(spark, table)) != folder:
        raise ValueError(f"{table} is already the name of {registered_location}.")
    existing_columns = spark.table(table).columns
    if missing_columns := {
        column: dtype
        for column, dtype in types.items()
        if column not in existing_columns
    }:
        statement = (
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({to_ddl(missing_columns)})"
        )
        spark.sql(statement, args={"table": table})


def _sync_partitions(spark: SparkSession, table: str, folder: str) -> None:
    spark.catalog.recoverPartitions(table)
    for batch in list_uncommitted_batches(spark, folder):
        statement = f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS PARTITION ({BATCH_COLUMN} = :batch)"
        spark.sql(statement, args={"table": table, "batch": batch})

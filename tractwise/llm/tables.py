"""Helpers to checkpoint intermediate tables in the shared folder and join results to documents."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.sources.files import scratch_folder
from tractwise.workspace import get_shared_folder

# A table is broadcast only if its total size, serialized as JSON, is within this limit.
MAX_BROADCAST_BYTES = 32 << 20
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointStore:
    """Checkpoints DataFrames to one folder, which truncates lineage and survives executor loss."""

    def __init__(self, folder: str):
        self.folder = folder

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to a new Parquet table, clean up its shuffle files and read the table back."""
        spark = df.sparkSession
        path = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            writer = df.write.option("parquet.page.size.row.check.min", 1)
            writer.parquet(path, partitionBy=list(partition_by))
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)


def create_persistent_store(spark: SparkSession) -> CheckpointStore:
    """Create a store for tables that a result still reads after its operator has returned."""
    return CheckpointStore(
        f"{get_shared_folder(spark)}/tractwise_corpus_{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def temporary(spark: SparkSession) -> Iterator[CheckpointStore]:
    """Yield a temporary store whose tables are deleted when the context exits."""
    with scratch_folder(
        spark, f"{get_shared_folder(spark)}/tractwise_corpus_work"
    ) as folder:
        yield CheckpointStore(folder)


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify documents even with null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def broadcast_if_small(checkpointed_df: DataFrame) -> DataFrame:
    """Measure a checkpointed table and hint a broadcast join if small, or else a sort-merge join."""
    size_bytes = (
        checkpointed_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return checkpointed_df.hint(
        "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge"
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    name = "_found"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def join_to_documents(
    docs: DataFrame, results_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join a checkpointed table with one row per ``DOCUMENT_KEY`` to ``docs`` as the struct ``name``."""
    nested_df = broadcast_if_small(results_df).select(F.struct("*").alias(name))
    join_conditions = [
        key.eqNullSafe(F.col(name)[field])
        for key, field in zip(document_key_columns(), DOCUMENT_KEY)
    ]
    return docs.join(nested_df, join_conditions, how)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column. The struct is evaluated only once."""
    temp_col = unused_column_name(df)
    nested_df = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field]
        for field in nested_df.schema[temp_col].dataType.names
    }
    return nested_df.withColumns(fields).drop(temp_col)

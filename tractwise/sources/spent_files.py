"""Track fully processed feed files in a manifest so that incremental loads can skip them.

A file is fully processed (*spent*) at a time cursor if it has no records at or after that cursor
and its rejects have been handled. It is skipped for every later cursor, but read again for an
earlier one. The manifest is only an optimization: without it, a load reads every file and writes
the same rows.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.columns import create_local_dataframe
from tractwise.sources import files, lake
from tractwise.sources.feed import read_entries, scan_entries
from tractwise.workspace import materialize

# Size and modification time are part of the key, so an overwritten file is treated as new.
_FILE_METADATA_TYPES = {"path": "string", "bytes": "bigint", "modified": "bigint"}
_PROCESSED_FILE_TYPES = {
    **_FILE_METADATA_TYPES,
    "spent_at": "string",
    "rejects": "bigint",
}


@contextmanager
def unspent_entries(
    spark: SparkSession,
    location: str,
    cursor: str | None,
    notes: str,
    all_rejects: bool = False,
) -> Iterator[DataFrame]:
    """Yield ``read_entries`` output, skipping files marked as processed in the ``notes`` manifest.

    The ``with`` block must handle the rejects; the manifest is updated only if it succeeds. With
    ``all_rejects``, files that contain rejects are never skipped. One row per file to read is
    collected to the driver.
    """
    if cursor is None or not files.list_data_entries(spark, location):
        yield read_entries(spark, location, cursor)
        return
    processed_files = lake.read_batches(spark, notes, _PROCESSED_FILE_TYPES).filter(
        F.col("spent_at") <= cursor
    )
    if all_rejects:
        processed_files = processed_files.filter("rejects = 0")
    pending_files = (
        _list_files(spark, location)
        .join(processed_files, list(_FILE_METADATA_TYPES), "left_anti")
        .collect()
    )
    entries = materialize(
        scan_entries(spark, location, cursor)
        .withColumn("path", F.col("_metadata.file_path"))
        .filter(F.col("path").isin([file.path for file in pending_files]))
    )
    yield entries.drop("path")

    counts = entries.groupBy("path", F.col("reason").isNull()).count().collect()
    paths_with_valid_rows = {path for path, is_valid, _ in counts if is_valid}
    reject_counts = {path: count for path, is_valid, count in counts if not is_valid}
    if newly_processed := [
        file for file in pending_files if file.path not in paths_with_valid_rows
    ]:
        manifest_rows = [
            (*file, cursor, reject_counts.get(file.path, 0)) for file in newly_processed
        ]
        lake.write_batch(
            create_local_dataframe(spark, manifest_rows, _PROCESSED_FILE_TYPES),
            notes,
            uuid.uuid4().hex,
        )


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    modified_millis = F.unix_millis("modificationTime")
    return files_df.select("_metadata.file_path", "length", modified_millis).toDF(
        *_FILE_METADATA_TYPES
    )

"""File utilities and whole-file readers for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's subfolders and Parquet files, excluding hidden ones."""
    return [
        name
        for name, status in _list_directory(spark, folder).items()
        if not name.startswith(("_", "."))
        and (name.endswith(".parquet") or status.isDirectory())
    ]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file in a single file system operation."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.rename(path, _resolve_hadoop_path(spark, new_location)[1]):
        raise OSError(f"Could not rename {location} to {new_location}.")


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{location}.draft")
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(text.encode())
    rename(spark, f"{location}.draft", location)


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def marker(spark: SparkSession, location: str) -> Iterator[None]:
    """Create an empty marker file, and delete it only if the ``with`` block succeeds."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, True).close()
    yield
    file_system.delete(path, False)


def list_name_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in a folder that start with ``prefix``, with the prefix removed."""
    return [
        name[len(prefix) :]
        for name in _list_directory(spark, folder)
        if name.startswith(prefix)
    ]


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary folder path, deleted only if the ``with`` block succeeds."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    yield folder
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path (absolute, with scheme), which is unambiguous everywhere."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two locations are equal or one is nested inside the other."""
    outer, inner = sorted(
        f"{qualify_path(spark, location).rstrip('/')}/" for location in (first, second)
    )
    return inner.startswith(outer)


def read_text_files(spark: SparkSession, prefix: str, suffix: str) -> DataFrame:
    """Read ``file_name`` and UTF-8 ``content`` of files under a prefix that end in ``suffix``."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        prefix, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    return files_df.select(
        F.col("path").alias("file_name"), F.col("content").cast("string")
    )


def _list_directory(spark: SparkSession, folder: str) -> dict[str, JavaObject]:
    """Return the status of each direct child, sorted by name. Empty if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return {}
    status_by_name = {
        status.getPath().getName(): status for status in file_system.listStatus(path)
    }
    return dict(sorted(status_by_name.items()))


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

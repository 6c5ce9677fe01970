"""Shared storage for checkpoints and job output.

Everything is stored under the folder set in ``spark.checkpoint.dir``, which all executors can
access, so intermediate results survive the loss of an executor.
"""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors reach."
            )
        folder = tempfile.mkdtemp(prefix="tractwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Workspace:
    """A root folder for files, paired with a catalog database for tables."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """Return an empty, uniquely named workspace in the shared folder."""
        name = f"tractwise_{label}_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{get_shared_folder(spark)}/{name}", name)

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join((self.root, *parts))

    def open_database(self) -> str:
        """Create the database if it does not exist and return its name."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            args={"name": self.database, "folder": self.path("tables")},
        )
        return self.database

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace's database."""
        return f"{self.open_database()}.{name}"

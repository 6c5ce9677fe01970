"""Build a SparkSession tuned for these jobs.

The settings do not affect results: every job also runs in a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Fixed overhead dominates in local mode on small tables. Without Hadoop's native library, each
# checksum file and each streaming checkpoint log rename spawns a shell command. Every task also
# zeroes a large memory page, and every stream recompiles its code for its own class loader.
LOCAL_SPARK_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the configured cluster, or locally on ``local_cores`` cores."""
    conf = dict(SPARK_CONF)
    if local_cores is not None:
        conf |= LOCAL_SPARK_CONF
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf.update(conf_overrides or {})
    return SparkSession.builder.appName("tractwise").config(map=conf).getOrCreate()

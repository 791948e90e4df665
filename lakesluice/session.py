"""Spark sessions tuned for landing jobs. The library gives the same results in any session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# A task usually writes to one or two output partitions, so concurrent writers avoid a sort.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
# Parquet files have no min/max statistics for Spark's default timestamp type (INT96).
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_DEFAULT_SETTINGS = {
    **WRITE_SETTINGS,
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # One session runs many different jobs, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Local files are cheap to open, so even small inputs benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Without Hadoop's native library, each checksum file and checkpoint rename forks a process.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def get_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master and resources set by ``spark-submit``."""
    return SparkSession.builder.config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for development and tests."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_cluster_session({**_LOCAL_SETTINGS, **parallelism, **(settings or {})})


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` on the same SparkContext, applying ``settings`` to the clone only."""
    new_session = spark.newSession()
    inherited = {
        k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }
    for key, value in {**inherited, **settings}.items():
        new_session.conf.set(key, value)
    return new_session


def with_session_setting(df: DataFrame, key: str, value: str) -> DataFrame:
    """Bind a batch or streaming DataFrame to a session with the given setting.

    The caller's session is not modified.
    """
    spark = df.sparkSession
    if spark.conf.get(key) == value:
        return df
    view_name = f"lakesluice_{uuid.uuid4().hex}"
    # Without the no-op filter, dropping the view would also uncache ``df``.
    df.filter("true").createGlobalTempView(view_name)
    try:
        global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, {key: value}).table(f"{global_temp_db}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)

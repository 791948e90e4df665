"""Intermediate tables in the cluster's shared storage, where they survive executor loss."""

from pyspark.sql import DataFrame

from lakesluice.storage import materialize, new_work_dir, generate_unique_name

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new table under ``base_dir`` (persistent by default) and read it back.

    Aggregates are materialised before being joined back on a potentially skewed key. Their size is
    then known, so Spark broadcasts them if they are small and can otherwise split the skewed key.

    The shuffle files are not needed once the table is written, so eager cleanup is enabled instead
    of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = (
        f"{base_dir}/{generate_unique_name()}"
        if base_dir
        else new_work_dir(spark, "corpus")
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)

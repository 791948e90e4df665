"""Copy landed rows to a new dataset with another format or partitioning, keeping the source."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesluice.functions.times import utc_date
from lakesluice.operators.folders import (
    DATE_PARTITION_COLUMNS,
    rebalance_by_partition,
    with_date_partitions,
)
from lakesluice.sinks.dataset import Dataset, write_dataset


def convert_format(
    spark: SparkSession, source: Dataset, path: str, file_format: str
) -> Dataset:
    """Write ``source`` in another format with the same partitioning, without a shuffle.

    The copy uses plain partition directories, so this also converts a dataset with a commit log
    into one that can be compacted and backfilled.
    """
    target = replace(source, path=path, file_format=file_format, batch_folders=False)
    target.append(source.read(spark))
    return target


def write_by_event_date(
    df: DataFrame, event_time: Column, fallback_date: Column, path: str
) -> Dataset:
    """Write rows unchanged as Parquet, partitioned by UTC event date (``fallback_date`` if null)."""
    dated_df = df.withColumn("_date", F.coalesce(utc_date(event_time), fallback_date))
    partitioned_df = with_date_partitions(dated_df, "_date").drop("_date")
    return write_dataset(
        rebalance_by_partition(partitioned_df, DATE_PARTITION_COLUMNS), path
    )

"""File statistics for DataFrames read directly from a dataset. No data columns are decoded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.operators.folders import DATE_PARTITION_COLUMNS


def describe_files(
    df: DataFrame, partition_columns: Sequence[str] = DATE_PARTITION_COLUMNS
) -> DataFrame:
    """Return the ``row_count`` and ``file_size`` of each non-empty data file."""
    metadata_columns = ["_metadata.file_path", "_metadata.file_size"]
    return df.groupBy(*partition_columns, *metadata_columns).agg(
        F.count("*").alias("row_count")
    )


def describe_folders(
    df: DataFrame, partition_columns: Sequence[str] = DATE_PARTITION_COLUMNS
) -> DataFrame:
    """Return row, file and byte counts for each partition."""
    return (
        describe_files(df, partition_columns)
        .groupBy(*partition_columns)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("file_bytes"),
            F.max("row_count").alias("largest_file_rows"),
        )
    )

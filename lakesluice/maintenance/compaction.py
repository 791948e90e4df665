"""Compact the many small files produced by short buffer intervals into fewer, larger files."""

import math
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakesluice.maintenance.rewrite import (
    RewriteConflict,
    recover_rewrites,
    replace_partitions,
)
from lakesluice.reports.files import describe_folders
from lakesluice.sinks.dataset import Dataset, PartitionValues

# Tasks distribute rows independently, so file sizes vary slightly. Leave headroom below the limit.
_TARGET_FILL_RATIO = 0.95


def compact(
    spark: SparkSession,
    dataset: Dataset,
    max_rows_per_file: int,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Compact partitions dated ``first`` through ``last`` that have too many or oversized files.

    Layout, schema and compression are preserved. The new files are committed only if every
    partition's row count is unchanged. An interrupted compaction is safe to rerun. Choose dates
    that the landing job is no longer writing to.

    Returns each partition in range with its old and new file counts and its largest file's rows.
    """
    recover_rewrites(spark, dataset)
    paths = dataset.folders_between(spark, first, last)
    stats_before = _collect_partition_stats(
        dataset, dataset.read_folders(spark, paths.values())
    )
    target_file_counts, stats_after = {}, {}
    for partition, stats in stats_before.items():
        num_files = _target_file_count(stats.row_count, max_rows_per_file)
        if stats.files > num_files or stats.largest_file_rows > max_rows_per_file:
            target_file_counts[partition] = num_files

    if paths_to_compact := [paths[partition] for partition in target_file_counts]:
        with replace_partitions(spark, dataset, paths_to_compact) as staged:
            repartitioned_df = _deal_to_files(
                dataset.read_folders(spark, paths_to_compact),
                dataset,
                target_file_counts,
            )
            staged.append(repartitioned_df, max_rows_per_file=max_rows_per_file)
            stats_after = _collect_partition_stats(staged, staged.read(spark))
            expected_counts = {
                partition: stats_before[partition].row_count
                for partition in target_file_counts
            }
            if {
                partition: stats.row_count for partition, stats in stats_after.items()
            } != expected_counts:
                raise RewriteConflict(
                    "the compacted files do not hold the rows that were counted"
                )

    report = [
        (
            *partition,
            stats_before[partition].files,
            current.files,
            current.largest_file_rows,
        )
        for partition, current in (stats_before | stats_after).items()
    ]
    count_columns = ["files_before", "files_after", "largest_file_rows"]
    return _create_partitions_df(spark, dataset.folders, count_columns, report)


def _collect_partition_stats(
    dataset: Dataset, df: DataFrame
) -> dict[PartitionValues, Row]:
    """Collect one small row per partition, similar in size to the listing the renames need."""
    stats = describe_folders(df, dataset.folders).collect()
    return {tuple(row[name] for name in dataset.folders): row for row in stats}


def _target_file_count(row_count: int, max_rows: int) -> int:
    return (
        1
        if row_count <= max_rows
        else math.ceil(row_count / (max_rows * _TARGET_FILL_RATIO))
    )


def _deal_to_files(
    df: DataFrame, dataset: Dataset, target_file_counts: dict[PartitionValues, int]
) -> DataFrame:
    """Repartition by target file, so that multiple tasks write a large partition in parallel.

    Rows are assigned round-robin to their partition's files, so duplicates do not cause skew. The
    assignment depends on a row's position in the scanned files, which is stable across task retries.
    """
    spark = df.sparkSession
    entries = []
    total_files = 0
    for partition, num_files in target_file_counts.items():
        entries.append((*partition, total_files, num_files))
        total_files += num_files
    plan_key_columns = [f"_{name}" for name in dataset.folders]
    plan_df = _create_partitions_df(
        spark, plan_key_columns, ["_first_file", "_files"], entries
    )

    row_position = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    join_condition = F.array(*dataset.folders) == F.array(*plan_key_columns)
    file_index = F.col("_first_file") + F.pmod("_turn", "_files")
    num_tasks = min(total_files, int(spark.conf.get("spark.sql.shuffle.partitions")))
    task_id = F.floor(file_index * num_tasks / total_files).cast("int")
    return (
        df.withColumn("_turn", row_position)
        .join(plan_df, join_condition)
        .repartitionById(num_tasks, task_id)
    )


def _create_partitions_df(
    spark: SparkSession,
    folders: Sequence[str],
    counts: Sequence[str],
    entries: list[tuple],
) -> DataFrame:
    """Create one row per partition. Spark knows the size, so joins broadcast it only if small."""
    schema = pa.schema(
        dict.fromkeys(folders, pa.string()) | dict.fromkeys(counts, pa.int64())
    )
    rows = [dict(zip(schema.names, entry)) for entry in entries]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))

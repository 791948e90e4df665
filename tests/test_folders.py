"""Tests for deriving partition columns from write times and timestamps, and for repartitioning."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakesluice import JobRefused
from lakesluice.functions.times import ISO_FORMAT, TimestampFormat
from lakesluice.operators.folders import (
    DATE_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    repartition_round_robin,
    with_date_partitions,
    with_timestamp_parts,
    with_write_date,
)
from tests.support import collect_sorted_values


@pytest.mark.parametrize(
    ("clock", "folders"),
    [
        ("2024-03-05T23:59:59.999999Z", ("2024", "03", "05")),
        ("2024-12-31T16:00:00-08:00", ("2025", "01", "01")),
        ("1969-12-31T23:59:59.5Z", ("1969", "12", "31")),
    ],
)
def test_write_date_uses_utc(spark, clock, folders):
    dated_df = with_write_date(spark.range(1), datetime.fromisoformat(clock))
    assert collect_sorted_values(dated_df, *DATE_PARTITION_COLUMNS) == [folders]


def test_write_date_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        with_write_date(spark.range(1), datetime(2024, 3, 5))


def test_rejects_partition_column_name_collision(spark):
    with pytest.raises(JobRefused, match="partition_clash"):
        with_write_date(spark.range(1).toDF("MONTH"))


def test_date_partitions_use_utc_for_timestamp_and_local_date_for_ntz(spark):
    timestamps_df = spark.range(1).selectExpr(
        "TIMESTAMP '2024-03-01 00:30:00Z' AS instant",
        "TIMESTAMP_NTZ '2024-03-01 23:30' AS local",
    )
    for column in timestamps_df.columns:
        assert collect_sorted_values(
            with_date_partitions(timestamps_df, column), *DATE_PARTITION_COLUMNS
        ) == [("2024", "03", "01")]


def test_timestamp_parts_with_custom_formats(spark):
    formats = [
        ISO_FORMAT,
        TimestampFormat("date", "yyyy-MM-dd"),
        TimestampFormat("spoken", "d MMM yyyy 'Zulu' H"),
    ]
    cases = {
        "2024-03-05T23:30:00-08:00": ("iso", "2024", "03", "06", "07"),
        "0099-01-01T00:00:00Z": ("iso", "0099", "01", "01", "00"),
        "9999-12-31T23:00:00-08:00": ("iso", "10000", "01", "01", "07"),
        "2024-02-29": ("date", "2024", "02", "29", "00"),
        "5 MAR 2024 zulu 7": ("spoken", "2024", "03", "05", "07"),
    }
    invalid_timestamps = [
        "2024-02-30",
        "2024-3-5",
        "x",
        "2024-03-05T24:00:00Z",
        "2024-03-05T23:59:60Z",
    ]
    cases |= dict.fromkeys(
        [*invalid_timestamps, "2024-03-05T00:00:00+99:00"], (None,) * 5
    )
    input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))

    parts_df = with_timestamp_parts(input_df, F.col("text"), formats)

    assert {
        row[0]: row[1:]
        for row in collect_sorted_values(
            parts_df, "text", "layout", *HOUR_PARTITION_COLUMNS
        )
    } == cases


def test_round_robin_distributes_identical_rows_evenly(spark):
    duplicates_df = spark.range(1000, numPartitions=1).select(
        F.lit("same").alias("value")
    )
    partition_counts_df = (
        repartition_round_robin(duplicates_df, 10)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert collect_sorted_values(partition_counts_df, "count") == [100] * 10
    assert repartition_round_robin(duplicates_df, None) is duplicates_df

"""Tests for dataset file contents and read behavior."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakesluice import CSV, JSON, PARQUET, Conversion, Dataset, JobRefused
from lakesluice.operators.folders import with_date_partitions, with_write_date
from lakesluice.sinks.dataset import write_dataset
from tests.support import (
    assert_rows_equal,
    parse_utc,
    crash_after_moves,
    list_data_files,
    read_dataset_text,
    make_record,
    collect_rows,
    collect_sorted_values,
)

_DAYS = ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-03", "2024-01-04"]


def make_dated_df(spark, **columns):
    table = pa.table(columns)
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return with_write_date(df.coalesce(1), parse_utc("2024-03-05"))


def test_csv_files(spark, out):
    write_dataset(
        make_dated_df(spark, a=[None, "", ' x,"y"\\ '], n=[None, 1, 2]), out, CSV
    )
    assert read_dataset_text(out) == ',\n"",1\n" x,""y""\\ ",2\n'


def test_json_files(spark, out):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 6)
    df = make_dated_df(
        spark,
        a=[None, ""],
        local=[None, timestamp],
        utc=[None, parse_utc(timestamp.isoformat())],
    )
    write_dataset(df, out, JSON)
    assert read_dataset_text(out) == (
        '{}\n{"a":"","local":"2024-01-02T03:04:05.000006","utc":"2024-01-02T03:04:05.000006Z"}\n'
    )


def test_parquet_files_use_snappy_and_omit_partition_columns(spark, out):
    write_dataset(make_dated_df(spark, a=["x"]), out)
    [name] = list_data_files(out)
    parquet_file = pq.ParquetFile(Path(out, name))
    assert parquet_file.schema.names == ["a"]
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize("file_format", [PARQUET, JSON, CSV])
def test_special_characters_and_timestamps_round_trip(spark, out, file_format):
    rng = random.Random(3)
    characters = "a,\"'\\\n\r\t #\x00\x85\u2028\uffffé"
    texts = ["".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(3000)]
    timestamps = [parse_utc("2024-11-03T03:45:00.000001")] * len(texts)
    df = make_dated_df(
        spark, first=texts, time=timestamps, last=texts[::-1]
    ).repartition(4)
    assert_rows_equal(write_dataset(df, out, file_format).read(spark), collect_rows(df))


@pytest.mark.parametrize("nested", ["array(1)", "map(1, 2)", "struct(1)"])
def test_csv_rejects_nested_columns_before_writing(spark, out, nested):
    with pytest.raises(JobRefused, match="nested_csv"):
        write_dataset(
            make_dated_df(spark, a=[1]).withColumn("b", F.expr(nested)), out, CSV
        )
    assert not Path(out).exists()


def test_append_preserves_existing_files_and_duplicates(spark, out):
    dataset = write_dataset(make_dated_df(spark, n=[1]), out)
    existing_files = list_data_files(out)
    dataset.append(make_dated_df(spark, n=[1]))
    assert existing_files < list_data_files(out)
    assert collect_sorted_values(dataset.read(spark), "n", "month") == [
        (1, "03"),
        (1, "03"),
    ]


@pytest.mark.parametrize("batch_folders", [False, True])
def test_append_once_is_idempotent_and_leaves_no_staged_files(
    spark, out, batch_folders
):
    df = make_dated_df(spark, n=[1])
    dataset = Dataset.for_rows(df, out, batch_folders=batch_folders)
    for batch_name in ("a", "a", "b"):
        dataset.append_once(df, batch_name)
    dataset.append_once(df.limit(0), "empty")
    assert collect_sorted_values(dataset.read(spark), "n") == [1, 1]
    assert len(list(Path(out).rglob("part-*"))) == 2


@pytest.mark.parametrize("batch_folders", [False, True])
def test_retry_completes_partially_published_batch(
    spark, out, monkeypatch, batch_folders
):
    dates_df = spark.sql(
        "SELECT explode(array(DATE '2024-03-01', DATE '2024-03-02')) AS sold"
    )
    df = with_date_partitions(dates_df, "sold")
    dataset = Dataset.for_rows(df, out, batch_folders=batch_folders)
    dataset.claim(spark)
    with crash_after_moves(monkeypatch, 2):
        dataset.append_once(df, "a")
    assert collect_sorted_values(dataset.read(spark), "day") == ["01"]

    dataset.append_once(df, "a")

    assert collect_sorted_values(dataset.read(spark), "day") == ["01", "02"]


def test_failed_batch_write_publishes_no_rows(spark, out):
    df = with_write_date(spark.range(100, numPartitions=4))
    dataset = Dataset.for_rows(df, out, batch_folders=True)
    with pytest.raises(Exception, match="lost executor"):
        dataset.append_once(df.where("id < 99 OR raise_error('lost executor')"), "a")
    assert dataset.read(spark).count() == 0
    dataset.append_once(df, "a")
    assert dataset.read(spark).count() == 100


@pytest.mark.parametrize("commit_log", [False, True])
def test_read_range_prunes_partitions_across_year_boundary(
    spark, inbox, out, commit_log
):
    inbox.deliver(
        *(make_record(f'{{"n": {n}}}', arrival=day) for n, day in enumerate(_DAYS))
    )
    conversion = Conversion.from_sample('{"n": 0}', date_column="arrival_ts")
    conversion.stream(inbox.stream(), out, commit_log=commit_log).drain()
    dataset = Dataset(out, conversion.schema)
    for name in list_data_files(out):
        if "day=30" in name or "day=04" in name:
            Path(out, name).write_text("not Parquet: opening this file would fail")

    in_range_df = dataset.read_range(spark, date(2023, 12, 31), date(2024, 1, 3))

    assert collect_sorted_values(in_range_df, "n", "day") == [
        (1, "31"),
        (2, "01"),
        (3, "03"),
    ]
    assert dataset.read_range(spark, date(2024, 1, 2), date(2024, 1, 2)).count() == 0


def test_null_dates_are_written_to_default_partition(spark, out):
    df = with_date_partitions(
        spark.sql("SELECT 1 AS n, CAST(NULL AS DATE) AS sold"), "sold"
    )
    dataset = write_dataset(df, out)
    assert collect_sorted_values(dataset.read(spark), "n", "year") == [(1, None)]
    assert list(dataset.list_folders(spark)) == [(None, None, None)]
    assert dataset.read_range(spark, date.min, date.max).count() == 0


def test_with_all_fields_merges_old_and_new_schemas(spark, out):
    write_dataset(make_dated_df(spark, old=["a"], n=[1]), out)
    dataset = write_dataset(make_dated_df(spark, n=[2], new=[0.5]), out)
    merged_df = dataset.with_all_fields(spark).read(spark)
    assert collect_sorted_values(merged_df, "n", "old", "new", "day") == [
        (1, "a", None, "05"),
        (2, None, 0.5, "05"),
    ]

"""Tests for the landing job across multiple micro-batches, restarts and failures."""

import json
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakesluice import CSV, JSON, PARQUET, Conversion, Dataset, JobRefused
from lakesluice.schemas import REQUEST_SCHEMA
from lakesluice.streaming.landing import land_by_route
from tests.odd_tables import EDGE_CASE_JSON
from tests.support import (
    assert_rows_equal,
    parse_utc,
    list_data_files,
    delete_last_commit,
    delete_last_log_entry,
    make_numbered_records,
    make_record,
    make_records_df,
    collect_rows,
    collect_sorted_values,
)

NUMBER_CONVERSION = Conversion.from_sample('{"n": 0}')

parametrize_sinks = pytest.mark.parametrize(
    "sink", [{}, {"batch_folders": True}, {"commit_log": True}]
)


def make_number_record(n: int) -> dict:
    return make_record(f'{{"n": {n}}}', n)


def test_streaming_output_matches_batch_output(spark, inbox, out):
    records = make_numbered_records(EDGE_CASE_JSON)
    for start in range(3):
        inbox.deliver(*records[start::3])
    conversion = Conversion(REQUEST_SCHEMA, clock=parse_utc("2024-03-05"))

    landed_df = conversion.stream(inbox.stream(maxFilesPerTrigger="1"), out).drain()

    assert len(list_data_files(out)) == 3
    assert_rows_equal(
        landed_df, collect_rows(conversion.convert(make_records_df(spark, records)))
    )


@parametrize_sinks
def test_restart_writes_only_new_records(inbox, out, sink):
    job = NUMBER_CONVERSION.stream(inbox.stream(), out, **sink)
    inbox.deliver(make_number_record(1), make_number_record(1))
    assert collect_sorted_values(job.drain(), "n") == [1, 1]
    inbox.deliver(make_number_record(2))
    assert collect_sorted_values(job.drain(), "n") == [1, 1, 2]
    files_before = list_data_files(out)
    job.drain()
    assert list_data_files(out) == files_before


@parametrize_sinks
def test_batch_is_written_exactly_once_after_crash_before_commit(inbox, out, sink):
    job = NUMBER_CONVERSION.stream(inbox.stream(maxFilesPerTrigger="1"), out, **sink)
    inbox.deliver(make_number_record(1))
    inbox.deliver(make_number_record(2), make_number_record(3))
    job.drain()
    delete_last_commit(job.position)
    if "commit_log" in sink:
        delete_last_log_entry(Path(out, "_spark_metadata"))
        assert collect_sorted_values(job.read(), "n") == [1]

    inbox.deliver(make_number_record(4))

    assert collect_sorted_values(job.drain(), "n") == [1, 2, 3, 4]


@pytest.mark.parametrize("output_format", [PARQUET, JSON, CSV])
def test_empty_batch_writes_no_files(inbox, out, output_format):
    job = Conversion(NUMBER_CONVERSION.schema, JSON, output_format).stream(
        inbox.stream(), out
    )
    assert job.drain().count() == 0
    inbox.deliver(make_record(None), make_record(" "), make_record("[]"))
    assert job.drain().count() == 0
    assert not list_data_files(out)


def test_files_per_batch_applies_to_streams(inbox, out):
    inbox.deliver(*[make_number_record(1)] * 30)
    Conversion(NUMBER_CONVERSION.schema, files_per_batch=3).stream(
        inbox.stream(), out
    ).drain()
    assert len(list_data_files(out)) == 3


def test_gather_days_writes_one_file_per_day(inbox, out):
    for _ in range(3):
        inbox.deliver(*(make_record("{}", arrival=f"2024-03-0{day}") for day in (1, 2)))
    conversion = Conversion(
        NUMBER_CONVERSION.schema, date_column="arrival_ts", gather_days=True
    )
    assert conversion.stream(inbox.stream(), out).drain().count() == 6
    assert len(list_data_files(out)) == 2


def test_interval_trigger_flushes_and_rolls_over_partition_at_midnight(inbox, out):
    # Advance the clock one day per second so that consecutive triggers fall on different dates.
    elapsed_seconds = F.unix_seconds(F.current_timestamp()) - int(
        datetime.now(UTC).timestamp()
    )
    conversion = Conversion(
        NUMBER_CONVERSION.schema, clock=F.timestamp_seconds(elapsed_seconds * 86_400)
    )
    job = conversion.stream(inbox.stream(), out, interval=timedelta(seconds=1))
    query = job.start()
    try:
        for n in (1, 2):
            inbox.deliver(make_number_record(n), make_number_record(n))
            query.processAllAvailable()
            time.sleep(1)
    finally:
        query.stop()

    first_batch_row, duplicate_row, second_batch_row, _ = collect_sorted_values(
        job.read(), "n", "year", "month", "day"
    )
    assert (
        first_batch_row == duplicate_row and first_batch_row[1:] < second_batch_row[1:]
    )
    assert len(list_data_files(out)) == 2


def test_records_are_not_written_until_next_trigger(inbox, out):
    inbox.deliver(make_number_record(1))
    inbox.deliver(make_number_record(2))
    job = NUMBER_CONVERSION.stream(
        inbox.stream(maxFilesPerTrigger="1"), out, interval=timedelta(days=3650)
    )
    assert collect_sorted_values(job.run(timedelta(seconds=1)), "n") == [1]


def test_timed_run_without_new_data_stops_before_next_trigger(inbox, out):
    inbox.deliver(make_number_record(1))
    job = NUMBER_CONVERSION.stream(inbox.stream(), out, interval=timedelta(days=3650))
    job.drain()
    assert collect_sorted_values(job.run(timedelta(0)), "n") == [1]


def test_rejects_writers_that_would_hide_or_lose_rows(spark, inbox, tmp_path):
    inbox.deliver(make_number_record(1))
    stream_path = str(tmp_path / "streamed")
    append_path = str(tmp_path / "appended")
    NUMBER_CONVERSION.stream(inbox.stream(), stream_path, commit_log=True).drain()
    NUMBER_CONVERSION.append(
        make_records_df(spark, [make_number_record(1)]), append_path
    )

    with pytest.raises(JobRefused, match="foreign_dataset"):
        NUMBER_CONVERSION.stream(inbox.stream(), stream_path, name="another")
    with pytest.raises(JobRefused, match="foreign_dataset"):
        NUMBER_CONVERSION.append(
            make_records_df(spark, [make_number_record(2)]), stream_path
        )
    with pytest.raises(JobRefused, match="foreign_dataset"):
        NUMBER_CONVERSION.stream(inbox.stream(), append_path, commit_log=True)


def test_restart_reuses_existing_commit_log(inbox, out):
    inbox.deliver(make_number_record(1))
    NUMBER_CONVERSION.stream(inbox.stream(), out, commit_log=True).drain()
    inbox.deliver(make_number_record(2))
    assert collect_sorted_values(
        NUMBER_CONVERSION.stream(inbox.stream(), out).drain(), "n"
    ) == [1, 2]


def write_external_partitions(
    spark, path: str, value="0L", folders=("year", "month", "day"), kind="parquet"
):
    df = spark.sql(
        f"SELECT {value} AS n, '2024' AS year, '03' AS month, '05' AS day, 7 AS hour"
    )
    df.select("n", *folders).write.partitionBy(*folders).save(path, kind)


def test_stream_appends_to_external_partitions_and_recovers_from_crash(
    spark, inbox, out
):
    write_external_partitions(spark, out)
    files_before = list_data_files(out)
    job = Conversion(NUMBER_CONVERSION.schema, clock=parse_utc("2024-03-05")).stream(
        inbox.stream(), out
    )
    inbox.deliver(make_number_record(1))
    job.drain()
    delete_last_commit(job.position)
    inbox.deliver(make_number_record(2))
    job.drain()

    assert collect_sorted_values(spark.read.parquet(out), "n") == [0, 1, 2]
    assert files_before < list_data_files(out)
    assert {str(Path(name).parent) for name in list_data_files(out)} == {
        "year=2024/month=03/day=05"
    }


@pytest.mark.parametrize(
    ("existing", "sink", "reason"),
    [
        ({}, {"batch_folders": True}, "foreign_dataset"),
        ({"folders": ("year", "month")}, {}, "foreign_dataset"),
        ({"folders": ("year", "month", "day", "hour")}, {}, "foreign_dataset"),
        ({"kind": "json"}, {}, "foreign_dataset"),
        ({"value": "'text'"}, {}, "changed_schema"),
    ],
)
def test_rejects_incompatible_existing_dataset(
    spark, inbox, out, existing, sink, reason
):
    write_external_partitions(spark, out, **existing)
    paths_before = set(Path(out).rglob("*"))
    with pytest.raises(JobRefused, match=reason):
        NUMBER_CONVERSION.stream(inbox.stream(), out, **sink)
    df = NUMBER_CONVERSION.convert(make_records_df(spark, [make_number_record(1)]))
    with pytest.raises(JobRefused, match=reason):
        Dataset.for_rows(df, out, **sink).append(df)
    assert set(Path(out).rglob("*")) == paths_before


@parametrize_sinks
def test_schema_evolution_allows_added_and_dropped_fields_but_not_type_changes(
    inbox, out, sink
):
    for sample in ('{"n": 0, "o": {"a": 0}}', '{"o": {"b": ""}}'):
        inbox.deliver(make_number_record(1))
        Conversion.from_sample(sample).stream(inbox.stream(), out, **sink).drain()
    for sample in ('{"n": 0.0}', '{"o": {"a": ""}}'):
        with pytest.raises(JobRefused, match="changed_schema"):
            Conversion.from_sample(sample).stream(inbox.stream(), out, **sink)


@pytest.mark.parametrize(
    ("input_format", "payload"), [(JSON, b'{"a": "x\xe9"}'), (CSV, b"x\xe9")]
)
def test_ascii_stream_replaces_invalid_bytes(inbox, out, input_format, payload):
    inbox.deliver(make_record(payload))
    conversion = Conversion.from_sample('{"a": ""}', input_format, charset="US-ASCII")
    assert collect_sorted_values(
        conversion.stream(inbox.stream(), out).drain(), "a"
    ) == ["x\ufffd"]


def test_route_partition_values_round_trip_or_are_hashed_if_unsafe(spark, inbox, out):
    safe_names = [
        "produção",
        "x" * 65,
        "y" * 249,
        "a/../b",
        "~a",
        "tab\there ",
        "100%",
        "/" * 83,
    ]
    unsafe_names = [
        "y" * 250,
        "/" * 84,
        "__HIVE_DEFAULT_PARTITION__",
        "a._COPYING_",
        "nul\x00",
    ]
    inbox.deliver(
        *(make_record(json.dumps({"name": name})) for name in safe_names + unsafe_names)
    )
    df = Conversion.from_sample('{"name": ""}').convert(inbox.stream())
    land_by_route(df, "route", F.col("name"), out).drain()

    routes = dict(collect_sorted_values(spark.read.parquet(out), "name", "route"))
    assert [routes[name] for name in safe_names] == safe_names
    assert all("~sha256-" in routes[name] for name in unsafe_names)


def test_jobs_can_share_a_dataset_with_batch_folders(spark, inbox, out):
    inbox.deliver(make_number_record(1))
    for name in ("one", "two"):
        NUMBER_CONVERSION.stream(
            inbox.stream(), out, name=name, batch_folders=True
        ).drain()
    assert collect_sorted_values(
        Dataset(out, NUMBER_CONVERSION.schema, batch_folders=True).read(spark), "n"
    ) == [1, 1]

"""Tests that multi-sink and stateful jobs give the same result regardless of batch boundaries."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakesluice import CSV, Conversion
from lakesluice.plans import layouts, tracking
from lakesluice.sinks.merged_table import MergedTable
from lakesluice.sources.tables import STREAM_FORMATS
from lakesluice.streaming.fan_out import land_in_formats
from lakesluice.streaming.job import get_checkpoint_path
from lakesluice.streaming.redeliveries import land_without_redeliveries
from lakesluice.streaming.repeats import land_without_retries
from tests.support import (
    FakeStreamSource,
    assert_rows_equal,
    parse_utc,
    list_data_files,
    delete_last_commit,
    make_record,
    collect_rows,
    read_table_rows,
    collect_sorted_values,
)


@pytest.fixture
def streams(spark, tmp_path) -> dict[str, FakeStreamSource]:
    """Create empty stream sources so that ``tmp_path`` can be used as the input data directory."""
    return {
        name: FakeStreamSource(spark, tmp_path / f"{name}.parquet")
        for name in STREAM_FORMATS
    }


@pytest.mark.parametrize(
    "job",
    [
        layouts.land_by_event_hour,
        layouts.merge_json_and_csv_streams,
        layouts.quarantine_json_records,
        layouts.stream_drop_redeliveries,
        layouts.stream_drop_producer_retries,
        tracking.shard_union,
        tracking.stream_event_time_traffic,
        tracking.stream_malformed_alerts,
        tracking.stream_user_sessions,
        tracking.stream_stale_documents,
        tracking.upsert_latest_documents,
    ],
)
def test_incremental_runs_with_batch_replay_match_single_run(
    spark, handmade_dir, streams, tmp_path, out, job
):
    for start in (0, 1):
        for name, source in streams.items():
            source.deliver(*read_table_rows(handmade_dir, name)[start::2])
        result_df = job(spark, str(tmp_path), out)
        delete_last_commit(get_checkpoint_path(out))
    assert_rows_equal(result_df, collect_rows(job(spark, handmade_dir)))


def test_replay_writes_only_to_sink_missing_the_batch(inbox, out):
    inbox.deliver(make_record('{"n": 1}'))
    job = land_in_formats(
        Conversion.from_sample('{"n": 0}').convert(inbox.stream()), out
    )
    job.drain()
    parquet_files = list_data_files(f"{out}/parquet")
    delete_last_commit(job.position)
    shutil.rmtree(Path(out, "csv"))

    assert collect_sorted_values(job.drain(), "output_format", "n") == [
        ("CSV", 1),
        ("JSON", 1),
        ("PARQUET", 1),
    ]
    assert list_data_files(f"{out}/parquet") == parquet_files


def test_fan_out_reads_source_once(inbox, out):
    inbox.deliver(*[make_record('{"n": 1}')] * 50)
    job = land_in_formats(
        Conversion.from_sample('{"n": 0}').convert(inbox.stream()), out
    )
    query = job.writer.trigger(availableNow=True).start(checkpointLocation=job.position)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 50


@pytest.mark.parametrize("remember_for", [None, timedelta(hours=1)])
def test_deduplicates_retries_by_partition_key_and_payload_bytes(
    spark, inbox, out, remember_for
):
    conversion = Conversion.from_sample('{"a": ""}', CSV, keep=["partition_key"])
    job = land_without_retries(inbox.stream(), conversion, out, remember_for)
    inbox.deliver(
        make_record("bc", key="a"),
        make_record("c", key="ab"),
        make_record('"c"', key="ab"),
    )
    job.drain()
    inbox.deliver(make_record("bc", 2, "s2", key="a", arrival="1999-01-01"))

    assert collect_sorted_values(job.drain(), "partition_key", "a") == [
        ("a", "bc"),
        ("ab", "c"),
        ("ab", "c"),
    ]
    assert "RocksDB" in Path(job.position, "offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_request_merges_two_sessions(spark, streams, tmp_path, out):
    def ingest_and_get_sessions(*event_times: str) -> list:
        payloads = (
            f'{{"userId": "u", "timeStamp": "2024-03-01T{time}Z"}}'
            for time in event_times
        )
        streams["request_stream"].deliver(*map(make_record, payloads))
        sessions_df = tracking.stream_user_sessions(spark, str(tmp_path), out)
        return [
            (f"{start:%T}", n)
            for start, n in collect_sorted_values(
                sessions_df, "session_start", "requests"
            )
        ]

    separate_sessions = [("10:00:00", 1), ("11:00:00", 1), ("11:30:01", 1)]
    assert (
        ingest_and_get_sessions("10:00:00", "11:00:00", "11:30:01") == separate_sessions
    )
    assert ingest_and_get_sessions("10:30:00") == [("10:00:00", 3), ("11:30:01", 1)]


def test_stale_upsert_does_not_restore_deleted_product(spark, streams, tmp_path, out):
    def upsert_and_get_latest(version: int, extra_fields: str) -> list:
        document = f'{{"skuid": 1, "documentversion": {version}, {extra_fields}}}'
        streams["product_stream"].deliver(make_record(document, version))
        latest_df = tracking.upsert_latest_documents(spark, str(tmp_path), out)
        return collect_sorted_values(latest_df, "documentversion", "title")

    assert upsert_and_get_latest(1, '"title": "first"') == [(1, "first")]
    assert upsert_and_get_latest(3, '"deleted": true') == []
    assert upsert_and_get_latest(2, '"title": "late"') == []
    assert upsert_and_get_latest(4, '"styleid": 7') == [(4, None)]


@pytest.mark.parametrize("first", ["request_stream", "product_stream"])
def test_staleness_window_is_one_day_regardless_of_ingestion_order(
    spark, streams, tmp_path, out, first
):
    published_at = parse_utc("2024-03-01T12:00:00")
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    request_times = [
        published_at - epsilon,
        published_at,
        published_at + day,
        published_at + day + epsilon,
    ]
    records_by_stream = {
        "product_stream": [
            make_record('{"skuid": 1, "documentversion": 2}', arrival=published_at)
        ],
        "request_stream": [
            make_record('{"skuid": 1, "documentversion": 1}', n, arrival=request_time)
            for n, request_time in enumerate(request_times)
        ],
    }
    for name in sorted(records_by_stream, key=lambda name: name != first):
        streams[name].deliver(*records_by_stream[name])
        stale_df = tracking.stream_stale_documents(spark, str(tmp_path), out)
    assert collect_sorted_values(stale_df, "sequence_number", "newest_version") == [
        (1, 2),
        (2, 2),
    ]


def test_merged_table_writes_snapshots_and_deletes_only_its_own_parts(spark, out):
    batch_df = spark.sql("SELECT 'key' AS k, 1L AS n")

    def open_table() -> MergedTable:
        return MergedTable(
            out, batch_df.schema, ["k"], [F.sum("n").alias("n")], fan_in=2
        )

    assert open_table().read(spark).count() == 0
    open_table().merge(batch_df, 0)
    reopened_table = open_table()
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        reopened_table.merge(batch_df, batch_id)
        assert collect_sorted_values(open_table().read(spark), "n") == [batch_id + 1]

    parts = sorted(str(part.relative_to(out)) for part in Path(out).glob("*/*"))
    assert parts == [
        *(f"changes/{n}" for n in (0, 4, 5)),
        "snapshots/0-3",
        "snapshots/4-5",
    ]


def test_merged_table_reads_snapshot_named_by_last_batch_id(spark, out):
    for part, n in {"changes/1": 1, "snapshots/1": 2, "changes/2": 4}.items():
        df = spark.sql(f"SELECT 'key' AS k, {n}L AS n")
        df.write.parquet(f"{out}/{part}")
    table = MergedTable(out, df.schema, ["k"], [F.sum("n").alias("n")])
    assert collect_sorted_values(table.read(spark), "n") == [6]


def test_redelivery_lookup_prunes_partitions_by_arrival_date(spark, inbox, out):
    def make_record_for_day(day: int, sequence_number: int) -> dict:
        return make_record(
            '{"n": 1}', sequence_number, arrival=f"2024-03-0{day}T12:00:00"
        )

    inbox.deliver(
        make_record_for_day(1, 1), make_record_for_day(2, 2), make_record_for_day(3, 3)
    )
    records_df = inbox.stream(maxFilesPerTrigger="1")
    job = land_without_redeliveries(records_df, Conversion.from_sample('{"n": 0}'), out)
    job.drain()
    [pruned_file] = (
        Path(out, name) for name in list_data_files(out) if "day=02" in name
    )
    pruned_file.write_text("not Parquet: opening this file would fail")
    inbox.deliver(make_record_for_day(4, 4), make_record_for_day(4, 4))
    inbox.deliver(
        make_record_for_day(1, 1),
        make_record_for_day(1, 0),
        make_record_for_day(4, 4),
        make_record_for_day(4, 5),
        make_record_for_day(5, 6),
    )

    assert collect_sorted_values(
        job.drain().filter("day != '02'"), "sequence_number"
    ) == [0, 1, 3, 4, 5, 6]

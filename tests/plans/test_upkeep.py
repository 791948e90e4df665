"""Tests for jobs that run on a caller-supplied stream or dataset."""

from datetime import date

from pyspark.sql.types import StructType

from lakesluice import Conversion, Dataset
from lakesluice.operators.requests import with_ingest_date_partitions
from lakesluice.plans import upkeep
from lakesluice.schemas import REQUEST_SCHEMA
from lakesluice.sources.tables import LANDED_REQUESTS, read_table
from tests.support import (
    parse_utc,
    list_data_files,
    make_numbered_records,
    make_record,
    make_records_df,
    collect_sorted_values,
)


def test_each_run_sets_write_date_only_on_new_records(inbox, out):
    for day in (1, 2):
        inbox.deliver(make_record(f'{{"skuid": {day}}}'))
        landed_df = upkeep.land_traces(
            inbox.stream(), out, parse_utc(f"2024-03-0{day}")
        )
    assert collect_sorted_values(landed_df, "skuid", "day") == [(1, "01"), (2, "02")]


def test_sample_schema_change_preserves_existing_files(inbox, out):
    old_sample = '{"b": 0, "c": 0}'
    new_sample = '{"a": 0, "b": 0}'
    inbox.deliver(make_record('{"a": 1, "b": 1, "c": 1}'))
    upkeep.land_with_latest_sample(inbox.stream(), [old_sample], out)
    old_files = list_data_files(out)
    inbox.deliver(make_record('{"a": 2, "b": 2, "c": 2}'))

    landed_df = upkeep.land_with_latest_sample(
        inbox.stream(), [old_sample, new_sample], out
    )

    assert collect_sorted_values(landed_df, *landed_df.columns[:3]) == [
        (None, 1, 1),
        (2, 2, None),
    ]
    assert old_files < list_data_files(out)


def test_events_are_aggregated_by_event_date(inbox, out):
    end_of_day_event = (
        '{"ts": "2024-01-01T23:59:59.999999", "event_type": "buy", "value": 1.5}'
    )
    inbox.deliver(
        *make_numbered_records(
            [end_of_day_event, end_of_day_event, '{"event_type": "buy"}']
        )
    )
    schema = StructType.fromDDL("ts timestamp_ntz, event_type string, value double")
    totals_df = upkeep.land_events(inbox.stream(), schema, out)
    assert collect_sorted_values(totals_df, "day", "event_count", "total_value") == [
        (None, 1, None),
        ("01", 2, 3.0),
    ]


def test_append_and_compaction_preserve_all_rows(spark, handmade_dir, out):
    landed_df = with_ingest_date_partitions(
        read_table(spark, handmade_dir, LANDED_REQUESTS)
    )
    dataset = Dataset.for_rows(landed_df, out)
    records_df = make_records_df(spark, [make_record('[{"traceContext": "t"}, {}]')])
    write_times = [
        parse_utc("2024-03-05"),
        parse_utc("2024-03-05T23:59:59"),
        parse_utc("2024-03-06"),
    ]

    totals_df = upkeep.append_requests(
        spark, dataset, [(records_df, write_time) for write_time in write_times]
    )
    assert collect_sorted_values(totals_df, "day", "row_count", "distinct_traces") == [
        ("05", 4, 1),
        ("06", 2, 1),
    ]

    stats_df = upkeep.compact_daily_partitions(spark, dataset)
    assert collect_sorted_values(stats_df, *stats_df.columns[2:]) == [
        ("05", 4, 2, 2, 1, 4),
        ("06", 2, 2, 1, 1, 2),
    ]


def test_backfill_reports_rows_with_sku_per_day(spark, out):
    days = ["2024-03-01", "2024-03-02"]
    records_df = make_records_df(
        spark, [make_record('{"skuid": 1}', arrival=day) for day in days]
    )
    Conversion.from_sample('{"userId": ""}', date_column="arrival_ts").append(
        records_df, out
    )
    backfill_date = date(2024, 3, 2)
    totals_df = upkeep.backfill_requests(
        records_df, Dataset(out, REQUEST_SCHEMA), backfill_date, backfill_date
    )
    assert collect_sorted_values(totals_df, "day", "row_count", "rows_with_sku") == [
        ("01", 1, 0),
        ("02", 1, 1),
    ]

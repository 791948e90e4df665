"""Tests for the reports against reference SQL or exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from lakesluice.plans import reports
from lakesluice.schemas import RECORD_ID_COLUMNS, REQUEST_SCHEMA
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_utc,
    require_generated_dir,
    collect_rows,
    read_table_rows,
    collect_sorted_values,
)

_REFERENCE_SQL_BY_PLAN = {
    reports.field_completeness: reports.FIELD_COMPLETENESS_SQL,
    reports.late_arrival_report: reports.LATENESS_SQL,
    reports.daily_request_traffic: reports.DAILY_TRAFFIC_SQL,
    reports.shard_lineage: reports.SHARD_LINEAGE_SQL,
    reports.ordered_key_replay: reports.KEY_ORDER_SQL,
    reports.repeat_delivery_report: reports.REPEATS_SQL,
    reports.forecast_ingest_volume: reports.HOURLY_FORECAST_SQL,
}


@pytest.mark.parametrize("report", _REFERENCE_SQL_BY_PLAN)
def test_report_matches_reference_sql(spark, data_dir, report):
    assert_matches_sql(
        report(spark, data_dir), _REFERENCE_SQL_BY_PLAN[report], data_dir
    )


def test_schema_drift_report(spark, data_dir):
    def classify_field(name, value):
        if name not in REQUEST_SCHEMA.names:
            is_case_mismatch = name.isascii() and name.lower() in map(
                str.lower, REQUEST_SCHEMA.names
            )
            return "wrong_case" if is_case_mismatch else "dropped"
        is_type_mismatch = (
            value is not None
            and plain.cast_value({name: value}, REQUEST_SCHEMA)[name] is None
        )
        return "mistyped" if is_type_mismatch else "kept"

    field_occurrences = (
        (name, value, record["arrival_ts"])
        for record, json_object in plain.explode_json_objects(
            read_table_rows(data_dir, "request_stream")
        )
        for name, value in json_object.items()
    )
    expected = (
        {
            "field_name": name,
            "json_type": json_type,
            "objects": len(occurrences),
            "first_seen": min(arrival_ts for *_, arrival_ts in occurrences),
            "last_seen": max(arrival_ts for *_, arrival_ts in occurrences),
            "status": classify_field(name, occurrences[0][1]),
        }
        for (name, json_type), occurrences in plain.group_by(
            field_occurrences,
            lambda occurrence: (occurrence[0], plain.json_type(occurrence[1])),
        ).items()
    )
    assert_rows_equal(reports.schema_drift_report(spark, data_dir), expected)


def test_sample_payload_shapes(spark, data_dir):
    expected = []
    record_object_pairs = plain.explode_json_objects(
        read_table_rows(data_dir, "request_stream")
    )
    pairs_by_shape = plain.group_by(
        record_object_pairs, lambda pair: ",".join(sorted(pair[1]))
    )
    for shape, pairs in pairs_by_shape.items():
        records = [record for record, _ in pairs]
        earliest = min(records, key=itemgetter("arrival_ts", *RECORD_ID_COLUMNS))
        example = plain.select_fields(earliest, *RECORD_ID_COLUMNS, "payload")
        expected.append({"shape": shape, "objects": len(pairs), **example})
    assert_rows_equal(reports.sample_payload_shapes(spark, data_dir), expected)


def test_approx_hot_partition_keys(spark, data_dir):
    actual_by_day = plain.group_by(
        collect_rows(reports.approx_hot_partition_keys(spark, data_dir)),
        lambda row: row["arrival_date"],
    )
    records_by_day = plain.group_by(
        read_table_rows(data_dir, "request_stream"), lambda r: r["arrival_ts"].date()
    )
    assert set(actual_by_day) <= set(records_by_day)
    for day, records in records_by_day.items():
        counts, total = Counter(record["partition_key"] for record in records), len(
            records
        )
        hot_keys = {key for key, count in counts.items() if count * 100 >= total}
        assert hot_keys <= {row["partition_key"] for row in actual_by_day[day]}
        for row in actual_by_day[day]:
            assert row["day_records"] == total
            assert counts[row["partition_key"]] * 200 >= total
            assert (
                abs(row["estimated_records"] - counts[row["partition_key"]]) * 200
                <= total
            )


def test_approx_delivery_lag(spark, data_dir):
    lags_by_day = {}
    for log in plain.parse_json(
        read_table_rows(data_dir, "request_stream"), REQUEST_SCHEMA
    ):
        if event_ts := plain.parse_event_time(log["timeStamp"]):
            lag_ms = (log["arrival_ts"] - event_ts) // timedelta(milliseconds=1)
            lags_by_day.setdefault(log["arrival_ts"].date(), []).append(lag_ms)

    actual = collect_rows(reports.approx_delivery_lag(spark, data_dir))

    assert sorted(row["arrival_date"] for row in actual) == sorted(lags_by_day)
    for row in actual:
        sorted_lags = sorted(lags_by_day[row["arrival_date"]])
        assert row["measured_rows"] == len(sorted_lags)
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            rank_tolerance = len(sorted_lags) / 1000 + 1
            min_rank = bisect_left(sorted_lags, estimate) + 1
            max_rank = bisect_right(sorted_lags, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(sorted_lags)
                <= max_rank + rank_tolerance
            )


def test_detect_ingest_anomalies_metrics_match_source_data(spark, data_dir):
    for incident in collect_rows(reports.detect_ingest_anomalies(spark, data_dir)):
        start, end = incident["started_at"], incident["ended_at"]
        assert start < end and incident["score"] >= 4
        if incident["anomaly"] in ("outage", "slump", "spike"):
            records = read_table_rows(data_dir, incident["stream_name"])
            count = sum(start <= record["arrival_ts"] < end for record in records)
            if incident["anomaly"] == "outage":
                count -= sum(start == record["arrival_ts"] for record in records)
            quarter_hours = (end - start) / timedelta(minutes=15)
            assert incident["observed"] == pytest.approx(count / quarter_hours)


def test_detects_known_outage_and_bad_record_spike(spark):
    anomalies_df = reports.detect_ingest_anomalies(
        spark, require_generated_dir("sf0.01")
    )
    incidents = collect_sorted_values(
        anomalies_df.filter("stream_name = 'request_stream'"),
        "anomaly",
        "started_at",
        "ended_at",
    )

    def get_duration_minutes(anomaly: str, active_at: str) -> float:
        [duration] = (
            end - start
            for anomaly_type, start, end in incidents
            if anomaly_type == anomaly and start < parse_utc(active_at) < end
        )
        return duration / timedelta(minutes=1)

    assert 45 <= get_duration_minutes("outage", "2024-02-29T23:59") < 50
    assert get_duration_minutes("bad_records", "2024-02-28T18:00") == pytest.approx(
        120, abs=15
    )

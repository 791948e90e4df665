"""Tests for sketch accuracy on large inputs, forecasting and detection of injected anomalies."""

import math
import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakesluice.reports.anomalies import find_anomalies
from lakesluice.reports.capacity import (
    delivery_lag_by_day,
    hot_keys_by_day,
    forecast_hourly_counts,
)
from lakesluice.reports.landed import distinct_users_by_day
from tests.support import parse_utc, make_record, make_records_df, collect_sorted_values

_NOON_SQL = "TIMESTAMP '2024-03-01 12:00:00Z'"
_START = parse_utc("2024-03-01")
_SLOT_DURATION = timedelta(minutes=15)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id < 3000 THEN 'just hot' WHEN id < 4499 THEN 'just cold'
        WHEN id % 3 = 0 THEN 'robot' ELSE CAST(id AS STRING) END"""
    records_df = spark.range(300_000).selectExpr(
        f"{key_expr} AS partition_key", f"{_NOON_SQL} AS arrival_ts"
    )
    estimated_counts = dict(
        collect_sorted_values(
            hot_keys_by_day(records_df), "partition_key", "estimated_records"
        )
    )
    assert estimated_counts == pytest.approx(
        {"just hot": 3000, "robot": 98_500}, abs=1500
    )


def test_lag_percentiles_are_within_tolerance_on_large_input(spark):
    requests_df = spark.range(200_000).selectExpr(
        f"{_NOON_SQL} AS arrival_ts",
        f"timestamp_millis(unix_millis({_NOON_SQL}) - id) AS event_ts",
    )
    [percentiles] = collect_sorted_values(
        delivery_lag_by_day(requests_df), "p50_ms", "p95_ms", "p99_ms"
    )
    assert percentiles == pytest.approx((100_000, 190_000, 198_000), abs=200)


def test_forecast_ignores_holdout_day_records(spark):
    def run_forecast(*arrival_times: str) -> list:
        records_df = make_records_df(
            spark, [make_record(None, arrival=timestamp) for timestamp in arrival_times]
        )
        hourly_forecasts = collect_sorted_values(
            forecast_hourly_counts(records_df), "hour_start", "forecast_records"
        )
        return [value for _, value in hourly_forecasts]

    history = ["2024-03-01T00:10", "2024-03-01T00:20", "2024-03-03T23:59"]
    expected = [1.0, *[0.0] * 22, 0.5]
    assert run_forecast(*history, "2024-03-04T05:00") == expected
    assert run_forecast(*history, *["2024-03-04T00:00"] * 99) == expected
    assert run_forecast("2024-03-04T05:00") == [0.0] * 24
    assert run_forecast() == []


def generate_week_of_traffic(spark, seed: int, incidents: dict[str, range]):
    """Generate a week of synthetic records with daily seasonality and random noise.

    `incidents` maps each anomaly type to the range of 15-minute slots it affects.
    """
    rng, rows = random.Random(seed), []
    for slot in range(7 * 96):
        active_incidents = {name for name, slots in incidents.items() if slot in slots}
        rate = (40 + 20 * math.sin(slot / 96 * math.tau)) * (
            4 if "spike" in active_incidents else 1
        )
        rate /= 10 if "slump" in active_incidents else 1
        slot_offset = rng.expovariate(rate)
        while slot_offset < 1 and "outage" not in active_incidents:
            payload_size = rng.lognormvariate(4, 0.2) * (
                3 if "payload_size" in active_incidents else 1
            )
            is_bad = rng.random() < (0.4 if "bad_records" in active_incidents else 0.02)
            rows.append(
                (
                    _START + _SLOT_DURATION * (slot + slot_offset),
                    bytes(int(payload_size)),
                    is_bad,
                )
            )
            slot_offset += rng.expovariate(rate)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["arrival_ts", "payload", "is_bad"])
    )


def test_detects_injected_anomalies_without_false_positives(spark):
    incidents_by_stream = {
        "troubled": {
            "outage": range(95, 98),
            "spike": range(200, 202),
            "bad_records": range(300, 308),
            "payload_size": range(500, 504),
        },
        "dark for two days": {"outage": range(192, 384)},
        "dead since two days": {"outage": range(480, 672)},
        "calm": {},
    }
    streams = {
        name: generate_week_of_traffic(spark, len(name), incidents_by_stream[name])
        for name in incidents_by_stream
    }
    streams["silent"] = streams["calm"].filter(F.lit(False))
    outlier_df = spark.sql("SELECT TIMESTAMP '9999-01-01 00:00:00Z', X'00', false")
    streams["with a stray time"] = streams["calm"].union(outlier_df)

    actual = collect_sorted_values(
        find_anomalies(streams), "stream_name", "anomaly", "started_at", "ended_at"
    )

    actual_slot_ranges = [
        (
            *row[:2],
            *(round((boundary - _START) / _SLOT_DURATION) for boundary in row[2:]),
        )
        for row in actual
    ]
    assert actual_slot_ranges == sorted(
        (name, anomaly, slots.start, slots.stop)
        for name, incidents in incidents_by_stream.items()
        for anomaly, slots in incidents.items()
    )


def test_long_outage_is_reported_as_one_row_spanning_the_gap(spark):
    pre_outage_df = generate_week_of_traffic(spark, 1, {})
    post_outage_df = pre_outage_df.withColumn(
        "arrival_ts", F.col("arrival_ts") + F.expr("INTERVAL 3360 HOURS")
    )
    [outage_start], [outage_end, *_, last_arrival] = (
        collect_sorted_values(pre_outage_df, "arrival_ts")[-1:],
        collect_sorted_values(post_outage_df, "arrival_ts"),
    )
    until = last_arrival + timedelta(days=32)

    anomalies_df = find_anomalies(
        {"logs": pre_outage_df.union(post_outage_df)}, until=until
    )

    assert collect_sorted_values(anomalies_df, "anomaly", "started_at", "ended_at") == [
        ("outage", outage_start, outage_end),
        ("outage", last_arrival, until),
    ]
    assert collect_sorted_values(anomalies_df, "expected") == pytest.approx(
        [40, 40], rel=0.05
    )


def test_low_volume_is_reported_as_slump(spark):
    anomalies_df = find_anomalies(
        {"logs": generate_week_of_traffic(spark, 1, {"slump": range(310, 318)})},
        min_score=8,
    )
    assert collect_sorted_values(anomalies_df, "anomaly", "started_at", "ended_at") == [
        ("slump", _START + 310 * _SLOT_DURATION, _START + 318 * _SLOT_DURATION)
    ]

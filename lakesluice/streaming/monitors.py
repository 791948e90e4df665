"""Streaming aggregations for monitoring a stream's volume and health.

None uses a watermark, so late records are always counted. State holds one row per shard or time
window rather than per record, and each task partially aggregates its records before the shuffle.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.json_text import is_malformed
from lakesluice.functions.text import byte_count
from lakesluice.functions.times import HOUR, to_micros, micros_between, period_start
from lakesluice.operators.records import with_text
from lakesluice.streaming.job import DEFAULT_INTERVAL, StreamJob
from lakesluice.streaming.merging import upsert_streaming_aggregates


def track_shard_progress(records: DataFrame, path: str) -> StreamJob:
    """Track the volume and sequence number range read from each shard of each ``stream_name``."""
    keys = ["stream_name", "shard_id"]
    metrics_df = records.groupBy(*keys).agg(
        F.count("*").alias("deliveries"),
        F.sum(byte_count(F.col("payload"))).alias("payload_bytes"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return upsert_streaming_aggregates(metrics_df, keys, path)


def track_buffer_volumes(
    records: DataFrame, path: str, buffer_interval: timedelta = DEFAULT_INTERVAL
) -> StreamJob:
    """Track record and byte counts per shard in arrival-time windows of ``buffer_interval``."""
    payload_size = byte_count(F.col("payload"))
    window_start = period_start(F.col("arrival_ts"), buffer_interval).alias(
        "window_start"
    )
    metrics_df = records.groupBy(window_start, "shard_id").agg(
        F.count("*").alias("deliveries"),
        F.sum(payload_size).alias("payload_bytes"),
        F.max(payload_size).alias("largest_payload"),
    )
    return upsert_streaming_aggregates(metrics_df, ["window_start", "shard_id"], path)


def track_hourly_traffic(
    requests_df: DataFrame, path: str, late_threshold: timedelta = timedelta(minutes=5)
) -> StreamJob:
    """Count requests per UTC hour of ``event_ts`` and environment. Late data updates past hours."""
    delay_micros = micros_between(F.col("event_ts"), F.col("arrival_ts"))
    hour_start = period_start(F.col("event_ts"), HOUR).alias("hour_start")
    metrics_df = requests_df.groupBy(hour_start, "environmentName").agg(
        F.count("*").alias("requests"),
        F.count_if(delay_micros > to_micros(late_threshold)).alias("late_requests"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return upsert_streaming_aggregates(
        metrics_df, ["hour_start", "environmentName"], path
    )


def alert_on_malformed(
    records: DataFrame,
    path: str,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
    threshold_percent: int = 10,
) -> StreamJob:
    """Report sliding arrival-time windows whose malformed JSON rate exceeds ``threshold_percent``.

    All windows are stored and the threshold is applied on read, so late records can clear an alert.
    """
    flagged_df = with_text(records).select(
        "arrival_ts", is_malformed(F.col("text")).alias("bad")
    )
    metrics_df = (
        flagged_df.groupBy(F.window("arrival_ts", window_duration, slide_duration))
        .agg(F.count("*").alias("deliveries"), F.count_if("bad").alias("malformed"))
        .select(F.col("window.start").alias("window_start"), "deliveries", "malformed")
    )
    job = upsert_streaming_aggregates(metrics_df, ["window_start"], path)

    def read_alerts() -> DataFrame:
        malformed = F.col("malformed")
        deliveries = F.col("deliveries")
        alerts_df = job.read().filter(malformed * 100 > deliveries * threshold_percent)
        return alerts_df.withColumn("malformed_share", malformed / deliveries)

    return replace(job, read=read_alerts)

"""Sessionize each user's requests, regardless of arrival order."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesluice.functions.times import to_micros, micros_between, period_start
from lakesluice.streaming.job import StreamJob
from lakesluice.streaming.merging import merge_batch_aggregates


def track_sessions(
    requests: DataFrame, path: str, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Sessionize by ``userId`` and ``event_ts``; inactivity longer than ``gap`` ends a session.

    Events are bucketed into time slots of length ``gap``, so a user's requests in one slot share
    a session. The job stores one aggregate per user and slot and merges adjacent slots on read,
    so a late request can bridge two sessions without special handling. Even a continuously active
    bot is pre-aggregated to one row per slot before its rows are shuffled to a single task.
    """
    request_metrics = requests.filter(F.col("userId") != "").select(
        "userId",
        period_start(F.col("event_ts"), gap).alias("slot"),
        F.col("event_ts").alias("session_start"),
        F.col("event_ts").alias("session_end"),
        F.lit(1).cast("bigint").alias("requests"),
        F.col("skuid").isNotNull().cast("bigint").alias("product_requests"),
    )
    job = merge_batch_aggregates(
        request_metrics, ["userId", "slot"], _session_aggregates(), path
    )
    return replace(job, read=lambda: _merge_slots_into_sessions(job.read(), gap))


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("product_requests").alias("product_requests"),
    ]


def _merge_slots_into_sessions(slots: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("userId").orderBy("slot")
    idle_micros = micros_between(
        F.lag("session_end").over(user_window), F.col("session_start")
    )
    return (
        slots.withColumn("starts_session", idle_micros > to_micros(gap))
        .withColumn("session", F.count_if("starts_session").over(user_window))
        .groupBy("userId", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )

"""Hot keys, delivery lag, duplicates and volume forecasts for sizing a stream's shards and jobs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.text import is_blank
from lakesluice.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_start,
    utc_date,
    utc_hour,
)
from lakesluice.operators.records import message_digest
from lakesluice.schemas import RECORD_ID_COLUMNS


def hot_keys_by_day(records: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Find the partition keys that account for a large share of each UTC day's records.

    Includes every key with at least ``hot_share`` of the day's records and none below half of that.
    Each task emits one frequent-items sketch per day, regardless of key cardinality. An ``n``-item
    sketch has an error of at most ``3.5 / n`` of the daily count, kept below ``hot_share / 4``.
    """
    share_threshold = 0.75 * hot_share
    top_k = math.ceil(2 / hot_share)
    max_items_tracked = math.ceil(20 / hot_share)
    sketch = F.expr(f"approx_top_k(partition_key, {top_k}, {max_items_tracked})")
    return (
        records.groupBy(utc_date(F.col("arrival_ts")).alias("arrival_date"))
        .agg(sketch.alias("keys"), F.count("*").alias("day_records"))
        .select(
            "arrival_date",
            F.inline("keys").alias("partition_key", "estimated_records"),
            "day_records",
        )
        .filter(F.col("estimated_records") >= share_threshold * F.col("day_records"))
    )


def delivery_lag_by_day(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of the lag from ``event_ts`` to ``arrival_ts`` per UTC arrival date.

    Each is an observed lag in milliseconds, with a relative rank error of at most ``1 / accuracy``.
    """
    lag_ms = F.unix_millis("arrival_ts") - F.unix_millis("event_ts")
    fractions = [percentile / 100 for percentile in percentiles]
    daily_lags = requests.groupBy(
        utc_date(F.col("arrival_ts")).alias("arrival_date")
    ).agg(
        F.count("*").alias("measured_rows"),
        F.percentile_approx(lag_ms, fractions, accuracy).alias("lags"),
    )
    lag_columns = (
        F.col("lags")[i].alias(f"p{percentile}_ms")
        for i, percentile in enumerate(percentiles)
    )
    return daily_lags.select("arrival_date", "measured_rows", *lag_columns)


def count_duplicates_by_day(records: DataFrame) -> DataFrame:
    """Report duplicate counts and the longest retry delay by each message's first UTC arrival date.

    A redelivery duplicates a record; a retry has the same key and payload but a new sequence
    number. Blank payloads are excluded. Only digests are shuffled, after partial aggregation
    within each task.
    """
    arrival = F.col("arrival_ts")
    send_attempts = (
        records.filter(~is_blank(F.col("payload").cast("string")))
        .groupBy(*RECORD_ID_COLUMNS, "arrival_ts", message_digest().alias("message"))
        .agg(F.count("*").alias("deliveries"))
    )
    messages = send_attempts.groupBy("message").agg(
        utc_date(F.min(arrival)).alias("first_sent"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        (F.count("*") - 1).alias("retries"),
        micros_between(F.min(arrival), F.max(arrival)).alias("retry_micros"),
    )
    return messages.groupBy("first_sent").agg(
        F.count("*").alias("messages"),
        F.sum("redeliveries").alias("redeliveries"),
        F.sum("retries").alias("retries"),
        F.ceil(F.max("retry_micros") / 1_000_000).alias("longest_retry_seconds"),
    )


def forecast_hourly_counts(records: DataFrame) -> DataFrame:
    """Return forecast and actual record counts for each of the last day's 24 hours.

    The model has one level per hour of the day, fitted by least squares: the hour's mean over the
    earlier days that have records. Stream retention is about a week, which is too short to
    distinguish a trend or weekly seasonality from noise.
    """
    arrival = F.col("arrival_ts")
    counts = F.array(*(F.expr(f"count_if(hour = {hour})") for hour in range(24)))
    hourly_counts = (
        records.select(
            period_start(arrival, DAY).alias("day"), utc_hour(arrival).alias("hour")
        )
        .groupBy("day")
        .agg(counts.alias("counts"))
        .select("day", F.posexplode("counts").alias("hour", "records"))
    )
    totals = hourly_counts.groupBy("hour").agg(
        F.max("day").alias("last_day"),
        F.max_by("records", "day").alias("actual_records"),
        F.sum("records").alias("all_records"),
        F.count("*").alias("days"),
    )
    historical_mean = F.try_divide(
        F.col("all_records") - F.col("actual_records"), F.col("days") - 1
    )
    hour_start = F.unix_micros("last_day") + F.col("hour").cast("bigint") * to_micros(
        HOUR
    )
    return totals.select(
        F.timestamp_micros(hour_start).alias("hour_start"),
        "actual_records",
        F.coalesce(historical_mean, F.lit(0.0)).alias("forecast_records"),
    )

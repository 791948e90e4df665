"""Reports on the streams, their shards and the landed requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesluice.formats import JSON
from lakesluice.functions.columns import bind_once
from lakesluice.functions.csv_text import split_csv_line, detect_csv_error
from lakesluice.functions.json_text import is_malformed
from lakesluice.functions.text import is_blank
from lakesluice.operators.records import with_text
from lakesluice.operators.requests import parse_request_logs
from lakesluice.operators.shards import describe_lineage, add_key_position
from lakesluice.plans.datasets import LANDED_EVENT_DATES_SQL
from lakesluice.reports import anomalies, capacity, landed, payloads
from lakesluice.schemas import FLAT_REQUEST_SCHEMA, REQUEST_SCHEMA
from lakesluice.sources.tables import (
    LANDED_REQUESTS,
    REQUEST_STREAM,
    STREAM_FORMATS,
    read_table,
)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in request payloads, and which the schema drops or nulls."""
    return payloads.detect_schema_drift(
        read_table(spark, data_dir, REQUEST_STREAM), REQUEST_SCHEMA
    )


def sample_payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one example request per distinct field set, to help build a complete sample record."""
    return payloads.summarize_payload_shapes(
        read_table(spark, data_dir, REQUEST_STREAM)
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values per landed field and day, to help detect producer errors."""
    return landed.completeness_by_day(read_table(spark, data_dir, LANDED_REQUESTS))


FIELD_COMPLETENESS_SQL = """
WITH texts AS (
    SELECT make_date(ingest_year::INT, ingest_month::INT, ingest_day::INT) AS ingest_date,
        (COLUMNS(* EXCLUDE (ingest_year, ingest_month, ingest_day)))::VARCHAR
    FROM landed_requests
), cells AS (
    FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (ingest_date))) AS any_cell FROM texts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_date, any_cell))))
), days AS (
    SELECT ingest_date, column_name, count(*) AS row_count,
        count(*) FILTER (any_cell IS NULL) AS all_null_rows,
        count(*) FILTER (cell IS NULL) AS null_count,
        count(*) FILTER (cell = if(column_name = 'hosts', '[]', '')) AS empty_count,
        (row_count - null_count - empty_count) / row_count AS filled_share
    FROM cells
    GROUP BY ingest_date, column_name
)
SELECT days.*, earlier.filled_share AS previous_share
FROM days LEFT JOIN days AS earlier
    ON earlier.column_name = days.column_name AND earlier.ingest_date = days.ingest_date - 1
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay per event date, so readers know how many later partitions to scan."""
    return landed.lateness_by_event_date(read_table(spark, data_dir, LANDED_REQUESTS))


LATENESS_SQL = f"""
SELECT event_date, (ingest_date - event_date)::INT AS days_late, count(*) AS row_count,
    CASE WHEN event_date IS NOT NULL THEN
        sum(count(*)) OVER (PARTITION BY event_date ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY event_date)
    END AS cumulative_share
FROM ({LANDED_EVENT_DATES_SQL})
GROUP BY event_date, days_late
"""


def daily_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed requests, users and the top product per day, environment and path."""
    return landed.traffic_by_day(read_table(spark, data_dir, LANDED_REQUESTS))


DAILY_TRAFFIC_SQL = """
WITH logs AS (
    SELECT make_date(ingest_year::INT, ingest_month::INT, ingest_day::INT) AS ingest_date, *
    FROM (SELECT DISTINCT * FROM landed_requests)
    WHERE coalesce(auth_header, breadcrumb, environment_name, hosts::VARCHAR,
        document_version::VARCHAR, sku_id::VARCHAR, style_id::VARCHAR, request_uri_query,
        request_uri_stem, time_stamp, trace_context, user_id) IS NOT NULL
), counted AS (
    SELECT *, count(sku_id) OVER (
        PARTITION BY ingest_date, environment_name, request_uri_stem, sku_id) AS sku_requests
    FROM logs
)
SELECT ingest_date, environment_name, request_uri_stem, count(*) AS requests,
    count(DISTINCT nullif(user_id, '')) AS users,
    first(sku_id ORDER BY sku_requests DESC, sku_id) AS top_sku_id,
    max(sku_requests) AS top_sku_requests
FROM counted
GROUP BY ingest_date, environment_name, request_uri_stem
"""


def shard_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's lineage and how many ancestor records must be read before it."""
    streams = {name: read_table(spark, data_dir, name) for name in STREAM_FORMATS}
    return describe_lineage(read_table(spark, data_dir, "stream_shards"), streams)


_SHARD_CHAINS_SQL = """
chains(stream_name, shard_id, ancestor_id, links) AS (
    SELECT stream_name, shard_id, shard_id, 0 FROM stream_shards
    UNION
    SELECT chains.stream_name, chains.shard_id, parent.shard_id, links + 1
    FROM chains
    JOIN stream_shards AS child
        ON child.stream_name = chains.stream_name AND child.shard_id = chains.ancestor_id
    JOIN stream_shards AS parent ON parent.stream_name = child.stream_name
        AND parent.shard_id IN (child.parent_shard_id, child.adjacent_parent_shard_id)
)"""

SHARD_LINEAGE_SQL = f"""
WITH RECURSIVE {_SHARD_CHAINS_SQL}, counts AS (
    SELECT stream_name, shard_id AS ancestor_id, count(DISTINCT sequence_number) AS held
    FROM (
        SELECT 'request_stream' AS stream_name, * FROM request_stream
        UNION ALL SELECT 'request_csv_stream', * FROM request_csv_stream
        UNION ALL SELECT 'product_stream', * FROM product_stream
    )
    GROUP BY ALL
)
SELECT stream_name, shard_id, max(links) AS generation, count(*) - 1 AS ancestors,
    coalesce(sum(held) FILTER (links = 0), 0)::BIGINT AS records,
    coalesce(sum(held) FILTER (links > 0), 0)::BIGINT AS records_before
FROM (SELECT stream_name, shard_id, ancestor_id, max(links) AS links FROM chains GROUP BY ALL)
LEFT JOIN counts USING (stream_name, ancestor_id)
GROUP BY stream_name, shard_id
"""


def ordered_key_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each partition key's write order across the request stream's splits and merges."""
    shards = read_table(spark, data_dir, "stream_shards")
    records = read_table(spark, data_dir, REQUEST_STREAM)
    return add_key_position(
        records, shards.filter(F.col("stream_name") == REQUEST_STREAM)
    )


KEY_ORDER_SQL = f"""
WITH RECURSIVE {_SHARD_CHAINS_SQL}, generations AS (
    SELECT shard_id, max(links) AS links FROM chains
    WHERE stream_name = 'request_stream' GROUP BY shard_id
)
SELECT shard_id, sequence_number, partition_key, coalesce(links, 0) AS generation,
    row_number() OVER (
        PARTITION BY partition_key ORDER BY coalesce(links, 0), sequence_number, shard_id
    ) AS key_position
FROM (SELECT DISTINCT shard_id, sequence_number, partition_key FROM request_stream)
LEFT JOIN generations USING (shard_id)
"""


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partition keys with about 1% or more of a day's requests, which can overload a shard."""
    return capacity.hot_keys_by_day(read_table(spark, data_dir, REQUEST_STREAM))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily delivery lag percentiles, to help decide how long to wait for late logs."""
    return capacity.delivery_lag_by_day(
        parse_request_logs(read_table(spark, data_dir, REQUEST_STREAM))
    )


def repeat_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request redeliveries and retries, and the deduplication window they require."""
    return capacity.count_duplicates_by_day(read_table(spark, data_dir, REQUEST_STREAM))


REPEATS_SQL = """
SELECT timezone('UTC', first_arrival)::DATE AS first_sent, count(*) AS messages,
    sum(deliveries - sendings)::BIGINT AS redeliveries, sum(sendings - 1)::BIGINT AS retries,
    ceil(max(epoch_us(last_arrival) - epoch_us(first_arrival)) / 1e6)::BIGINT
        AS longest_retry_seconds
FROM (
    SELECT min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
        count(*) AS deliveries, count(DISTINCT (shard_id, sequence_number)) AS sendings
    FROM request_stream
    WHERE NOT regexp_full_match(hex(payload), '(20|09|0D|0A)*')
    GROUP BY partition_key, payload
)
GROUP BY first_sent
"""


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct users in the landed requests."""
    return landed.distinct_users_by_day(read_table(spark, data_dir, LANDED_REQUESTS))


def forecast_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last day's hourly request counts with a forecast based on earlier days."""
    return capacity.forecast_hourly_counts(read_table(spark, data_dir, REQUEST_STREAM))


HOURLY_FORECAST_SQL = """
WITH arrivals AS (
    SELECT utc::DATE AS day, hour(utc) AS hour
    FROM (SELECT timezone('UTC', arrival_ts) AS utc FROM request_stream)
), hours AS (
    SELECT max(day) AS last_day, count(DISTINCT day) - 1 AS earlier_days, unnest(range(24)) AS hour
    FROM arrivals
    HAVING count(*) > 0
)
SELECT timezone('UTC', last_day + to_hours(hour)) AS hour_start,
    count(*) FILTER (day = last_day) AS actual_records,
    count(*) FILTER (day < last_day) / greatest(earlier_days, 1) AS forecast_records
FROM hours LEFT JOIN arrivals USING (hour)
GROUP BY last_day, earlier_days, hour
"""


def detect_ingest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and anomalies in volume, error rate and payload size in all three streams."""
    text = F.col("text")
    csv_error = bind_once(
        split_csv_line(text),
        lambda fields: detect_csv_error(fields, FLAT_REQUEST_SCHEMA),
    )
    is_bad_csv = ~is_blank(text) & csv_error.isNotNull()
    streams = {
        name: with_text(read_table(spark, data_dir, name)).withColumn(
            "is_bad", is_malformed(text) if input_format == JSON else is_bad_csv
        )
        for name, input_format in STREAM_FORMATS.items()
    }
    return anomalies.find_anomalies(streams)

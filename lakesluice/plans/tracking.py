"""Streaming jobs that maintain tables of aggregates, sessions or latest document versions."""

from pyspark.sql import DataFrame, SparkSession

from lakesluice.operators.inference import schema_from_sample
from lakesluice.operators.records import parse_records
from lakesluice.operators.requests import parse_request_logs
from lakesluice.schemas import REQUEST_SCHEMA, ROW_ID_COLUMNS, prune_schema
from lakesluice.sources.streams import union_streams
from lakesluice.sources.tables import (
    PRODUCT_STREAM,
    REQUEST_STREAM,
    STREAM_FORMATS,
    stream_table,
)
from lakesluice.storage import new_work_dir
from lakesluice.streaming import monitors
from lakesluice.streaming.sessions import track_sessions
from lakesluice.streaming.staleness import track_stale_requests
from lakesluice.streaming.upsert import upsert_latest

CATALOGUE_SAMPLE = """{
    "skuid": 0, "documentversion": 0, "styleid": 0, "deleted": false, "title": "",
    "price": {"amount": 0.0}
}"""


def shard_union(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Union all streams and track read progress per shard."""
    records = union_streams(
        {name: stream_table(spark, data_dir, name) for name in STREAM_FORMATS}
    )
    return monitors.track_shard_progress(
        records, path or new_work_dir(spark, "shards")
    ).drain()


SHARD_PROGRESS_SQL = """
SELECT stream_name, shard_id, count(*) AS deliveries,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence,
    max(arrival_ts) AS last_arrival
FROM (
    SELECT 'request_stream' AS stream_name, * FROM request_stream
    UNION ALL SELECT 'request_csv_stream', * FROM request_csv_stream
    UNION ALL SELECT 'product_stream', * FROM product_stream
)
GROUP BY stream_name, shard_id
"""


def stream_buffer_volumes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count records and bytes per request shard and 5-minute window, to size buffers, files and shards."""
    records = stream_table(spark, data_dir, REQUEST_STREAM)
    return monitors.track_buffer_volumes(
        records, path or new_work_dir(spark, "volumes")
    ).drain()


BUFFER_VOLUMES_SQL = """
SELECT to_timestamp(floor(epoch_us(arrival_ts) / 300000000) * 300) AS window_start, shard_id,
    count(*) AS deliveries, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    coalesce(max(octet_length(payload)), 0) AS largest_payload
FROM request_stream
GROUP BY window_start, shard_id
"""


def stream_event_time_traffic(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count requests per event hour and environment, updating the counts as late logs arrive."""
    requests = parse_request_logs(
        stream_table(spark, data_dir, REQUEST_STREAM), "environmentName"
    )
    path = path or new_work_dir(spark, "traffic")
    return monitors.track_hourly_traffic(requests, path).drain()


def stream_malformed_alerts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return the one-hour sliding windows in which over 10% of request payloads were malformed."""
    records = stream_table(spark, data_dir, REQUEST_STREAM)
    return monitors.alert_on_malformed(
        records, path or new_work_dir(spark, "alerts")
    ).drain()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Sessionize requests per user with a 30-minute inactivity gap; late data can merge sessions."""
    requests = parse_request_logs(
        stream_table(spark, data_dir, REQUEST_STREAM), "userId", "skuid"
    )
    return track_sessions(requests, path or new_work_dir(spark, "sessions")).drain()


def stream_stale_documents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Find requests served an older document version than one received in the previous 24 hours."""
    schema = prune_schema(REQUEST_SCHEMA, "skuid", "documentversion")
    requests, documents = (
        parse_records(
            stream_table(spark, data_dir, name),
            schema,
            keep=[*ROW_ID_COLUMNS, "arrival_ts"],
        )
        for name in (REQUEST_STREAM, PRODUCT_STREAM)
    )
    path = path or new_work_dir(spark, "stale")
    return track_stale_requests(requests, documents, path).drain()


def upsert_latest_documents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert each product's highest document version and return the catalogue without tombstones."""
    order_by = ["documentversion", "arrival_ts", *ROW_ID_COLUMNS]
    records = stream_table(spark, data_dir, PRODUCT_STREAM)
    versions = (
        parse_records(
            records,
            schema_from_sample(CATALOGUE_SAMPLE),
            keep=["arrival_ts", *ROW_ID_COLUMNS],
        )
        .dropna(subset=["skuid", "documentversion"])
        .select("skuid", *order_by, "styleid", "title", "price.amount", "deleted")
    )
    path = path or new_work_dir(spark, "catalogue")
    latest = upsert_latest(versions, ["skuid"], order_by, "deleted", path).drain()
    return latest.select(
        "skuid", "documentversion", "styleid", "title", "amount", "arrival_ts"
    )

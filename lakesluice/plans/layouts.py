"""Ingestion jobs with custom partitioning, multiple sources or sinks, or deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesluice.formats import CSV, JSON, OUTPUT_FORMATS
from lakesluice.functions.json_text import MALFORMED
from lakesluice.functions.times import parse_event_time
from lakesluice.operators.flatten import flatten_documents
from lakesluice.operators.folders import (
    DATE_PARTITION_COLUMNS,
    is_hashed_partition_value,
    with_date_partitions,
)
from lakesluice.operators.records import parse_records
from lakesluice.schemas import (
    FLAT_REQUEST_SCHEMA,
    PRODUCT_SCHEMA,
    RECORD_ID_COLUMNS,
    REQUEST_SCHEMA,
    prune_schema,
)
from lakesluice.sinks.dataset import Dataset
from lakesluice.sources.streams import read_capture, union_streams
from lakesluice.sources.tables import (
    PRODUCT_STREAM,
    REQUEST_CSV_STREAM,
    REQUEST_STREAM,
    STREAM_FORMATS,
    stream_table,
    table_path,
)
from lakesluice.storage import new_work_dir
from lakesluice.streaming.fan_out import land_in_formats
from lakesluice.streaming.landing import (
    Conversion,
    archive_records,
    land_stream,
    land_by_route,
    land_hourly,
)
from lakesluice.streaming.quarantine import land_with_quarantine
from lakesluice.streaming.redeliveries import land_without_redeliveries
from lakesluice.streaming.repeats import land_without_retries


def stream_scan(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    stream_name: str = REQUEST_STREAM,
    payload_column: str = "payload",
) -> DataFrame:
    """Archive a stream's raw records by arrival date, before their retention period expires."""
    records = read_capture(
        spark, table_path(data_dir, stream_name), payload_column=payload_column
    )
    records = records.select(
        *RECORD_ID_COLUMNS, "partition_key", "arrival_ts", "payload"
    )
    return archive_records(records, path or new_work_dir(spark, "archive")).drain()


ARCHIVED_RECORDS_SQL = """
SELECT shard_id, sequence_number, partition_key, arrival_ts, payload,
    strftime(utc, '%Y') AS year, strftime(utc, '%m') AS month, strftime(utc, '%d') AS day
FROM (SELECT *, timezone('UTC', arrival_ts) AS utc FROM request_stream)
"""


def land_by_event_hour(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write request logs partitioned by event hour, falling back to arrival hour."""
    records = stream_table(spark, data_dir, REQUEST_STREAM)
    logs = parse_records(records, REQUEST_SCHEMA, keep=["arrival_ts"])
    path = path or new_work_dir(spark, "hourly")
    return land_hourly(logs, parse_event_time(F.col("timeStamp")), path).drain()


def route_by_environment(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Partition request logs by environment and arrival date; return row counts per partition.

    Environment names that are invalid in a path are hashed. The result shows the original names.
    """
    conversion = Conversion(REQUEST_SCHEMA, date_column="arrival_ts")
    logs = conversion.convert(stream_table(spark, data_dir, REQUEST_STREAM))
    raw_name = F.col("environmentName")
    environment = F.when(raw_name != "", raw_name).otherwise("unknown")
    job = land_by_route(
        logs, "environment", environment, path or new_work_dir(spark, "routed")
    )
    partition = F.col("environment")
    display_name = (
        F.when(is_hashed_partition_value(partition), raw_name)
        .otherwise(partition)
        .alias("environment")
    )
    return (
        job.drain()
        .groupBy(display_name, *DATE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )


def merge_json_and_csv_streams(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write JSON and legacy CSV request logs to one dataset, partitioned by arrival date."""

    def read_logs(stream_name: str, schema: StructType) -> DataFrame:
        conversion = Conversion(
            schema, STREAM_FORMATS[stream_name], date_column="arrival_ts"
        )
        return conversion.convert(stream_table(spark, data_dir, stream_name))

    host_array = F.when(F.col("host").isNotNull(), F.array("host"))
    csv_logs = read_logs(REQUEST_CSV_STREAM, FLAT_REQUEST_SCHEMA).withColumn(
        "host", host_array
    )
    merged = union_streams(
        {JSON: read_logs(REQUEST_STREAM, REQUEST_SCHEMA), CSV: csv_logs},
        "source_format",
    )
    return land_stream(
        merged, Dataset.for_rows(merged, path or new_work_dir(spark, "merged"))
    ).drain()


def fan_out_formats(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write request logs in all three formats from one read; return control totals per format."""
    logs = Conversion(FLAT_REQUEST_SCHEMA).convert(
        stream_table(spark, data_dir, REQUEST_STREAM)
    )
    landed = land_in_formats(logs, path or new_work_dir(spark, "formats")).drain()
    text = F.concat_ws("", "breadcrumb", "requestUriQuery")
    aggregations = [
        F.count("*").alias("row_count"),
        F.count("skuid").alias("rows_with_sku"),
        F.count_distinct(F.nullif("traceContext", F.lit(""))).alias("distinct_traces"),
        F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("text_chars"),
    ]
    # Aggregate each format separately so that an empty dataset still produces a row of zeros.
    totals = {
        name: landed.filter(F.col("output_format") == name).agg(*aggregations)
        for name in OUTPUT_FORMATS
    }
    return union_streams(totals, "output_format")


def flatten_nested_to_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Flatten product documents to one row per stock entry and write them as CSV by arrival date."""
    schema = prune_schema(
        PRODUCT_SCHEMA, "skuid", "documentversion", "title", "price", "stock"
    )
    records = stream_table(spark, data_dir, PRODUCT_STREAM)
    parsed = parse_records(records, schema, keep=["arrival_ts", "fault"])
    documents = with_date_partitions(
        parsed.filter(~F.col("fault").eqNullSafe(MALFORMED)), "arrival_ts"
    )
    rows = flatten_documents(documents.drop("arrival_ts", "fault"), "stock")
    return land_stream(
        rows, Dataset.for_rows(rows, path or new_work_dir(spark, "stock"), CSV)
    ).drain()


def quarantine_json_records(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write valid JSON request logs and quarantine those with syntax, encoding or type errors."""
    return _run_quarantine_job(spark, data_dir, REQUEST_STREAM, REQUEST_SCHEMA, path)


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write valid CSV request logs; quarantine headers and encoding, field count or type errors."""
    return _run_quarantine_job(
        spark, data_dir, REQUEST_CSV_STREAM, FLAT_REQUEST_SCHEMA, path
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest the request stream, deduplicating records redelivered by the source."""
    job = land_without_redeliveries(
        stream_table(spark, data_dir, REQUEST_STREAM),
        Conversion(REQUEST_SCHEMA),
        path or new_work_dir(spark, "delivered-once"),
    )
    return job.drain().select(
        *RECORD_ID_COLUMNS,
        "element_index",
        "traceContext",
        "userId",
        *DATE_PARTITION_COLUMNS
    )


def stream_drop_producer_retries(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest CSV request logs, deduplicating producer retries that have new sequence numbers."""
    job = land_without_retries(
        stream_table(spark, data_dir, REQUEST_CSV_STREAM).select(
            "partition_key", "payload"
        ),
        Conversion(FLAT_REQUEST_SCHEMA, CSV, keep=["partition_key"]),
        path or new_work_dir(spark, "sent-once"),
    )
    return job.drain().drop(*DATE_PARTITION_COLUMNS)


def _run_quarantine_job(
    spark: SparkSession,
    data_dir: str,
    stream_name: str,
    schema: StructType,
    path: str | None,
) -> DataFrame:
    job = land_with_quarantine(
        stream_table(spark, data_dir, stream_name),
        schema,
        STREAM_FORMATS[stream_name],
        path or new_work_dir(spark, "screened"),
        keep=RECORD_ID_COLUMNS,
    )
    return job.drain().select(*RECORD_ID_COLUMNS, "outcome", "traceContext", "payload")

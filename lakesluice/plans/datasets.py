"""Batch jobs that write, convert, repartition and read date-partitioned datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesluice.formats import CSV, JSON, PARQUET
from lakesluice.functions.times import date_from_parts, parse_event_time
from lakesluice.maintenance.relayout import convert_format, write_by_event_date
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS, Clock, with_write_date
from lakesluice.operators.requests import ingest_date, with_ingest_date_partitions
from lakesluice.plans import REPLAY_CLOCK
from lakesluice.reports.files import describe_files
from lakesluice.schemas import INGEST_PARTITION_COLUMNS, REQUEST_SCHEMA
from lakesluice.sinks.dataset import Dataset, write_dataset
from lakesluice.sources.tables import LANDED_REQUESTS, REQUEST_STREAM, read_table
from lakesluice.storage import new_work_dir
from lakesluice.streaming.landing import Conversion

_REPLAY_DATE_SQL = f"{REPLAY_CLOCK:'%Y' AS year, '%m' AS month, '%d' AS day}"
_INGEST_DATE_SQL = "ingest_year AS year, ingest_month AS month, ingest_day AS day"


def sink_parquet(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Write events as Snappy Parquet partitioned by write date, preserving all types and values."""
    return _write_table_by_date(spark, data_dir, "events", PARQUET, path, clock)


def sink_json(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Write events as JSON Lines partitioned by write date.

    Microsecond timestamps and full numeric precision are preserved.
    """
    return _write_table_by_date(spark, data_dir, "events", JSON, path, clock)


DATED_EVENTS_SQL = f"SELECT *, {_REPLAY_DATE_SQL} FROM events"


def sink_csv(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Write documents as CSV partitioned by write date, preserving quotes, padding and newlines."""
    return _write_table_by_date(spark, data_dir, "documents", CSV, path, clock)


DATED_DOCUMENTS_SQL = f"""
SELECT doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang, nullif(source, '') AS source,
    n_chars, {_REPLAY_DATE_SQL}
FROM documents
"""


def rebalance(
    spark: SparkSession, data_dir: str, path: str | None = None, num_files: int = 10
) -> DataFrame:
    """Write request logs as one batch of evenly sized files and return their ranked row counts."""
    dataset = Conversion(REQUEST_SCHEMA, files_per_batch=num_files).append(
        read_table(spark, data_dir, REQUEST_STREAM),
        path or new_work_dir(spark, "balanced"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("row_count")))
    return describe_files(dataset.read(spark)).select(
        rank.alias("file_rank"), "row_count"
    )


def convert_dataset_format(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write landed requests as JSON Lines, then convert each daily partition to Parquet."""
    path = path or new_work_dir(spark, "converted")
    json_dataset = _write_landed_requests(spark, data_dir, f"{path}/json", JSON)
    return convert_format(spark, json_dataset, f"{path}/parquet", PARQUET).read(spark)


REQUESTS_BY_INGEST_DATE_SQL = f"""
SELECT * EXCLUDE (ingest_year, ingest_month, ingest_day), {_INGEST_DATE_SQL} FROM landed_requests
"""


def read_partition_range(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    first: date = date(2024, 2, 9),
    last: date = date(2024, 2, 15),
) -> DataFrame:
    """Write landed requests to daily partitions, then read production requests in a date range."""
    dataset = _write_landed_requests(
        spark, data_dir, path or new_work_dir(spark, "daily"), PARQUET
    )
    return (
        dataset.read_range(spark, first, last)
        .filter(F.col("environment_name") == "prod")
        .select(
            "trace_context",
            "user_id",
            "sku_id",
            "hosts",
            "request_uri_stem",
            *DATE_PARTITION_COLUMNS,
        )
    )


PRODUCTION_WEEK_SQL = f"""
SELECT trace_context, user_id, sku_id, hosts, request_uri_stem, {_INGEST_DATE_SQL}
FROM landed_requests
WHERE environment_name = 'prod'
    AND ingest_year || ingest_month || ingest_day BETWEEN '20240209' AND '20240215'
"""


def relayout_by_event_date(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rewrite landed requests partitioned by event date and count the rows that changed partition."""
    event_time = parse_event_time(F.col("time_stamp"))
    dataset = write_by_event_date(
        read_table(spark, data_dir, LANDED_REQUESTS),
        event_time,
        ingest_date(),
        path or new_work_dir(spark, "by-event-date"),
    )
    counts_df = (
        dataset.read(spark)
        .groupBy(*DATE_PARTITION_COLUMNS, *INGEST_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rows"), F.count_if(event_time.isNull()).alias("undated")
        )
    )
    partition_changed = date_from_parts(*DATE_PARTITION_COLUMNS) != ingest_date()
    return counts_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(partition_changed, F.col("rows")).otherwise(0)).alias(
            "moved_rows"
        ),
        F.sum("undated").alias("undated_rows"),
        F.count("*").alias("source_days"),
    )


LANDED_EVENT_DATES_SQL = r"""
SELECT make_date(ingest_year::INT, ingest_month::INT, ingest_day::INT) AS ingest_date,
    CASE WHEN regexp_full_match(time_stamp, '(?i)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN timezone('UTC', try_strptime(
            replace(upper(time_stamp), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))::DATE
    END AS event_date
FROM landed_requests
"""

EVENT_DATE_ORIGINS_SQL = f"""
SELECT strftime(folder, '%Y') AS year, strftime(folder, '%m') AS month,
    strftime(folder, '%d') AS day, count(*) AS row_count,
    count(*) FILTER (folder <> ingest_date) AS moved_rows,
    count(*) FILTER (event_date IS NULL) AS undated_rows,
    count(DISTINCT ingest_date) AS source_days
FROM (SELECT *, coalesce(event_date, ingest_date) AS folder FROM ({LANDED_EVENT_DATES_SQL}))
GROUP BY folder
"""


def _write_table_by_date(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    file_format: str,
    path: str | None,
    clock: Clock,
) -> DataFrame:
    df = with_write_date(read_table(spark, data_dir, table_name), clock)
    return write_dataset(df, path or new_work_dir(spark, table_name), file_format).read(
        spark
    )


def _write_landed_requests(
    spark: SparkSession, data_dir: str, path: str, file_format: str
) -> Dataset:
    df = with_ingest_date_partitions(read_table(spark, data_dir, LANDED_REQUESTS))
    return write_dataset(df, path, file_format)

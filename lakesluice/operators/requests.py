"""Request log parsing and ingest date helpers for the landed requests table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.columns import with_column_no_pushdown
from lakesluice.functions.times import date_from_parts, parse_event_time
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS
from lakesluice.operators.records import parse_records
from lakesluice.schemas import INGEST_PARTITION_COLUMNS, REQUEST_SCHEMA, prune_schema


def parse_request_logs(records_df: DataFrame, *fields: str) -> DataFrame:
    """Parse JSON request logs into ``arrival_ts``, ``event_ts`` and ``fields``.

    Rows without a valid event time are dropped.
    """
    logs_df = parse_records(
        records_df,
        prune_schema(REQUEST_SCHEMA, "timeStamp", *fields),
        keep=["arrival_ts"],
    )
    timestamped_df = with_column_no_pushdown(
        logs_df, "event_ts", parse_event_time(F.col("timeStamp"))
    )
    return timestamped_df.filter("event_ts IS NOT NULL").select(
        "arrival_ts", "event_ts", *fields
    )


def ingest_date() -> Column:
    """Build a landed request's ingest date from its ingest partition columns."""
    return date_from_parts(*INGEST_PARTITION_COLUMNS).alias("ingest_date")


def with_ingest_date_partitions(landed_df: DataFrame) -> DataFrame:
    """Rename the ingest date columns to the year, month and day partition columns."""
    return landed_df.withColumnsRenamed(
        dict(zip(INGEST_PARTITION_COLUMNS, DATE_PARTITION_COLUMNS))
    )

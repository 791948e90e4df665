"""Ingestion and maintenance jobs for caller-supplied streams and datasets, with control totals."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesluice.functions.times import DAY
from lakesluice.maintenance.backfill import backfill
from lakesluice.maintenance.compaction import compact
from lakesluice.maintenance.retention import (
    list_expired_partitions,
    list_obsolete_rewrite_dirs,
)
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS, Clock
from lakesluice.operators.inference import schema_from_sample
from lakesluice.reports.files import describe_folders
from lakesluice.schemas import (
    LANDED_COLUMN_MAPPING,
    RECORD_ID_COLUMNS,
    REQUEST_SCHEMA,
    prune_schema,
)
from lakesluice.sinks.dataset import Dataset
from lakesluice.storage import Location
from lakesluice.streaming.job import DEFAULT_INTERVAL, StreamJob
from lakesluice.streaming.landing import Conversion, land_stream
from lakesluice.streaming.redeliveries import DeduplicatingWriter
from lakesluice.streaming.sql_table import land_as_table

ARRIVAL_DATE_CONVERSION = Conversion(REQUEST_SCHEMA, date_column="arrival_ts")


def build_interval_landing_job(
    records: DataFrame,
    path: str,
    interval: timedelta = DEFAULT_INTERVAL,
    clock: Clock = None,
) -> StreamJob:
    """Build a job that writes request logs once per ``interval``, partitioned by processing date.

    An empty interval writes nothing. The job's output is the row and file counts per partition.
    """
    job = Conversion(REQUEST_SCHEMA, clock=clock).stream(
        records, path, interval=interval
    )
    summary_columns = [*DATE_PARTITION_COLUMNS, "row_count", "files"]
    return replace(
        job, read=lambda: describe_folders(job.read()).select(summary_columns)
    )


def build_request_append_job(
    records: DataFrame, dataset: Dataset, clock: Clock = None
) -> StreamJob:
    """Build a streaming job that appends request logs to a dataset created by another writer."""
    rows = Conversion(REQUEST_SCHEMA, clock=clock).convert(records)
    return land_stream(rows.withColumnsRenamed(LANDED_COLUMN_MAPPING), dataset)


def bootstrap_from_archive(
    archive: DataFrame, stream: DataFrame, path: str, **source_columns
) -> DataFrame:
    """Load an archive of request logs, then ingest an overlapping stream without duplicates.

    The archive's end position and gaps need not be known. ``origin`` records each row's source.
    ``source_columns`` passes the source's column names to :class:`DeduplicatingWriter`.
    """
    writer = DeduplicatingWriter(
        Conversion(REQUEST_SCHEMA, keep=["origin"]), path, **source_columns
    )
    writer.append(archive.withColumn("origin", F.lit("archive")), "archive")
    return writer.stream(stream.withColumn("origin", F.lit("stream"))).drain()


def publish_requests_table(records: DataFrame, path: str, table: str) -> DataFrame:
    """Write request logs to the SQL table ``table``; return daily row and distinct trace counts."""
    return _count_traces_by_day(
        land_as_table(ARRIVAL_DATE_CONVERSION.convert(records), path, table).drain(),
        "traceContext",
    )


def run_partition_maintenance(
    archive: DataFrame,
    dataset: Dataset,
    retention_start: date,
    backfill_range: tuple[date, date],
    first_open_date: date,
    max_rows_per_file: int = 100_000,
) -> list[Location]:
    """Backfill request logs for ``backfill_range`` and compact the retained, closed partitions.

    Runs in place and is safe to rerun at any point. Compaction skips ``first_open_date`` onwards.
    Returns the expired partitions and replaced files for the dataset's owner to delete.
    """
    spark = archive.sparkSession
    backfill(archive, ARRIVAL_DATE_CONVERSION, dataset, *backfill_range)
    compact(spark, dataset, max_rows_per_file, retention_start, first_open_date - DAY)
    return [
        *list_expired_partitions(spark, dataset, retention_start),
        *list_obsolete_rewrite_dirs(spark, dataset),
    ]


def summarize_daily_partitions(landed: DataFrame) -> DataFrame:
    """Count rows, rows with a SKU and data files per daily partition of landed request logs."""
    return landed.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count("skuid").alias("rows_with_sku"),
        F.count_distinct("_metadata.file_path").alias("data_files"),
    )


def land_traces(records: DataFrame, path: str, clock: Clock = None) -> DataFrame:
    """Write each request's trace context, SKU and record ID, resuming from the checkpoint."""
    conversion = Conversion(
        prune_schema(REQUEST_SCHEMA, "traceContext", "skuid"),
        clock=clock,
        keep=RECORD_ID_COLUMNS,
    )
    return conversion.stream(records, path).drain()


def land_with_latest_sample(
    records: DataFrame, samples: Sequence[str], path: str
) -> DataFrame:
    """Write new records by arrival date, using the schema inferred from the latest sample.

    Existing files are not rewritten. The result uses the merged schema of all samples, with nulls
    for fields that were absent when a row was written.
    """
    conversion = Conversion.from_sample(samples[-1], date_column="arrival_ts")
    conversion.stream(records, path).drain()
    dataset = Dataset(path, conversion.schema)
    for older_sample in samples[:-1]:
        dataset = dataset.widened(schema_from_sample(older_sample))
    sorted_schema = prune_schema(dataset.schema, *sorted(dataset.schema.names))
    return Dataset(path, sorted_schema).read(records.sparkSession)


def land_events(records: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Write JSON events by ``ts`` date; return the count and total value per day and event type."""
    conversion = Conversion(
        schema, date_column="ts", json_options={"allowNonNumericNumbers": "true"}
    )
    landed = conversion.stream(records, path).drain()
    return landed.groupBy(*DATE_PARTITION_COLUMNS, "event_type").agg(
        F.count("*").alias("event_count"), F.sum("value").alias("total_value")
    )


def append_requests(
    spark: SparkSession, dataset: Dataset, batches: Iterable[tuple[DataFrame, Clock]]
) -> DataFrame:
    """Parse and append batches of raw request logs, each partitioned by its clock's date.

    Returns row and distinct trace counts for every day in the dataset.
    """
    for records, clock in batches:
        rows = Conversion(REQUEST_SCHEMA, clock=clock).convert(records)
        dataset.append(rows.withColumnsRenamed(LANDED_COLUMN_MAPPING))
    return _count_traces_by_day(dataset.read(spark), "trace_context")


def backfill_requests(
    records: DataFrame, dataset: Dataset, start_date: date, end_date: date
) -> DataFrame:
    """Backfill request logs for a date range; return daily counts of rows and rows with a SKU."""
    backfill(records, Conversion(REQUEST_SCHEMA), dataset, start_date, end_date)
    return summarize_daily_partitions(dataset.read(records.sparkSession)).drop(
        "data_files"
    )


def compact_daily_partitions(
    spark: SparkSession, dataset: Dataset, max_rows_per_file: int = 100_000
) -> DataFrame:
    """Compact every daily partition and return the resulting row and file counts per day."""
    file_counts = compact(spark, dataset, max_rows_per_file)
    compacted = dataset.read(spark)
    row_frequencies = compacted.groupBy(compacted.columns).agg(
        F.count("*").alias("_copies")
    )
    daily_counts = row_frequencies.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return daily_counts.join(file_counts, list(DATE_PARTITION_COLUMNS))


def _count_traces_by_day(landed: DataFrame, trace_column: str) -> DataFrame:
    grouped_by_day = landed.groupBy(*DATE_PARTITION_COLUMNS)
    return grouped_by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(trace_column).alias("distinct_traces"),
    )

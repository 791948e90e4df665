"""Streaming ingestion jobs for every combination of input and output format."""

from pyspark.sql import DataFrame, SparkSession

from lakesluice.formats import CSV, JSON, PARQUET
from lakesluice.operators.folders import Clock
from lakesluice.plans import REPLAY_CLOCK
from lakesluice.schemas import FLAT_REQUEST_SAMPLE, PRODUCT_SAMPLE, REQUEST_SAMPLE
from lakesluice.sources.tables import (
    PRODUCT_STREAM,
    REQUEST_CSV_STREAM,
    REQUEST_STREAM,
    CapturedStreamOpener,
    read_table,
    stream_table,
)
from lakesluice.storage import new_work_dir
from lakesluice.streaming.configured import drain_configured_jobs
from lakesluice.streaming.landing import Conversion


def stream_json_to_parquet(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Convert JSON request logs to Snappy Parquet, partitioned by write date (the main job)."""
    conversion = Conversion.from_sample(REQUEST_SAMPLE, JSON, PARQUET, clock=clock)
    return _run_conversion(spark, data_dir, REQUEST_STREAM, conversion, path)


def stream_json_to_json(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Convert nested product documents to JSON Lines, recursively pruned to the sample's schema."""
    conversion = Conversion.from_sample(PRODUCT_SAMPLE, JSON, JSON, clock=clock)
    return _run_conversion(spark, data_dir, PRODUCT_STREAM, conversion, path)


def stream_json_to_csv(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Convert JSON request logs to headerless CSV, with the hosts array as a JSON string."""
    conversion = Conversion.from_sample(FLAT_REQUEST_SAMPLE, JSON, CSV, clock=clock)
    return _run_conversion(spark, data_dir, REQUEST_STREAM, conversion, path)


def stream_csv_to_parquet(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Convert CSV request logs to Parquet using a schema inferred from a JSON sample."""
    conversion = Conversion.from_sample(FLAT_REQUEST_SAMPLE, CSV, PARQUET, clock=clock)
    return _run_conversion(spark, data_dir, REQUEST_CSV_STREAM, conversion, path)


def stream_csv_to_json(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Convert CSV request logs to JSON Lines with named, typed fields."""
    conversion = Conversion.from_sample(FLAT_REQUEST_SAMPLE, CSV, JSON, clock=clock)
    return _run_conversion(spark, data_dir, REQUEST_CSV_STREAM, conversion, path)


def stream_csv_to_csv(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    clock: Clock = REPLAY_CLOCK,
) -> DataFrame:
    """Normalize ragged CSV request logs into CSV files where every record has all twelve fields."""
    conversion = Conversion.from_sample(FLAT_REQUEST_SAMPLE, CSV, CSV, clock=clock)
    return _run_conversion(spark, data_dir, REQUEST_CSV_STREAM, conversion, path)


def run_configured_jobs(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Validate each job in ``job_settings``, run the valid ones, and report every job's outcome."""
    return drain_configured_jobs(
        read_table(spark, data_dir, "job_settings"),
        CapturedStreamOpener(data_dir),
        path or new_work_dir(spark, "jobs"),
    )


def _run_conversion(
    spark: SparkSession,
    data_dir: str,
    stream_name: str,
    conversion: Conversion,
    path: str | None,
) -> DataFrame:
    records_df = stream_table(spark, data_dir, stream_name)
    return conversion.stream(
        records_df, path or new_work_dir(spark, stream_name)
    ).drain()

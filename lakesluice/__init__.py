"""Ingest raw JSON or CSV streams into date-partitioned Parquet, JSON or CSV datasets with Spark."""

from lakesluice.errors import JobRefused
from lakesluice.formats import CSV, JSON, PARQUET
from lakesluice.operators.inference import schema_from_files, schema_from_sample
from lakesluice.operators.records import parse_records
from lakesluice.sinks.dataset import Dataset
from lakesluice.sources.kinesis import read_kinesis
from lakesluice.sources.streams import read_capture, read_stream
from lakesluice.streaming.job import StreamJob
from lakesluice.streaming.landing import Conversion

__all__ = [
    "CSV",
    "JSON",
    "PARQUET",
    "Conversion",
    "Dataset",
    "JobRefused",
    "StreamJob",
    "parse_records",
    "read_capture",
    "read_kinesis",
    "read_stream",
    "schema_from_files",
    "schema_from_sample",
]

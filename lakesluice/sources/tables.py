"""Read a data directory with one ``NAME.parquet`` file or directory per table or captured stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakesluice.errors import JobRefused
from lakesluice.formats import CSV, JSON
from lakesluice.schemas import RECORD_SCHEMA
from lakesluice.sources.streams import stream_files
from lakesluice.storage import Location

REQUEST_STREAM = "request_stream"
REQUEST_CSV_STREAM = "request_csv_stream"
PRODUCT_STREAM = "product_stream"
LANDED_REQUESTS = "landed_requests"

STREAM_FORMATS = {REQUEST_STREAM: JSON, REQUEST_CSV_STREAM: CSV, PRODUCT_STREAM: JSON}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(RECORD_SCHEMA) if name in STREAM_FORMATS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Replay a captured stream from its oldest record. See :func:`stream_files` for options."""
    return stream_files(spark, table_path(data_dir, name), RECORD_SCHEMA, **options)


@dataclass(frozen=True)
class CapturedStreamOpener:
    """Opens captured streams in a data directory by name, as a substitute for a live source.

    The region and role are passed as source options, although the file source ignores them.
    """

    data_dir: str
    names: tuple[str, ...] = tuple(STREAM_FORMATS)

    @classmethod
    def found_in(cls, spark: SparkSession, data_dir: str) -> CapturedStreamOpener:
        """Create an opener that treats every table in ``data_dir`` as a captured stream."""
        entries = Location(spark, data_dir).glob("*.parquet")
        return cls(data_dir, tuple(entry.removesuffix(".parquet") for entry in entries))

    def __call__(
        self, spark: SparkSession, stream_name: str, region: str, role: str
    ) -> DataFrame:
        if stream_name not in self.names:
            raise JobRefused(
                "unknown_stream", f"{stream_name!r} is not one of {self.names}"
            )
        return stream_table(spark, self.data_dir, stream_name, region=region, role=role)

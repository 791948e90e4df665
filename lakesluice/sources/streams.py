"""Streaming sources of raw records, with the producer's bytes in the ``payload`` column."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesluice.storage import Location


def read_stream(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    *,
    payload_column: str = "payload",
    schema: StructType | None = None,
) -> DataFrame:
    """Read any Structured Streaming source. The source maps its shards to Spark partitions."""
    reader = spark.readStream.format(source_format).options(**options)
    return _normalize_records(reader.load(schema=schema), payload_column)


def read_capture(
    spark: SparkSession,
    path: str,
    *,
    payload_column: str = "payload",
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read records captured in Parquet files as a stream. See :func:`stream_files`."""
    return _normalize_records(
        stream_files(spark, path, schema, **options), payload_column
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    batch_bytes: int | None = 2**40,
    **options: str,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first, picking up new files as they arrive.

    A backlog is split into micro-batches of ``batch_bytes`` so that a failure late in a long
    catch-up does not reprocess all of it; None disables the limit. ``options`` are passed to
    Spark's file source.
    """
    if batch_bytes and "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(batch_bytes))
    schema = schema or spark.read.parquet(path).schema
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def union_streams(
    streams: Mapping[str, DataFrame], source_column: str = "stream_name"
) -> DataFrame:
    """Union sources without deduplicating, recording each row's source in ``source_column``.

    In a streaming query, each source tracks its own offsets.
    """
    labelled_dfs = (
        df.select(F.lit(name).alias(source_column), "*") for name, df in streams.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _normalize_records(source_df: DataFrame, payload_column: str) -> DataFrame:
    records = source_df.withColumnRenamed(payload_column, "payload")
    return records.withColumn("payload", F.col("payload").cast("binary"))

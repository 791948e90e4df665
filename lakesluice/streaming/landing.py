"""Landing jobs that write raw records to date-partitioned files with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from lakesluice.errors import JobRefused
from lakesluice.formats import (
    CSV,
    INPUT_FORMATS,
    JSON,
    OUTPUT_FORMATS,
    PARQUET,
    validate_flat_schema,
    validate_format,
)
from lakesluice.functions.text import UTF_8
from lakesluice.operators.folders import (
    DATE_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    Clock,
    safe_partition_value,
    rebalance_by_partition,
    repartition_round_robin,
    with_date_partitions,
    with_event_hour,
    with_write_date,
)
from lakesluice.operators.inference import schema_from_sample
from lakesluice.operators.records import parse_records, validate_no_column_conflicts
from lakesluice.sinks.dataset import Dataset, get_stream_batch_name
from lakesluice.storage import Location
from lakesluice.streaming.job import (
    DEFAULT_INTERVAL,
    DEFAULT_JOB_NAME,
    StreamJob,
    get_checkpoint_path,
)


@dataclass(frozen=True)
class Conversion:
    """Converts raw records to rows of a date-partitioned dataset. Validates options on creation.

    Attributes:
        schema: The fields to keep and their types. CSV fields are matched by position.
        input_format: JSON or CSV.
        output_format: PARQUET, JSON or CSV.
        clock: Source of the write date; the current time by default. A callable runs per batch.
        date_column: A record column or field that supplies the partition date instead of the clock.
        folders: The names of the year, month and day partition columns.
        keep: Record columns to pass through, placed before the parsed fields.
        files_per_batch: Repartitions each batch evenly into this many files. Requires a shuffle.
        gather_days: Rebalances by date partition instead, for batches that span many days.
        charset: The character set of the payloads.
        json_options: Additional options for Spark's JSON parser.
    """

    schema: StructType
    input_format: str = JSON
    output_format: str = PARQUET
    clock: Clock = None
    date_column: str | None = None
    folders: Sequence[str] = DATE_PARTITION_COLUMNS
    keep: Sequence[str] = ()
    files_per_batch: int | None = None
    gather_days: bool = False
    charset: str = UTF_8
    json_options: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        validate_format(self.input_format, INPUT_FORMATS)
        validate_format(self.output_format, OUTPUT_FORMATS)
        validate_no_column_conflicts(self.schema, self.folders, "partition_clash")
        if CSV in (self.input_format, self.output_format):
            validate_flat_schema(self.schema)
        if self.gather_days and self.files_per_batch:
            raise ValueError("choose either files_per_batch or gather_days")

    @classmethod
    def from_sample(cls, sample: str, *formats: str, **options) -> Conversion:
        """Create a conversion whose schema is inferred once from an inline JSON sample record.

        Inferred fields are sorted by name, so CSV payloads must list them in that order.
        """
        return cls(schema_from_sample(sample), *formats, **options)

    def convert(self, records: DataFrame) -> DataFrame:
        """Parse batch or streaming records into typed rows with partition columns."""
        output_columns = {None, *self.keep, *self.schema.names}
        temp_columns = [] if self.date_column in output_columns else [self.date_column]
        df = parse_records(
            records,
            self.schema,
            self.input_format,
            keep=[*self.keep, *temp_columns],
            charset=self.charset,
            json_options=self.json_options,
        )
        if self.date_column is None:
            df = with_write_date(df, self.clock, self.folders)
        else:
            df = with_date_partitions(df, self.date_column, self.folders).drop(
                *temp_columns
            )
        if self.gather_days:
            return rebalance_by_partition(df, self.folders)
        return repartition_round_robin(df, self.files_per_batch)

    def append(self, records: DataFrame, path: str) -> Dataset:
        """Convert one batch of records and append it to the dataset at ``path``."""
        df = self.convert(records)
        dataset = Dataset.for_rows(df, path, self.output_format, self.folders)
        dataset.append(df)
        return dataset

    def stream(
        self,
        records: DataFrame,
        path: str,
        *,
        name: str = DEFAULT_JOB_NAME,
        interval: timedelta = DEFAULT_INTERVAL,
        batch_folders: bool = False,
        commit_log: bool = False,
    ) -> StreamJob:
        """Build a job that converts a stream and writes it to ``path``. See :func:`land_stream`."""
        df = self.convert(records)
        dataset = Dataset.for_rows(
            df, path, self.output_format, self.folders, batch_folders
        )
        job = land_stream(df, dataset, name=name, commit_log=commit_log).every(interval)
        if not callable(self.clock):
            return job
        if commit_log:
            raise ValueError("Spark's file sink cannot ask a function for the time")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            dataset.append_once(
                self.convert(batch_df), get_stream_batch_name(batch_df, batch_id)
            )

        return replace(job, writer=records.writeStream.foreachBatch(write_batch))


def land_stream(
    df: DataFrame,
    dataset: Dataset,
    *,
    name: str = DEFAULT_JOB_NAME,
    commit_log: bool = False,
) -> StreamJob:
    """Build a job that appends a stream to a dataset, checkpointing under ``name``.

    The dataset may contain files from other writers, unless ``commit_log`` is enabled (see
    :meth:`Dataset.stream_writer`). A job started with a commit log keeps using it on restart.
    """
    spark = df.sparkSession
    checkpoint_path = get_checkpoint_path(dataset.path, name)
    has_checkpoint = Location(spark, checkpoint_path).exists()
    if has_checkpoint and dataset.has_commit_log(spark):
        commit_log = True
    else:
        # Spark would silently skip any batch whose ID is already in an earlier job's commit log.
        dataset.require_plain_folders(spark)
        if commit_log and (
            dataset.list_folders(spark) or dataset.unpublished_files(spark)
        ):
            raise JobRefused(
                "foreign_dataset", f"a commit log would hide files in {dataset.path}"
            )
    dataset.require_fit(spark)
    writer = dataset.stream_writer(df, commit_log=commit_log)
    return StreamJob(
        spark,
        writer,
        checkpoint_path,
        lambda: dataset.read(spark),
        prepare=lambda: dataset.claim(spark),
    )


def archive_records(records: DataFrame, path: str) -> StreamJob:
    """Archive raw records unchanged, partitioned by arrival date, for later reprocessing."""
    partitioned_df = with_date_partitions(records, "arrival_ts")
    return land_stream(partitioned_df, Dataset.for_rows(partitioned_df, path))


def land_hourly(df: DataFrame, event_time: Column, path: str) -> StreamJob:
    """Write rows partitioned by the UTC hour of their event time, falling back to ``arrival_ts``.

    Late rows are appended to earlier partitions and are never dropped.
    """
    hourly_df = with_event_hour(df, event_time, df["arrival_ts"]).drop("arrival_ts")
    dataset = Dataset.for_rows(hourly_df, path, folders=HOUR_PARTITION_COLUMNS)
    return land_stream(
        rebalance_by_partition(hourly_df, HOUR_PARTITION_COLUMNS), dataset
    )


def land_by_route(
    df: DataFrame, route_column: str, route: Column, path: str
) -> StreamJob:
    """Write date-partitioned rows under a top-level ``route_column`` partition set to ``route``.

    ``route`` may evaluate to any string. Any reader can recover the values from the partition
    paths, except those that cannot be stored in a directory name; see :func:`safe_partition_value`.
    """
    partition_columns = (route_column, *DATE_PARTITION_COLUMNS)
    validate_no_column_conflicts(df.schema, [route_column], "partition_clash")
    routed_df = df.withColumn(route_column, safe_partition_value(route, route_column))
    return land_stream(
        rebalance_by_partition(routed_df, partition_columns),
        Dataset.for_rows(routed_df, path, folders=partition_columns),
    )

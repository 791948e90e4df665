"""Deduplicate records that a source redelivers or that overlap with an archive.

A redelivery is an exact copy of a record, including its original arrival time, so duplicates can be
detected against the target dataset without streaming state. A record that arrived after the
dataset's high-water mark is new. Only the remaining records are looked up, and only within their
arrival time ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesluice.formats import PARQUET
from lakesluice.functions.columns import any_of, quoted_col
from lakesluice.functions.times import utc_date
from lakesluice.schemas import RECORD_ID_COLUMNS
from lakesluice.session import PARQUET_TIMESTAMP_SETTINGS
from lakesluice.sinks.dataset import Dataset, get_stream_batch_name
from lakesluice.storage import cached, materialize, temporary_work_dir
from lakesluice.streaming.job import StreamJob, get_checkpoint_path
from lakesluice.streaming.landing import Conversion

# Approximate cap on the arrival time ranges per lookup, which Parquet uses for data skipping.
_MAX_ID_RANGES = 64


@dataclass
class DeduplicatingWriter:
    """Writes deduplicated records as Parquet, partitioned by arrival date.

    Concurrent writers are not supported. ``id_columns`` form the deduplication key; they may be of
    any type and are only compared for equality. Output rows include the key, ``element_index``, the
    arrival time and the columns kept by the conversion.
    """

    conversion: Conversion
    path: str
    id_columns: Sequence[str] = RECORD_ID_COLUMNS
    arrival_column: str = "arrival_ts"
    payload_column: str = "payload"
    batch_folders: bool = False
    _latest_micros: int | None = field(default=None, init=False, repr=False)

    def stream(self, records: DataFrame) -> StreamJob:
        """Build a streaming job that appends only records not already in the dataset."""
        spark = records.sparkSession
        dataset = self.dataset(records)
        dataset.require_fit(spark)
        writer = records.select(self._needed).writeStream.foreachBatch(
            lambda batch_df, batch_id: self._append(
                batch_df, dataset, get_stream_batch_name(batch_df, batch_id)
            )
        )
        return StreamJob(
            spark,
            writer,
            get_checkpoint_path(self.path),
            lambda: dataset.read(spark),
            session_defaults=PARQUET_TIMESTAMP_SETTINGS,
            prepare=self._forget_latest,
        )

    def append(self, records: DataFrame, batch_name: str) -> None:
        """Append records not already in the dataset. Idempotent for a given ``batch_name``."""
        self._forget_latest()
        self._append(records.select(self._needed), self.dataset(records), batch_name)

    def dataset(self, records: DataFrame) -> Dataset:
        df = self._convert(records.select(self._needed))
        partition_columns = self.conversion.folders
        return Dataset.for_rows(
            df, self.path, PARQUET, partition_columns, self.batch_folders
        )

    def _append(self, batch_df: DataFrame, dataset: Dataset, batch_name: str) -> None:
        spark = batch_df.sparkSession
        join_keys = list(self.id_columns)
        if self._latest_micros is None:
            self._latest_micros = self._latest_landed(spark, dataset)
        if self._latest_micros is None:
            dataset.append_once(self._convert(batch_df.distinct()), batch_name)
            return
        with cached(batch_df), temporary_work_dir(spark, "redeliveries") as work_dir:
            new_df, arrival_micros = batch_df.distinct(), self._arrival_micros
            needs_lookup = arrival_micros.isNull() | (
                arrival_micros <= self._latest_micros
            )
            min_micros, max_micros, lookup_count = batch_df.agg(
                F.min(arrival_micros), F.max(arrival_micros), F.count_if(needs_lookup)
            ).first()
            if lookup_count:
                # Materialize the IDs so Spark knows their size and can broadcast them when small.
                # The lookup then shuffles neither the existing rows nor the batch.
                lookup_df = (
                    batch_df.filter(needs_lookup)
                    .select(*join_keys, quoted_col(self.arrival_column))
                    .distinct()
                )
                lookup_df = materialize(lookup_df, f"{work_dir}/old")
                existing_df = self._landed_alongside(
                    lookup_df, dataset, min_micros
                ).join(lookup_df, join_keys, "left_semi")
                new_df = new_df.join(
                    materialize(existing_df.select(join_keys), f"{work_dir}/landed"),
                    join_keys,
                    "left_anti",
                )
            self._latest_micros = max(self._latest_micros, max_micros or 0)
            dataset.append_once(self._convert(new_df), batch_name)

    def _landed_alongside(
        self, lookup_df: DataFrame, dataset: Dataset, min_micros: int | None
    ) -> DataFrame:
        arrival_ts = quoted_col(self.arrival_column)
        arrival_micros = self._arrival_micros
        bucket_width = (
            abs(self._latest_micros - (min_micros or 0)) // _MAX_ID_RANGES + 1
        )
        spark = lookup_df.sparkSession
        arrival_date = utc_date(arrival_ts)
        ranges_df = lookup_df.groupBy(F.floor(arrival_micros / bucket_width)).agg(
            F.min(arrival_micros),
            F.max(arrival_micros),
            F.min(arrival_date),
            F.max(arrival_date),
        )
        predicates = []
        date_ranges = set()
        partition_paths = set()
        for bucket, start_micros, end_micros, *date_range in ranges_df.collect():
            if bucket is None:
                predicates.append(arrival_ts.isNull())
                partition_paths.update(
                    path
                    for values, path in dataset.list_folders(spark).items()
                    if None in values
                )
            else:
                predicates.append(
                    arrival_ts.between(
                        *(
                            F.timestamp_micros(F.lit(t))
                            for t in (start_micros, end_micros)
                        )
                    )
                )
                date_ranges.add(tuple(date_range))
        partition_paths.update(
            path
            for date_range in date_ranges
            for path in dataset.folders_of_days(spark, *date_range)
        )
        return dataset.read_folders(spark, partition_paths).filter(any_of(predicates))

    def _latest_landed(self, spark: SparkSession, dataset: Dataset) -> int | None:
        """Return the arrival time high-water mark in microseconds, or None for an empty dataset."""
        partitions = dataset.list_folders(spark)
        if not partitions:
            return None
        latest_partition = max(
            partitions, key=lambda values: [int(value) for value in values if value]
        )
        df = dataset.read_folders(spark, [partitions[latest_partition]])
        return df.agg(F.max(self._arrival_micros)).first()[0] or 0

    def _forget_latest(self) -> None:
        """Reset the cached high-water mark, as another writer may have appended since the last run."""
        self._latest_micros = None

    def _convert(self, records: DataFrame) -> DataFrame:
        conversion = replace(
            self.conversion,
            output_format=PARQUET,
            date_column=self.arrival_column,
            keep=[
                *self.id_columns,
                "element_index",
                self.arrival_column,
                *self.conversion.keep,
            ],
            files_per_batch=None,
            gather_days=True,
        )
        return conversion.convert(
            records.withColumnRenamed(self.payload_column, "payload")
        )

    @property
    def _needed(self) -> list[Column]:
        column_names = [
            *self.id_columns,
            self.arrival_column,
            self.payload_column,
            *self.conversion.keep,
        ]
        return list(map(quoted_col, column_names))

    @property
    def _arrival_micros(self) -> Column:
        return F.unix_micros(quoted_col(self.arrival_column))


def land_without_redeliveries(
    records: DataFrame,
    conversion: Conversion,
    path: str,
    id_columns: Sequence[str] = RECORD_ID_COLUMNS,
) -> StreamJob:
    """Write a stream, dropping redeliveries regardless of delay. See :class:`DeduplicatingWriter`."""
    return DeduplicatingWriter(conversion, path, id_columns).stream(records)

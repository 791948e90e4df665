"""A partitioned dataset of Parquet, JSON Lines or CSV files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from lakesluice.errors import JobRefused
from lakesluice.formats import (
    CSV,
    JSON,
    OUTPUT_FORMATS,
    PARQUET,
    validate_flat_schema,
    validate_format,
)
from lakesluice.functions.columns import quoted_col
from lakesluice.functions.times import date_from_parts
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS
from lakesluice.operators.records import validate_no_column_conflicts
from lakesluice.sinks.layout import DatasetLayout
from lakesluice.storage import (
    Location,
    escape_glob,
    move_files,
    generate_unique_name,
    write_if_absent,
)

BATCH_PARTITION_COLUMN = "batch"

_COMMIT_LOG_DIR = "_spark_metadata"
_STAGED_BATCHES_DIR = "_batches"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark's defaults truncate timestamps to milliseconds, trim CSV values and rewrite CSV line breaks.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_DIALECT = {
    "header": "false",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    PARQUET: {"compression": "snappy"},
    JSON: {**_TIMESTAMP_OPTIONS, "compression": "none", "ignoreNullFields": "true"},
    CSV: {
        **_TIMESTAMP_OPTIONS,
        **_CSV_DIALECT,
        "compression": "none",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Readers strip a byte-order mark (BOM) at the start of a file. The writer quotes a first
        # value that begins with the comment character, so this preserves the BOM.
        "comment": "\ufeff",
    },
}
_READ_OPTIONS = {PARQUET: {}, JSON: {}, CSV: {**_CSV_DIALECT, "multiLine": "true"}}

PartitionValues = tuple[str | None, ...]
Writer = TypeVar("Writer", DataFrameWriter, DataStreamWriter)


@dataclass(frozen=True)
class Dataset:
    """Files under ``path`` that share a ``schema``, partitioned by the ``folders`` columns.

    Partition values are strings stored only in directory names. With ``batch_folders``, each write
    gets its own ``batch=`` subpartition, so its files appear atomically within each partition.
    Writes are rejected if the format, partitioning or a field type conflicts with existing data.

    CSV reads do not distinguish empty strings from nulls and return null for both.
    """

    path: str
    schema: StructType
    file_format: str = PARQUET
    folders: Sequence[str] = DATE_PARTITION_COLUMNS
    batch_folders: bool = False

    def __post_init__(self) -> None:
        validate_format(self.file_format, OUTPUT_FORMATS)
        validate_no_column_conflicts(self.schema, self._levels, "partition_clash")
        if self.file_format == CSV:
            validate_flat_schema(self.schema)

    @classmethod
    def for_rows(
        cls,
        df: DataFrame,
        path: str,
        file_format: str = PARQUET,
        folders: Sequence[str] = DATE_PARTITION_COLUMNS,
        batch_folders: bool = False,
    ) -> Dataset:
        """Define a dataset from the schema of ``df``, which includes the partition columns."""
        schema = StructType([field for field in df.schema if field.name not in folders])
        return cls(path, schema, file_format, folders, batch_folders)

    def append(self, df: DataFrame, *, max_rows_per_file: int = 0) -> None:
        """Append a batch as new files, leaving existing files unchanged."""
        if self.batch_folders:
            self.append_once(
                df, generate_unique_name(), max_rows_per_file=max_rows_per_file
            )
        else:
            self.require_plain_folders(df.sparkSession)
            self.claim(df.sparkSession)
            self._write(df, self.path, max_rows_per_file)

    def append_once(
        self, df: DataFrame, batch_name: str, *, max_rows_per_file: int = 0
    ) -> None:
        """Append a named batch idempotently, so retries do not duplicate rows.

        The full batch is staged under ``_batches/``, which readers ignore, then published by moving
        one file at a time, or one partition at a time with ``batch_folders``. Readers see a partial
        batch until the last move. The emptied staging directory remains as a marker, so a retry
        moves only the remaining files, even if the published ones have since been compacted.
        """
        root = Location(df.sparkSession, self.path)
        self.require_plain_folders(root.spark)
        self._layout.claim(root)
        staging_dir = root / _STAGED_BATCHES_DIR / batch_name
        write_if_absent(
            df, staging_dir, lambda path: self._write(df, path, max_rows_per_file)
        )
        if self.batch_folders:
            for partition in staging_dir.glob(self._folder_pattern):
                (staging_dir / partition).move_to(
                    root / partition / f"{BATCH_PARTITION_COLUMN}={batch_name}"
                )
        else:
            move_files(
                staging_dir,
                root,
                staging_dir.glob(f"{self._folder_pattern}/part-*".lstrip("/")),
            )

    def folders_of_batch(
        self, spark: SparkSession, batch_name: str
    ) -> list[PartitionValues]:
        """List the partitions :meth:`append_once` wrote to, using the batch's staging directory.

        Applies only to datasets without ``batch_folders``.
        """
        return list(
            replace(
                self, path=f"{self.path}/{_STAGED_BATCHES_DIR}/{batch_name}"
            ).list_folders(spark)
        )

    def unpublished_files(self, spark: SparkSession) -> list[str]:
        """List staged files and temporary directories from in-progress or failed writes."""
        root = Location(spark, self.path)
        staged = root.glob(f"{_STAGED_BATCHES_DIR}/*/{self._folder_pattern}/part-*")
        return (
            staged
            + root.glob(f"{_STAGED_BATCHES_DIR}/*/_temporary")
            + root.glob("_temporary")
        )

    def stream_writer(
        self, df: DataFrame, *, commit_log: bool = False
    ) -> DataStreamWriter:
        """Return a writer that appends each micro-batch exactly once via :meth:`append_once`.

        With ``commit_log``, use Spark's file sink instead. It needs no renames, which suits object
        stores, but this stream must be the only writer that ever modifies the dataset.
        """
        if not commit_log:
            return df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.append_once(
                    batch_df, get_stream_batch_name(batch_df, batch_id)
                )
            )
        if self.batch_folders:
            raise ValueError("choose either batch_folders or commit_log")
        return self._configure(self._own_columns(df).writeStream).option(
            "path", self.path
        )

    def require_fit(self, spark: SparkSession) -> None:
        """Validate compatibility with existing files at ``path``, without writing anything."""
        self._layout.check(Location(spark, self.path))

    def claim(self, spark: SparkSession) -> None:
        """Validate as in :meth:`require_fit`, then save the layout to enforce on later writes."""
        self._layout.claim(Location(spark, self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, with the partition columns last and typed as strings.

        Returns an empty DataFrame if the dataset does not exist yet.
        """
        exists = Location(spark, self.path).exists()
        return self._own_columns(
            self._reader(spark).load([escape_glob(self.path)] if exists else [])
        )

    def read_folders(self, spark: SparkSession, folders: Collection[str]) -> DataFrame:
        """Read partitions or files by relative path, without listing the rest of the dataset."""
        self.require_plain_folders(spark)
        paths = [
            escape_glob(f"{self.path}/{relative_path}") for relative_path in folders
        ]
        options = {"basePath": self.path} if paths else {}
        return self._own_columns(self._reader(spark).load(paths, **options))

    def read_range(self, spark: SparkSession, start: date, end: date) -> DataFrame:
        """Read the dates from ``start`` to ``end`` inclusive, pruning all other partitions."""
        if self.has_commit_log(spark):
            in_range = date_from_parts(*DATE_PARTITION_COLUMNS).between(
                start.isoformat(), end.isoformat()
            )
            return self.read(spark).filter(in_range)
        return self.read_folders(
            spark, self.folders_between(spark, start, end).values()
        )

    def relative_path(self, file_path: str) -> str:
        """Return a data file's path relative to the dataset root."""
        return "/".join(file_path.split("/")[-len(self._levels) - 1 :])

    def list_folders(self, spark: SparkSession) -> dict[PartitionValues, str]:
        """Map each partition's values to its path relative to the dataset root."""
        paths = Location(spark, self.path).glob(self._folder_pattern)
        return {_parse_partition_values(path): path for path in paths}

    def folders_between(
        self, spark: SparkSession, start: date, end: date
    ) -> dict[PartitionValues, str]:
        """Filter :meth:`list_folders` to the dates from ``start`` to ``end`` inclusive."""
        date_indices = [self.folders.index(name) for name in DATE_PARTITION_COLUMNS]
        lower_bound = start.timetuple()[:3]
        upper_bound = end.timetuple()[:3]
        return {
            values: path
            for values, path in self.list_folders(spark).items()
            if lower_bound
            <= tuple(int(values[i] or 0) for i in date_indices)
            <= upper_bound
        }

    def folders_of_days(
        self, spark: SparkSession, start: date, end: date, *parent_values: str
    ) -> list[str]:
        """List the date partitions from ``start`` to ``end`` under the given parent partition.

        Only the years and months in range are listed, so the cost does not grow with the dataset.
        """
        root = Location(spark, self.path)
        bounds = (start.timetuple(), end.timetuple())
        matches = {
            "".join(
                f"{name}={value}/" for name, value in zip(self.folders, parent_values)
            ): ()
        }
        for depth, name in enumerate(self.folders[len(parent_values) :], 1):
            children = {
                f"{path}{entry}/": (*date_parts, int(entry.partition("=")[2]))
                for path, date_parts in matches.items()
                for entry in (root / path).glob(f"{name}=[0-9]*")
            }
            matches = {
                p: date_parts
                for p, date_parts in children.items()
                if bounds[0][:depth] <= date_parts <= bounds[1][:depth]
            }
        return [path.rstrip("/") for path in matches]

    def widened(self, other_schema: StructType) -> Dataset:
        """Return a copy of this Parquet or JSON dataset with another schema's fields merged in.

        Fields missing from a file are read as null, so schema evolution needs no rewrite.
        """
        if self.file_format == CSV:
            raise ValueError(
                "CSV fields bind by position, so all files must have one schema"
            )
        existing_names = {*self.schema.names, *self._levels}
        new_fields = [
            field for field in other_schema if field.name not in existing_names
        ]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def with_all_fields(self, spark: SparkSession) -> Dataset:
        """Return this Parquet dataset with the schemas from all its file footers merged in."""
        if not self.list_folders(spark):
            return self
        return self.widened(
            spark.read.option("mergeSchema", "true").parquet(self.path).schema
        )

    def has_commit_log(self, spark: SparkSession) -> bool:
        return (Location(spark, self.path) / _COMMIT_LOG_DIR).exists()

    def require_plain_folders(self, spark: SparkSession) -> None:
        """Raise if a commit log, rather than the directory listing, defines the dataset's files."""
        if self.has_commit_log(spark):
            raise JobRefused(
                "foreign_dataset", f"a stream's commit log governs {self.path}"
            )

    @property
    def _levels(self) -> list[str]:
        return (
            [*self.folders, BATCH_PARTITION_COLUMN]
            if self.batch_folders
            else list(self.folders)
        )

    @property
    def _layout(self) -> DatasetLayout:
        return DatasetLayout(self.file_format, self._levels, self.schema)

    @property
    def _folder_pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.folders)

    def _write(self, df: DataFrame, path: str, max_rows_per_file: int) -> None:
        writer = self._configure(self._own_columns(df).write)
        writer.option("maxRecordsPerFile", max_rows_per_file).mode("append").save(path)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        columns = [*self.schema.names, *self.folders]
        return df if df.columns == columns else df.select(*map(quoted_col, columns))

    def _configure(self, writer: Writer) -> Writer:
        options = dict(_WRITE_OPTIONS[self.file_format])
        if self.file_format == CSV and len(self.schema) == 1:
            # A null in a single-column CSV would produce an empty line, which readers skip.
            options["nullValue"] = '""'
        return (
            writer.format(self.file_format.lower())
            .options(**options)
            .partitionBy(*self.folders)
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        # Declare partition columns as strings so that "03" is not inferred as the integer 3.
        partition_fields = [StructField(name, StringType()) for name in self._levels]
        reader = spark.read.format(self.file_format.lower())
        reader = reader.options(**_READ_OPTIONS[self.file_format])
        return reader.schema(StructType([*self.schema, *partition_fields]))


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = PARQUET,
    folders: Sequence[str] = DATE_PARTITION_COLUMNS,
) -> Dataset:
    """Append ``df``, which must include the partition columns, to the dataset at ``path``."""
    dataset = Dataset.for_rows(df, path, file_format, folders)
    dataset.append(df)
    return dataset


def get_stream_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across restarts and unique across streaming queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "a batch can only be named on the thread of its streaming query"
        )
    return f"{query_id}-{batch_id}"


def _parse_partition_values(path: str) -> PartitionValues:
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else value for value in values
    )

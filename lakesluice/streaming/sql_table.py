"""Expose a dataset's partitions as a catalog table that the landing job keeps up to date."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lakesluice.errors import JobRefused
from lakesluice.formats import PARQUET
from lakesluice.functions.columns import quote_identifier
from lakesluice.sinks.dataset import Dataset, PartitionValues, get_stream_batch_name
from lakesluice.storage import Location
from lakesluice.streaming.job import StreamJob
from lakesluice.streaming.landing import land_stream

_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class SqlTable:
    """An external, partitioned table in the catalog of ``spark``. Dropping it keeps the files.

    ``name`` may be qualified with dots. The dataset must be Parquet without per-batch directories.
    """

    spark: SparkSession
    name: str
    dataset: Dataset

    def __post_init__(self) -> None:
        if self.dataset.file_format != PARQUET or self.dataset.batch_folders:
            raise ValueError("a SQL table needs Parquet files in plain folders")

    def register(self) -> None:
        """Create the table if it does not exist and register all existing partitions."""
        dataset = self.dataset
        schema_ddl = self.dataset.schema.toNullable().toDDL()
        partition_columns = [
            f"{quote_identifier(name)} string" for name in dataset.folders
        ]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier} ({schema_ddl}) "
            f"USING parquet PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_text(self._location)}"
        )
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier}"
        ).collect()
        locations = [row.data_type for row in details if row.col_name == "Location"]
        if (
            not locations
            or Location(self.spark, locations[-1]).qualified != self._location
        ):
            raise JobRefused(
                "foreign_table", f"{self.name} is not a table over {dataset.path}"
            )
        self.announce(dataset.list_folders(self.spark))

    def announce(self, partitions: Collection[PartitionValues]) -> None:
        """Add new partitions and refresh the table so this session sees newly written files."""
        partition_specs = [
            ", ".join(
                f"{quote_identifier(name)} = {_text(value)}"
                for name, value in zip(self.dataset.folders, values)
            )
            for values in partitions
        ]
        for start in range(0, len(partition_specs), _PARTITIONS_PER_STATEMENT):
            clauses = (
                f"PARTITION ({spec})"
                for spec in partition_specs[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self.spark.sql(
                f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        self.spark.catalog.refreshTable(self._identifier)

    def read(self) -> DataFrame:
        return self.spark.table(self._identifier)

    @property
    def _identifier(self) -> str:
        return ".".join(map(quote_identifier, self.name.split(".")))

    @property
    def _location(self) -> str:
        return Location(self.spark, self.dataset.path).qualified


def land_as_table(df: DataFrame, path: str, table_name: str) -> StreamJob:
    """Write a stream as date-partitioned Parquet and update ``table_name`` after each batch.

    A batch replayed after a failure registers its partitions again, so none are missed.
    """
    table = SqlTable(df.sparkSession, table_name, Dataset.for_rows(df, path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = get_stream_batch_name(batch, batch_id)
        table.dataset.append_once(batch, batch_name)
        table.announce(table.dataset.folders_of_batch(table.spark, batch_name))

    writer = df.writeStream.foreachBatch(write_batch)
    return replace(
        land_stream(df, table.dataset),
        writer=writer,
        read=table.read,
        prepare=table.register,
    )


def _text(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )

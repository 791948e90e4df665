"""Read a stream once and write it to multiple datasets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from lakesluice.formats import OUTPUT_FORMATS
from lakesluice.sinks.dataset import Dataset, get_stream_batch_name
from lakesluice.sources.streams import union_streams
from lakesluice.storage import cached
from lakesluice.streaming.job import StreamJob, get_checkpoint_path


@dataclass(frozen=True)
class FanOutTarget:
    """A dataset with per-batch directories and a row filter, which defaults to all rows."""

    dataset: Dataset
    condition: Column | str = "true"


def fan_out(
    df: DataFrame,
    targets: Sequence[FanOutTarget],
    checkpoint_path: str,
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that reads and parses each micro-batch once and appends it to every target.

    Writes are idempotent: a batch replayed after a failure skips targets that already have it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_stream_batch_name(batch_df, batch_id)
        # Write sequentially so the first write populates the cache and the source is read once.
        with cached(batch_df):
            for target in targets:
                target.dataset.append_once(
                    batch_df.filter(target.condition), batch_name
                )

    return StreamJob(
        df.sparkSession,
        df.writeStream.foreachBatch(write_batch),
        checkpoint_path,
        read_output,
    )


def land_in_formats(
    df: DataFrame, path: str, formats: Sequence[str] = OUTPUT_FORMATS
) -> StreamJob:
    """Build a job that writes one date-partitioned dataset per format.

    The datasets are stored under ``path/parquet``, ``path/json`` and ``path/csv``. The job's output
    is their union, with an ``output_format`` column.
    """
    datasets = {
        fmt: Dataset.for_rows(df, f"{path}/{fmt.lower()}", fmt, batch_folders=True)
        for fmt in formats
    }

    def read_output() -> DataFrame:
        dfs_by_format = {
            fmt: dataset.read(df.sparkSession) for fmt, dataset in datasets.items()
        }
        return union_streams(dfs_by_format, "output_format")

    return fan_out(
        df,
        list(map(FanOutTarget, datasets.values())),
        get_checkpoint_path(path),
        read_output,
    )

"""Keep the latest version of each key from a stream of out-of-order versions and deletions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.streaming.job import StreamJob
from lakesluice.streaming.merging import merge_batch_aggregates


def upsert_latest(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    deleted_column: str,
    path: str,
) -> StreamJob:
    """Upsert each batch into the table at ``path``, keeping the latest row per key by ``order_by``.

    The latest row replaces the whole record; its nulls are not filled from older versions. If its
    ``deleted_column`` is true, it is retained as a tombstone and hidden from the output, so a
    late-arriving older version cannot restore the key.
    """
    value_columns = [name for name in changes.columns if name not in (*keys, *order_by)]
    packed_df = changes.select(
        *keys, F.struct(*order_by, *value_columns).alias("latest")
    )
    job = merge_batch_aggregates(
        packed_df, keys, [F.max("latest").alias("latest")], path
    )

    def read_active_records() -> DataFrame:
        latest_df = job.read().select(*keys, "latest.*")
        return latest_df.filter(~F.col(deleted_column).eqNullSafe(True)).drop(
            deleted_column
        )

    return replace(job, read=read_active_records)

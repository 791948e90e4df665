"""Reprocess a date range from raw records, for example after a faulty sample."""

from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.maintenance.rewrite import recover_rewrites, replace_partitions
from lakesluice.sinks.dataset import Dataset
from lakesluice.streaming.landing import Conversion


def backfill(
    records: DataFrame,
    conversion: Conversion,
    dataset: Dataset,
    first: date,
    last: date,
) -> None:
    """Overwrite the dates ``first`` through ``last`` of a dataset partitioned by arrival date.

    Partitions outside the range are unchanged, as are dates with no rows in ``records``, for
    example because the raw records have expired. The backfill is idempotent.
    """
    spark = records.sparkSession
    start = datetime.combine(first, time.min, UTC)
    end = datetime.combine(last, time.max, UTC)
    records_in_range = records.filter(F.col("arrival_ts").between(start, end))
    recover_rewrites(spark, dataset)
    with replace_partitions(
        spark, dataset, dataset.folders_between(spark, first, last).values()
    ) as staged:
        staged.append(
            replace(conversion, date_column="arrival_ts").convert(records_in_range)
        )

"""Streaming jobs that incrementally update a :class:`MergedTable`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.sinks.merged_table import MergedTable
from lakesluice.streaming.job import StreamJob, get_checkpoint_path


def merge_batch_aggregates(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], path: str
) -> StreamJob:
    """Aggregate each micro-batch by key and merge the result into the table at ``path``.

    This uses no streaming state, so it suits unbounded key sets whose keys never expire.
    """
    spark = df.sparkSession
    table = MergedTable(path, df.schema, keys, agg_exprs)
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.merge(table.reduce(batch_df), batch_id)
    )
    return StreamJob(
        spark, writer, get_checkpoint_path(path), lambda: table.read(spark)
    )


def upsert_streaming_aggregates(
    aggregated_df: DataFrame, keys: Sequence[str], path: str
) -> StreamJob:
    """Upsert a streaming aggregation into ``path``. Each micro-batch writes only changed rows.

    This suits low-cardinality keys, such as time windows, whose state stays small without a
    watermark.
    """
    spark = aggregated_df.sparkSession

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))

    schema = with_batch_id(aggregated_df, 0).schema
    latest_value_exprs = [
        F.max_by(name, "_batch_id").alias(name)
        for name in schema.names
        if name not in keys
    ]
    table = MergedTable(path, schema, keys, latest_value_exprs)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(
            with_batch_id(batch_df, batch_id), batch_id
        )
    )
    return StreamJob(
        spark,
        writer,
        get_checkpoint_path(path),
        lambda: table.read(spark).drop("_batch_id"),
    )

"""Find requests that were served an outdated version of a product document."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesluice.functions.times import DAY, period_offset, period_start, shift_timestamp
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS, with_date_partitions
from lakesluice.operators.running import running_max, with_running_aggregates
from lakesluice.schemas import ROW_ID_COLUMNS
from lakesluice.session import PARQUET_TIMESTAMP_SETTINGS
from lakesluice.sinks.dataset import Dataset, get_stream_batch_name
from lakesluice.sinks.merged_table import MergedTable
from lakesluice.sources.streams import union_streams
from lakesluice.storage import cached, materialize, temporary_work_dir
from lakesluice.streaming.job import StreamJob, get_checkpoint_path

_REQUEST, _DOCUMENT = "request", "document"
# Tie-break order for equal timestamps, so a document's validity interval includes both ends.
_COMING, _ASKED, _EXPIRING = range(3)


def find_stale_requests(
    requests: DataFrame, documents: DataFrame, work_path: str, lookback: timedelta = DAY
) -> DataFrame:
    """Return requests for which a newer version had arrived within ``lookback`` (inclusive bounds).

    Both inputs need ``skuid``, ``documentversion`` and ``arrival_ts``; requests also need
    ``ROW_ID_COLUMNS``.

    Joining on the product would pair every request for a hot key with all of its documents.
    Instead, time is bucketed into periods of length ``lookback``, and each document emits two
    events: its arrival and, one period later, its expiry. The documents valid for a request are
    those that arrived earlier in its period or expire later in it. Two running maxima find the
    latest version in linear time, and each input is read once.
    """
    arrival = F.col("arrival_ts")
    version = F.col("documentversion")
    is_expiry = F.col("turn") == _EXPIRING

    def build_events(
        df: DataFrame, event_types: list[int], *columns: Column | str
    ) -> DataFrame:
        event_time = F.when(is_expiry, shift_timestamp(arrival, lookback)).otherwise(
            arrival
        )
        period = period_start(event_time, lookback).alias("period")
        offset = period_offset(event_time, lookback).alias("offset")
        df = df.withColumn("turn", F.explode(F.lit(event_types)))
        return df.select("skuid", period, offset, "turn", *columns)

    request_events = build_events(
        requests, [_ASKED], version.alias("served_version"), *ROW_ID_COLUMNS
    )
    document_events = build_events(
        documents,
        [_COMING, _EXPIRING],
        F.when(~is_expiry, version).alias("coming"),
        F.when(is_expiry, version).alias("expiring"),
    )
    running_versions = with_running_aggregates(
        request_events.unionByName(
            document_events, allowMissingColumns=True
        ).distinct(),
        ["skuid", "period"],
        ["offset", "turn", *ROW_ID_COLUMNS, "coming", "expiring"],
        work_path,
        newest_earlier=running_max("coming"),
        newest_unexpired=running_max("expiring", onward=True),
    )
    latest_version = F.greatest("newest_earlier", "newest_unexpired").alias(
        "newest_version"
    )
    candidates = running_versions.select(
        *ROW_ID_COLUMNS, "skuid", "served_version", latest_version
    )
    return candidates.filter("newest_version > served_version")


def track_stale_requests(
    requests: DataFrame, documents: DataFrame, path: str, lookback: timedelta = DAY
) -> StreamJob:
    """Run :func:`find_stale_requests` on two streams, which may be read in any order.

    Versions from both streams are stored in a history partitioned by arrival date. Each batch is
    checked with only the history rows that could match it by time and version. Results only grow,
    so they are merged by maximum version, and replaying a batch is idempotent.
    """
    columns = [*ROW_ID_COLUMNS, "arrival_ts", "skuid", "documentversion"]
    streams = {
        _REQUEST: requests.select(*columns),
        _DOCUMENT: documents.select(*columns),
    }
    versions = union_streams(streams, "side").dropna(
        subset=["skuid", "documentversion"]
    )
    versions = with_date_partitions(versions, "arrival_ts")
    history = Dataset.for_rows(
        versions, f"{path}/history", folders=("side", *DATE_PARTITION_COLUMNS)
    )
    output_template = requests.selectExpr(
        *ROW_ID_COLUMNS,
        "skuid",
        "documentversion AS served_version",
        "documentversion AS newest_version",
    )
    latest_version = F.max("newest_version").alias("newest_version")
    stale_table = MergedTable(
        f"{path}/stale",
        output_template.schema,
        output_template.columns[:-1],
        [latest_version],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), temporary_work_dir(
            batch.sparkSession, "stale-requests"
        ) as work_path:
            candidates = (
                _with_candidate_matches(batch, history, lookback, work_path)
                if batch_id
                else batch
            )
            requests_df, documents_df = (
                candidates.filter(F.col("side") == side) for side in streams
            )
            stale_df = find_stale_requests(
                requests_df, documents_df, f"{work_path}/slices", lookback
            )
            stale_table.merge(stale_df, batch_id)
            # Append last, so the history only contains documents that have already been checked.
            history.append_once(batch, get_stream_batch_name(batch, batch_id))

    spark = requests.sparkSession
    writer = versions.writeStream.foreachBatch(process_batch)
    job = StreamJob(
        spark, writer, get_checkpoint_path(path), lambda: stale_table.read(spark)
    )
    return replace(job, session_defaults=PARQUET_TIMESTAMP_SETTINGS)


def _with_candidate_matches(
    batch: DataFrame, history: Dataset, lookback: timedelta, work_path: str
) -> DataFrame:
    """Union the batch with the history rows that could match it to reveal a stale request."""
    spark = batch.sparkSession
    empty_df = batch.filter(F.lit(False))
    requests, documents = (
        batch.filter(F.col("side") == side) for side in (_REQUEST, _DOCUMENT)
    )
    earlier_documents = later_requests = empty_df
    if time_range := _get_time_range(requests):
        earlier_documents = _read_history(
            spark, history, _DOCUMENT, time_range[0] - lookback, time_range[1]
        )
    if time_range := _get_time_range(documents):
        # Redelivered documents were already checked; skip them to avoid rescanning hours of requests.
        seen_documents = _read_history(spark, history, _DOCUMENT, *time_range)
        time_range = _get_time_range(
            documents.join(seen_documents, batch.columns, "left_anti")
        )
    if time_range:
        later_requests = _read_history(
            spark, history, _REQUEST, time_range[0], time_range[1] + lookback
        )
    candidates = earlier_documents.unionByName(later_requests)
    return batch.unionByName(
        _filter_version_conflicts(candidates, batch, f"{work_path}/bounds")
    )


def _get_time_range(df: DataFrame) -> list[datetime] | None:
    bounds = (
        df.agg(F.array(F.min("arrival_ts"), F.max("arrival_ts")))
        .toArrow()[0][0]
        .as_py()
    )
    return bounds if bounds[0] else None


def _read_history(
    spark: SparkSession, history: Dataset, side: str, start: datetime, end: datetime
) -> DataFrame:
    df = history.read_folders(
        spark, history.folders_of_days(spark, start.date(), end.date(), side)
    )
    return df.filter(F.col("arrival_ts").between(start, end))


def _filter_version_conflicts(
    history_df: DataFrame, batch: DataFrame, work_path: str
) -> DataFrame:
    """Keep the history rows whose version conflicts with a batch row for the same product.

    These are requests with a lower version than a batch document, and documents with a higher
    version than a batch request. Most requests are served the current version, so this filters
    out most of a day's history.
    """
    version = F.col("documentversion")
    is_request = F.col("side") == _REQUEST
    bounds = batch.groupBy(F.col("skuid").alias("product")).agg(
        F.min(F.when(is_request, version)).alias("least_served"),
        F.max(F.when(~is_request, version)).alias("newest"),
    )
    has_conflict = F.when(is_request, version < F.col("newest")).otherwise(
        version > F.col("least_served")
    )
    # Materialize the bounds so Spark knows their size. It broadcasts them if they are small, and
    # otherwise splits the skewed join partitions of hot products.
    same_product = F.col("skuid") == F.col("product")
    return history_df.join(
        materialize(bounds, work_path), same_product & has_conflict, "left_semi"
    )

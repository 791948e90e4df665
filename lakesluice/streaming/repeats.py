"""Deduplicate messages resent by producer retries."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.operators.records import message_digest
from lakesluice.streaming.job import StreamJob
from lakesluice.streaming.landing import Conversion

# Keep state on executor disk instead of the JVM heap, and checkpoint only each batch's changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_retries(
    records: DataFrame, state_ttl: timedelta | None = None
) -> DataFrame:
    """Deduplicate a stream by ``partition_key`` and exact payload bytes.

    A retry can arrive arbitrarily late, so a 32-byte digest of each message is kept in streaming
    state. It is retained indefinitely, or for at least ``state_ttl`` after the message is first
    seen. The TTL uses processing time, so no record is ever dropped for being late.
    """
    messages_df = _deduplicate_map_side(
        records.withColumn("_digest", message_digest()), "_digest"
    )
    if state_ttl is None:
        return messages_df.dropDuplicates(["_digest"]).drop("_digest")
    return (
        messages_df.withColumn("_seen_at", F.current_timestamp())
        .withWatermark(
            "_seen_at", f"{state_ttl // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicatesWithinWatermark(["_digest"])
        .drop("_digest", "_seen_at")
    )


def land_without_retries(
    records: DataFrame,
    conversion: Conversion,
    path: str,
    state_ttl: timedelta | None = None,
) -> StreamJob:
    """Write messages deduplicated across batches and restarts. See :func:`deduplicate_retries`."""
    job = conversion.stream(deduplicate_retries(records, state_ttl), path)
    return replace(job, session_defaults=_ROCKSDB_STATE_SETTINGS)


def _deduplicate_map_side(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so a message retried in a loop would otherwise
    cause skew by sending all its duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)

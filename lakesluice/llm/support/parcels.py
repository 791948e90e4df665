"""Binary packing for shuffling billions of small fixed-width records.

A shingle or window index has a record for nearly every word in a corpus. As individual Spark rows,
these would take several times the size of the text. Each task therefore packs all its records for
a bucket into a single binary payload, and Spark groups the payloads by bucket.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.llm.support.arrays import find_runs

PACKED_RECORDS_SCHEMA = "bucket int, records binary"
BUCKET_BYTES = 8 << 20


def count_buckets(texts: DataFrame, bucket_bytes: int) -> int:
    """Return the bucket count: one per ``bucket_bytes`` of text, and enough to use every core."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    return max(
        math.ceil(total_bytes / bucket_bytes),
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )


def assign_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add a hash ``bucket`` and repartition by it. ``row_id`` is unique, so buckets are balanced."""
    bucket = F.pmod(F.xxhash64("row_id"), F.lit(num_buckets)).cast("int")
    return df.withColumn("bucket", bucket).repartition("bucket")


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack records into one payload per bucket, as byte planes for much better compression."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    planes = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0).T
    starts, lengths = find_runs(buckets)
    payloads = [
        planes[:, start : start + n].tobytes() for start, n in zip(starts, lengths)
    ]
    return pa.table(
        {
            "bucket": pa.array(buckets[starts], pa.int32()),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack(packed_records: pa.Table, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in [b"", *packed_records["records"].to_pylist()]
    ]
    return np.ascontiguousarray(np.hstack(planes).T).reshape(-1).view(dtype)


def build_records(dtype: np.dtype, *fields) -> np.ndarray:
    """Build a structured array from one array per field. All but the first may be scalars."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def with_replies(homes: DataFrame, replies: DataFrame):
    """Cogroup rows with their packed reply records by bucket, for ``applyInArrow``."""
    return (
        homes.toDF(*homes.columns).groupBy("bucket").cogroup(replies.groupBy("bucket"))
    )

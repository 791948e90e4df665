"""Partition column derivation and repartitioning for output files."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lakesluice.functions.columns import quoted_col
from lakesluice.functions.times import TimestampFormat, date_parts, hour_parts, utc_date
from lakesluice.operators.records import validate_no_column_conflicts
from lakesluice.storage import MAX_FILENAME_BYTES

DATE_PARTITION_COLUMNS = ("year", "month", "day")
HOUR_PARTITION_COLUMNS = (*DATE_PARTITION_COLUMNS, "hour")

Clock = datetime | Column | Callable[[], datetime] | None

# Spark percent-encodes each of these as three characters in partition paths and decodes it on read.
_ESCAPED_CHAR_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
# NUL (invalid in paths), the null partition marker, and the in-progress copy suffix Spark skips.
_RESERVED_VALUE_PATTERN = r"\x00|\A__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z"
_HASH_SUFFIX_PATTERN = r"~sha256-[0-9a-f]{64}\z"


def with_date_partitions(
    df: DataFrame,
    date_col: Column | str,
    partition_cols: Sequence[str] = DATE_PARTITION_COLUMNS,
) -> DataFrame:
    """Add zero-padded year, month and day columns, named by ``partition_cols``.

    ``date_col`` is a date expression or a column name. Timestamp columns are converted to their
    UTC date; dates and timestamps without a time zone are used without zone conversion.
    """
    if isinstance(date_col, str):
        is_timestamp = isinstance(df.schema[date_col].dataType, TimestampType)
        date_col = (
            utc_date(quoted_col(date_col))
            if is_timestamp
            else quoted_col(date_col).try_cast("date")
        )
    return _with_partition_columns(df, partition_cols, date_parts(date_col))


def with_write_date(
    df: DataFrame,
    clock: Clock = None,
    partition_cols: Sequence[str] = DATE_PARTITION_COLUMNS,
) -> DataFrame:
    """Add UTC write date partition columns, using a single timestamp for the whole batch.

    ``clock`` defaults to the current time. In a streaming query Spark checkpoints that timestamp
    with the batch, so a retried batch writes to the same partition, even after midnight.
    """
    clock = clock() if callable(clock) else clock
    if isinstance(clock, datetime) and clock.utcoffset() is None:
        raise ValueError("the clock needs a time zone")
    now = F.current_timestamp() if clock is None else F.lit(clock)
    return with_date_partitions(df, utc_date(now), partition_cols)


def with_event_hour(
    df: DataFrame, event_time: Column, arrival_time: Column
) -> DataFrame:
    """Add hourly UTC partition columns from the event time, falling back to the arrival time.

    ``time_source`` records which timestamp was used.
    """
    timestamped_df = df.withColumn("_event_time", event_time)
    time_source = F.when(F.col("_event_time").isNull(), "arrival").otherwise("event")
    parts = hour_parts(F.coalesce("_event_time", arrival_time))
    result_df = _with_partition_columns(
        timestamped_df, ("time_source", *HOUR_PARTITION_COLUMNS), [time_source, *parts]
    )
    return result_df.drop("_event_time")


def with_timestamp_parts(
    df: DataFrame, text: Column, formats: Sequence[TimestampFormat]
) -> DataFrame:
    """Add the first matching format's name as ``layout``, plus the UTC year, month, day and hour.

    All five columns are null if no format matches ``text``.
    """
    formats_by_col = {f"_reading_{index}": fmt for index, fmt in enumerate(formats)}
    parsed_df = df.withColumns(
        {name: fmt.parse(text) for name, fmt in formats_by_col.items()}
    )
    matched_formats = (
        F.when(F.col(name).isNotNull(), fmt.name)
        for name, fmt in formats_by_col.items()
    )
    values = [F.coalesce(*matched_formats), *hour_parts(F.coalesce(*formats_by_col))]
    return _with_partition_columns(
        parsed_df, ("layout", *HOUR_PARTITION_COLUMNS), values
    ).drop(*formats_by_col)


def safe_partition_value(text: Column, partition_col: str) -> Column:
    """Sanitize untrusted text for use as a ``partition_col`` value, leaving safe values unchanged.

    Spark escapes slashes and other special characters, which prevents path traversal. Values that
    Spark reserves, or that would make the directory name exceed 255 bytes, are replaced with a
    readable prefix of the text, followed by ``~sha256-`` and the text's digest.
    """
    dir_name_bytes = (
        len(partition_col.encode())
        + 1
        + F.octet_length(text)
        + 2 * F.regexp_count(text, F.lit(_ESCAPED_CHAR_PATTERN))
    )
    is_safe = (dir_name_bytes <= MAX_FILENAME_BYTES) & ~text.rlike(
        f"{_RESERVED_VALUE_PATTERN}|{_HASH_SUFFIX_PATTERN}"
    )
    prefix = F.translate(F.left(text, F.lit(24)), "\x00", " ")
    return F.when(is_safe, text).otherwise(
        F.concat(prefix, F.lit("~sha256-"), F.sha2(text, 256))
    )


def is_hashed_partition_value(value: Column) -> Column:
    """Return whether the value is a hashed replacement produced by :func:`safe_partition_value`."""
    return value.rlike(_HASH_SUFFIX_PATTERN)


def repartition_round_robin(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition round-robin to avoid key skew. No-op if ``num_partitions`` is None."""
    return df if num_partitions is None else df.repartition(num_partitions)


def rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by ``partition_cols`` to avoid every task writing a file to every partition.

    Adaptive query execution splits skewed partitions across tasks and coalesces small ones.
    """
    return df.hint("rebalance", *partition_cols)


def _with_partition_columns(
    df: DataFrame, partition_cols: Sequence[str], values: Sequence[Column]
) -> DataFrame:
    validate_no_column_conflicts(df.schema, partition_cols, "partition_clash")
    return df.withColumns(dict(zip(partition_cols, values, strict=True)))

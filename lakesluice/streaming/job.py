"""Streaming job definition and execution modes."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakesluice.errors import JobRefused
from lakesluice.session import WRITE_SETTINGS
from lakesluice.storage import to_safe_dir_name

DEFAULT_INTERVAL = timedelta(minutes=5)
DEFAULT_JOB_NAME = "landing"

_POLL_SECONDS = 0.05
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is configured with its sink but not yet started.

    Each micro-batch checkpoints its offsets under ``position``, so later runs resume from there.
    ``read`` returns the current output, even while the job is running. ``prepare`` is called before
    each start.
    """

    spark: SparkSession
    writer: DataStreamWriter
    position: str
    read: Callable[[], DataFrame]
    interval: timedelta = DEFAULT_INTERVAL
    session_defaults: Mapping[str, str] = field(default_factory=dict)
    prepare: Callable[[], None] | None = None

    def __post_init__(self) -> None:
        if self.interval <= timedelta(0):
            raise JobRefused("bad_interval", f"{self.interval} is not a positive time")

    def every(self, interval: timedelta) -> Self:
        """Return a copy of this job with the given trigger interval."""
        return replace(self, interval=interval)

    def start(self) -> StreamingQuery:
        """Start a query that runs indefinitely, triggering a micro-batch every ``interval``."""
        interval_ms = self.interval // timedelta(milliseconds=1)
        return self._start(processingTime=f"{interval_ms} milliseconds")

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the output."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def run(self, duration: timedelta | None = None) -> DataFrame:
        """Run with a processing-time trigger, block until the query stops, and return the output.

        Runs indefinitely by default. If ``duration`` is set, it is measured from the end of the
        first micro-batch, and the batch in progress is allowed to finish before the job stops.
        """
        query = self.start()
        try:
            if duration is None:
                query.awaitTermination()
            else:
                _wait_until(query, lambda: query.lastProgress is not None)
                deadline = time.monotonic() + duration.total_seconds()
                _wait_until(query, lambda: time.monotonic() >= deadline)
                _await_current_batch(query)
        finally:
            query.stop()
        return self.read()

    def _start(self, **trigger_options) -> StreamingQuery:
        if self.prepare:
            self.prepare()
        writer = self.writer.option("checkpointLocation", self.position).trigger(
            **trigger_options
        )
        with _QUERY_START_LOCK, _temporary_session_defaults(
            self.spark, {**WRITE_SETTINGS, **self.session_defaults}
        ):
            return writer.start()


def get_checkpoint_path(output_path: str, job_name: str = DEFAULT_JOB_NAME) -> str:
    """Return a job's checkpoint path, colocated with its output so they share a lifecycle."""
    return f"{output_path}/_positions/{to_safe_dir_name(job_name)}"


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the current micro-batch to finish.

    A lagging query starts its next batch without going idle, so also watch for new progress.
    """
    last_timestamp = query.lastProgress["timestamp"]
    _wait_until(
        query,
        lambda: not query.status["isTriggerActive"]
        or query.lastProgress["timestamp"] != last_timestamp,
    )


def _wait_until(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Poll until ``condition`` is true or the query terminates. Raises if the query fails."""
    while not query.awaitTermination(_POLL_SECONDS) and not condition():
        continue


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

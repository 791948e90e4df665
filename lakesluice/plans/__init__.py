"""Predefined jobs that run against a data directory, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``NAME.parquet`` per table or captured stream. Jobs that write output take
an optional ``path``, which defaults to a new directory under ``spark.checkpoint.dir``, and read
their result back from the written files. Streaming jobs process all available data and stop. When
rerun with the same ``path``, they resume from their checkpoint.

The jobs in ``upkeep`` are the exception: they take a stream or dataset instead of a data directory.

Where a job's result can be expressed in SQL, an independent reference query (in DuckDB's dialect)
is defined next to the job, and the tests compare the two results.
"""

from datetime import UTC, datetime

# Captured streams use a fixed write time by default so every run produces the same partitions.
REPLAY_CLOCK = datetime(2024, 3, 5, 7, 30, tzinfo=UTC)

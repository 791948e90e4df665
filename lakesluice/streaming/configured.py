"""Run the jobs defined in a settings table."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

from lakesluice.errors import JobRefused
from lakesluice.settings import JobSettings, StreamOpener
from lakesluice.storage import sanitize_relative_path

logger = logging.getLogger(__name__)

STATUS_LANDED = "landed"

_OUTCOME_SCHEMA = pa.schema(
    {"app_name": pa.string(), "status": pa.string(), "rows_written": pa.int64()}
)


def drain_configured_jobs(
    settings_df: DataFrame,
    open_stream: StreamOpener,
    output_root: str,
    parallel_jobs: int = 8,
) -> DataFrame:
    """Process all available data for each configured job and return one status row per job.

    ``status`` is ``landed`` or the reason the job was rejected. A rejected job reads no records,
    writes nothing and does not block other jobs. ``rows_written`` is the total row count of the
    job's dataset.

    Each settings row starts its own streaming query; up to ``parallel_jobs`` run concurrently.
    """
    spark = settings_df.sparkSession

    @inheritable_thread_target(spark)
    def run_job(row: Row) -> dict:
        settings = _scope_output_path(JobSettings(**row.asDict()), output_root)
        try:
            job = settings.build(spark, open_stream)
        except JobRefused as error:
            logger.warning("%s is refused: %s", settings.app_name, error)
            return {"app_name": settings.app_name, "status": error.reason}
        rows_written = job.drain().count()
        return {
            "app_name": settings.app_name,
            "status": STATUS_LANDED,
            "rows_written": rows_written,
        }

    with ThreadPoolExecutor(parallel_jobs) as pool:
        outcomes = list(pool.map(run_job, settings_df.toLocalIterator()))
    return spark.createDataFrame(pa.Table.from_pylist(outcomes, _OUTCOME_SCHEMA))


def _scope_output_path(settings: JobSettings, output_root: str) -> JobSettings:
    """Confine a job's output path to its own subdirectory of ``output_root``."""
    if not settings.path:
        return settings
    job_dir = settings.app_name.replace("%", "%25").replace("/", "%2F") or "%"
    path = sanitize_relative_path(settings.path)
    if path != settings.path.strip("/"):
        logger.warning(
            "%s writes to %r in place of %r", settings.app_name, path, settings.path
        )
    return replace(
        settings, output_path=f"{output_root}/{sanitize_relative_path(job_dir)}/{path}"
    )

"""Launch a landing job: ``spark-submit [--conf KEY=VALUE ...] lakesluice/__main__.py [options]``.

Job settings are read from the Spark configuration; see :mod:`lakesluice.settings` for the keys.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakesluice.errors import JobRefused
from lakesluice.session import get_cluster_session
from lakesluice.settings import JobSettings
from lakesluice.sources.kinesis import read_kinesis
from lakesluice.sources.tables import CapturedStreamOpener

logger = logging.getLogger("lakesluice")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job and return the exit code: 0 on success, or 2 if the settings are invalid."""
    parser = argparse.ArgumentParser(
        "lakesluice", description="Land a stream as dated files."
    )
    parser.add_argument(
        "--captured",
        metavar="DATA_DIR",
        help="read the stream from DATA_DIR/<stream name>.parquet instead of from Kinesis",
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="land what has arrived and stop, instead of running on",
    )
    sink_group = parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--batch-folders",
        action="store_true",
        help="give each batch a folder of its own, so that readers see all of its files at once",
    )
    sink_group.add_argument(
        "--commit-log",
        action="store_true",
        help="publish batches through Spark's commit log, for object stores without atomic renames",
    )
    args = parser.parse_args(argv)

    spark = spark or get_cluster_session()
    open_stream = read_kinesis
    if args.captured:
        open_stream = CapturedStreamOpener.found_in(spark, args.captured)
    try:
        settings = JobSettings.from_session(spark)
        job = settings.build(
            spark,
            open_stream,
            batch_folders=args.batch_folders,
            commit_log=args.commit_log,
        )
    except JobRefused as exc:
        logger.error("The job is refused: %s", exc)
        return 2
    if args.drain:
        job.drain()
    else:
        job.run()
    return 0


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    sys.exit(main())

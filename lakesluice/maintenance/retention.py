"""List a dataset's expired partitions and obsolete rewrite directories.

The library never deletes user data. These functions only list directories; the dataset's owner
deletes them with ``Location.remove`` or the storage system's own tools.
"""

from datetime import date

from pyspark.sql import SparkSession

from lakesluice.functions.times import DAY
from lakesluice.maintenance.rewrite import REWRITES_DIR, recover_rewrites
from lakesluice.sinks.dataset import Dataset
from lakesluice.storage import Location


def list_expired_partitions(
    spark: SparkSession, dataset: Dataset, cutoff_date: date
) -> list[Location]:
    """List partitions before ``cutoff_date``. A resumed job does not restore deleted partitions."""
    dataset.require_plain_folders(spark)
    recover_rewrites(spark, dataset)
    partition_dirs = dataset.folders_between(
        spark, date.min, cutoff_date - DAY
    ).values()
    return [
        Location(spark, dataset.path) / partition_dir
        for partition_dir in partition_dirs
    ]


def list_obsolete_rewrite_dirs(spark: SparkSession, dataset: Dataset) -> list[Location]:
    """List directories of replaced or abandoned files. Call only while no rewrite is running."""
    recover_rewrites(spark, dataset)
    root = Location(spark, dataset.path)
    return [root / run_dir for run_dir in root.glob(f"{REWRITES_DIR}/*")]

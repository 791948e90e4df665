"""Erase data subjects' rows from a dataset, rewriting only the affected files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from lakesluice.functions.columns import quoted_col
from lakesluice.maintenance.retention import list_obsolete_rewrite_dirs
from lakesluice.maintenance.rewrite import (
    RewriteConflict,
    recover_rewrites,
    replace_files,
)
from lakesluice.operators.folders import rebalance_by_partition
from lakesluice.sinks.dataset import Dataset
from lakesluice.storage import Location, materialize, temporary_work_dir


def erase_rows_by_id(
    dataset: Dataset, ids: DataFrame, id_column: str
) -> list[Location]:
    """Logically delete every row whose ``id_column`` exactly matches an id in ``ids``.

    Null and empty ids are ignored. Files with no matching rows are unchanged, and the rest are
    replaced only if the row count drops by exactly the number of matches. An interrupted erasure
    is safe to rerun. Stop the landing job first: a partially written batch makes the erasure fail.

    Returns the directories of replaced files, which hold the only remaining copies of erased rows.
    **The erasure is complete only once the caller has deleted them.**
    """
    spark = ids.sparkSession
    recover_rewrites(spark, dataset)
    if unpublished := dataset.unpublished_files(spark):
        raise RewriteConflict(
            f"these files of unfinished writes may hold such rows: {unpublished}"
        )
    with temporary_work_dir(spark, "erasure") as work_dir:
        # Materialise the ids so that their size is known. Spark broadcasts the table if it is
        # small, and otherwise splits the join's tasks for a skewed id.
        valid_ids = ids.select(quoted_col(id_column)).filter(
            quoted_col(id_column).cast("string") != ""
        )
        ids_to_erase = materialize(valid_ids.distinct(), work_dir)
        id_paths_df = dataset.read(spark).select(
            quoted_col(id_column), "_metadata.file_path"
        )
        match_counts_df = (
            id_paths_df.join(ids_to_erase, id_column, "left_semi")
            .groupBy("file_path")
            .count()
        )
        # Collect one small row per file, similar in size to the listing the renames need anyway.
        if matches_by_file := {
            dataset.relative_path(unquote(path)): count
            for path, count in match_counts_df.collect()
        }:
            with replace_files(spark, dataset, matches_by_file) as staged:
                affected_df = dataset.read_folders(spark, matches_by_file)
                retained_df = affected_df.join(ids_to_erase, id_column, "left_anti")
                staged.append(rebalance_by_partition(retained_df, dataset.folders))
                if staged.read(spark).count() != affected_df.count() - sum(
                    matches_by_file.values()
                ):
                    raise RewriteConflict(
                        "the new files do not hold the rows that were counted"
                    )
    return list_obsolete_rewrite_dirs(spark, dataset)

"""Replace a dataset's partitions or files without losing or duplicating rows if interrupted.

A rewrite is staged under ``_rewrites/<run>/`` inside the dataset, which readers ignore:

1. the new files are written to ``new/`` and validated;
2. ``plan`` is written, which commits the rewrite;
3. the current partitions or files are moved to ``old/`` and replaced, one at a time;
4. ``done`` marks the rewrite as complete.

A run that fails before step 2 leaves the dataset unchanged. One that fails after it is completed by
the next rewrite, or by :func:`recover_rewrites`. Nothing is deleted: ``old/`` allows a rollback
until its owner removes it; see :mod:`lakesluice.maintenance.retention`. Do not run concurrent
rewrites of the same dataset.
"""

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import SparkSession

from lakesluice.sinks.dataset import Dataset
from lakesluice.storage import Location, generate_unique_name

logger = logging.getLogger(__name__)

REWRITES_DIR = "_rewrites"


class RewriteConflict(RuntimeError):
    """A rewrite was not applied to some partitions because it would have lost or changed rows."""


@contextmanager
def replace_partitions(
    spark: SparkSession, dataset: Dataset, folders: Collection[str]
) -> Iterator[Dataset]:
    """Yield an empty staging dataset whose partitions replace those of ``dataset`` on success.

    ``folders`` lists the existing partitions that may be replaced. A partition that receives
    concurrent writes is left unchanged and reported in a :class:`RewriteConflict`.
    """
    dataset.require_plain_folders(spark)
    root = Location(spark, dataset.path)
    run_dir = root / REWRITES_DIR / generate_unique_name()
    usage_before = {
        partition_dir: (root / partition_dir).usage() for partition_dir in folders
    }
    staged = replace(dataset, path=(run_dir / "new").path)
    yield staged
    plan = {
        name: usage_before.get(name, (0, 0))
        for name in staged.list_folders(spark).values()
    }
    (run_dir / "plan").write_text(json.dumps(plan))
    if conflicts := _apply_rewrite_plan(root, run_dir):
        raise RewriteConflict(
            f"these folders were written to meanwhile and are kept: {conflicts}"
        )


@contextmanager
def replace_files(
    spark: SparkSession, dataset: Dataset, files: Collection[str]
) -> Iterator[Dataset]:
    """Yield an empty staging dataset whose files replace ``files`` on success."""
    dataset.require_plain_folders(spark)
    root = Location(spark, dataset.path)
    run_dir = root / REWRITES_DIR / generate_unique_name()
    staged = replace(dataset, path=(run_dir / "new").path)
    yield staged
    partition_dirs = staged.list_folders(spark).values()
    added = [
        f"{partition_dir}/{name}"
        for partition_dir in partition_dirs
        for name in (run_dir / "new" / partition_dir).visible_entries()
    ]
    (run_dir / "plan").write_text(json.dumps([list(files), added]))
    _apply_rewrite_plan(root, run_dir)


def recover_rewrites(spark: SparkSession, dataset: Dataset) -> None:
    """Complete any rewrite that was interrupted after committing its plan."""
    root = Location(spark, dataset.path)
    committed, completed = (
        {path.rpartition("/")[0] for path in root.glob(f"{REWRITES_DIR}/*/{marker}")}
        for marker in ("plan", "done")
    )
    for run_dir in sorted(committed - completed):
        if conflicts := _apply_rewrite_plan(root, root / run_dir):
            logger.warning(
                "%s skips folders that were written to since: %s", run_dir, conflicts
            )


def _apply_rewrite_plan(root: Location, run_dir: Location) -> list[str]:
    """Apply a plan, resuming any earlier attempt, and return the skipped partitions."""
    plan = json.loads((run_dir / "plan").read_text())
    skipped = []
    if isinstance(plan, dict):
        skipped = _swap_partitions(root, run_dir, plan)
    else:
        _swap_files(root, run_dir, *plan)
    (run_dir / "done").write_text("")
    return skipped


def _swap_files(
    root: Location, run_dir: Location, replaced: list[str], added: list[str]
) -> None:
    moves = [(root / file, run_dir / "old" / file) for file in replaced]
    for source, target in moves + [
        (run_dir / "new" / file, root / file) for file in added
    ]:
        if source.exists():
            source.move_to(target)


def _swap_partitions(
    root: Location, run_dir: Location, plan: dict[str, list[int]]
) -> list[str]:
    skipped = []
    for partition_dir, expected_usage in plan.items():
        current = root / partition_dir
        staged = run_dir / "new" / partition_dir
        backup = run_dir / "old" / partition_dir
        if not staged.exists():
            continue
        if not backup.exists() and current.exists():
            if list(current.usage()) != expected_usage:
                skipped.append(partition_dir)
                continue
            current.move_to(backup)
        _move_dir_contents(staged, current)
    return skipped


def _move_dir_contents(source: Location, target: Location) -> None:
    if not target.exists():
        source.move_to(target)
        return
    # A concurrent writer recreated the directory after it was backed up, so preserve its files.
    for name in source.glob("*"):
        (source / name).move_to(target / name)

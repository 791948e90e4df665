"""Hadoop file system utilities and work directories shared by all executors."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_FILENAME_BYTES = 255

_MOVES_PER_THREAD = 16


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop file system for its path."""

    spark: SparkSession
    path: str
    _relative_to: Location | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0], self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._relative_to:
            return self._relative_to._file_system
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    @property
    def qualified(self) -> str:
        """The normalized, fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        glob_location = Location(self.spark, escape_glob(self.path)) / pattern
        statuses = self._file_system.globStatus(glob_location._hadoop_path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def visible_entries(self) -> list[str]:
        """List this directory, excluding the hidden entries that dataset readers skip."""
        return [name for name in self.glob("*") if not name.startswith(("_", "."))]

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total bytes, or zeros if the path does not exist."""
        if not self.exists():
            return 0, 0
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self.parent / f"_draft-{generate_unique_name()}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            temp_file.move_to(self)
        except FileExistsError:
            temp_file.remove()
            raise

    def remove(self) -> None:
        """Delete recursively. Only use this on paths that the caller has just created."""
        self._file_system.delete(self._hadoop_path, True)


def move_files(source: Location, target: Location, files: Sequence[str]) -> None:
    """Move files, preserving relative paths. Moves run in parallel since each is a round trip."""

    def move_chunk(start: int) -> None:
        for file in files[start : start + _MOVES_PER_THREAD]:
            (source / file).move_to(target / file)

    with ThreadPoolExecutor() as pool:
        pending_moves = pool.map(
            move_chunk, range(_MOVES_PER_THREAD, len(files), _MOVES_PER_THREAD)
        )
        move_chunk(0)
        list(pending_moves)


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_safe_dir_name(text: str) -> str:
    """Return ``text`` if it is a safe directory name, otherwise a name based on its SHA-256 hash."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}", text):
        return text
    return "~" + hashlib.sha256(text.encode()).hexdigest()


def sanitize_relative_path(relative_path: str) -> str:
    """Sanitize a user-supplied relative path to prevent path traversal.

    Ordinary names are unchanged. The segments ``.`` and ``..`` and characters that are invalid in
    Hadoop paths are percent-encoded. Names over the filename limit are split into subdirectories.
    """

    def sanitize_segment(name: str) -> list[str]:
        name = re.sub(
            r"[:\x00]|\A\.\.?\Z", lambda match: _percent_encode(match[0]), name
        )
        if len(name.encode()) <= MAX_FILENAME_BYTES:
            return [name]
        return [
            *sanitize_segment(name[: len(name) // 2]),
            *sanitize_segment(name[len(name) // 2 :]),
        ]

    return "/".join(
        part
        for name in relative_path.split("/")
        if name
        for part in sanitize_segment(name)
    )


def _percent_encode(text: str) -> str:
    return "".join(f"%{byte:02X}" for byte in text.encode())


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared directory, which survives executor loss."""
    return f"{_get_shared_dir(spark).rstrip('/')}/lakesluice/{purpose}-{generate_unique_name()}"


@contextmanager
def temporary_work_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a new work directory and delete it on exit."""
    work_dir = Location(spark, new_work_dir(spark, purpose))
    try:
        yield work_dir.path
    finally:
        work_dir.remove()


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakesluice-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Snapshot ``rows`` to a new Parquet table at ``path`` and read it back, truncating lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for reuse within the block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def write_if_absent(
    rows: DataFrame, target: Location, write_fn: Callable[[str], None]
) -> None:
    """Write to a staging directory with ``write_fn``, then atomically rename it to ``target``.

    If a previous attempt already created ``target``, it is left unchanged.
    """
    if target.exists():
        force_evaluation(rows)
        return
    staging_dir = target.parent / f"_draft-{generate_unique_name()}"
    try:
        write_fn(staging_dir.path)
        staging_dir.move_to(target)
    finally:
        staging_dir.remove()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate and discard a batch, since a stateful query only commits state on evaluation."""
    rows.write.format("noop").mode("append").save()

"""A merge-on-read table with one row per key, updated by each micro-batch of a stream."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesluice.storage import Location, force_evaluation, write_if_absent

_CHANGES_DIR = "changes"
_SNAPSHOTS_DIR = "snapshots"


@dataclass
class MergedTable:
    """A table that merges rows with the same ``keys`` using the ``combine`` aggregates.

    ``combine`` holds one aggregate per non-key column, aliased to that column's name. Each must be
    associative and commutative, such as a sum or a maximum.

    A merge writes only the batch's rows as a new part, and parts are combined on read. Once
    ``fan_in`` parts each span the same number of batches, they are compacted into one snapshot.
    The part count and write amplification therefore grow logarithmically with the batch count.
    Superseded parts are no longer read. The table deletes those written by this run, and any
    others can safely be expired.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    combine: Sequence[Column]
    fan_in: int = 12
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge a batch with one row per key. Batch IDs must increase; replays are ignored."""
        root = Location(changes_df.sparkSession, self.path)
        parts = self._current_parts(root)
        if parts and batch_id < _parse_batch_range(parts[-1]).stop:
            force_evaluation(changes_df)
            return
        parts.append(self._publish(changes_df, root, f"{_CHANGES_DIR}/{batch_id}"))
        if to_compact := self._due_for_snapshot(parts):
            snapshot = (
                f"{_SNAPSHOTS_DIR}/{_parse_batch_range(to_compact[0]).start}-{batch_id}"
            )
            self._publish(self._combined(root, to_compact), root, snapshot)
            self._remove_written(root, keep={*parts, snapshot})

    def read(self, spark: SparkSession) -> DataFrame:
        root = Location(spark, self.path)
        return self._combined(root, self._current_parts(root))

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. Map-side partial aggregation limits skew from hot keys."""
        return df.groupBy(*self.keys).agg(*self.combine).select(*self.schema.names)

    def _current_parts(self, root: Location) -> list[str]:
        """Return the parts that have not been superseded, oldest first."""
        stored = root.glob(f"{{{_SNAPSHOTS_DIR},{_CHANGES_DIR}}}/[0-9]*")
        current = []
        for part in sorted(
            stored,
            key=lambda part: (
                _parse_batch_range(part).start,
                -len(_parse_batch_range(part)),
            ),
        ):
            if (
                not current
                or _parse_batch_range(part).start
                >= _parse_batch_range(current[-1]).stop
            ):
                current.append(part)
        return current

    def _due_for_snapshot(self, parts: list[str]) -> list[str]:
        """Return the parts to compact, if any.

        Selects the longest suffix of ``parts`` that spans at least ``fan_in`` times as many batches
        as its oldest part.
        """
        end = _parse_batch_range(parts[-1]).stop
        for index, batch_range in enumerate(map(_parse_batch_range, parts[:-1])):
            if end - batch_range.start >= self.fan_in * len(batch_range):
                return parts[index:]
        return []

    def _combined(self, root: Location, parts: list[str]) -> DataFrame:
        df = root.spark.read.schema(self.schema).parquet(
            *((root / part).path for part in parts)
        )
        return self.reduce(df) if len(parts) > 1 else df

    def _publish(self, df: DataFrame, root: Location, part: str) -> str:
        write_if_absent(df, root / part, df.write.parquet)
        self._written.add(part)
        return part

    def _remove_written(self, root: Location, keep: set[str]) -> None:
        """Delete the parts written by this run, except those in ``keep``.

        Cleanup lags by one compaction so that in-flight reads can finish.
        """
        for part in self._written - keep:
            (root / part).remove()
        self._written &= keep


def _parse_batch_range(part: str) -> range:
    """Parse the batch ID range from a part name. A snapshot with no first ID starts at 0."""
    part_type, _, id_range = part.partition("/")
    first_id, _, last_id = id_range.rpartition("-")
    return range(
        int(first_id or (last_id if part_type == _CHANGES_DIR else 0)), int(last_id) + 1
    )

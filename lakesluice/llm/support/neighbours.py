"""Signature-based similarity join that verifies matches without materialising candidate pairs.

For each signature, one of its items is selected as the *anchor*, and all items with the same anchor
form its *neighbourhood*. Near-duplicates share dozens of signatures but only a few anchors, so each
item is shuffled only a few times. Comparisons run within tasks on tiles of bounded size, so large
neighbourhoods are distributed across the cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.llm.support.components import connected_components, label_components
from lakesluice.llm.support.tables import materialise

# Target size of one side of a tile, counting each item as at least _ITEM_OVERHEAD_BYTES.
BLOCK_BYTES = 4 << 20
_ITEM_OVERHEAD_BYTES = 4 << 10

# Takes two lists of values and returns a score matrix: non-negative for matches, otherwise -1.
Compare = Callable[[list, list], np.ndarray]


def build_neighbourhoods(
    signatures: DataFrame, work_dir: str, block_bytes: int
) -> DataFrame:
    """Build the neighbourhood membership table from (signature, node, bytes, oddness) rows.

    Any two nodes that share a signature share a neighbourhood. Each signature's anchor is its node
    with the lowest ``oddness``.
    """
    anchors = signatures.groupBy("signature").agg(
        F.min(F.struct("oddness", "node"))["node"].alias("anchor"),
        F.count("*").alias("holders"),
    )
    members = (
        signatures.join(
            materialise(anchors.filter("holders > 1"), work_dir), "signature"
        )
        .groupBy("anchor", "node")
        .agg(F.greatest(F.max("bytes"), F.lit(_ITEM_OVERHEAD_BYTES)).alias("bytes"))
    )
    members = materialise(members, work_dir)
    block_counts = members.groupBy("anchor").agg(
        _count_blocks(F.col("bytes"), block_bytes).alias("blocks")
    )
    return materialise(
        members.join(materialise(block_counts, work_dir), "anchor"), work_dir
    )


def _count_blocks(item_bytes: Column, block_bytes: int) -> Column:
    return F.ceil(F.sum(item_bytes) / block_bytes)


@dataclass(frozen=True)
class Candidates:
    """Candidate items for a similarity join.

    ``copies`` maps each ``doc_id`` to the ``representative_id`` of all documents with its value.
    ``values`` holds each representative's ``value`` and ``doc_id`` under a unique ``node`` id, so
    an id with many values is also distributed. ``members`` comes from ``build_neighbourhoods``.
    """

    copies: DataFrame
    members: DataFrame
    values: DataFrame
    compare: Compare
    work: str
    block_bytes: int

    def links(self) -> DataFrame:
        """Return distinct matches as ``(left_id, right_id, score)``, with the smaller id first."""
        compare = self.compare
        all_members = self.members.withColumns(
            {"probes": F.lit(True), "probe_blocks": F.col("blocks")}
        )
        pairs = self._tiles(all_members).applyInArrow(
            lambda tile: _build_pair_table(tile, compare),
            "left_id long, right_id long, score double",
        )
        return pairs.distinct()

    def components(self) -> DataFrame:
        """Return ``(node, least)``, mapping each non-root document to its component's minimum id.

        Tasks emit only a star graph for each local component. A multi-block neighbourhood is first
        compared with its anchor alone. Members that match the anchor need no pairwise comparison,
        so the cost is linear in the number of close duplicates.
        """
        is_probe = (F.col("blocks") == 1) | (F.col("node") == F.col("anchor"))
        stars = self._stars(
            self.members.withColumns({"probes": is_probe, "probe_blocks": F.lit(1)})
        )
        multi_block_df = self.members.filter("blocks > 1 AND node != anchor")
        if not multi_block_df.isEmpty():
            multi_block_df = multi_block_df.join(
                stars.drop("doc_id"), ["anchor", "node"], "left"
            )
            multi_block_df = materialise(
                multi_block_df.withColumn("probes", F.col("least").isNull()), self.work
            )
            probe_blocks = _count_blocks(F.col("bytes"), self.block_bytes).alias(
                "probe_blocks"
            )
            probe_block_counts = materialise(
                multi_block_df.filter("probes").groupBy("anchor").agg(probe_blocks),
                self.work,
            )
            stars = stars.union(
                self._stars(multi_block_df.join(probe_block_counts, "anchor"))
            )
        duplicates = self.copies.filter("doc_id != representative_id")
        edges = stars.select("doc_id", "least").union(
            materialise(duplicates, self.work)
        )
        return connected_components(edges, self.work)

    def _stars(self, members: DataFrame) -> DataFrame:
        compare = self.compare
        stars = self._tiles(members).applyInArrow(
            lambda tile: _stars(tile, compare),
            "anchor long, node long, doc_id long, least long",
        )
        return materialise(stars, self.work)

    def _tiles(self, members: DataFrame):
        """Group members into tiles so each probe is compared with its whole neighbourhood once."""
        width = F.col("blocks")
        height = F.col("probe_blocks")
        column = F.pmod(F.xxhash64("node"), width)
        row = F.pmod(F.xxhash64("node"), height)
        column_tiles = F.sequence(column, (height - 1) * width + column, width)
        row_tiles = F.sequence(row * width, (row + 1) * width - 1)
        tiles = F.when(
            F.col("probes"), F.array_union(column_tiles, row_tiles)
        ).otherwise(column_tiles)
        tiled_df = members.join(self.values, "node").withColumn(
            "tile", F.explode(tiles)
        )
        flagged_df = tiled_df.select(
            "anchor",
            "tile",
            "node",
            "doc_id",
            "value",
            (F.col("probes") & (F.expr("tile div blocks") == row)).alias("probes"),
            (F.col("tile") % width == column).alias("held"),
        )
        # Tiles are compute-heavy for their size, so AQE must not coalesce their partitions.
        num_partitions = int(
            flagged_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return flagged_df.repartition(num_partitions, "anchor", "tile").groupBy(
            "anchor", "tile"
        )


def _find_tile_matches(
    tile: pa.Table, compare: Compare
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe row, build row and score of each match in a tile, excluding self-matches."""
    values = tile["value"].to_pylist()
    probe_rows, build_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("probes", "held")
    )
    scores = np.empty((len(probe_rows), len(build_rows)))
    if scores.size:
        scores = compare(
            [values[i] for i in probe_rows], [values[i] for i in build_rows]
        )
    rows, columns = np.nonzero((scores >= 0) & (probe_rows[:, None] != build_rows))
    return probe_rows[rows], build_rows[columns], scores[rows, columns].astype(float)


def _build_pair_table(tile: pa.Table, compare: Compare) -> pa.Table:
    *endpoints, score = _find_tile_matches(tile, compare)
    left, right = (tile["doc_id"].to_numpy()[rows] for rows in endpoints)
    return pa.table({"left_id": left, "right_id": right, "score": score}).filter(
        left < right
    )


def _stars(tile: pa.Table, compare: Compare) -> pa.Table:
    tile = tile.sort_by("doc_id")
    left, right, _ = _find_tile_matches(tile, compare)
    labels = label_components(len(tile), left, right)
    members = tile.select(["anchor", "node", "doc_id"])
    has_match = np.bincount(labels)[labels] > 1
    return members.append_column("least", tile["doc_id"].take(labels)).filter(has_match)

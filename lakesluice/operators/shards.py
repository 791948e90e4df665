"""Shard lineage and record ordering across shard splits and merges."""

from collections.abc import Mapping
from graphlib import TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.operators.running import running_count, with_running_aggregates
from lakesluice.schemas import RECORD_ID_COLUMNS
from lakesluice.sources.streams import union_streams
from lakesluice.storage import Location, materialize, new_work_dir

_SHARD_KEY_COLUMNS = ["stream_name", "shard_id"]


def find_shard_ancestors(shards_df: DataFrame) -> DataFrame:
    """Return each (shard, ``ancestor_id``) pair in ``shards_df`` with its longest path length.

    The parent graph must be acyclic. Path lengths up to ``max_depth`` are exact. Each iteration
    joins the paths of one length close to ``max_depth`` with all known paths, nearly doubling that
    depth, so a lineage 1,000 generations deep takes about a dozen iterations.
    """
    parent_ids = F.explode(
        F.array_distinct(F.array("parent_shard_id", "adjacent_parent_shard_id"))
    )
    known_shards_df = shards_df.select(
        "stream_name", F.col("shard_id").alias("ancestor_id")
    )
    paths_df = shards_df.select(
        *_SHARD_KEY_COLUMNS, parent_ids.alias("ancestor_id"), F.lit(1).alias("links")
    ).join(known_shards_df, ["stream_name", "ancestor_id"], "left_semi")
    work_path = new_work_dir(shards_df.sparkSession, "shard-ancestors")
    max_depth = 1
    while True:
        # Shortcut edges make many longer paths appear to have length max_depth, so join below it.
        step = max_depth - max_depth // 4
        frontier_df = paths_df.filter(F.col("links") == step).selectExpr(
            *_SHARD_KEY_COLUMNS, "ancestor_id AS via"
        )
        upstream_df = paths_df.withColumnRenamed("shard_id", "via")
        joined_df = frontier_df.join(upstream_df, ["stream_name", "via"]).drop("via")
        extended_df = (
            paths_df.unionByName(joined_df.withColumn("links", F.col("links") + step))
            .groupBy(*_SHARD_KEY_COLUMNS, "ancestor_id")
            .agg(F.max("links").alias("links"))
        )
        paths_df = materialize(extended_df, f"{work_path}/{max_depth + step}")
        Location(shards_df.sparkSession, f"{work_path}/{max_depth}").remove()
        max_depth += step
        if paths_df.filter(F.col("links") == max_depth).isEmpty():
            return paths_df


def compute_shard_generations(shards_df: DataFrame) -> DataFrame:
    """Compute each shard's ``generation``: its longest path length to an ancestor in ``shards_df``.

    Depths propagate from parents to children in topological order. A stream's shard count does not
    grow with its record count, so one task handles each stream, in linear time and without
    building ancestor pairs.
    """

    def compute_stream_generations(shard_table: pa.Table) -> pa.Table:
        parents, depths = {}, {}
        for shard_id, *parent_ids in zip(
            *shard_table.drop_columns("stream_name").to_pydict().values()
        ):
            parents.setdefault(shard_id, set()).update(parent_ids)
        known_parents = {
            shard_id: parent_ids & parents.keys()
            for shard_id, parent_ids in parents.items()
        }
        for shard_id in TopologicalSorter(known_parents).static_order():
            depths[shard_id] = max(
                (depths[parent_id] + 1 for parent_id in known_parents[shard_id]),
                default=0,
            )
        columns = [
            shard_table["stream_name"][: len(depths)],
            list(depths),
            pa.array(depths.values(), pa.int32()),
        ]
        return pa.table(columns, ["stream_name", "shard_id", "generation"])

    shards_by_stream = shards_df.select(
        *_SHARD_KEY_COLUMNS, "parent_shard_id", "adjacent_parent_shard_id"
    ).groupBy("stream_name")
    return shards_by_stream.applyInArrow(
        compute_stream_generations,
        "stream_name string, shard_id string, generation int",
    )


def describe_lineage(
    shards_df: DataFrame, streams: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each shard's generation, record count and number of ancestor records to read first.

    ``streams`` maps stream names to their records. Redelivered records are counted once, as are
    ancestors reachable through multiple paths.
    """
    counts_df = (
        union_streams(
            {
                name: records_df.select(*RECORD_ID_COLUMNS)
                for name, records_df in streams.items()
            }
        )
        .groupBy(*_SHARD_KEY_COLUMNS)
        .agg(F.count_distinct("sequence_number").alias("records"))
    )
    ancestor_counts_df = counts_df.withColumnRenamed("shard_id", "ancestor_id")
    ancestor_stats_df = (
        find_shard_ancestors(shards_df)
        .join(ancestor_counts_df, ["stream_name", "ancestor_id"], "left")
        .groupBy(*_SHARD_KEY_COLUMNS)
        .agg(
            F.max("links").alias("generation"),
            F.count("*").alias("ancestors"),
            F.sum("records").alias("records_before"),
        )
    )
    return (
        shards_df.join(ancestor_stats_df, _SHARD_KEY_COLUMNS, "left")
        .join(counts_df, _SHARD_KEY_COLUMNS, "left")
        .select(
            *_SHARD_KEY_COLUMNS, "generation", "ancestors", "records", "records_before"
        )
        .fillna(0)
    )


def add_key_position(
    records_df: DataFrame, shards_df: DataFrame, work_path: str | None = None
) -> DataFrame:
    """Add ``key_position``, each record's 1-based write order within its partition key.

    ``shards_df`` lists the shards of the records' stream. A key only moves from a shard to its
    children, so records are ordered by generation across shards and by sequence number within one.

    The result is backed by tables under ``work_path``. Pass a
    :func:`~lakesluice.storage.temporary_work_dir` to clean them up after the result is consumed.
    """
    depths_df = compute_shard_generations(shards_df).drop("stream_name")
    work_path = work_path or new_work_dir(records_df.sparkSession, "key-order")
    # Materialize the generations to give Spark size statistics. It broadcasts the table if it is
    # small, and otherwise uses skew join handling to split the tasks of hot shards.
    generations_df = materialize(depths_df, f"{work_path}/generations")
    enriched_df = (
        records_df.select(*RECORD_ID_COLUMNS, "partition_key")
        .distinct()
        .join(generations_df, "shard_id", "left")
        .fillna({"generation": 0})
    )
    order_cols = ["generation", "sequence_number", "shard_id"]
    return with_running_aggregates(
        enriched_df,
        ["partition_key"],
        order_cols,
        f"{work_path}/slices",
        key_position=running_count(),
    )

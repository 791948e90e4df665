"""Exact maximum inner product search, using branch and bound on one ball tree per shard.

No vector in a ball with centre c and radius r scores more than <q, c> + r|q| against a query q.
Nodes are visited in descending order of that bound, and only for queries whose current k-th best
score does not exceed it. The threshold is also shared across shards: each query searches one shard
first, then uses its k-th best score there to prune all the others.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesluice.functions.columns import quoted_col
from lakesluice.llm.support.tables import materialise
from lakesluice.storage import temporary_work_dir

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x * scale))

    return F.transform(vector.cast("array<double>"), quantise_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_rows: int = 128,
) -> DataFrame:
    """Find each query's top ``k`` integer vectors by inner product, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with all candidates if there
    are fewer than ``k``. Ties go to the smaller id. Scores are exact, and clamped to the 64-bit
    range. Shorter or empty vectors are zero-padded.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector, so duplicates count once. Other columns are ignored. The result is empty if
    either input is empty.

    Each task holds one shard of about ``shard_rows`` vectors and one block of about ``block_rows``
    queries, so neither side is broadcast and identical vectors are distributed evenly.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with temporary_work_dir(vectors.sparkSession, "top-k") as work:
        points = materialise(
            _select_valid_vectors(vectors, id_column, vector_column), work
        )
        valid_queries = materialise(
            _select_valid_vectors(queries, id_column, vector_column), work
        )
        num_shards = max(1, math.ceil(points.count() / shard_rows))
        num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = _find_candidate_hits(
            points, valid_queries, num_shards, num_blocks, k, leaf_rows, work
        ).select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return materialise(ranked_df.filter(F.col("rank") <= k))


def _find_candidate_hits(
    points: DataFrame,
    queries: DataFrame,
    num_shards: int,
    num_blocks: int,
    k: int,
    leaf_rows: int,
    work: str,
) -> DataFrame:
    """Return each query's top ``k`` in its home shard, plus competitive hits from other shards."""
    home_shard = F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")

    def search(routed_queries: DataFrame, num_blocks: int) -> DataFrame:
        routed_queries = routed_queries.withColumn(
            "block", F.pmod(F.hash("id"), F.lit(num_blocks))
        )
        replicated_points = points.select(
            "*", home_shard.alias("shard"), _explode_range(num_blocks).alias("block")
        )
        cogrouped = replicated_points.groupBy("shard", "block").cogroup(
            routed_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, leaf_rows), _HITS_SCHEMA
        )

    first_pass_queries = queries.withColumns(
        {"floor": F.lit(_LOWEST), "shard": home_shard}
    )
    hits = search(first_pass_queries, math.ceil(num_blocks / num_shards))
    if num_shards > 1:
        hits = materialise(hits, work)
        thresholds = hits.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        second_pass_queries = (
            queries.join(thresholds, "id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(_LOWEST)))
            .withColumn("shard", _explode_range(num_shards))
            .filter(F.col("shard") != home_shard)
        )
        hits = hits.unionByName(search(second_pass_queries, num_blocks))
    return hits


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).cast("array<long>").alias("vector"),
    )
    is_valid = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return df.filter(is_valid).groupBy("id").agg(F.max("vector").alias("vector"))


class _BallTreeNode(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple


def _build_ball_tree(
    points: np.ndarray, row_indices: np.ndarray, leaf_rows: int
) -> _BallTreeNode:
    """Build a ball tree, splitting each node in half along the axis between two distant points."""
    node_points = points[row_indices]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    children = ()
    if len(row_indices) > leaf_rows:
        left_pivot = node_points[distances.argmax()]
        right_pivot = node_points[
            np.linalg.norm(node_points - left_pivot, axis=1).argmax()
        ]
        sorted_indices = row_indices[
            np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
        ]
        children = tuple(
            _build_ball_tree(points, half, leaf_rows)
            for half in np.array_split(sorted_indices, 2)
        )
    return _BallTreeNode(centre, distances.max(), row_indices, children)


def _search_shard(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    """Return each query's top ``k`` hits in one shard that score at least its ``floor``."""
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    points, queries = _to_matrices(shard["vector"], block["vector"])
    # Rows are sorted by id, so row indices break ties. Empty slots hold the floor and a sentinel.
    sentinel_row = len(ids)
    best_scores = np.repeat(block["floor"].to_numpy()[:, None], k, axis=1)
    best_rows = np.full(best_scores.shape, sentinel_row)
    float_queries = queries.astype(float)
    query_norms = np.linalg.norm(float_queries, axis=1)
    heap = []

    def push_node(node: _BallTreeNode, active: np.ndarray) -> None:
        tolerance = 1e-9 * (np.linalg.norm(node.centre) + node.radius)
        bounds = np.floor(
            float_queries[active] @ node.centre
            + query_norms[active] * (node.radius + tolerance)
        )
        heapq.heappush(heap, (-bounds.max(), node.rows.min(), node, active, bounds))

    if len(ids) and len(query_ids):
        push_node(
            _build_ball_tree(points.astype(float), np.arange(len(ids)), leaf_rows),
            np.arange(len(queries)),
        )
    while heap:
        _, first_row, node, active, bounds = heapq.heappop(heap)
        active = active[
            _outranks_kth(
                bounds, first_row, best_scores[active, -1], best_rows[active, -1]
            )
        ]
        if not len(active):
            continue
        for child in node.halves:
            push_node(child, active)
        if node.halves:
            continue
        scores = _exact_products(queries[active], points[node.rows])
        is_better = _outranks_kth(
            scores, node.rows, best_scores[active, -1:], best_rows[active, -1:]
        )
        is_better &= query_ids[active, None] != ids[node.rows]
        improved = is_better.any(axis=1)
        active, scores, is_better = (
            active[improved],
            scores[improved],
            is_better[improved],
        )
        scores = np.hstack([best_scores[active], np.where(is_better, scores, _LOWEST)])
        rows = np.hstack(
            [best_rows[active], np.where(is_better, node.rows, sentinel_row)]
        )
        order = np.lexsort((rows, ~scores))[:, :k]
        best_scores[active] = np.take_along_axis(scores, order, axis=1)
        best_rows[active] = np.take_along_axis(rows, order, axis=1)

    is_hit = best_rows != sentinel_row
    hits = [
        query_ids[np.nonzero(is_hit)[0]],
        ids[best_rows[is_hit]],
        best_scores[is_hit],
    ]
    return pa.table(hits, ["query_id", "vec_id", "score"])


def _outranks_kth(score, row, kth_score, kth_row) -> np.ndarray:
    return (score > kth_score) | (
        (np.maximum(score, _LOWEST) == kth_score) & (row < kth_row)
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    vectors = [column.combine_chunks() for column in columns]
    sizes = [v.value_lengths().to_numpy() for v in vectors]
    width = max(size.max(initial=0) for size in sizes)
    matrices = [np.zeros((len(size), width), np.int64) for size in sizes]
    for matrix, size, v in zip(matrices, sizes, vectors):
        matrix[np.arange(width) < size[:, None]] = v.flatten().to_numpy()
    return matrices


def _exact_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute inner products with doubles (fast, exact below 2**53), or Python ints if larger."""
    left = queries.astype(float)
    right = points.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ points.astype(object).T
    return np.clip(products, _LOWEST, _HIGHEST).astype(np.int64)

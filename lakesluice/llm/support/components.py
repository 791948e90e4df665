"""Distributed connected components for graphs too large for a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.llm.support.tables import materialise


def connected_components(
    edges: DataFrame, work_dir: str, task_edges: int = 500_000
) -> DataFrame:
    """Return ``(node, least)``, mapping each non-root node to the minimum node in its component.

    ``edges`` has two long columns. In each iteration, tasks of about ``task_edges`` edges replace
    them with star graphs rooted at their minimum nodes, then each edge is redirected to its
    parent's minimum parent (pointer jumping). The edge count never grows, long paths converge in
    logarithmically many iterations, and a high-degree node's edges are never collected in one task.
    Each iteration is materialised under ``work_dir``.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("least")
    )
    num_edges = edges.count()
    partition_hash = F.xxhash64("node", "least")
    while True:
        task_id = F.pmod(
            partition_hash, F.lit(max(1, math.ceil(num_edges / task_edges)))
        )
        grouped_edges = edges.withColumn("task", task_id).groupBy("task")
        stars = materialise(
            grouped_edges.applyInArrow(_stars, "node long, least long"), work_dir
        )
        num_edges, num_unconverged = _compute_convergence_stats(stars)
        if not num_unconverged:
            return stars
        parents = stars.groupBy(F.col("node").alias("least")).agg(
            F.min("least").alias("next")
        )
        joined_df = stars.join(materialise(parents, work_dir), "least", "left")
        edges = joined_df.select("node", F.coalesce("next", "least").alias("least"))
        # Each node now has at most one parent per task, so it is safe to partition by node.
        partition_hash = F.xxhash64("node")


def _compute_convergence_stats(stars: DataFrame) -> tuple[int, int]:
    """Count the edges, and the nodes with multiple parents or with both a parent and children."""
    endpoints = stars.select(
        F.posexplode(F.array("node", "least")).alias("is_parent", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.sum(1 - F.col("is_parent")).alias("parents"),
        F.max("is_parent").alias("is_parent"),
    )
    return node_stats.agg(
        F.sum("parents"), F.count_if(F.col("parents") + F.col("is_parent") > 1)
    ).first()


def _stars(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["least"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(len(nodes), *node_indices.reshape(endpoints.shape))]
    return pa.table({"node": nodes[roots != nodes], "least": roots[roots != nodes]})


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels

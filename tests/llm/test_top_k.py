import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakesluice.llm import top_k
from lakesluice.llm.top_k import quantise, top_inner_products
from lakesluice.storage import Location, new_work_dir


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        scores = {
            i: max(-(2**63), min(s, 2**63 - 1))
            for i, s in scores.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        yield from ((query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1))


def run_top_k_search(spark, rows, query_stride, k, **options):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    vectors_df = vectors_df.withColumns(
        {name: F.lit("other") for name in ("id", "shard", "score")}
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter(F.col("vec_id") % query_stride == 0), k, **options
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    "options", [{}, {"shard_rows": 90, "block_rows": 20, "leaf_rows": 4}]
)
def test_matches_brute_force_with_ties_and_duplicate_vectors(spark, options):
    rng = random.Random(1)
    vectors = {
        i: [3, -2, 3, 1] if i % 3 == 0 else [rng.randint(-4, 4) for _ in range(4)]
        for i in range(-50, 450)
    }
    expected = list(brute_force_top_k(vectors, range(-49, 450, 7), 5))
    assert run_top_k_search(spark, list(vectors.items()), 7, 5, **options) == expected


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        0: [1, 2],
        1: [],
        2: [0, 0],
        3: [5],
        4: [2**40 + 1, -3, 7],
        5: [-(2**62)],
        6: [2**20 + 1],
    }
    rows = [
        *valid_vectors.items(),
        (0, [1, 2]),
        (3, [4]),
        (7, None),
        (8, [1, None]),
        (None, [9, 9]),
    ]
    for k in (2, 10):
        expected = list(brute_force_top_k(valid_vectors, valid_vectors, k))
        assert (
            run_top_k_search(spark, rows, 1, k, shard_rows=3, leaf_rows=1) == expected
        )


def test_returns_no_matches_for_empty_input_or_single_vector(spark):
    assert run_top_k_search(spark, [], 1, 5) == []
    assert run_top_k_search(spark, [(0, [1])], 1, 5) == []


def test_cleans_up_intermediate_data_in_shared_work_dir(spark):
    shared_dir = Location(spark, new_work_dir(spark, "any")).parent
    initial_count = len(shared_dir.visible_entries())
    assert (
        len(run_top_k_search(spark, [(i, [i]) for i in range(9)], 3, 2, shard_rows=3))
        == 6
    )
    assert len(shared_dir.visible_entries()) == initial_count + 1


def test_quantise_rounds_down_and_nulls_non_finite_values(spark):
    vector = [0.5, -0.001, None, float("nan"), float("-inf")]
    df = spark.createDataFrame([(vector,)], "v array<float>")
    assert df.select(quantise(F.col("v"))).first()[0] == [128, -1, None, None, None]


def test_bounds_and_shared_score_threshold_prune_candidates(monkeypatch):
    rng = np.random.default_rng(1)
    pair_counts = []
    exact_products = top_k._exact_products
    points = np.repeat(rng.integers(-200, 200, (32, 16)), 64, axis=0) + rng.integers(
        0, 3, (2048, 16)
    )
    shard = pa.table({"id": np.arange(2048), "vector": points.tolist()})
    monkeypatch.setattr(
        top_k,
        "_exact_products",
        lambda a, b: pair_counts.append(len(a) * len(b)) or exact_products(a, b),
    )

    def count_scored_pairs(min_score):
        pair_counts.clear()
        query_block = shard.take(np.arange(0, 2048, 64)).append_column(
            "floor", pa.array([min_score] * 32)
        )
        top_k._search_shard(shard, query_block, 5, 16)
        return sum(pair_counts)

    assert count_scored_pairs(10**9) == 0 < count_scored_pairs(-(2**63)) < 32 * 2048 / 3

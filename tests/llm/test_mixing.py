import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesluice.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    allocate_sainte_lague,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

_SCHEMA = "doc_id long, text string, source string, size string, slice string"
_WEIGHTS = {"hot": 1, "Zeta": 2, "été": 3, None: 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Zeta", "été", None, "unwanted"], [12, 6, 1, 4, 1], k=5_000
    )
    rows = [(i, "w " * rng.randint(1, 40), source) for i, source in enumerate(sources)]
    rows += [
        (-i, text, "hot") for i, text in enumerate([*EDGE_CASE_TEXTS, "w " * 9_000], 1)
    ]
    return [(*row, "other", "other") for row in [*rows, rows[0], (None, "no id", None)]]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        spark.createDataFrame(rows, _SCHEMA),
        _WEIGHTS,
        MixConfig(0.75, shard_blocks=500),
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), max_size=6),
    st.integers(0, 150),
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(parties, seats):
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i
            for i, (votes, limit) in enumerate(parties)
            if votes and allocated[i] < limit
        ]:
            allocated[
                max(eligible, key=lambda i: parties[i][0] / (2 * allocated[i] + 1))
            ] += 1
    assert (
        allocate_sainte_lague(
            [v for v, _ in parties], seats, [limit for _, limit in parties]
        )
        == allocated
    )


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_targets([3, 1, 2], [999, 999, 999], 600) == [300, 100, 200]
    assert compute_capped_targets([3, 1, 2], [60, 999, 300], 600) == [60, 240, 300]
    assert compute_capped_targets([1, 0], [10, 999], 600) == [10, 0]


def test_sources_reach_targets_without_exceeding_document_caps(mix, rows):
    samples = mix.taken().collect()
    assert Counter((r.doc_id, r.size) for r in samples) == Counter(
        (r[0], len(words_of(r[1]))) for r in rows
    )
    assert all(0 <= r.taken <= 2 * r.size for r in samples)
    targets = {r.source: r.target for r in samples}
    assert sum(targets.values()) == pytest.approx(0.75 * sum(r.size for r in samples))
    assert (
        targets["Zeta"] == 2 * targets["hot"] == 2 * targets[None]
        and targets["unwanted"] == 0
    )
    for source, target in targets.items():
        source_rows = [r for r in samples if r.source == source]
        assert {r.source_size for r in source_rows} == {
            sum(r.size for r in source_rows)
        }
        assert abs(sum(r.taken for r in source_rows) - target) <= mix.block_words
        assert sum(r.taken % r.size > 0 for r in source_rows if r.size) <= 1


def test_shards_fill_quotas_with_full_blocks(mix):
    quotas = mix.shard_quotas().collect()
    total = sum(r.target for r in mix.sources.collect())
    full_shard_quotas = [r for r in quotas if r.shard < max(q.shard for q in quotas)]
    assert len(full_shard_quotas) > 20 and all(
        abs(r.blocks - 500 * r.target / total) < 2 for r in full_shard_quotas
    )
    blocks = mix.pieces().groupBy("shard", "source", "block").sum("n_words").collect()
    assert Counter((b.shard, b.source) for b in blocks) == {
        (r.shard, r.source): r.blocks for r in quotas
    }
    assert sum(b[-1] != mix.block_words for b in blocks) <= 1


def test_documents_match_sampled_words_regardless_of_order_and_partitioning(
    spark, mix, rows
):
    expected_copies = Counter()
    for r in mix.taken().collect():
        expected_copies[r.doc_id] += sum(
            r.taken > n * r.size + r.size // 2 for n in (0, 1)
        )
    docs = spark.createDataFrame(rows[::-1], _SCHEMA).repartition(7)
    rerun_df = mix_sources(docs, _WEIGHTS, mix.recipe).documents()
    assert rerun_df.columns == docs.columns
    assert Counter(r.doc_id for r in rerun_df.collect()) == expected_copies
    reseeded_df = mix_sources(docs, _WEIGHTS, MixConfig(0.75, seed=1)).documents()
    assert Counter(r.doc_id for r in reseeded_df.collect()) != expected_copies


def test_selects_documents_without_shuffle(mix):
    plan = mix.documents()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_partial_epoch_samples_duplicates_deterministically(spark):
    rows = [(None, "the same words", None, f"{n}", None) for n in range(1_000)]
    copy_counts = []
    for docs in (
        spark.createDataFrame(ordered_rows, _SCHEMA)
        for ordered_rows in (rows, rows[::-1])
    ):
        copy_counts.append(
            Counter(r.size for r in mix_sources(docs, _WEIGHTS).documents().collect())
        )
    assert (
        Counter(copy_counts[0].values()) == {1: 500, 2: 500}
        and copy_counts[0] == copy_counts[1]
    )


def test_meets_source_targets_smaller_than_one_block(spark):
    texts = (
        [("w " * 2_000, "large")] * 300
        + [("w " * 5, "light")] * 100
        + [("w " * 7, "tiny")]
    )
    docs = spark.createDataFrame(
        [(i, *row, None, None) for i, row in enumerate(texts)], _SCHEMA
    )
    mix = mix_sources(
        docs, {"large": 30_100, "light": 1, "tiny": 1}, MixConfig(shard_blocks=500)
    )
    sampled_words = Counter()
    for r in mix.taken().collect():
        sampled_words[r.source] += r.taken
    assert mix.block_words == 300 and (
        sampled_words["light"],
        sampled_words["tiny"],
    ) == (30, 14)
    assert abs(sampled_words.total() - 1.5 * 600_507) <= mix.block_words / 2
    doc_counts = Counter(r.source for r in mix.documents().collect())
    assert (doc_counts["light"], doc_counts["tiny"]) == (6, 2)


def test_handles_empty_input_and_null_text(spark):
    empty_mix = mix_sources(spark.createDataFrame([], _SCHEMA), _WEIGHTS)
    assert empty_mix.taken().collect() == empty_mix.documents().collect() == []
    null_text_mix = mix_sources(
        spark.createDataFrame([(1, *[None] * 4)], _SCHEMA), _WEIGHTS
    )
    assert list(map(tuple, null_text_mix.taken().collect())) == [
        (1, 0, 0, 0.0, 0, None, None)
    ]

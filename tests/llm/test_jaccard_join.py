import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest

from lakesluice.llm.jaccard_join import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, words_of
from tests.llm.graphs import least_ids

STRICT_JOIN = JaccardJoin(shingle_words=3, min_percent=90)


def shingles(text, n):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)) if words
    )


def brute_force_links(shingle_sets, min_percent):
    for (i, a), (j, b) in combinations(shingle_sets, 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= min_percent * (
            union_size := len(a) + len(b) - overlap
        ):
            yield min(i, j), max(i, j), overlap / union_size


def make_near_duplicate_corpus():
    """Generate texts of varied length with edit chains, large clusters and shared boilerplate."""
    rng, texts = random.Random(1), []
    boilerplate = generate_words(rng, 30)
    for size, copies in [
        (2, 3),
        (5, 4),
        (12, 9),
        (25, 9),
        (60, 9),
        (150, 120),
        (400, 9),
        (900, 9),
    ] * 2:
        variants = [
            generate_words(rng, size) + boilerplate * (size > 20 and rng.random() < 0.5)
        ]
        for _ in range(copies):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 80)):
                position = rng.choice([0, len(words), rng.randrange(len(words))])
                words[position : position + rng.randint(0, 1)] = generate_words(rng, 1)
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [" ".join(boilerplate + generate_words(rng, n)) for n in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "CAFÉ",
        "café",
        "a a a a",
        "a a a",
    ]
    return list(zip(rng.sample(range(-50, 5_000), len(texts)), texts))


def assert_matches_brute_force(spark, rows, join):
    shingle_sets = [
        (doc_id, shingles(text, join.shingle_words)) for doc_id, text in rows
    ]
    sets_with_ids = [(doc_id, s) for doc_id, s in shingle_sets if doc_id is not None]
    component_ids = least_ids(
        dict(sets_with_ids),
        (pair[:2] for pair in brute_force_links(sets_with_ids, join.min_percent)),
    )
    actual = find_jaccard_components(
        documents(spark, rows, "node", "digest", "bucket"), join
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, len(s), component_ids.get(i)) for i, s in shingle_sets
    )


@pytest.mark.parametrize(
    "join",
    [
        STRICT_JOIN,
        replace(STRICT_JOIN, boundary=150, bucket_bytes=20_000, block_bytes=150_000),
        JaccardJoin(boundary=0),
    ],
)
def test_components_match_brute_force(spark, join):
    assert_matches_brute_force(spark, make_near_duplicate_corpus(), join)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_corpus()
    canonical_ids = {}
    shingle_sets = [
        (doc_id, s) for doc_id, text in sorted(rows) if (s := shingles(text, 3))
    ]
    expected = [
        (doc_id, canonical_ids.setdefault(s, doc_id)) for doc_id, s in shingle_sets
    ]
    join = replace(STRICT_JOIN, boundary=57, block_bytes=150_000)
    membership, pairs = find_jaccard_pairs(documents(spark, rows), join)
    assert sorted(map(tuple, membership.collect())) == expected
    distinct_sets = [(doc_id, s) for s, doc_id in canonical_ids.items()]
    assert sorted(map(tuple, pairs.collect())) == sorted(
        brute_force_links(distinct_sets, 90)
    )


def test_handles_exact_threshold_null_and_duplicate_ids_and_long_texts(spark):
    words = [f"w{i}" for i in range(13)]
    long_doc = generate_words(random.Random(3), 200_000)
    rows = [
        (1, " ".join(words[:11])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[:10])),
    ]
    rows += [
        (7, " ".join(long_doc)),
        (8, " ".join(long_doc[500:])),
        (None, " ".join(words[:11])),
    ]
    rows += [(9, "twice"), (9, "twice"), (10, "twice"), (10, "other"), (11, "other")]
    assert_matches_brute_force(spark, rows, STRICT_JOIN)


@pytest.mark.parametrize("others", ["{text}", "{text}{blanks}", "unrelated text {n}"])
def test_hot_doc_id_contributes_one_set_per_tile(spark, others):
    class SizeCheckedJoin(JaccardJoin):
        def similarities(self, probe_side, build_side):
            assert len(build_side) <= 2
            return JaccardJoin.similarities(self, probe_side, build_side)

    text = " ".join(f"w{i}" for i in range(60))
    hot_key_rows = [
        (2, others.format(text=text, blanks=" " * n, n=n)) for n in range(300)
    ]
    assert_matches_brute_force(
        spark, [(1, f"{text} more"), (2, text), *hot_key_rows], SizeCheckedJoin()
    )


def test_duplicate_rows_do_not_skew_buckets(spark, home_sizes):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, f"{text} more"),
        (2, "other"),
        *[(2, text), (None, text), (None, None)] * 200,
    ]
    assert_matches_brute_force(spark, rows, STRICT_JOIN)
    assert max(home_sizes) <= len(set(rows))


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = documents(spark, rows, "node", "row", "number")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 5, 6, None]
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], STRICT_JOIN)


def test_only_small_sets_with_common_shingles_enumerate_subsets(spark):
    def compute_boundary(*rows):
        shingle_sets = [
            (size, list(range(size // 10 + 2)), n_common) for size, n_common in rows
        ]
        return choose_size_boundary(
            spark.createDataFrame(
                shingle_sets, "n_shingles long, prefix array<long>, n_common long"
            )
        )

    assert 30 <= compute_boundary((30, 4), (2_000, 4)) < 2_000
    assert compute_boundary((30, 0), (2_000, 0)) == 0

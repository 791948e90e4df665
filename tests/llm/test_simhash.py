import math
import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from lakesluice.llm import simhash
from lakesluice.llm.simhash import (
    HammingSearch,
    add_fingerprint,
    likeness,
    find_simhash_components,
    find_simhash_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    words_of,
)
from tests.llm.graphs import least_ids


def compute_word_weights(text):
    counts = Counter(words_of((text or "").lower()))
    return Counter(
        {word: min(len(word), 8) ** 2 * n.bit_length() for word, n in counts.items()}
    )


def reference_fingerprint(text):
    bit_sums = [0] * 128
    for word, weight in compute_word_weights(text).items():
        word_hash = xxhash.xxh3_128_intdigest(word.encode())
        bit_sums = [
            total + (weight if word_hash >> i & 1 else -weight)
            for i, total in enumerate(bit_sums)
        ]
    return f"{sum(1 << i for i, total in enumerate(bit_sums) if total > 0):032x}"


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "tie pie",
        generate_prose(rng, 3),
        generate_prose(rng, 20) * 500,
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "one")]
    fingerprints_df = add_fingerprint(documents(spark, rows, "Fingerprint"))
    assert list(map(tuple, fingerprints_df.collect())) == [
        (*row, reference_fingerprint(row[1])) for row in rows
    ]


def test_likeness_estimates_angular_similarity_of_word_weights(spark):
    rng = random.Random(2)
    text = generate_prose(rng, 30)
    other_text = generate_prose(rng, 30)
    texts = [text, text + " a little more", text[:3000] + other_text[3000:], other_text]
    fingerprints_df = add_fingerprint(documents(spark, list(enumerate(texts))))
    estimate = likeness(F.col("fingerprint"), F.lit(reference_fingerprint(text)))
    rows = fingerprints_df.select("text", estimate.alias("likeness")).collect()
    assert (
        1 == rows[0].likeness >= rows[1].likeness > rows[2].likeness > rows[3].likeness
    )
    for row in rows[1:]:
        a, b = compute_word_weights(text), compute_word_weights(row.text)
        cosine = (
            sum(a[word] * b[word] for word in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )
        expected = 1 - math.acos(cosine) / math.pi
        assert row.likeness == pytest.approx(
            expected, abs=3 * math.sqrt(expected * (1 - expected) / 128)
        )


@pytest.mark.parametrize(
    "search", [HammingSearch(), HammingSearch(4, 5, block_bytes=150_000)]
)
def test_finds_all_pairs_within_hamming_radius(spark, search):
    rng, values = random.Random(3), []
    for size in [1, 2, 5, 9, 150] * 2:
        cluster = [rng.getrandbits(128)]
        for _ in range(size):
            flipped_bits = rng.sample(range(128), rng.randint(0, search.radius + 1))
            cluster.append(
                rng.choice(cluster[:3]) ^ sum(1 << bit for bit in flipped_bits)
            )
        values += cluster
    rng.shuffle(values)
    rows = [(i, f"{value:032x}", "other") for i, value in enumerate(values)]
    rows += [rows[0], (None, rows[1][1], "other"), (9_999, None, "other")]
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, fingerprint string, node string"
    )

    pairs = (
        (i, j, (a ^ b).bit_count())
        for (i, a), (j, b) in combinations(enumerate(values), 2)
    )
    near_pairs = [pair for pair in pairs if pair[2] <= search.radius]
    expected = least_ids(range(len(values)), (pair[:2] for pair in near_pairs))
    assert sorted(
        map(tuple, find_simhash_components(fingerprints_df, search).collect())
    ) == sorted(expected.items())

    membership_df, edges_df = find_simhash_pairs(fingerprints_df, search)
    canonical_ids = {i: values.index(value) for i, value in enumerate(values)}
    assert dict(membership_df.collect()) == canonical_ids
    assert sorted(map(tuple, edges_df.collect())) == [
        p for p in near_pairs if (canonical_ids[p[0]], canonical_ids[p[1]]) == p[:2]
    ]


def test_near_duplicates_share_component_with_originals(spark):
    rng, rows = random.Random(5), []
    for i in range(100):
        # Generate a synthetic text and a near-duplicate with 2% of its words replaced.
        words = generate_words(rng, 300)
        rows.append((i, " ".join(words)))
        for position, word in zip(rng.sample(range(300), 6), generate_words(rng, 6)):
            words[position] = word
        rows.append((100 + i, " ".join(words)))
    components = dict(
        find_simhash_components(add_fingerprint(documents(spark, rows))).collect()
    )
    assert all(components[i] == i for i in range(100))
    assert sum(components[100 + i] == i for i in range(100)) >= 95


@pytest.mark.parametrize("search", [HammingSearch(), HammingSearch(5, 8)])
def test_each_hash_table_finds_pair_matching_only_on_its_key(monkeypatch, search):
    monkeypatch.setattr(simhash, "_FEW_ROWS", 1)
    rng = random.Random(6)
    blocks = range(search.blocks)
    for key in combinations(blocks, search.blocks - search.radius):
        value = rng.getrandbits(128)
        flip_mask = sum(
            1 << 127 - 128 * i // search.blocks for i in blocks if i not in key
        )
        values = [
            v.to_bytes(16) for v in (rng.getrandbits(128), value, value ^ flip_mask)
        ]
        assert search.linked_groups(values, key[0]).tolist() == [0, 1, 1]


def test_finds_pairs_across_splits_of_skewed_key(spark):
    rng = random.Random(7)
    # All fingerprints share the first of three blocks; each pair differs in the other two.
    values = [rng.getrandbits(80) for _ in range(100)]
    values += [value ^ (1 << 60 | 1) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(i, f"{value:032x}") for i, value in enumerate(values)],
        "doc_id long, fingerprint string",
    )
    components_df = find_simhash_components(
        fingerprints_df, HammingSearch(2, 3, block_bytes=4_096)
    )
    assert dict(components_df.collect()) == {i: i % 100 for i in range(200)}


def test_id_with_many_fingerprints_sends_only_candidate_to_tile(spark):
    class SizeCheckingSearch(HammingSearch):
        def distances(self, queries, candidates):
            assert len(candidates) <= 2
            return HammingSearch.distances(self, queries, candidates)

    rng = random.Random(4)
    values = [rng.getrandbits(128) for _ in range(300)]
    rows = [
        (1, values[0] ^ 1),
        *((2, value) for value in values),
        (3, values[-1] ^ 1),
        (4, 0),
    ]
    fingerprints_df = spark.createDataFrame(
        [(doc_id, f"{value:032x}") for doc_id, value in rows],
        "doc_id long, fingerprint string",
    )
    assert dict(
        find_simhash_components(fingerprints_df, SizeCheckingSearch()).collect()
    ) == {1: 1, 2: 1, 3: 1, 4: 4}


def test_handles_empty_input(spark):
    assert (
        find_simhash_components(add_fingerprint(documents(spark, []))).collect() == []
    )

"""Compare the built-in corpus jobs with reference implementations on full generated tables."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from lakesluice.llm import jobs
from lakesluice.llm.support.pretokens import PATTERN
from tests.llm import test_jaccard_join, test_repeated_passages
from tests.llm.corpus import vocabulary_path, words_of
from tests.llm.graphs import least_ids


@pytest.fixture(
    scope="module", params=os.environ.get("TEST_CORPORA", "sf0.01").split(",")
)
def corpus_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def column(corpus_dir, table_name, column_name) -> dict:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict:
    return {
        i: text or ""
        for i, text in sorted(column(corpus_dir, "documents", "text").items())
    }


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collect_first_columns(df, num_columns) -> list[tuple]:
    return sorted(row[:num_columns] for row in df.collect())


def test_licence_report(spark, corpus_dir, texts):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT License": "MIT",
        "rights reserved": "proprietary",
    }
    expected = {
        (i, family)
        for i, text in texts.items()
        for phrase, family in family_by_phrase.items()
        if phrase in text
    }
    rows = collect_first_columns(jobs.licence_report(spark, corpus_dir), 2)
    actual = {(i, family) for i, families in rows for family in families}
    assert [i for i, _ in rows] == list(texts)
    # Some near-duplicates have edits inside their licence notice.
    assert len(actual ^ expected) <= 0.05 * len(expected) > 0


def test_mix_report(spark, corpus_dir, texts):
    sources = column(corpus_dir, "documents", "source")
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(words_of(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        rate = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        newly_capped = {
            name: 2 * sizes[name]
            for name in weights
            if rate * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            break
        capped, weights = capped | newly_capped, {
            n: w for n, w in weights.items() if n not in newly_capped
        }
    targets = capped | {name: rate * weight for name, weight in weights.items()}

    rows = collect_first_columns(jobs.mix_report(spark, corpus_dir), 5)
    assert [row[0] for row in rows] == list(texts)
    for doc_id, size, source_size, target, words in rows:
        source = sources[doc_id]
        assert (size, source_size) == (len(words_of(texts[doc_id])), sizes[source])
        assert target == pytest.approx(targets[source]) and 0 <= words <= 2 * size
        sampled_words[source] += words
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_token_report(spark, corpus_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )
    token_counts = {i: len(tokenizer.encode(text)) for i, text in texts.items()}
    expected = [
        (i, len(texts[i].encode()), count, count > 4096)
        for i, count in token_counts.items()
    ]
    assert collect_first_columns(jobs.token_report(spark, corpus_dir), 4) == expected


def test_nearest_embeddings(spark, corpus_dir):
    connection = duckdb.connect()
    connection.register("embeddings", pq.read_table(f"{corpus_dir}/embeddings.parquet"))
    expected = sorted(connection.sql(jobs.NEAREST_EMBEDDINGS_SQL).fetchall())
    assert (
        collect_first_columns(jobs.nearest_embeddings(spark, corpus_dir), 4)
        == expected
        != []
    )


def test_byte_bpe_report(spark, corpus_dir, texts):
    vocabulary_path("byte_bpe_multi_50k.tiktoken")
    ranks = jobs.load_byte_vocabulary().ranks
    tokenizer = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = {i: tokenizer.encode_ordinary(text) for i, text in texts.items()}
    expected = [
        (i, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(texts[i]))
        for i, ids in encoded.items()
    ]
    assert collect_first_columns(jobs.byte_bpe_report(spark, corpus_dir), 4) == expected


def test_near_duplicate_report(spark, corpus_dir, texts):
    shingle_sets = [
        (i, test_jaccard_join.shingles(text, 3)) for i, text in texts.items()
    ]
    component_ids = least_ids(
        texts,
        (pair[:2] for pair in test_jaccard_join.brute_force_links(shingle_sets, 90)),
    )
    assert collect_first_columns(jobs.near_duplicate_report(spark, corpus_dir), 3) == [
        (i, len(s), component_ids[i]) for i, s in shingle_sets
    ]


def test_repeated_passage_report(spark, corpus_dir, texts):
    expected = [
        (*row[:3], sha256_hex(row[3]))
        for row in test_repeated_passages.brute_force_remove_passages(texts.items(), 50)
    ]
    assert (
        collect_first_columns(jobs.repeated_passage_report(spark, corpus_dir), 4)
        == expected
    )


def test_quality_report_on_held_out_labels(spark, corpus_dir, texts):
    labels = column(corpus_dir, "labels", "quality")
    rows = collect_first_columns(jobs.quality_report(spark, corpus_dir), 4)
    assert [row[:2] for row in rows] == [
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    for label in (0, 1):
        correct = [
            row[3] == label for row in rows if row[1] and labels.get(row[0]) == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0

"""Test each pipeline stage on synthetic data with low-quality text, duplicates and credentials."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from lakesluice.llm.jobs import load_byte_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, vocabulary_path
from tests.llm.test_quality import generate_low_quality_text

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_FAKE_AWS_ACCESS_KEY = "AKIA" + "Q7" * 8


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict]:
    vocabulary_path("byte_bpe_multi_50k.tiktoken")
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {i: generate_prose(rng, 8) for i in range(90)} | {
        i: generate_low_quality_text(rng, 8) for i in range(100, 160)
    }
    labels = [(i, int(i < 100)) for i in texts]
    texts[3] += f" {_FAKE_AWS_ACCESS_KEY} and so on."
    texts |= {200: texts[1], 201: texts[2] + " One more.", 202: None, 203: ""}
    rows = [
        (i, text, "en", ["a", "b", None][i % 3], len(text or ""))
        for i, text in texts.items()
    ]
    spark.createDataFrame([*rows, rows[0]], _SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir), texts


def test_pipeline_applies_all_stages(spark, planted):
    corpus_dir, texts = planted
    rows = corpus_pipeline.run(spark, corpus_dir).collect()

    copies = Counter(row.doc_id for row in rows)
    tokens_by_id = {rank: token for token, rank in load_byte_vocabulary().ranks.items()}
    assert set(copies) <= set(range(90)) and max(copies.values()) == 2
    # The first source (weight 3) is capped at two epochs; the others split the remainder 1:2.
    assert Counter(row.source for row in rows) == pytest.approx(
        {"a": 60, "b": 25, None: 50}, abs=2
    )
    for row in rows:
        decoded = b"".join(tokens_by_id[i] for i in row.token_ids).decode()
        assert row.round_trips and decoded == texts[row.doc_id].replace(
            _FAKE_AWS_ACCESS_KEY, "[REDACTED]"
        )
    assert copies[3] == 2


def test_labels_do_not_apply_to_different_texts_with_same_ids(spark, planted):
    rng = random.Random(2)
    rows = [(i, generate_low_quality_text(rng, 8)) for i in range(10)] + [
        (i, generate_prose(rng, 8)) for i in range(100, 110)
    ]
    filtered_df = corpus_pipeline.filter_quality(
        spark, documents(spark, rows), planted[0]
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(100, 110))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    corpus_dir, texts = planted
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS[:3], texts[0], texts[1] * 800])
    ]
    docs = spark.createDataFrame(
        [*rows, rows[3], (None, texts[2], "en", "a", 0)], _SCHEMA
    )
    docs = docs.selectExpr(
        "*",
        *(
            f"1 AS {colliding_name}"
            for colliding_name in ("score", "node", "size", "token_ids")
        ),
    )

    result = stage(spark, docs, corpus_dir)

    id_counts = Counter(row.doc_id for row in result.collect())
    expected = {
        "jaccard_join": [0, 1, 2, 3, 4, None],
        "secret_scan": [0, 1, 2, 3, 3, 4, None],
    }
    if name in ("quality_classifier", "source_mix"):
        assert {3, None} <= set(id_counts) <= {3, 4, None}
    else:
        assert id_counts == Counter(expected.get(name, expected["secret_scan"]))
    assert result.columns == docs.columns or name == "byte_bpe"
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []

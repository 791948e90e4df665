import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakesluice.llm.token_counts import (
    count_tokens,
    count_prefix_tokens,
    truncate_to_budget,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, vocabulary_path


@pytest.fixture(scope="module")
def model():
    return vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def test_prefix_token_counts_match_sentencepiece(spark, model, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(32_000)]
    texts = EDGE_CASE_TEXTS + [
        generate_prose(rng, 2),
        " " * 70,
        "a" * 70,
        "=" * 70 + "-" * 40,
    ]
    texts += ["".join(rng.choices(pieces, k=12)) for _ in range(300)]
    texts += ["".join(rng.choices("ab e\n.é漢\U00013000", k=40)) for _ in range(100)]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))), model, 7, keep_table=True
    )
    prefix_tokens = F.col("prefix_tokens")
    rows = counts_df.withColumns(
        {
            "cut": truncate_to_budget(F.col("text"), prefix_tokens, 7),
            "in_ten": count_prefix_tokens(prefix_tokens, 10),
        }
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert (row.prefix_tokens, row.n_tokens) == (counts[1:], counts[-1])
        assert row.chars_in_budget == max(
            i for i, count in enumerate(counts) if count <= 7
        )
        assert (row.cut or "") == text[: row.chars_in_budget]
        assert row.in_ten == len(library.encode(text[:10]))


def test_handles_long_texts_duplicate_rows_and_column_name_collisions(
    spark, model, library
):
    rows = [
        (1, generate_prose(random.Random(2), 8_000)),
        (2, "ab" * 100_000),
        (None, "x y"),
        (None, "x y"),
    ]
    counts_df = count_tokens(documents(spark, rows, "N_TOKENS", "col"), model)
    assert counts_df.columns == ["doc_id", "text", "col", "n_tokens", "chars_in_budget"]
    expected = [(doc_id, len(library.encode(text))) for doc_id, text in rows]
    assert (
        list(map(tuple, counts_df.select("doc_id", "n_tokens").collect())) == expected
    )


def test_handles_empty_input_and_all_null_texts(spark, model):
    assert count_tokens(documents(spark, []), model).collect() == []
    assert count_tokens(documents(spark, [(1, None)]), model).first().n_tokens == 0

"""Synthetic documents for the corpus operator tests."""

import os
import random
import re

import pytest

_SYLLABLES = (
    "an ber co da el fi go hu in jo ka le mi no or pa qui re su ti un ve wo".split()
)
_SHORT_WORDS = "the of and a to in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords \n",
    "café   naïve   漢字かな \U0001f600\U00013000 é \x00\x1c\x85",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁ ﻿�",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, lines: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(15, 40))) for _ in range(lines)
    )
    return "\n".join(sentence.capitalize() + "." for sentence in sentences)


def documents(spark, rows, *extra_columns: str):
    """Create a (doc_id, text) DataFrame, with extra columns to test for name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return spark.createDataFrame(
        [(*row, *["other"] * len(extra_columns)) for row in rows], schema
    )


def vocabulary_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)

"""Tests for the quality classifier. All low-quality text here is synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from lakesluice.llm.quality import (
    keep_good_documents,
    score_quality,
    train_quality_model,
)
from lakesluice.llm.quality.chain import forward_backward
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def generate_low_quality_text(rng, lines):
    text = generate_prose(rng, lines)
    return rng.choice(
        [
            text.replace(" ", "@@ "),
            text.upper(),
            "\n".join(f"{line.split()[1]} " * 30 for line in text.splitlines()),
        ]
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [
        (
            i,
            (generate_prose if i % 3 else generate_low_quality_text)(
                rng, rng.randint(1, 25)
            ),
            int(i % 3 > 0),
        )
        for i in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    label_rows = [(i, label) for i, _, label in labelled[:400]] + [
        (None, 1),
        (1, None),
        (2, 1),
        (-1, 0),
    ]
    rows = [row[:2] for row in labelled] + [(-1, None), labelled[0][:2]]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    return train_quality_model(
        documents(spark, rows, "label", "features"), labels, max_documents=390
    )


def test_forward_backward_matches_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 1, 7, 10])
    scores = rng.normal(0, 2, 10)
    transitions = rng.normal(0, 2, (2, 2))
    labellings = np.array(list(product((0, 1), repeat=10)))
    transition_scores = sum(
        transitions[labellings[:, i - 1], labellings[:, i]]
        for i in range(10)
        if i not in offsets
    )
    weights = np.exp(labellings @ scores + transition_scores)
    log_partition, pair_marginals = forward_backward(scores, transitions, offsets)
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert pair_marginals[:, 1].sum(axis=0) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_classifies_held_out_documents(spark, model, labelled):
    docs = documents(spark, [row[:2] for row in labelled[400:]], "score")
    filtered_df = keep_good_documents(docs, model)
    assert filtered_df.columns == docs.columns
    misclassified_ids = {row.doc_id for row in filtered_df.collect()} ^ {
        i for i, _, label in labelled[400:] if label
    }
    assert len(misclassified_ids) <= 2


def test_score_is_weighted_by_line_length(spark, model):
    rng = random.Random(2)
    clean_text = generate_prose(rng, 30)
    noisy_text = generate_prose(rng, 10).replace(" ", "@@ ")
    row = score_quality(
        documents(spark, [(1, f"{clean_text}\n\n{noisy_text}")]), model
    ).first()
    assert min(row.score_by_line[:28]) > 0.9 > 0.1 > max(row.score_by_line[32:])
    lengths = [len(line) for line in f"{clean_text}\n{noisy_text}".splitlines()]
    assert row.score == pytest.approx(
        np.average(row.score_by_line, weights=lengths), abs=1e-6
    )


def test_scores_edge_case_rows_and_long_texts(spark, model):
    text = generate_prose(random.Random(3), 4)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text),
        (51, "x\n" * 200_000),
        (None, text),
        (None, text),
    ]
    scores = [
        row.score
        for row in score_quality(documents(spark, rows, "SCORE"), model)
        .select("score")
        .collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0, 0, 0] and scores[-4] == scores[-2] == scores[-1] > 0.7
    assert score_quality(documents(spark, [(1, None)]), model).first().score == 0


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert (
        score_quality(documents(spark, [(1, "Some\ntext.")]), model).first().score
        == 0.5
    )
    assert score_quality(empty_df, model).collect() == []

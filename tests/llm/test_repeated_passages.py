import random
from collections import Counter

import pytest

from lakesluice.llm.repeated_passages import level_lengths, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, words_of


def brute_force_remove_passages(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(words_of(text) if doc_id is not None else []):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_indices = words_of(text), set()
        for i, ngram in enumerate_ngrams(words if doc_id is not None else []):
            if min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(i, i + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_text


def assert_matches_brute_force(spark, rows, window, **options):
    docs_df = documents(spark, rows, "bucket", "records", "n_words")
    result_rows = remove_repeated_passages(docs_df, window, **options).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in result_rows
    )
    assert actual == Counter(brute_force_remove_passages(rows, window))
    assert all(
        sum(s.end - s.start for s in r.removed) == r.n_removed for r in result_rows
    )
    return {r.doc_id: r for r in result_rows}


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(50, 8) == [13, 25, 50]
    assert level_lengths(8, 1) == [1, 2, 4, 8]
    assert level_lengths(5, 8) == [5]


def test_removes_only_duplicate_passages_of_at_least_window_size(spark):
    passage = [f"p{i}" for i in range(50)]
    texts = [
        passage,
        ["a", "b", *passage, "c"],
        [*passage[:49], "d"],
        ["e", *passage[1:]],
    ]
    rows_by_id = assert_matches_brute_force(
        spark, [(i, " ".join(words)) for i, words in enumerate(texts)], 50
    )
    assert [rows_by_id[i].n_removed for i in range(4)] == [0, 50, 0, 0]
    assert [tuple(span) for span in rows_by_id[1].removed] == [(2, 52)]
    assert rows_by_id[1].kept_text == "a b c"


def test_handles_edge_case_rows_long_texts_and_passage_skew(spark):
    rng = random.Random(1)
    long_doc = generate_words(rng, 250_000)
    hot_passage = generate_words(rng, 70)
    rows = [
        (100, " ".join(long_doc)),
        *enumerate(EDGE_CASE_TEXTS),
        (-5, "x " * 300),
        (20, "x " * 51),
    ]
    for doc_id in range(30, 230):
        start = rng.randrange(len(long_doc))
        words = (
            generate_words(rng, 9)
            + long_doc[start : start + rng.randint(40, 90)]
            + hot_passage * (doc_id % 3)
        )
        rows.append((doc_id * 7, rng.choice(" \n\t").join(words)))
    rows += [(None, " ".join(hot_passage)), rows[-1], (100, " ".join(long_doc[:60]))]
    assert_matches_brute_force(spark, rows, 50, bucket_bytes=60_000)


def test_duplicate_rows_do_not_skew_buckets(spark, home_sizes):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, f"{text} more"),
        (2, "other"),
        *[(2, text), (None, text), (None, None)] * 200,
    ]
    assert_matches_brute_force(spark, rows, 50)
    assert max(home_sizes) <= len(set(rows))


@pytest.mark.parametrize("window", [1, 11])
def test_handles_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(80)]
    assert_matches_brute_force(spark, rows, window, shortest=2)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_texts_are_shuffled_once_even_after_join(spark):
    docs_df = documents(spark, [(i, "w " * 60) for i in range(4)])
    result_df = remove_repeated_passages(
        docs_df.join(spark.range(3).toDF("doc_id"), "doc_id")
    )
    assert sorted(r.n_removed for r in result_df.collect()) == [0, 60, 60]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 3

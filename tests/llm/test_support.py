import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesluice.llm.support import parcels
from lakesluice.llm.support.components import connected_components
from lakesluice.llm.support.overlaps import compute_overlaps
from lakesluice.llm.support.texts import with_text_annotations, iter_chunks
from lakesluice.llm.support.words import split_words
from tests.llm.corpus import words_of
from tests.llm.graphs import least_ids


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0\x00"), min_size=1),
    st.integers(1, 20),
)
def test_chunking_and_splitting_preserve_all_words(texts, chunk_size):
    actual = []
    for chunk in iter_chunks(pa.array(texts), chunk_size):
        words = split_words(chunk)
        flat_words = words.vocabulary.take(words.codes).to_pylist()
        actual += [
            flat_words[start:end]
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
    assert actual == [words_of(text) for text in texts]


def test_pack_unpack_round_trip_preserves_records():
    dtype = np.dtype([("key", "<u8"), ("flag", "?")])
    records = parcels.build_records(dtype, [2**64 - 1, 5, 6], [True, False, True])
    packed = parcels.pack(records, np.array([7, 2, 7]))
    assert packed["bucket"].to_pylist() == [2, 7]
    assert parcels.unpack(packed, dtype).tolist() == [
        (5, False),
        (2**64 - 1, True),
        (6, True),
    ]


def test_computes_overlaps_with_long_and_short_posting_lists():
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(20), 9), *rng.sample(range(20, 4000), 30)}
        for _ in range(200)
    ]
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    assert compute_overlaps(arrays[:90], arrays[60:]).tolist() == [
        [len(a & b) for b in sets[60:]] for a in sets[:90]
    ]


def test_finds_components_of_path_and_star_graphs_across_tasks(spark, tmp_path):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((9_999, leaf) for leaf in range(1_000, 1_150)),
        (5, 5),
        (-1, -2),
    ]
    edges_df = spark.createDataFrame(edges * 2, "a long, b long")
    actual = connected_components(edges_df, str(tmp_path), task_edges=120).collect()
    expected = least_ids({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_annotation_udf_runs_once_when_filtered_and_replaces_invalid_utf8(spark):
    docs_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS `the.text`")
    result_df = with_text_annotations(
        docs_df, "the.text", lambda texts: [texts.to_pylist()], "seen string"
    )
    result_df = result_df.filter("seen != ''").select("seen")
    assert result_df.first().seen == "a�"
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )

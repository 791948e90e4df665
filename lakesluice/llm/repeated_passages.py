"""Substring deduplication by level-wise candidate pruning with doubling window lengths.

A 50-word window can only occur in two documents if all of its sub-windows do. The search therefore
starts with short windows, and only positions that repeat at one length are checked at twice that
length: 13, 25 and then 50 words. If all candidates are pruned, later levels have no work to do.

At each level a candidate is represented by one *fingerprint*, the minimum hash of its sub-windows.
Identical candidates have identical fingerprints, so there are no false negatives. Adjacent
candidates usually share one, so the first level shuffles only about one record per twenty words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.llm.support import parcels
from lakesluice.llm.support.arrays import (
    range_mask,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from lakesluice.llm.support.repeats import deduplicate_texts
from lakesluice.llm.support.texts import iter_chunks, select_id_and_text
from lakesluice.llm.support.words import (
    TokenisedTexts,
    split_words,
    window_hashes,
    window_minima,
)

# A run of ``count`` consecutive candidates starting at word ``first`` in one row of a document bucket.
_RUN_DTYPE = np.dtype([("row", "<i4"), ("first", "<i4"), ("count", "<i4")])
_FINGERPRINT_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("check", "<u4"),
        ("doc_id", "<i8"),
        ("home", "<i4"),
        ("repeated", "?"),
    ]
    + _RUN_DTYPE.descr
)
_RESULT_SCHEMA = (
    "row_id long, doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shortest: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = parcels.BUCKET_BYTES,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    ranges (zero-based, end exclusive), and ``kept_text``, the remaining words joined by spaces.
    Windows are matched against the original input using 96-bit hashes. ``shortest`` is the minimum
    window length of the first level; like ``bucket_bytes``, it only affects performance.

    Null texts are treated as empty. Texts shorter than the window, or with only internal
    repetition, are kept in full. Rows with the same id are not deduplicated against each other,
    and rows with null ids are excluded from matching. Extra columns are ignored, and empty input
    produces empty output.

    Texts are shuffled once, into document buckets of about ``bucket_bytes``. Each bucket resolves
    its local duplicates first, so even a passage shared by a third of the corpus is looked up only
    once per bucket. Duplicate input rows are searched only once.
    """
    if window < 1 or shortest < 1:
        raise ValueError("window and shortest must be positive")
    unique_texts = deduplicate_texts(select_id_and_text(docs, id_column, text_column))
    n_buckets = parcels.count_buckets(unique_texts.rows, bucket_bytes)
    bucketed_df = parcels.assign_buckets(unique_texts.rows, n_buckets)

    candidates_df = None
    for length in level_lengths(window, shortest):
        candidates_df = _filter_repeated_candidates(
            bucketed_df, candidates_df, _Level(length, window, n_buckets)
        )
    results_df = parcels.with_replies(bucketed_df, candidates_df).applyInArrow(
        lambda bucket, packed_candidates: _remove_passages_in_bucket(
            bucket, packed_candidates, window
        ),
        _RESULT_SCHEMA,
    )
    return unique_texts.for_every_row(results_df)


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return each level's window length, doubling (rounded down as needed) up to ``window``."""
    half = (window + 1) // 2
    return (
        [*level_lengths(half, shortest), window]
        if shortest <= half < window
        else [window]
    )


class _Level(NamedTuple):
    length: int
    window: int
    buckets: int


def _filter_repeated_candidates(
    bucketed_df: DataFrame, candidates_df: DataFrame | None, level: _Level
) -> DataFrame:
    """Return the candidates with duplicate fingerprints, packed by document bucket."""
    if candidates_df is None:
        fingerprints_df = bucketed_df.groupBy("bucket").applyInArrow(
            lambda bucket: _emit_fingerprints(bucket, None, level),
            parcels.PACKED_RECORDS_SCHEMA,
        )
    else:
        fingerprints_df = parcels.with_replies(bucketed_df, candidates_df).applyInArrow(
            lambda bucket, packed_candidates: _emit_fingerprints(
                bucket, packed_candidates, level
            ),
            parcels.PACKED_RECORDS_SCHEMA,
        )
    return fingerprints_df.groupBy("bucket").applyInArrow(
        lambda packed_fingerprints: _emit_repeated_candidates(
            packed_fingerprints, level
        ),
        parcels.PACKED_RECORDS_SCHEMA,
    )


def _sort_deterministically(bucket: pa.Table) -> pa.Table:
    """Sort a bucket so that row indices are stable across levels and task retries."""
    return bucket.sort_by([("doc_id", "ascending"), ("row_id", "ascending")])


def _emit_fingerprints(
    bucket: pa.Table, packed_candidates: pa.Table | None, level: _Level
) -> pa.Table:
    bucket = _sort_deterministically(bucket)
    if packed_candidates is None:
        row_indices = np.arange(len(bucket) - bucket["doc_id"].null_count)
        candidates = parcels.build_records(
            _RUN_DTYPE, row_indices, 0, np.iinfo(np.int32).max
        )
    else:
        candidates = parcels.unpack(packed_candidates, _RUN_DTYPE)
    fingerprints = np.concatenate(
        [
            np.empty(0, _FINGERPRINT_DTYPE),
            *_iter_fingerprints(bucket, candidates, level),
        ]
    )
    has_min_id = _mark_repeats(fingerprints, level)
    # Occurrences with larger ids are known duplicates, so route them by document bucket to avoid skew.
    key_buckets = (fingerprints["key"] % level.buckets).astype(np.int32)
    return parcels.pack(
        fingerprints, np.where(has_min_id, key_buckets, fingerprints["home"])
    )


def _iter_fingerprints(
    bucket: pa.Table, candidates: np.ndarray, level: _Level
) -> Iterator[np.ndarray]:
    doc_ids = bucket["doc_id"].fill_null(0).to_numpy()
    bucket_id = bucket["bucket"][0].as_py()
    for row_indices, words, starts in _iter_candidate_chunks(
        bucket, np.unique(candidates["row"]), candidates, level.window
    ):
        hashes = words.hashes()
        text_indices = parent_indices(words.offsets)[starts]
        subwindow_hashes = window_hashes(hashes, level.length)
        keys = window_minima(subwindow_hashes, level.window - level.length + 1)[starts]
        # Hash collisions at earlier levels only add work, so only the last level uses a second hash.
        checksums = np.zeros_like(keys)
        if level.length == level.window:
            checksums = window_hashes(hashes.byteswap(), level.window)[
                starts
            ] >> np.uint64(32)
        run_starts, run_lengths = find_runs(
            keys, checksums, text_indices, starts - np.arange(len(starts))
        )
        run_rows = row_indices[text_indices[run_starts]]
        first_word = starts[run_starts] - words.offsets[text_indices[run_starts]]
        yield parcels.build_records(
            _FINGERPRINT_DTYPE,
            keys[run_starts],
            checksums[run_starts],
            doc_ids[run_rows],
            bucket_id,
            False,
            run_rows,
            first_word,
            run_lengths,
        )


def _iter_candidate_chunks(
    bucket: pa.Table, row_indices: np.ndarray, candidates: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, TokenisedTexts, np.ndarray]]:
    """Yield the row indices, tokenised texts and candidate start positions for each chunk."""
    for chunk in iter_chunks(bucket["text"].take(row_indices).combine_chunks()):
        chunk_rows = row_indices[: len(chunk)]
        row_indices = row_indices[len(chunk) :]
        words = split_words(chunk)
        chunk_candidates = candidates[
            (chunk_rows[0] <= candidates["row"]) & (candidates["row"] <= chunk_rows[-1])
        ]
        text_indices = np.searchsorted(chunk_rows, chunk_candidates["row"])
        starts = words.offsets[text_indices] + chunk_candidates["first"]
        ends = np.minimum(
            starts + chunk_candidates["count"],
            words.offsets[text_indices + 1] - window + 1,
        )
        yield chunk_rows, words, np.flatnonzero(
            range_mask(starts, np.maximum(starts, ends), len(words.codes))
        )


def _mark_repeats(fingerprints: np.ndarray, level: _Level) -> np.ndarray:
    """Flag, in place, the fingerprints that also occur in another document.

    At the last level, the other document must have a smaller id. Returns a mask of the records
    that have the minimum document id for their fingerprint.
    """
    order = np.lexsort((fingerprints["check"], fingerprints["key"]))
    starts, lengths = find_runs(
        fingerprints["key"][order], fingerprints["check"][order]
    )
    doc_ids = fingerprints["doc_id"]
    min_ids = np.empty_like(doc_ids)
    max_ids = np.empty_like(doc_ids)
    min_ids[order] = np.repeat(np.minimum.reduceat(doc_ids[order], starts), lengths)
    max_ids[order] = np.repeat(np.maximum.reduceat(doc_ids[order], starts), lengths)
    fingerprints["repeated"] |= min_ids < (
        doc_ids if level.length == level.window else max_ids
    )
    return doc_ids == min_ids


def _emit_repeated_candidates(packed_fingerprints: pa.Table, level: _Level) -> pa.Table:
    fingerprints = parcels.unpack(packed_fingerprints, _FINGERPRINT_DTYPE)
    _mark_repeats(fingerprints, level)
    is_repeated = fingerprints["repeated"]
    candidates = parcels.build_records(
        _RUN_DTYPE, *(fingerprints[name][is_repeated] for name in _RUN_DTYPE.names)
    )
    return parcels.pack(candidates, fingerprints["home"][is_repeated])


def _remove_passages_in_bucket(
    bucket: pa.Table, packed_candidates: pa.Table, window: int
) -> pa.Table:
    bucket = _sort_deterministically(bucket)
    duplicates = parcels.unpack(packed_candidates, _RUN_DTYPE)
    tables = []
    for row_indices, words, starts in _iter_candidate_chunks(
        bucket, np.arange(len(bucket)), duplicates, window
    ):
        is_removed = range_mask(starts, starts + window, len(words.codes))
        text_indices = parent_indices(words.offsets)
        removed_offsets = lengths_to_offsets(is_removed)[words.offsets]
        run_starts, run_lengths = find_runs(is_removed, text_indices)
        run_starts, run_lengths = (
            run_starts[is_removed[run_starts]],
            run_lengths[is_removed[run_starts]],
        )
        first_word = run_starts - words.offsets[text_indices[run_starts]]
        spans = pa.StructArray.from_arrays(
            [first_word, first_word + run_lengths], ["start", "end"]
        )
        remaining_words = to_list_array(
            words.offsets - removed_offsets,
            words.vocabulary.take(words.codes[~is_removed]),
        )
        columns = {
            "row_id": bucket["row_id"].take(row_indices),
            "doc_id": bucket["doc_id"].take(row_indices),
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(removed_offsets),
            "removed": to_list_array(np.searchsorted(run_starts, words.offsets), spans),
            "kept_text": pc.binary_join(
                remaining_words, pa.scalar(" ", words.vocabulary.type)
            ),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)

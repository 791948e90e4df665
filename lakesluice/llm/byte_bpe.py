"""Byte-level BPE, with merging and decoding implemented using Spark's higher-order functions.

Merging is the expensive step, so it runs on distinct words only. A bounded set of the corpus's most
frequent words is encoded once and broadcast. Each task then pre-tokenises its texts, looks up those
words, and encodes each document's remaining distinct words locally. The texts are never shuffled.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.columns import with_column_no_pushdown, quoted_col
from lakesluice.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
)
from lakesluice.llm.support.literals import build_bucketed_map, look_up
from lakesluice.llm.support.pretokens import build_character_classes, split_pretokens
from lakesluice.llm.support.tables import materialise
from lakesluice.llm.support.texts import (
    with_text_annotations,
    iter_chunks,
    other_columns,
    sanitise_text,
)
from lakesluice.llm.support.words import TokenisedTexts
from lakesluice.storage import temporary_work_dir, generate_unique_name

# The SQL merge is quadratic in word length. Longer words use a heap, which gives the same ids.
MAX_SQL_WORD_BYTES = 512
_MAX_FREQUENT_WORD_BYTES = 32
_NO_RANK = 2**31 - 1
_XXHASH64_SEED = 42


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks. A rank is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def _with_literal(
    df: DataFrame, value: list, element_type: pa.DataType
) -> tuple[DataFrame, Column]:
    """Add a large constant to a query as a scalar subquery, which becomes a literal at runtime.

    An inline literal would add about a megabyte to every plan description, which Spark retains.
    Reference the returned column only once, so that the optimiser inlines the constant.
    """
    column_name = f"literal_{generate_unique_name()}"
    literal_df = df.sparkSession.createDataFrame(
        pa.table({column_name: pa.array([value], pa.list_(element_type))})
    )
    # The generator isolates the constant from expensive upstream columns that would block inlining.
    return with_column_no_pushdown(df, column_name, F.lit(0)).withColumn(
        column_name, literal_df.scalar()
    ), F.col(column_name)


def _encode_words(
    df: DataFrame, words: Column, vocabulary: Vocabulary
) -> tuple[DataFrame, Column]:
    """Encode an array of non-empty binary words.

    Return the DataFrame to select from and a column with the token ids of each word.
    """
    ranks_by_hex = build_bucketed_map(
        {token.hex().upper(): rank for token, rank in vocabulary.ranks.items()}
    )
    df, rank_map = _with_literal(df, ranks_by_hex, pa.map_(pa.string(), pa.int32()))
    hex_words = F.transform(words, lambda word: F.hex(word))
    return df, _bind_once(
        rank_map, lambda ranks: F.transform(hex_words, lambda word: _ids(word, ranks))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. An empty aggregate avoids copying it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def _ids(hex_word: Column, ranks: Column) -> Column:
    """Return the token ids of a hex-encoded word. Words already in the vocabulary skip merging."""
    merged_ids = _bind_once(
        F.concat(hex_word, F.lit("..")),
        lambda padded_word: _apply_bpe_merges(padded_word, ranks),
    )
    whole_word_id = look_up(ranks, hex_word)
    return F.when(whole_word_id.isNull(), merged_ids).otherwise(F.array(whole_word_id))


def _apply_bpe_merges(padded_word: Column, ranks: Column) -> Column:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair is in the vocabulary.

    The state packs each pair of adjacent tokens into one long: its merged rank, start offset and
    end offset. The minimum is therefore the next merge, and the two pairs that overlap it are
    extended to cover it. The padding is a sentinel that pairs with the last token and never merges.
    """

    def get_start(pair: Column) -> Column:
        return F.shiftright(pair, 16).bitwiseAND(0xFFFF)

    def get_end(pair: Column) -> Column:
        return pair.bitwiseAND(0xFFFF)

    def get_rank(start: Column, end: Column) -> Column:
        return _bind_once(
            F.substring(padded_word, start, end - start),
            lambda token: look_up(ranks, token),
        )

    def pack_pair(start: Column, end: Column) -> Column:
        rank = F.coalesce(get_rank(start, end), F.lit(_NO_RANK)).cast("long")
        return F.shiftleft(rank, 32) + F.shiftleft(start, 16) + end

    def merge_pair(
        pairs: Column, best_pair: Column, start: Column, end: Column
    ) -> Column:
        def extend_if_overlapping(pair: Column) -> Column:
            return (
                F.when((get_end(pair) <= start) | (get_start(pair) >= end), pair)
                .when(
                    get_end(pair) < end,
                    _bind_once(
                        get_start(pair), lambda pair_start: pack_pair(pair_start, end)
                    ),
                )
                .otherwise(
                    _bind_once(
                        get_end(pair), lambda pair_end: pack_pair(start, pair_end)
                    )
                )
            )

        return F.transform(F.array_remove(pairs, best_pair), extend_if_overlapping)

    def merge_step(pairs: Column, _: Column) -> Column:
        def merge_if_ranked(best_pair: Column) -> Column:
            merged_pairs = _bind_once(
                get_start(best_pair),
                lambda start: _bind_once(
                    get_end(best_pair),
                    lambda end: merge_pair(pairs, best_pair, start, end),
                ),
            )
            return F.when(best_pair < _NO_RANK << 32, merged_pairs).otherwise(pairs)

        return _bind_once(F.array_min(pairs), merge_if_ranked)

    def to_token_ids(pairs: Column) -> Column:
        def get_left_token_id(pair: Column, i: Column) -> Column:
            return get_rank(
                get_start(pair),
                F.coalesce(get_start(F.get(pairs, i + 1)), get_end(pair) - 2),
            )

        return F.transform(pairs, get_left_token_id)

    byte_starts = F.sequence(F.lit(1), F.octet_length(padded_word) - 3, F.lit(2))
    return F.aggregate(
        byte_starts,
        F.transform(byte_starts, lambda i: pack_pair(i, i + 4)),
        merge_step,
        to_token_ids,
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    max_frequent_words: int = 500_000,
) -> DataFrame:
    """Add a ``token_ids`` column, encoding each full text as tiktoken does without special tokens.

    Words are the matches of ``support.pretokens.PATTERN``. ``decode_tokens`` recovers the text's
    bytes. At most ``max_frequent_words`` short words are broadcast; this does not affect results.

    Null or empty text produces no tokens. Rows are encoded independently, including duplicates and
    rows with a null id. An existing ``token_ids`` column is replaced and all other columns are
    preserved. Empty input produces empty output.
    """
    char_classes = build_character_classes()
    frequent_words = _build_frequent_word_table(
        docs.select(sanitise_text(text_column)),
        char_classes,
        vocabulary,
        max_frequent_words,
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (char_classes, frequent_words, vocabulary.ranks)
    )

    def segment_texts(texts: pa.Array) -> list:
        char_classes, frequent_words, ranks = broadcast_lookups.value
        return [
            _build_token_segments(
                split_pretokens(texts, char_classes), frequent_words, ranks
            )
        ]

    column_name = f"outline_{generate_unique_name()}"
    annotation_schema = f"{column_name} struct<stretches: array<array<int>>, gaps: array<int>, rare: array<binary>>"
    df = with_text_annotations(docs, text_column, segment_texts, annotation_schema)
    segments = F.col(column_name)

    def insert_rare_ids(rare_ids: Column) -> Column:
        return F.zip_with(
            segments.stretches,
            segments.gaps,
            lambda ids, rare_index: F.coalesce(
                F.concat(ids, F.get(rare_ids, rare_index)), ids
            ),
        )

    df, rare_ids = _encode_words(df, segments.rare, vocabulary)
    token_ids = F.flatten(_bind_once(rare_ids, insert_rare_ids)).alias("token_ids")
    return df.select(*other_columns(docs, ["token_ids"]), token_ids)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column holding the concatenated bytes of each row's tokens.

    Null and unknown ids are skipped, and a null array decodes to null.
    """
    tokens_by_id = [b""] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens_by_id[rank] = token
    with_lookup_df, token_lookup = _with_literal(df, tokens_by_id, pa.binary())
    tokens = _bind_once(
        token_lookup,
        lambda lookup: F.transform(quoted_col(ids_column), lambda i: F.get(lookup, i)),
    )
    # Casting between binary and string preserves the bytes, even for partial UTF-8 sequences.
    decoded = F.array_join(tokens.cast("array<string>"), "").cast("binary")
    return with_lookup_df.select(
        *other_columns(df, ["decoded"]), decoded.alias("decoded")
    )


def _build_frequent_word_table(
    texts_df: DataFrame, char_classes: np.ndarray, vocabulary: Vocabulary, limit: int
) -> pa.Table:
    """Return up to ``limit`` of the most frequent words with their token ids, sorted by hash."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                words = split_pretokens(chunk, char_classes)
                yield pa.record_batch(
                    {"word": words.vocabulary, "uses": np.bincount(words.codes)}
                )

    with temporary_work_dir(texts_df.sparkSession, "words") as work_dir:
        # Use 16 tiers per doubling of frequency, so the driver collects at most about 1,000 rows.
        tiers_df = (
            texts_df.mapInArrow(count_words, "word binary, uses long")
            .filter(F.length("word") <= _MAX_FREQUENT_WORD_BYTES)
            .groupBy("word")
            .agg(F.floor(16 * F.log2(F.sum("uses"))).alias("tier"))
        )
        tiers_df, min_tier = materialise(tiers_df.filter("tier > 0"), work_dir), 1
        for tier, word_count in sorted(
            tiers_df.groupBy("tier").count().collect(), reverse=True
        ):
            if (limit := limit - word_count) < 0:
                min_tier = tier + 1
                break
        num_partitions = texts_df.sparkSession.sparkContext.defaultParallelism
        frequent_df = tiers_df.filter(F.col("tier") >= min_tier).select(
            "word", F.xxhash64("word").alias("hash")
        )
        frequent_df = frequent_df.repartitionByRange(
            num_partitions, "hash"
        ).sortWithinPartitions("hash")
        frequent_df, ids = _encode_words(frequent_df, F.array("word"), vocabulary)
        return (
            frequent_df.select("word", "hash", ids[0].alias("ids"))
            .toArrow()
            .combine_chunks()
        )


def _build_token_segments(
    words: TokenisedTexts, frequent_words: pa.Table, ranks: dict[bytes, int]
) -> pa.StructArray:
    """Split each text into segments of resolved token ids, separated by rare-word placeholders."""
    ids = _resolve_token_ids(words.vocabulary, frequent_words, ranks)
    token_counts = ids.value_lengths().fill_null(0).to_numpy()[words.codes]
    gap_positions = np.flatnonzero(token_counts == 0)
    gap_text_indices = parent_indices(words.offsets)[gap_positions]
    gap_offsets = gap_positions.searchsorted(words.offsets)

    segment_offsets = lengths_to_offsets(token_counts)[
        np.sort(np.concatenate([words.offsets, gap_positions]))
    ]
    segments = to_list_array(segment_offsets, ids.take(words.codes).flatten())
    rare_keys, rare_indices = np.unique(
        gap_text_indices << 32 | words.codes[gap_positions], return_inverse=True
    )
    text_indices = np.arange(len(words.offsets))
    rare_offsets = rare_keys.searchsorted(text_indices << 32)
    return pa.StructArray.from_arrays(
        [
            to_list_array(gap_offsets + text_indices, segments),
            to_list_array(gap_offsets, rare_indices - rare_offsets[gap_text_indices]),
            to_list_array(rare_offsets, words.vocabulary.take(rare_keys & 0xFFFFFFFF)),
        ],
        ["stretches", "gaps", "rare"],
    )


def _resolve_token_ids(
    distinct_words: pa.Array, frequent_words: pa.Table, ranks: dict[bytes, int]
) -> pa.ListArray:
    """Return token ids for frequent and very long words, and null for those to be merged in SQL."""
    word_bytes = distinct_words.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes, repeat(_XXHASH64_SEED)), np.uint64
    )
    indices = frequent_words["hash"].to_numpy().searchsorted(hashes.view(np.int64))
    candidates = frequent_words.take(
        pa.array(indices, mask=indices == len(frequent_words))
    )
    ids = pc.if_else(
        pc.equal(candidates["word"], distinct_words), candidates["ids"], None
    ).combine_chunks()
    is_long = pc.binary_length(distinct_words).to_numpy() > MAX_SQL_WORD_BYTES
    if not is_long.any():
        return ids
    long_word_ids = [
        _merge_by_heap(word.as_py(), ranks) if use_heap else None
        for word, use_heap in zip(distinct_words, is_long)
    ]
    return pc.coalesce(ids, pa.array(long_word_ids, ids.type))


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    end_by_start = {i: i + 1 for i in range(len(word))}
    start_by_end = {i + 1: i for i in range(len(word))}
    heap = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        if end_by_start.get(end_by_start.get(start)) == end:
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]

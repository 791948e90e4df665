"""Compute exact token counts for every prefix of a text using dynamic programming.

Truncating a text changes how its last word is tokenised, so prefix counts cannot be derived from a
single encoding. However, a sequence of BPE pieces is the encoding of its text if and only if every
adjacent pair is the encoding of its own text. Each prefix therefore has exactly one final piece
that can follow the last piece of the prefix preceding that piece, and

    count[i] = count[i - length of the final piece] + 1.

The resulting table supports token budget checks and truncation without re-encoding the text.
"""

import math
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakesluice.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from lakesluice.llm.support.texts import with_text_annotations, code_points

# SentencePiece replaces spaces with this character and prepends one to every text.
_SPACE_MARKER = "▁"
_MAX_CACHE_ENTRIES = 250_000


def count_tokens(
    docs: DataFrame,
    model_path: str,
    budget: int = 4096,
    keep_table: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``chars_in_budget``, the longest prefix length within ``budget`` tokens.

    ``model_path`` must be a SentencePiece BPE model with byte fallback and no text normalisation;
    other models are rejected. Counts match SentencePiece's, excluding BOS and EOS tokens. With
    ``keep_table``, ``prefix_tokens`` is also added: element ``i`` is the token count of the first
    ``i + 1`` code points. Store it for use with ``count_prefix_tokens`` and ``truncate_to_budget``.

    Rows are processed independently, in linear time and without a shuffle, so duplicate rows and
    null ids get their own results. A null or empty text has no tokens. Input columns named like an
    output column are replaced, and all others are preserved. Empty input produces empty output.
    """
    if budget < 0:
        raise ValueError("budget must not be negative")
    model = Path(model_path).read_bytes()
    _PrefixTokenCounter(model).check_model()
    counter = _PrefixTokenCounter(model)

    def annotate(texts: pa.Array) -> list:
        prefix_counts, offsets = counter.tables(texts)
        starts, ends = offsets[:-1], offsets[1:]
        totals = np.where(starts < ends, np.append(prefix_counts, 0)[ends - 1], 0)
        ends_in_budget = np.append(0, np.flatnonzero(prefix_counts <= budget) + 1)
        chars_in_budget = (
            ends_in_budget[np.searchsorted(ends_in_budget, ends, "right") - 1] - starts
        )
        return [
            totals,
            np.maximum(chars_in_budget, 0),
            to_list_array(offsets, prefix_counts),
        ]

    schema_ddl = (
        "n_tokens long, chars_in_budget long"
        + ", prefix_tokens array<int>" * keep_table
    )
    return with_text_annotations(docs, text_column, annotate, schema_ddl)


def count_prefix_tokens(prefix_counts: Column, num_chars: Column | int) -> Column:
    """Count the tokens in the first ``num_chars`` code points, or in the whole text if shorter."""
    return F.coalesce(
        F.get(
            prefix_counts,
            (F.least(F.lit(num_chars), F.size(prefix_counts)) - 1).cast("int"),
        ),
        F.lit(0),
    )


def truncate_to_budget(
    text: Column, prefix_counts: Column, budget: Column | int
) -> Column:
    """Return the longest prefix within ``budget`` tokens. Completing a word can lower the count."""
    lengths_in_budget = F.transform(
        prefix_counts, lambda count, i: F.when(count <= budget, i + 1)
    )
    return F.left(text, F.coalesce(F.array_max(lengths_in_budget), F.lit(0)))


def _apply_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    """Tokenise a short text by merging the leftmost highest-scoring pair until no merge applies."""
    pieces = list(text)
    while len(pieces) > 1:
        merge_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(pieces)]
        best_index = merge_scores.index(max(merge_scores))
        if merge_scores[best_index] == -math.inf:
            break
        pieces[best_index : best_index + 2] = [
            pieces[best_index] + pieces[best_index + 1]
        ]
    return pieces


class _BoundedCache(dict):
    """A memoisation cache that is cleared completely when it reaches its size limit."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self.function(key)
        return value


class _PrefixTokenCounter:
    def __init__(self, model: bytes):
        self._model = model
        self._known: dict[bytes, bytes] = {}

    def check_model(self) -> None:
        probe = " Unthinkable  ﬁne\tＡ é\n\U00013000 1234 <s> internationalisation "
        expected = [
            len(self._library.encode(probe[: i + 1])) for i in range(len(probe))
        ]
        if self.tables(pa.array([probe]))[0].tolist() != expected:
            raise ValueError(
                "not a BPE model with byte fallback that leaves text as it is"
            )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        processor = self._library
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        return {processor.id_to_piece(i): i for i in normal_ids}

    @cached_property
    def _joinable(self) -> tuple[np.ndarray, np.ndarray]:
        """Each code point's alphabet index, and a matrix of the pairs adjacent in some piece."""
        bigrams = {
            piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)
        }
        points = np.array([[ord(a), ord(b)] for a, b in bigrams])
        alphabet = np.unique(points)
        char_to_index = np.zeros(0x110000, np.int32)
        char_to_index[alphabet] = np.arange(1, len(alphabet) + 1)
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        adjacency[char_to_index[points[:, 0]], char_to_index[points[:, 1]]] = True
        return char_to_index, adjacency

    @cached_property
    def _endings(self) -> _BoundedCache:
        """Map a text to its longest suffix extendable to a piece, and the pieces it ends with."""
        piece_ids = self._ids
        piece_prefixes = {piece[:n] for piece in piece_ids for n in range(len(piece))}

        def match_suffixes(text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
            suffixes = [text[i:] for i in range(len(text) + 1)]
            pieces = tuple((piece_ids[s], len(s)) for s in suffixes if s in piece_ids)
            return next(s for s in suffixes if s in piece_prefixes), pieces

        return _BoundedCache(match_suffixes)

    @cached_property
    def _may_follow(self) -> _BoundedCache:
        """Whether two ids, packed into one integer, are their text's encoding. -1 means no piece."""
        pieces = {i: piece for piece, i in self._ids.items()}
        scores = {piece: self._library.get_score(i) for i, piece in pieces.items()}

        def is_valid_pair(packed_ids: int) -> bool:
            pair = [pieces[i] for i in divmod(packed_ids, 1 << 24) if i >= 0]
            return _apply_bpe_merges("".join(pair), scores) == pair

        return _BoundedCache(is_valid_pair)

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefix token counts, one per code point, and the text offsets.

        A token cannot span two characters that are not adjacent in any vocabulary piece. Texts are
        split at these boundaries, and the recurrence is solved once per distinct segment.
        """
        points, offsets = code_points(texts)
        points = np.insert(points, offsets[:-1], ord(_SPACE_MARKER))
        points[points == ord(" ")] = ord(_SPACE_MARKER)
        starts = offsets[:-1] + np.arange(len(texts))

        char_to_index, adjacency = self._joinable
        char_indices = char_to_index.take(points)
        is_boundary = np.ones(len(points) + 1, bool)
        is_boundary[1:-1] = ~adjacency.take(
            char_indices[:-1] * len(adjacency) + char_indices[1:]
        )
        is_boundary[starts] = True
        segments = to_binary_array(
            points, np.flatnonzero(is_boundary)
        ).dictionary_encode()

        segment_deltas = self._steps_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, segment_deltas), int) // 4
        codes = segments.indices.to_numpy()
        deltas = np.frombuffer(b"".join(segment_deltas), np.int32)
        deltas = deltas.take(
            concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        )
        deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1].astype(np.int32)
        return np.delete(np.cumsum(deltas, dtype=np.int32), starts), offsets

    def _steps_of(self, segments: list[bytes]) -> list[bytes]:
        """Return the per-character token count deltas of each UTF-32 segment, packed as int32."""
        cache = self._known
        suffix_matches = self._endings
        is_valid_pair = self._may_follow
        if len(cache) > _MAX_CACHE_ENTRIES:
            cache.clear()
        # A state holds a prefix's count, last piece id (shifted for packing) and extendable suffix.
        # Sorting lets each segment reuse the states of its common prefix with the previous one.
        states = [(0, -1 << 24, "")]
        deltas = array("i")
        prev_segment = b""
        for segment in sorted([s for s in segments if s not in cache]):
            common_bytes = min(len(prev_segment), len(segment), 64)
            while not segment.startswith(prev_segment[:common_bytes]):
                common_bytes -= 4
            del states[common_bytes // 4 + 1 :], deltas[common_bytes // 4 :]
            prev_count, _, suffix = states[-1]
            for character in str(segment[common_bytes:], "utf-32-le"):
                suffix, pieces = suffix_matches[suffix + character]
                for piece_id, length in pieces:
                    count, shifted_prev_id, _ = states[-length]
                    if is_valid_pair[shifted_prev_id + piece_id]:
                        count += 1
                        break
                else:
                    count = prev_count + len(character.encode())
                    piece_id = -1
                states.append((count, piece_id << 24, suffix))
                deltas.append(count - prev_count)
                prev_count = count
            cache[segment], prev_segment = deltas.tobytes(), segment
        return [cache[segment] for segment in segments]

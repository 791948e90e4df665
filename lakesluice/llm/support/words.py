"""Word tokenisation and n-gram hashing for chunks of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakesluice.llm.support.arrays import lengths_to_offsets

# Odd 64-bit multipliers with well-mixed bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_values(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split texts into words on spaces, tabs, line breaks, vertical tabs and form feeds."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets -= np.searchsorted(empty_indices, offsets)
    return TokenisedTexts(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each full sliding window of ``window_size`` words."""
    # Sub-windows may overlap, so without the window size "a b c" would collide with "a b b c".
    return _reduce_windows(hashes, window_size, _hash_pair) + np.uint64(window_size)


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    return _reduce_windows(values, window_size, np.minimum)


def _reduce_windows(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce sliding windows by merging possibly overlapping pairs, at most doubling per step."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _SPREAD
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _STIR
    return mixed

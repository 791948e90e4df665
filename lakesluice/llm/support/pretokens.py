"""Pre-tokenisation: split texts into the words that byte-level BPE encodes independently."""

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from lakesluice.llm.support.arrays import to_binary_array
from lakesluice.llm.support.texts import code_points, utf8_bytes
from lakesluice.llm.support.words import TokenisedTexts

# The split pattern used by public byte-level vocabularies. ``split_pretokens`` derives its matches
# from the classes of adjacent characters, which is many times faster than a regex engine.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


@cache
def build_character_classes() -> np.ndarray:
    """Return the character class of every code point, using tiktoken's Unicode version."""
    codepoints = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = str(codepoints.data, "utf-32-le")
    byte_ranks = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _BLANK: r"\s",
    }.items():
        # An encoding drops any characters that its pattern does not match.
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = encoding.decode(encoding.encode_ordinary(all_chars))
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return classes


def split_pretokens(texts: pa.Array, classes: np.ndarray) -> TokenisedTexts:
    """Return the matches of ``PATTERN`` in each text as UTF-8 bytes."""
    codepoints, offsets = code_points(texts)
    starts = np.flatnonzero(
        _find_word_starts(codepoints, offsets, classes.take(codepoints))
    )
    data, _ = utf8_bytes(texts)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    encoded = to_binary_array(data, byte_offsets[starts]).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    return TokenisedTexts(
        vocabulary, encoded.indices.to_numpy(), starts.searchsorted(offsets)
    )


def _find_word_starts(
    codepoints: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, prefix it to the word.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1:-1]
    )
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start[:-1] & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for distance, letter in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + distance]]
            positions = positions[codepoints[positions + distance] == ord(letter)]
        is_word_start[positions + 1], is_word_start[positions + len(suffix) + 1] = (
            False,
            True,
        )
    return is_word_start

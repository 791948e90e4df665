"""Line-level features for the quality model. No feature uses a language-specific vocabulary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesluice.llm.support.arrays import lengths_to_offsets, parent_indices
from lakesluice.llm.support.words import TokenisedTexts, split_words, window_hashes

_PUNCTUATION = ".,;:!?\"'()"


class LineFeatures(NamedTuple):
    """The feature vector and length of each non-blank line in a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return each line's base features, followed by those of the previous and next lines."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    offsets = lengths_to_offsets(lengths > 0)[
        lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    ]
    lines = lines.filter(lengths > 0)
    lengths = lengths[lengths > 0]
    text_indices = parent_indices(offsets)

    base = _compute_base_features(split_words(lines), text_indices, offsets).astype(
        np.float32
    )
    # At text boundaries, pad the missing neighbour with the line's own features.
    indices = np.arange(len(base))
    prev_indices = np.maximum(indices - 1, offsets[text_indices])
    next_indices = np.minimum(indices + 1, offsets[text_indices + 1] - 1)
    features = np.column_stack(
        [
            base,
            base[prev_indices],
            base[next_indices],
            prev_indices == indices,
            next_indices == indices,
        ]
    )
    return LineFeatures(features, lengths, offsets)


def _compute_base_features(
    words: TokenisedTexts, text_indices: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    starts = words.offsets[:-1]
    n_words = np.diff(words.offsets)
    line_indices = parent_indices(words.offsets)
    word_features = _compute_word_features(words.vocabulary)
    codes, hashes = words.codes, words.hashes()

    ngram_hashes = window_hashes(
        hashes + text_indices[line_indices].astype(np.uint64), 4
    )
    repetition_flags = [
        np.diff(line_indices << 32 | codes, prepend=-1) == 0,
        _is_repeated(line_indices << 32 | codes),
        np.pad(_is_repeated(ngram_hashes), (0, len(codes) - len(ngram_hashes))),
    ]
    per_word = [
        *(feature[codes] for feature in word_features.values()),
        *repetition_flags,
    ]
    line_means = [
        np.add.reduceat(values, starts, dtype=np.float32) / n_words
        for values in per_word
    ]
    # Means are noisy for short lines, so also include each one weighted by line length.
    confidence = n_words / (n_words + 10)
    text_word_counts = np.diff(words.offsets[text_offsets])[text_indices]
    return np.column_stack(
        [
            *line_means,
            *(mean * confidence for mean in line_means),
            confidence,
            np.log1p(n_words) / 5,
            np.log1p(text_word_counts) / 5,
            20 / (text_word_counts + 20),
            word_features["capitalised"][codes[starts]],
            word_features["ends_sentence"][codes[words.offsets[1:] - 1]],
        ]
    )


def _compute_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    stripped = pc.ascii_trim(vocabulary, _PUNCTUATION)
    length = pc.utf8_length(vocabulary).to_numpy()
    stripped_length = pc.utf8_length(stripped).to_numpy()
    is_alphabetic = np.asarray(pc.utf8_is_alpha(stripped))
    features = {
        "length": np.minimum(length, 24) / 8,
        "alphabetic": is_alphabetic,
        "short": is_alphabetic & (stripped_length <= 3),
        "alphanumeric": pc.utf8_is_alnum(stripped),
        "upper_case": pc.utf8_is_upper(stripped),
        "capitalised": pc.utf8_is_title(stripped),
        "punctuation": np.minimum(length - stripped_length, 4) / 2,
        "ends_sentence": pc.ends_with(vocabulary, "."),
    }
    return {name: np.asarray(values, np.float32) for name, values in features.items()}


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1

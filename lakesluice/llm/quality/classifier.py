"""Train the line-level quality model on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.columns import quoted_col
from lakesluice.llm.quality.chain import LinearChainCRF, fit_crf
from lakesluice.llm.quality.lines import extract_line_features
from lakesluice.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from lakesluice.llm.support.texts import with_text_annotations, select_id_and_text
from lakesluice.storage import generate_unique_name

QUALITY_THRESHOLD = 0.7


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 4_000,
    max_lines: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinearChainCRF:
    """Train the model on up to ``max_documents`` documents, using up to ``max_lines`` lines of each.

    Documents labelled 0 or 1 are sampled by id hash, and each contributes a contiguous range of
    lines that can start anywhere. Lines inherit their document's label. Each training sequence
    concatenates two documents, so that the model also learns transitions between good and bad text.

    Null ids and other label values are ignored; conflicting labels resolve to the minimum. If there
    are no usable labels, the model predicts a probability of 0.5 for every line.
    """
    label = quoted_col(label_column).cast("int")
    sampled_labels_df = (
        labels.filter(quoted_col(id_column).isNotNull() & label.isin(0, 1))
        .groupBy(quoted_col(id_column).cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_df = select_id_and_text(docs, id_column, text_column).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    features_df = with_text_annotations(
        labelled_df,
        "text",
        lambda texts: _sample_line_features(texts, max_lines),
        "n_lines int, features array<float>",
    )
    sample = features_df.groupBy("doc_id", "label").agg(
        F.max(F.struct("n_lines", "features")).alias("s")
    )
    sample = (
        sample.select(F.xxhash64("doc_id").alias("draw"), "label", "s.*")
        .toArrow()
        .sort_by("draw")
    )

    n_lines = sample["n_lines"].to_numpy()
    n_features = extract_line_features(pa.array(["a"])).features.shape[1]
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    sequence_offsets = np.append(lengths_to_offsets(n_lines)[:-1:2], len(features))
    line_labels = np.repeat(sample["label"].to_numpy(), n_lines)
    return fit_crf(features, line_labels, sequence_offsets, penalty=0.5, steps=100)


def _sample_line_features(texts: pa.Array, max_lines: int) -> list:
    lines = extract_line_features(texts)
    n_lines = np.diff(lines.offsets)
    n_sampled = np.minimum(n_lines, max_lines)
    n_skipped = np.diff(lengths_to_offsets(lines.lengths)[lines.offsets]) % (
        n_lines - n_sampled + 1
    )
    features = lines.features[concat_ranges(lines.offsets[:-1] + n_skipped, n_sampled)]
    return [
        n_sampled,
        to_list_array(
            lengths_to_offsets(n_sampled) * features.shape[1], features.ravel()
        ),
    ]


def score_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1 as ``score_column``, along with per-line scores.

    ``<score_column>_by_line`` holds the probability that each non-blank line is good. The document
    score is the mean of those marginals, weighted by line length, and depends only on the
    document's full text. Null, empty and blank texts score 0.

    Rows are scored independently without a shuffle, including duplicates and rows with null ids.
    Existing columns with the output names are overwritten, and all others are preserved. Empty
    input produces empty output.
    """

    def score_batch(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        line_scores = model.marginals(lines.features, lines.offsets)
        text_indices = parent_indices(lines.offsets)
        weighted_sums = np.bincount(
            text_indices, line_scores * lines.lengths, len(texts)
        )
        scores = weighted_sums / np.maximum(
            1, np.bincount(text_indices, lines.lengths, len(texts))
        )
        # Round off floating-point noise, which depends on the other texts in the batch.
        return [
            scores.round(9),
            to_list_array(lines.offsets, line_scores.astype(np.float32)),
        ]

    return with_text_annotations(
        docs,
        text_column,
        score_batch,
        f"{score_column} double, {score_column}_by_line array<float>",
    )


def keep_good_documents(
    docs: DataFrame,
    model: LinearChainCRF,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    score_column = f"score_{generate_unique_name()}"
    scored_df = score_quality(docs, model, text_column, score_column)
    return scored_df.filter(F.col(score_column) >= threshold).drop(
        score_column, f"{score_column}_by_line"
    )

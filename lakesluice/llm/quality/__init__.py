"""Document quality scoring with a conditional random field that labels each line good or bad."""

from lakesluice.llm.quality.classifier import (
    keep_good_documents,
    score_quality,
    train_quality_model,
)

__all__ = ["keep_good_documents", "score_quality", "train_quality_model"]

"""Fixtures for the corpus operator tests."""

import pytest

from lakesluice.llm.support import parcels


@pytest.fixture
def home_sizes(monkeypatch) -> list[int]:
    """Record the row count of each home bucket passed to ``parcels.with_replies``."""
    bucket_sizes = []
    original_with_replies = parcels.with_replies

    def with_replies_spy(bucketed_df, replies):
        bucket_sizes.extend(
            size for _, size in bucketed_df.groupBy("bucket").count().collect()
        )
        return original_with_replies(bucketed_df, replies)

    monkeypatch.setattr(parcels, "with_replies", with_replies_spy)
    return bucket_sizes

"""Process each distinct row once, so that duplicates cannot skew a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.llm.support.tables import materialise


class DistinctTexts(NamedTuple):
    """``rows`` holds the distinct ``doc_id`` and ``text`` pairs, each with a unique ``row_id``.

    ``repeats`` holds the ``row_id`` of every input row, or is None if the input ids are unique.
    """

    rows: DataFrame
    repeats: DataFrame | None
    work: str | None

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Expand one result per ``row_id`` to one result per input row."""
        if self.repeats is not None:
            results = self.repeats.join(materialise(results, self.work), "row_id")
        return results.drop("row_id")


def deduplicate_texts(texts: DataFrame, work_dir: str | None = None) -> DistinctTexts:
    """Assign each distinct row a ``row_id``. The id uniqueness check reads and shuffles no text."""
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return DistinctTexts(
            texts.withColumn("row_id", F.col("doc_id")), None, work_dir
        )
    hashed_df = texts.withColumn(
        "content", F.sha2(F.to_json(F.struct("doc_id", "text")), 256)
    )
    # Materialise the generated ids before using them, so that task retries cannot change them.
    distinct_df = materialise(
        hashed_df.distinct().withColumn("row_id", F.monotonically_increasing_id()),
        work_dir,
    )
    row_ids_df = (
        hashed_df.select("content").join(distinct_df, "content").select("row_id")
    )
    return DistinctTexts(distinct_df.drop("content"), row_ids_df, work_dir)

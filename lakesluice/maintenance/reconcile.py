"""Reconcile a landed dataset with its source, record by record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesluice.formats import JSON
from lakesluice.operators.records import with_row_count
from lakesluice.schemas import RECORD_ID_COLUMNS


def count_rows_per_record(landed_df: DataFrame) -> DataFrame:
    """Count the landed rows per record, for comparing two datasets from the same stream."""
    return landed_df.groupBy(*RECORD_ID_COLUMNS).agg(F.count("*").alias("landed_rows"))


def reconcile(
    records: DataFrame, landed_df: DataFrame, input_format: str = JSON
) -> DataFrame:
    """Return the records with fewer (``lost``) or more (``surplus``) landed rows than expected.

    One landed row is expected per delivery and payload row. Both sides are counted in a single
    aggregation over record ids, which avoids a join and does not shuffle payloads.
    """
    expected_df = with_row_count(records, input_format).selectExpr(
        *RECORD_ID_COLUMNS, "row_count AS expected", "0 AS landed"
    )
    actual_df = landed_df.selectExpr(*RECORD_ID_COLUMNS, "0 AS expected", "1 AS landed")
    finding = F.when(F.col("landed_rows") < F.col("expected_rows"), "lost").otherwise(
        "surplus"
    )
    return (
        expected_df.unionByName(actual_df)
        .groupBy(*RECORD_ID_COLUMNS)
        .agg(
            F.sum("expected").alias("expected_rows"),
            F.sum("landed").alias("landed_rows"),
        )
        .filter("expected_rows != landed_rows")
        .withColumn("finding", finding)
    )

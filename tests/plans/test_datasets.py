"""Test that datasets round-trip through storage and match their reference SQL."""

import pytest

from lakesluice.plans import datasets
from lakesluice.schemas import REQUEST_SCHEMA
from tests import plain
from tests.support import assert_matches_sql, read_table_rows, collect_sorted_values

_REFERENCE_SQL_BY_PLAN = {
    datasets.sink_parquet: datasets.DATED_EVENTS_SQL,
    datasets.sink_json: datasets.DATED_EVENTS_SQL,
    datasets.sink_csv: datasets.DATED_DOCUMENTS_SQL,
    datasets.convert_dataset_format: datasets.REQUESTS_BY_INGEST_DATE_SQL,
    datasets.read_partition_range: datasets.PRODUCTION_WEEK_SQL,
    datasets.relayout_by_event_date: datasets.EVENT_DATE_ORIGINS_SQL,
}


@pytest.mark.parametrize("job", _REFERENCE_SQL_BY_PLAN)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), _REFERENCE_SQL_BY_PLAN[job], data_dir)


def test_rebalance_distributes_rows_evenly_across_files(spark, data_dir):
    total_rows = len(
        plain.parse_json(read_table_rows(data_dir, "request_stream"), REQUEST_SCHEMA)
    )
    ranks, row_counts = zip(
        *collect_sorted_values(
            datasets.rebalance(spark, data_dir), "file_rank", "row_count"
        )
    )
    assert list(ranks) == list(range(1, 11))
    assert list(row_counts) == sorted(row_counts, reverse=True)
    assert sum(row_counts) == total_rows
    assert all(
        count == pytest.approx(total_rows / 10, rel=0.05) for count in row_counts
    )

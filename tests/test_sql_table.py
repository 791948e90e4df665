"""Tests for registering a landed dataset as a SQL table."""

import pytest

from lakesluice import Conversion, JobRefused
from lakesluice.storage import generate_unique_name
from lakesluice.streaming.sql_table import land_as_table
from tests.support import (
    list_data_files,
    delete_last_commit,
    make_record,
    collect_sorted_values,
)

ARRIVAL_DATE_CONVERSION = Conversion.from_sample(
    '{"n": 0, "odd `name`": ""}', date_column="arrival_ts"
)


def make_record_for_day(day: int, n: int) -> dict:
    return make_record(f'{{"n": {n}}}', n, arrival=f"2024-03-0{day}")


def test_table_updates_after_each_batch_and_drop_preserves_files(
    spark, inbox, tmp_path
):
    table_name = f"logs_{generate_unique_name()}"
    path = str(tmp_path / "the team's logs")
    job = land_as_table(
        ARRIVAL_DATE_CONVERSION.convert(inbox.stream()), path, table_name
    )
    inbox.deliver(make_record_for_day(1, 1))
    job.drain()
    assert collect_sorted_values(spark.table(table_name), "n", "day") == [(1, "01")]

    delete_last_commit(job.position)
    inbox.deliver(make_record_for_day(1, 2), make_record_for_day(2, 3))
    job.drain()
    assert collect_sorted_values(spark.table(table_name), "n", "day") == [
        (1, "01"),
        (2, "01"),
        (3, "02"),
    ]
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 2

    with pytest.raises(JobRefused, match="foreign_table"):
        land_as_table(
            ARRIVAL_DATE_CONVERSION.convert(inbox.stream()),
            f"{path}-elsewhere",
            table_name,
        ).drain()

    files_before = list_data_files(path)
    spark.sql(f"DROP TABLE {table_name}")
    assert list_data_files(path) == files_before
    assert collect_sorted_values(job.drain(), "n") == [1, 2, 3]

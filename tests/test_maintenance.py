"""Tests for compaction, erasure, backfill and reconciliation, including crash recovery."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakesluice import CSV, JSON, PARQUET, Conversion, Dataset, JobRefused
from lakesluice.maintenance import compaction
from lakesluice.maintenance.backfill import backfill
from lakesluice.maintenance.compaction import compact
from lakesluice.maintenance.erasure import erase_rows_by_id
from lakesluice.maintenance.reconcile import reconcile
from lakesluice.maintenance.relayout import convert_format
from lakesluice.maintenance.rewrite import RewriteConflict, replace_partitions
from lakesluice.reports.files import describe_folders
from tests.support import (
    crash_after_moves,
    list_data_files,
    make_numbered_records,
    make_record,
    make_records_df,
    collect_rows,
    collect_sorted_values,
)


def make_day_df(spark, day: str, num_rows: int, num_partitions: int = 2):
    """Return a DataFrame of identical rows for a single day."""
    df = spark.range(num_rows, numPartitions=num_partitions)
    return df.selectExpr(
        "'same' AS text", "'2024' AS year", "'03' AS month", f"'{day}' AS day"
    )


def count_rows_by_day(spark, dataset: Dataset) -> dict[str, int]:
    return dict(
        collect_sorted_values(
            dataset.read(spark).groupBy("day").count(), "day", "count"
        )
    )


@pytest.fixture
def fragmented(spark, out) -> Dataset:
    df = make_day_df(spark, "01", 10).union(make_day_df(spark, "02", 20))
    dataset = Dataset.for_rows(df, out)
    dataset.append(df)
    return dataset


@pytest.mark.parametrize(
    ("file_format", "batch_folders"), [(PARQUET, False), (JSON, True), (CSV, False)]
)
def test_compaction_splits_large_files_and_merges_small_files(
    spark, out, file_format, batch_folders
):
    sizes_by_day = {"01": (25_000, 1), "02": (1000, 6), "03": (5, 1), "04": (1001, 5)}
    sample_df = make_day_df(spark, "01", 1)
    dataset = Dataset.for_rows(sample_df, out, file_format, batch_folders=batch_folders)
    for day, size in sizes_by_day.items():
        dataset.append(make_day_df(spark, day, *size))
    unaffected_files = {name for name in list_data_files(out) if "day=03" in name}

    report_df = compact(spark, dataset, max_rows_per_file=1000)

    assert collect_sorted_values(
        report_df.filter("files_before != files_after"), "day"
    ) == ["01", "02", "04"]
    partitions = collect_rows(describe_folders(dataset.read(spark)))
    assert {p["day"]: p["row_count"] for p in partitions} == {
        day: n for day, (n, _) in sizes_by_day.items()
    }
    for partition in partitions:
        assert partition["largest_file_rows"] <= 1000
        assert partition["files"] <= 1.25 * math.ceil(partition["row_count"] / 1000)
    compacted_files = list_data_files(out)
    assert unaffected_files <= compacted_files
    compact(spark, dataset, max_rows_per_file=1000)
    assert list_data_files(out) == compacted_files


def test_compaction_can_be_limited_to_date_range(spark, fragmented):
    report_df = compact(spark, fragmented, 100, first=date(2024, 3, 2))
    assert collect_sorted_values(report_df, "day", "files_before", "files_after") == [
        ("02", 2, 1)
    ]


@pytest.mark.parametrize("moves_before_crash", range(1, 6))
@pytest.mark.parametrize("late_rows", [0, 1])
def test_interrupted_compaction_can_be_retried(
    spark, fragmented, monkeypatch, moves_before_crash, late_rows
):
    with crash_after_moves(monkeypatch, moves_before_crash):
        compact(spark, fragmented, 100)
    fragmented.append(
        make_day_df(spark, "01", late_rows).union(make_day_df(spark, "02", late_rows))
    )

    compact(spark, fragmented, 100)

    assert count_rows_by_day(spark, fragmented) == {
        "01": 10 + late_rows,
        "02": 20 + late_rows,
    }
    assert len(list_data_files(fragmented.path)) == 2


def test_batch_replay_after_compaction_is_idempotent(spark, out):
    df = make_day_df(spark, "01", 10)
    dataset = Dataset.for_rows(df, out, batch_folders=True)
    dataset.append_once(df, "a")
    assert collect_sorted_values(
        compact(spark, dataset, 100), "files_before", "files_after"
    ) == [(2, 1)]
    dataset.append_once(df, "a")
    assert count_rows_by_day(spark, dataset) == {"01": 10}


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, fragmented, monkeypatch
):
    files_before = list_data_files(fragmented.path)
    monkeypatch.setattr(compaction, "_deal_to_files", lambda df, *_: df.limit(29))
    with pytest.raises(RewriteConflict):
        compact(spark, fragmented, 100)
    assert list_data_files(fragmented.path) == files_before


def test_rewrite_preserves_concurrently_modified_partition(spark, fragmented):
    partitions = fragmented.list_folders(spark).values()
    with pytest.raises(RewriteConflict, match="day=02"):
        with replace_partitions(spark, fragmented, partitions) as staging_dataset:
            staging_dataset.append(
                make_day_df(spark, "01", 1).union(make_day_df(spark, "02", 1))
            )
            fragmented.append(make_day_df(spark, "02", 5))
    assert count_rows_by_day(spark, fragmented) == {"01": 1, "02": 25}


def test_dataset_with_commit_log_must_be_copied_before_compaction(
    spark, inbox, tmp_path, out
):
    inbox.deliver(*make_numbered_records(['{"n": 1}'] * 4))
    conversion = Conversion.from_sample('{"n": 0}', files_per_batch=4)
    conversion.stream(inbox.stream(), out, commit_log=True).drain()
    source_dataset = Dataset(out, conversion.schema)
    with pytest.raises(JobRefused, match="foreign_dataset"):
        compact(spark, source_dataset, 100)

    copied_dataset = convert_format(
        spark, source_dataset, str(tmp_path / "copy"), PARQUET
    )
    compact(spark, copied_dataset, 100)

    assert (
        len(list_data_files(copied_dataset.path)) == 1
        and copied_dataset.read(spark).count() == 4
    )


@pytest.fixture
def people(spark, out) -> Dataset:
    """Create a dataset with one file per list of synthetic users."""
    file_specs = [
        ("01", ["ann", "Ann", None, ""]),
        ("01", ["bob"]),
        ("02", ["ann", "ann"]),
        ("03", ["ann "]),
    ]
    for day, users in file_specs:
        df = make_day_df(spark, day, 1, 1).withColumn("text", F.explode(F.lit(users)))
        dataset = Dataset.for_rows(df, out)
        dataset.append(df)
    return dataset


@pytest.mark.parametrize("moves_before_crash", [None, 1, 2, 3, 4, 5])
def test_erasure_rewrites_only_files_with_matching_ids(
    spark, people, monkeypatch, moves_before_crash
):
    ids_df = spark.sql("SELECT explode(array('ann', 'ann', '', NULL, 'cy')) AS text")
    files_before = list_data_files(people.path)
    if moves_before_crash:
        with crash_after_moves(monkeypatch, moves_before_crash):
            erase_rows_by_id(people, ids_df, "text")

    for folder in erase_rows_by_id(people, ids_df, "text"):
        folder.remove()

    expected = [None, "", "Ann", "ann ", "bob"]
    assert collect_sorted_values(people.read(spark), "text") == expected
    assert len(files_before & list_data_files(people.path)) == 2
    all_part_files = map(str, Path(people.path).rglob("part-*"))
    assert (
        collect_sorted_values(spark.read.parquet(*all_part_files), "text") == expected
    )
    assert (
        erase_rows_by_id(people, ids_df, "text")
        == erase_rows_by_id(people, ids_df.limit(0), "text")
        == []
    )


def test_erasure_fails_on_partially_committed_batch(spark, people, monkeypatch):
    with crash_after_moves(monkeypatch, 1):
        people.append_once(make_day_df(spark, "01", 1), "interrupted")
    with pytest.raises(RewriteConflict, match="unfinished"):
        erase_rows_by_id(people, spark.sql("SELECT 'same' AS text"), "text")


def test_backfill_overwrites_only_selected_partitions_with_source_records(spark, out):
    arrivals = ["2024-02-28T23:59:59.999999", "2024-02-29", "2024-03-01", "2024-03-03"]
    records_df = make_records_df(
        spark, [make_record('{"n": 1}', arrival=ts) for ts in arrivals]
    )
    conversion = Conversion.from_sample('{"n": 0}', date_column="arrival_ts")
    dataset = conversion.append(records_df.withColumn("payload", F.lit(b"{}")), out)
    unaffected_files = {name for name in list_data_files(out) if "day=29" not in name}
    archived_arrivals = [*arrivals[:2], "2024-03-02T23:59:59.999999", "2024-03-03"]
    archive_df = make_records_df(
        spark, [make_record('{"n": 1}', arrival=ts) for ts in archived_arrivals]
    )

    for _ in range(2):
        backfill(archive_df, conversion, dataset, date(2024, 2, 29), date(2024, 3, 2))
        assert collect_sorted_values(dataset.read(spark), "day", "n") == [
            ("01", None),
            ("02", 1),
            ("03", None),
            ("28", None),
            ("29", 1),
        ]
    assert unaffected_files <= list_data_files(out)


def test_reconcile_detects_missing_and_surplus_rows(spark):
    payloads = ["{}", "[{}, {}, {}]", "broken", " "]
    records_df = make_records_df(
        spark, [*make_numbered_records(payloads), make_record("{}", 0)]
    )
    landed_df = make_records_df(
        spark, [make_record(None, n) for n in (0, 0, 1, 1, 3, 9)]
    )
    findings_df = reconcile(records_df, landed_df)
    assert collect_sorted_values(
        findings_df, "sequence_number", "expected_rows", "landed_rows", "finding"
    ) == [
        (1, 3, 2, "lost"),
        (2, 1, 0, "lost"),
        (3, 0, 1, "surplus"),
        (9, 0, 1, "surplus"),
    ]

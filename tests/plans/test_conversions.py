"""Test the ingestion job against the reference parsers for every input/output format pair."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakesluice.plans import conversions
from lakesluice.schemas import FLAT_REQUEST_SCHEMA, PRODUCT_SCHEMA, REQUEST_SCHEMA
from tests import plain
from tests.support import (
    FakeStreamSource,
    assert_rows_equal,
    list_data_files,
    make_numbered_records,
    read_table_rows,
    collect_sorted_values,
)

_CONVERSION_CASES = [
    (
        conversions.stream_json_to_parquet,
        "request_stream",
        REQUEST_SCHEMA,
        ".snappy.parquet",
    ),
    (conversions.stream_json_to_json, "product_stream", PRODUCT_SCHEMA, ".json"),
    (conversions.stream_json_to_csv, "request_stream", FLAT_REQUEST_SCHEMA, ".csv"),
    (
        conversions.stream_csv_to_parquet,
        "request_csv_stream",
        FLAT_REQUEST_SCHEMA,
        ".snappy.parquet",
    ),
    (
        conversions.stream_csv_to_json,
        "request_csv_stream",
        FLAT_REQUEST_SCHEMA,
        ".json",
    ),
    (conversions.stream_csv_to_csv, "request_csv_stream", FLAT_REQUEST_SCHEMA, ".csv"),
]


@pytest.mark.parametrize(("job", "stream", "schema", "suffix"), _CONVERSION_CASES)
def test_conversion_matches_reference_parser(
    spark, data_dir, out, job, stream, schema, suffix
):
    parse = plain.parse_csv if "csv" in stream else plain.parse_json
    expected = [
        plain.select_fields(row, *schema.names)
        for row in parse(read_table_rows(data_dir, stream), schema)
    ]
    if suffix == ".csv":
        expected = [
            {name: None if v == "" else v for name, v in row.items()}
            for row in expected
        ]

    result_df = job(spark, data_dir, out)

    assert_rows_equal(
        result_df,
        ({**row, "year": "2024", "month": "03", "day": "05"} for row in expected),
    )
    assert list_data_files(out)
    for name in list_data_files(out):
        assert name.startswith("year=2024/month=03/day=05/part-") and name.endswith(
            suffix
        )


@pytest.mark.parametrize("job", [case[0] for case in _CONVERSION_CASES[3:]])
def test_preserves_byte_order_mark_in_first_row(spark, tmp_path, job):
    FakeStreamSource(spark, tmp_path / "request_csv_stream.parquet").deliver(
        *make_numbered_records(["\ufeffa,b", "#c,d"])
    )
    assert collect_sorted_values(job(spark, str(tmp_path)), "authorization") == [
        "#c",
        "\ufeffa",
    ]


def test_run_configured_jobs(spark, tmp_path):
    base_settings = {
        "environment_name": "test",
        "stream_name": "request_stream",
        "region_name": "north",
        "reader_role": "",
        "record_sample": '{"a": ""}',
        "input_format": "JSON",
        "output_format": "PARQUET",
        "interval_minutes": None,
        "output_path": "shared",
        "fallback_path": None,
    }
    jobs = {
        "plain": ({}, "landed", 4),
        "one null column": ({"output_format": "CSV"}, "landed", 4),
        "as lines": ({"input_format": "CSV", "output_format": "JSON"}, "landed", 3),
        "../escape": (
            {"output_path": "/../../../away", "interval_minutes": "1"},
            "landed",
            4,
        ),
        "typed": ({"output_path": "env=prod/année [1]/" + "x" * 101}, "landed", 4),
        "impossible": ({"output_path": "a:b/" + "x" * 300}, "landed", 4),
        "spare": ({"output_path": "", "fallback_path": "spare"}, "landed", 4),
        "odd-names": (
            {"record_sample": '{"a.b": 1, "c `d`": "", "payload": 1}'},
            "landed",
            4,
        ),
        "twins": ({"record_sample": '{"a": 1, "A": [{"b": 1, "B": 1}]}'}, "landed", 4),
        "nameless": (
            {"record_sample": '{"": 1}', "output_format": "JSON"},
            "landed",
            4,
        ),
        "no-role": ({"reader_role": None}, "missing_setting", None),
        "retired": ({"stream_name": "job_settings"}, "unknown_stream", None),
    }
    settings = [
        {"app_name": name, **base_settings, **overrides}
        for name, (overrides, *_) in jobs.items()
    ]
    records = make_numbered_records(['{"a": "x"}', "[{}, {}]", "broken", "", None])
    pq.write_table(pa.Table.from_pylist(settings), tmp_path / "job_settings.parquet")
    FakeStreamSource(spark, tmp_path / "request_stream.parquet").deliver(*records)

    result_df = conversions.run_configured_jobs(
        spark, str(tmp_path), str(tmp_path / "root")
    )

    assert_rows_equal(
        result_df,
        (
            {"app_name": name, "status": status, "rows_written": row_count}
            for name, (_, status, row_count) in jobs.items()
        ),
    )
    successful_jobs = [
        name for name, (_, status, _) in jobs.items() if status == "landed"
    ]
    assert len(list((tmp_path / "root").iterdir())) == len(successful_jobs)
    assert (tmp_path / "root/spare/spare/_positions/spare/offsets/0").exists()
    assert list_data_files(
        str(tmp_path / "root/typed/env=prod/année [1]" / ("x" * 101))
    )
    assert len(list(tmp_path.iterdir())) == 3

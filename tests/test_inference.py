"""Tests for schema inference from sample records, sample files and entire streams."""

import json

import pytest

from lakesluice import JobRefused, schema_from_files, schema_from_sample
from lakesluice.operators.inference import describe_stream
from tests.support import make_numbered_records, make_records_df, collect_sorted_values

_VALUE_TYPES = {
    '""': "string",
    "null": "string",
    '"2024-01-01T00:00:00"': "string",
    "'single \"quoted\" \\' text'": "string",
    "true": "boolean",
    "-9223372036854775808": "bigint",
    "9223372036854775808": "decimal(19,0)",
    "1" * 38: "decimal(38,0)",
    "1" * 39: "double",
    "0.0": "double",
    "1e2": "double",
    "[]": "array<string>",
    "[null, 4]": "array<bigint>",
    "[7, 7.5]": "array<double>",
    '[1, ""]': "array<string>",
    "[1, true]": "array<string>",
    "[{}, 5]": "array<string>",
    "[[], [1]]": "array<array<bigint>>",
    "[1, 9223372036854775808]": "array<decimal(20,0)>",
    "[0.5, 9223372036854775808]": "array<double>",
    '[{"b": 1}, {"b": 2.5, "a": true}]': "array<struct<a:boolean,b:double>>",
    '{"z": 1, "é": 1, "_": 1, "Z": 1, "e": {}}': "struct<Z:bigint,_:bigint,z:bigint,é:bigint>",
    '{"a": 1, "a": ""}': "struct<a:string>",
}


@pytest.mark.parametrize(("value", "data_type"), _VALUE_TYPES.items())
def test_infers_type_from_sample_value(value, data_type):
    assert (
        schema_from_sample(f'{{"v": {value}}}')["v"].dataType.simpleString()
        == data_type
    )


@pytest.mark.parametrize(
    "sample",
    [
        None,
        " ",
        "17",
        "[]",
        "{}",
        "a,b",
        '{"a": 1',
        '{"a": 1,}',
        '{"a": NaN}',
        '[{"a": 1}, null]',
    ]
    + ['{"a": {"b": [{}]}}', "{'tags' : '['a', 'b']'}", "[" * 100_000],
    ids=lambda sample: repr(sample)[:30],
)
def test_rejects_invalid_sample(sample):
    with pytest.raises(JobRefused, match="bad_sample"):
        schema_from_sample(sample)


def test_stream_inference_matches_sample_inference(spark):
    payloads = [
        f'{{"v{index:02}": {value}}}' for index, value in enumerate(_VALUE_TYPES)
    ]
    fields_df = describe_stream(make_records_df(spark, make_numbered_records(payloads)))
    inferred_fields = collect_sorted_values(
        fields_df, "position", "data_type", "example"
    )

    assert [row[:2] for row in inferred_fields] == list(
        enumerate(_VALUE_TYPES.values(), 1)
    )
    for _, data_type, example in inferred_fields:
        assert (
            schema_from_sample(f'{{"v": {example}}}')["v"].dataType.simpleString()
            == data_type
        )


def test_stream_inference_merges_types_across_partitions(spark):
    common_payloads = [
        json.dumps({"n": n, "free": {f"k{n % 2}": ""}}) for n in range(500)
    ]
    rare_payloads = [
        '{"n": 0.5, "N": true}',
        '[{"free": {"K0": 1}}]',
        '{"cut": 1',
        '{"gone": {}}',
    ]
    records_df = make_records_df(
        spark, make_numbered_records([*common_payloads, *rare_payloads])
    ).repartition(7)
    assert collect_sorted_values(
        describe_stream(records_df), "position", "field_name", "data_type"
    ) == [
        (1, "N", "boolean"),
        (2, "free", "struct<K0:bigint,k0:string,k1:string>"),
        (3, "n", "double"),
    ]


def test_infers_schema_from_sample_files(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"b": 1}\n{"a": [""], "b": 0.5}\n')
    (tmp_path / "indented.json").write_text('{\n  "a": [""],\n  "b": 0.5\n}')
    expected = schema_from_sample('{"a": [""], "b": 0.5}')

    assert schema_from_files(spark, str(tmp_path / "lines.json")) == expected
    assert (
        schema_from_files(spark, str(tmp_path / "indented.json"), multi_line=True)
        == expected
    )
    assert schema_from_files(spark, str(tmp_path / "indented.json")) == expected
    (tmp_path / "cut off.json").write_text('{"a": 1}\n{"b": ')
    (tmp_path / "unfinished.json").write_text('{\n"a": 1')
    for invalid_file in ("cut off.json", "unfinished.json", "absent.json"):
        with pytest.raises(JobRefused, match="bad_sample"):
            schema_from_files(spark, str(tmp_path / invalid_file))

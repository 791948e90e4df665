"""Tests for reading and unioning streaming sources."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from lakesluice import Conversion, JobRefused, read_capture, read_kinesis, read_stream
from lakesluice.sources.kinesis import CONNECTOR, build_kinesis_options
from lakesluice.sources.streams import union_streams
from lakesluice.streaming.redeliveries import land_without_redeliveries
from tests.support import (
    make_numbered_records,
    make_record,
    make_records_df,
    collect_rows,
    collect_sorted_values,
)


def test_read_stream_supports_custom_source_and_payload_column(spark, tmp_path, out):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "log.txt").write_text('{"n": 1}\n{"n": 2}\n')
    records_df = read_stream(
        spark, "text", {"path": str(tmp_path / "lines")}, payload_column="value"
    )
    assert collect_sorted_values(
        Conversion.from_sample('{"n": 0}').stream(records_df, out).drain(), "n"
    ) == [1, 2]


def test_read_capture_of_single_file_ignores_sibling_files(spark, inbox, out):
    inbox.deliver(make_record('{"n": 1}'))
    inbox.deliver(make_record('{"n": 2}'))
    records_df = read_capture(spark, str(min(inbox.folder.iterdir())))
    assert collect_sorted_values(
        Conversion.from_sample('{"n": 0}').stream(records_df, out).drain(), "n"
    ) == [1]


def test_union_preserves_duplicates_and_adds_stream_name(spark):
    records_df = make_records_df(spark, make_numbered_records(["a"]) * 2)
    union_df = union_streams(
        {"one": records_df, "two": records_df.select(*reversed(records_df.columns))}
    )
    assert (
        collect_sorted_values(union_df, "stream_name", "payload")
        == [("one", b"a")] * 2 + [("two", b"a")] * 2
    )


def test_sts_options_are_omitted_without_role():
    assert not [
        key for key in build_kinesis_options("logs", "eu-west-1") if "sts" in key
    ]


def test_read_kinesis_fails_when_connector_is_missing(spark):
    with pytest.raises(JobRefused, match="no_connector"):
        read_kinesis(spark.newSession(), "logs", "eu-west-1")


def test_kinesis_options_are_passed_to_connector(spark, out):
    """A stub connector emits its options as two identical records; no AWS calls are made."""
    connector_name = CONNECTOR

    class EchoReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.row = (
                json.dumps(dict(options)).encode(),
                "logs",
                "key",
                "4959" * 14,
                None,
            )

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter([] if start["read"] else [self.row] * 2), {"read": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.row] * 2)

    class EchoSource(DataSource):
        @classmethod
        def name(cls):
            return connector_name

        def schema(self):
            return """data binary, streamName string, partitionKey string, sequenceNumber string,
                approximateArrivalTimestamp timestamp"""

        def simpleStreamReader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(EchoSource)
    # The role is a dummy value.
    expected_options = {
        "kinesis.streamname": "logs",
        "kinesis.region": "eu-west-1",
        "kinesis.endpointurl": "https://kinesis.eu-west-1.amazonaws.com",
        "kinesis.startingposition": "TRIM_HORIZON",
        "kinesis.stsrolearn": "role/reader",
    }
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` string" for name in expected_options)
    )
    records_df = read_kinesis(spark, "logs", "eu-west-1", "role/reader")

    landed_df = (
        Conversion(schema, keep=["partition_key"]).stream(records_df, out).drain()
    )

    assert (
        collect_rows(landed_df.drop("year", "month", "day"))
        == [{"partition_key": "key", **expected_options}] * 2
    )

    dedup_job = land_without_redeliveries(
        records_df, Conversion(schema), f"{out}-once", ["sequence_number"]
    )
    assert dedup_job.drain().count() == 1
    replay_job = replace(dedup_job, position=f"{dedup_job.position}-anew")
    assert replay_job.drain().count() == 1

"""Tests for job settings: validation rules, validation order and values passed to the source."""

import logging
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from lakesluice import JobRefused
from lakesluice.__main__ import main
from lakesluice.settings import CONF_KEYS, JobSettings
from tests.support import list_data_files

# The role and region are dummy values.
VALID_SETTINGS = JobSettings(
    app_name="job",
    environment_name="test",
    stream_name="request_stream",
    region_name="north",
    reader_role="role/reader",
    record_sample='{"skuid": 0}',
    input_format="JSON",
    output_format="PARQUET",
    output_path="unused",
)

_INVALID_SETTINGS_CASES = [
    ({"reader_role": None}, "missing_setting"),
    ({"environment_name": ""}, "missing_setting"),
    ({"stream_name": None}, "missing_setting"),
    ({"region_name": "", "input_format": "XML"}, "missing_setting"),
    ({"record_sample": ""}, "missing_setting"),
    ({"output_format": None}, "missing_setting"),
    ({"output_path": "", "fallback_path": None}, "missing_setting"),
    ({"input_format": "PARQUET"}, "bad_format"),
    ({"input_format": "json"}, "bad_format"),
    ({"output_format": "AVRO", "interval_minutes": "0"}, "bad_format"),
    *(
        ({"interval_minutes": interval, "record_sample": "{}"}, "bad_interval")
        for interval in (
            "",
            "0",
            "-1",
            "+5",
            " 5",
            "5\n",
            "2.5",
            "five",
            "٥",
            "2147483648",
        )
    ),
    ({"record_sample": "{}"}, "bad_sample"),
    ({"record_sample": " "}, "bad_sample"),
    ({"date_folders": "y,m"}, "bad_folders"),
    ({"date_folders": "y,Y,../d"}, "bad_folders"),
    ({"record_sample": '{"Day": [1]}', "output_format": "CSV"}, "partition_clash"),
    ({"record_sample": '{"a": [1]}', "output_format": "CSV"}, "nested_csv"),
    ({"record_sample": '{"a": {"b": 1}}', "input_format": "CSV"}, "nested_csv"),
]


@pytest.mark.parametrize(("changes", "reason"), _INVALID_SETTINGS_CASES)
def test_raises_first_validation_error_before_opening_stream(changes, reason):
    with pytest.raises(JobRefused) as exc_info:
        replace(VALID_SETTINGS, **changes).build(spark=None, open_stream=pytest.fail)
    assert exc_info.value.reason == reason


@pytest.mark.parametrize(
    ("typed", "minutes"), [(None, 5), ("007", 7), ("2147483647", 2**31 - 1)]
)
def test_valid_settings_are_passed_to_source_and_job(
    spark, inbox, out, caplog, typed, minutes
):
    open_stream_calls = []

    def open_stream(_spark, *source_args):
        open_stream_calls.append(source_args)
        return inbox.stream()

    settings = replace(
        VALID_SETTINGS, interval_minutes=typed, output_path=None, fallback_path=out
    )
    with caplog.at_level(logging.INFO, "lakesluice"):
        job = settings.build(spark, open_stream)

    assert open_stream_calls == [("request_stream", "north", "role/reader")]
    assert job.interval == timedelta(minutes=minutes)
    assert job.position == f"{out}/_positions/job"
    assert "role/reader" in caplog.text and "struct<skuid:bigint>" in caplog.text
    assert not Path(out).exists()


@pytest.fixture
def launch_settings(spark, out):
    settings = replace(VALID_SETTINGS, output_path=out)
    for name, key in CONF_KEYS.items():
        if getattr(settings, name) is not None:
            spark.conf.set(key, getattr(settings, name))
    spark._jvm.System.setProperty("environment", "test")
    yield
    spark._jvm.System.clearProperty("environment")
    for key in CONF_KEYS.values():
        spark.conf.unset(key)


@pytest.mark.usefixtures("launch_settings")
def test_cli_reads_settings_from_spark_conf(spark, handmade_dir, out):
    args = ["--captured", handmade_dir, "--drain"]
    assert main(args, spark) == 0
    assert list_data_files(out)

    spark.conf.set(CONF_KEYS["stream_name"], "retired_stream")
    assert main(args, spark) == 2


@pytest.mark.usefixtures("launch_settings")
def test_cli_appends_to_existing_dataset_and_rejects_mixed_layouts(
    spark, handmade_dir, out
):
    existing_df = spark.sql(
        "SELECT -7L AS skuid, '2024' AS year, '02' AS month, '26' AS day"
    )
    existing_df.write.partitionBy("year", "month", "day").parquet(out)
    args = ["--captured", handmade_dir, "--drain"]
    assert (
        main([*args, "--batch-folders"], spark)
        == main([*args, "--commit-log"], spark)
        == 2
    )
    assert main(args, spark) == 0
    landed_df = spark.read.parquet(out)
    assert landed_df.count() > landed_df.filter("skuid = -7").count() == 1


@pytest.mark.usefixtures("launch_settings")
def test_record_sample_accepts_file_path(spark, inbox, tmp_path):
    (tmp_path / "sample.json").write_text('{\n  "title": ""\n}\n')
    spark.conf.set(CONF_KEYS["record_sample"], str(tmp_path / "sample.json"))
    job = JobSettings.from_session(spark).build(spark, lambda *_: inbox.stream())
    assert job.read().columns == ["title", "year", "month", "day"]

    spark.conf.set(CONF_KEYS["record_sample"], "title: neither JSON nor a path")
    with pytest.raises(JobRefused, match="bad_sample"):
        JobSettings.from_session(spark).build(spark, pytest.fail)

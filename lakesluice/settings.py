"""User-supplied settings for a landing job, validated before the job starts."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakesluice.errors import JobRefused
from lakesluice.formats import INPUT_FORMATS, OUTPUT_FORMATS, validate_format
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS
from lakesluice.operators.inference import schema_from_files, schema_from_sample
from lakesluice.streaming.job import DEFAULT_INTERVAL, StreamJob
from lakesluice.streaming.landing import Conversion

logger = logging.getLogger(__name__)

# Opens a stream, given the session, stream name, region and IAM role (empty for none).
StreamOpener = Callable[[SparkSession, str, str, str], DataFrame]

# The keys under which launch scripts pass each setting: with --conf, or as a -D JVM property.
CONF_KEYS = {
    "stream_name": "spark.kinesis.stream.name",
    "reader_role": "spark.kinesis.assume.role.arn",
    "region_name": "spark.aws.region",
    "record_sample": "spark.input.record.sample",
    "input_format": "spark.input.record.format",
    "output_format": "spark.output.record.format",
    "interval_minutes": "spark.batch.interval.time.in.minutes",
    "output_path": "spark.output.path",
    "date_folders": "spark.output.date.folders",
}
JVM_PROPERTIES = {
    "app_name": "appname",
    "environment_name": "environment",
    "fallback_path": "outputpath",
}

_MAX_INTERVAL_MINUTES = 2**31 - 1


@dataclass(frozen=True)
class JobSettings:
    """Raw string settings for a job. Values may be missing until :meth:`build` validates them.

    Attributes:
        app_name: Identifies the job and its checkpoint.
        environment_name: The deployment environment, used for logging.
        stream_name: The stream to read.
        region_name: The stream's AWS region.
        reader_role: IAM role to assume in the stream's account. Required; empty means no role.
        record_sample: An inline JSON record to infer the schema from.
        sample_path: JSON files to infer the schema from if there is no inline sample.
        input_format: JSON or CSV.
        output_format: PARQUET, JSON or CSV.
        interval_minutes: The trigger interval in minutes. Defaults to 5.
        output_path: The dataset's root directory.
        fallback_path: Used when ``output_path`` is not set.
        date_folders: Three comma-separated date partition column names, for records that already
            have a year, month or day field.
    """

    app_name: str
    environment_name: str | None = None
    stream_name: str | None = None
    region_name: str | None = None
    reader_role: str | None = None
    record_sample: str | None = None
    sample_path: str | None = None
    input_format: str | None = None
    output_format: str | None = None
    interval_minutes: str | None = None
    output_path: str | None = None
    fallback_path: str | None = None
    date_folders: str | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> JobSettings:
        """Load the settings passed to ``spark-submit``, treating a non-JSON sample as a path."""
        values = {name: spark.conf.get(key, None) for name, key in CONF_KEYS.items()}
        system = spark._jvm.java.lang.System
        values |= {
            name: system.getProperty(key) for name, key in JVM_PROPERTIES.items()
        }
        values["app_name"] = values["app_name"] or spark.sparkContext.appName
        if not (values["record_sample"] or "").lstrip().startswith(("{", "[")):
            values["sample_path"] = values.pop("record_sample")
        return cls(**values)

    @property
    def path(self) -> str | None:
        return self.output_path or self.fallback_path

    def build(
        self, spark: SparkSession, open_stream: StreamOpener, **sink_options: bool
    ) -> StreamJob:
        """Build the job, raising :class:`JobRefused` on the first validation failure.

        ``sink_options`` can enable ``batch_folders`` or ``commit_log``.
        """
        self._require_complete()
        validate_format(self.input_format, INPUT_FORMATS)
        validate_format(self.output_format, OUTPUT_FORMATS)
        interval = self._interval()
        if self.record_sample:
            schema = schema_from_sample(self.record_sample)
        else:
            schema = schema_from_files(spark, self.sample_path)
        conversion = Conversion(
            schema, self.input_format, self.output_format, folders=self._folders()
        )
        df = open_stream(spark, self.stream_name, self.region_name, self.reader_role)
        logger.info(
            "%s: every %s to %s as %s", self, interval, self.path, schema.simpleString()
        )
        return conversion.stream(
            df, self.path, name=self.app_name, interval=interval, **sink_options
        )

    def _require_complete(self) -> None:
        required = {
            "environment_name": self.environment_name,
            "stream_name": self.stream_name,
            "region_name": self.region_name,
            "reader_role": self.reader_role is not None,
            "record_sample": self.record_sample or self.sample_path,
            "input_format": self.input_format,
            "output_format": self.output_format,
            "output_path": self.path,
        }
        missing = [name for name, value in required.items() if not value]
        if missing:
            raise JobRefused("missing_setting", ", ".join(missing))

    def _interval(self) -> timedelta:
        if self.interval_minutes is None:
            return DEFAULT_INTERVAL
        match = re.fullmatch(r"0*([1-9][0-9]{0,9})", self.interval_minutes)
        if not match or int(match[1]) > _MAX_INTERVAL_MINUTES:
            raise JobRefused(
                "bad_interval", f"{self.interval_minutes!r} is no count of minutes"
            )
        return timedelta(minutes=int(match[1]))

    def _folders(self) -> tuple[str, ...]:
        if not self.date_folders:
            return DATE_PARTITION_COLUMNS
        names = tuple(name.strip() for name in self.date_folders.split(","))
        valid_names = {
            name.lower() for name in names if re.fullmatch(r"[A-Za-z]\w*", name)
        }
        if not len(names) == len(valid_names) == len(DATE_PARTITION_COLUMNS):
            raise JobRefused(
                "bad_folders", f"{self.date_folders!r} is not three different names"
            )
        return names

"""Timestamp parsing and UTC date parts. All results are independent of the session time zone."""

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class TimestampFormat:
    """A named timestamp format.

    ``pattern`` is a Spark datetime pattern; text without a time zone is treated as UTC. ``shape``
    is an optional case-insensitive regex that the entire text must match. It restricts what the
    pattern accepts and avoids expensive parse failures on text in other formats.
    """

    name: str
    pattern: str
    shape: str | None = None

    def parse(self, text: Column) -> Column:
        """Parse ``text`` as a timestamp, returning null for other formats and invalid dates."""
        pattern_letters = re.sub(r"'[^']*'", "", self.pattern)
        if re.search("[VzOXxZ]", pattern_letters):
            timestamp = F.try_to_timestamp(text, F.lit(self.pattern))
        else:
            timestamp = F.try_to_timestamp(
                F.concat(text, F.lit(" Z")), F.lit(self.pattern + " X")
            )
        return (
            F.when(text.rlike(rf"(?i)\A(?:{self.shape})\z"), timestamp)
            if self.shape
            else timestamp
        )


ISO_FORMAT = TimestampFormat(
    "iso",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)",
)
PLAIN_FORMAT = TimestampFormat(
    "plain", "yyyy-MM-dd HH:mm:ss", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
)
WEB_LOG_FORMAT = TimestampFormat(
    "web", "dd/MMM/yyyy:HH:mm:ss Z", r"\d\d/[a-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}"
)

_ISO_8601_PATTERN = (
    r"(?i)\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_event_time(text: Column) -> Column:
    """Parse a request's event time (ISO format, whole seconds, with a zone), or return null."""
    return ISO_FORMAT.parse(text)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text with a time zone, truncating fractional seconds to microseconds."""
    return F.when(
        text.rlike(_ISO_8601_PATTERN),
        F.translate(text, "tz,", "TZ.").try_cast("timestamp"),
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_offset(timestamp: Column, period: timedelta) -> Column:
    """Return the microseconds since the start of the timestamp's epoch-aligned period."""
    return F.pmod(F.unix_micros(timestamp), F.lit(to_micros(period)))


def period_start(timestamp: Column, period: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) - period_offset(timestamp, period)
    )


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    """Add exactly ``duration``. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    return F.floor(period_offset(timestamp, DAY) / to_micros(HOUR)).cast("int")


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad the number with zeros to ``width`` digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.when(
        number.between(0, 10**width - 1), F.lpad(digits, width, "0")
    ).otherwise(digits)


def date_parts(date: Column) -> list[Column]:
    """Return the year, month and day as zero-padded strings for partition directory names."""
    return [
        zero_pad(F.year(date), 4),
        zero_pad(F.month(date), 2),
        zero_pad(F.day(date), 2),
    ]


def hour_parts(timestamp: Column) -> list[Column]:
    """Return the zero-padded UTC year, month, day and hour (00 to 23) of a timestamp."""
    return [*date_parts(utc_date(timestamp)), zero_pad(utc_hour(timestamp), 2)]


def date_from_parts(year: str, month: str, day: str) -> Column:
    """Build a date from the named year, month and day string columns."""
    return F.make_date(*(F.col(part).cast("int") for part in (year, month, day)))

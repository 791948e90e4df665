"""Decode binary payloads to text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

_WHITE_SPACE = " \t\r\n"


def is_utf8(charset: str) -> bool:
    return charset.upper().replace("-", "") == "UTF8"


def decode(payload: Column, charset: str = UTF_8) -> Column:
    """Decode the payload. In UTF-8, each maximal invalid byte sequence becomes one U+FFFD.

    Other charsets need ``spark.sql.legacy.codingErrorAction`` for this replacement; the operators
    in :mod:`lakesluice.operators.records` enable it. ISO-8859-1 has no invalid bytes.
    """
    if is_utf8(charset):
        return F.make_valid_utf8(payload.cast("string"))
    return F.decode(payload, charset)


def decode_for_json(payload: Column, charset: str = UTF_8) -> Column:
    """Decode a payload for Spark's JSON parser. Parses the same as :func:`decode`, but is faster.

    The parser replaces invalid UTF-8 itself, so most payloads can skip validation.
    Its handling differs only for encoded surrogates, which all start with the byte 0xED.
    """
    if not is_utf8(charset):
        return decode(payload, charset)
    raw_text = payload.cast("string")
    may_contain_surrogate = raw_text.contains(F.lit(b"\xed").cast("string"))
    return F.when(may_contain_surrogate, decode(payload)).otherwise(raw_text)


def is_valid_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


def byte_count(payload: Column) -> Column:
    """Return the payload length as a bigint, or 0 for null."""
    return F.coalesce(F.length(payload), F.lit(0)).cast("bigint")


def skip_white_space(text: Column) -> Column:
    return F.ltrim(text, F.lit(_WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty, or only spaces, tabs and line breaks."""
    return F.coalesce(skip_white_space(text), F.lit("")) == ""

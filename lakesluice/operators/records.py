"""Parse raw payloads into typed rows, in batch or streaming, without shuffles or Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from lakesluice.errors import JobRefused
from lakesluice.formats import (
    CSV,
    INPUT_FORMATS,
    JSON,
    validate_flat_schema,
    validate_format,
)
from lakesluice.functions.columns import (
    cache_per_context,
    with_column_no_pushdown,
    quote_identifier,
)
from lakesluice.functions.csv_text import (
    split_csv_line,
    detect_csv_error,
    parse_csv_fields,
)
from lakesluice.functions.json_text import (
    Options,
    extract_json_objects,
    json_row_count,
    build_json_rows,
    parse_json_object,
)
from lakesluice.functions.text import (
    UTF_8,
    decode,
    decode_for_json,
    is_blank,
    is_utf8,
    is_valid_utf8,
)
from lakesluice.session import with_session_setting


def with_text(records_df: DataFrame, charset: str = UTF_8) -> DataFrame:
    """Decode the payload once into a ``text`` column that downstream expressions can reuse.

    Bytes that are invalid in ``charset`` are replaced with U+FFFD.
    """
    if not is_utf8(charset):
        records_df = with_session_setting(
            records_df, "spark.sql.legacy.codingErrorAction", "true"
        )
    return records_df.withColumn("text", decode(F.col("payload"), charset))


def with_text_details(records_df: DataFrame, charset: str = UTF_8) -> DataFrame:
    """Add each payload's ``text``, ``byte_count``, ``char_count`` and ``valid_utf8``."""
    payload = F.col("payload")
    return with_text(records_df, charset).withColumns(
        {
            "byte_count": F.length(payload),
            "char_count": F.length("text"),
            "valid_utf8": is_valid_utf8(payload),
        }
    )


def parse_records(
    records_df: DataFrame,
    schema: StructType,
    input_format: str = JSON,
    *,
    keep: Sequence[str] = (),
    charset: str = UTF_8,
    json_options: Options = None,
) -> DataFrame:
    """Parse ``payload`` and return the ``keep`` columns followed by the fields of ``schema``.

    The schema also acts as a projection: extra fields are dropped and missing fields are null.
    Null or blank payloads produce no rows. Malformed ones produce null fields and never fail the job.
    If two field names differ only in case, the result uses a case-sensitive session.

    ``keep`` lists passthrough columns of ``records_df`` and may include these metadata columns:

    - ``element_index``: the zero-based index of the row within its payload;
    - ``fault``: the row's parse error, or null;
    - ``record_fault``: a parse error from any row of the same payload, or null.
    """
    validate_format(input_format, INPUT_FORMATS)
    validate_no_column_conflicts(schema, keep, "column_clash")
    if _has_case_insensitive_duplicates(schema):
        records_df = with_session_setting(records_df, "spark.sql.caseSensitive", "true")
    decoded_df = with_text(records_df, charset)
    if input_format == CSV:
        return _parse_csv(decoded_df, schema, keep)
    return _parse_json(decoded_df, schema, keep, charset, json_options)


def with_row_count(records_df: DataFrame, input_format: str = JSON) -> DataFrame:
    """Add ``row_count``, the number of rows each payload parses to, without converting any fields."""
    validate_format(input_format, INPUT_FORMATS)
    text = F.col("payload").cast("string")
    row_count = (
        json_row_count(text) if input_format == JSON else (~is_blank(text)).cast("int")
    )
    return records_df.withColumn("row_count", row_count)


def explode_objects(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode payloads into one ``object_text`` row per JSON object, without applying a schema."""
    objects = F.explode(extract_json_objects(F.col("text")))
    return with_text(records_df).select(*keep, objects.alias("object_text"))


def message_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the record's partition key and payload."""

    def sha256(value: Column | str) -> Column:
        return F.unhex(F.sha2(value, 256))

    # Hash the key to a fixed length first so the boundary between key and payload is unambiguous.
    parts = (
        F.coalesce(part, F.lit(b"")) for part in (sha256("partition_key"), "payload")
    )
    return sha256(F.concat(*parts))


def validate_no_column_conflicts(
    schema: StructType, new_cols: Sequence[str], reason: str
) -> None:
    """Raise ``JobRefused`` if a new column would overwrite a schema field (case-insensitive)."""
    lower_names = {name.lower() for name in new_cols}
    conflicts = [name for name in schema.names if name.lower() in lower_names]
    if conflicts:
        raise JobRefused(
            reason, f"the fields {conflicts} clash with the columns {list(new_cols)}"
        )


def _has_case_insensitive_duplicates(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _has_case_insensitive_duplicates(data_type.elementType)
    if not isinstance(data_type, StructType):
        return False
    has_duplicates = len({name.lower() for name in data_type.names}) < len(data_type)
    return has_duplicates or any(
        _has_case_insensitive_duplicates(field.dataType) for field in data_type
    )


def _parse_json(
    decoded_df: DataFrame,
    schema: StructType,
    keep: Sequence[str],
    charset: str,
    options: Options,
) -> DataFrame:
    parse_result, rows = _build_json_expressions(
        schema, charset, frozenset((options or {}).items())
    )
    parsed_df = decoded_df.withColumn("_reading", parse_result)
    if "record_fault" in keep:
        parsed_df = with_column_no_pushdown(parsed_df, "_rows", rows)
        parsed_df = parsed_df.withColumn("record_fault", F.array_max("_rows.fault"))
        rows = F.col("_rows")
    exploded_df = parsed_df.select(
        "*", F.posexplode(rows).alias("element_index", "_row")
    )
    keep_exprs = (
        "_row.fault" if name == "fault" else quote_identifier(name) for name in keep
    )
    return exploded_df.selectExpr(
        *keep_exprs, *(f"_row.fields.{quote_identifier(name)}" for name in schema.names)
    )


@cache_per_context
def _build_json_expressions(
    schema: StructType, charset: str, options: frozenset
) -> tuple[Column, ...]:
    parse_result = parse_json_object(
        decode_for_json(F.col("payload"), charset), schema, dict(options)
    )
    return parse_result, build_json_rows(F.col("_reading"), schema, dict(options))


def _parse_csv(
    decoded_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    validate_flat_schema(schema)
    line, *fields = _build_csv_expressions(schema)
    lines_df = decoded_df.select(
        "*", F.posexplode(line).alias("element_index", "_cells")
    )
    if "fault" in keep or "record_fault" in keep:
        parse_error = detect_csv_error(F.col("_cells"), schema)
        lines_df = lines_df.withColumns(
            {"fault": parse_error, "record_fault": parse_error}
        )
    return lines_df.select(*map(quote_identifier, keep), *fields)


@cache_per_context
def _build_csv_expressions(schema: StructType) -> tuple[Column, ...]:
    text = F.col("text")
    return F.when(~is_blank(text), F.array(split_csv_line(text))), *parse_csv_fields(
        F.col("_cells"), schema
    )

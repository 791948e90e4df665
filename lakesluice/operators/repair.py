"""Recover records that strict parsing drops or corrupts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lakesluice.functions.columns import all_of
from lakesluice.functions.json_text import (
    extract_json_objects,
    build_json_row,
    build_json_rows,
    json_type,
    parse_json_object,
    starts_with_object,
    extract_value_shapes,
    extract_raw_values,
)
from lakesluice.functions.text import LATIN_1, decode, is_blank, is_valid_utf8
from lakesluice.operators.records import with_text

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def recover_rows(
    records_df: DataFrame,
    schema: StructType,
    id_cols: Sequence[str],
    lenient_fields: Collection[str],
) -> DataFrame:
    """Parse JSON payloads leniently and return the rows that strict parsing drops or corrupts.

    Invalid UTF-8 is decoded as ISO-8859-1, a byte-order mark is stripped, and JSON Lines payloads
    produce one row per line. For ``lenient_fields``, strings of up to 18 digits are coerced to
    bigint, and a single string is wrapped in an array where an array of strings is expected.

    Each row is compared with its strict parse result map-side, so only recovered rows are shuffled
    to deduplicate records with the same ``id_cols``.
    """
    json_object = F.col("object")
    candidates_df = _find_repair_candidates(records_df, schema, id_cols)
    parsed_df = candidates_df.withColumn(
        "reading", parse_json_object(json_object, schema)
    ).withColumns(
        {
            "strict": build_json_row(F.col("reading"), schema)["fields"],
            "texts": extract_raw_values(json_object, list(lenient_fields)),
            "outlines": extract_value_shapes(json_object, list(lenient_fields)),
        }
    )
    values = {
        field.name: _coerce_field_value(field, field.name in lenient_fields)
        for field in schema
    }
    original_row = F.col("normal_row")
    is_unchanged = original_row.isNotNull() & all_of(
        value.eqNullSafe(original_row["fields"][name]) for name, value in values.items()
    )
    row = F.struct(*(value.alias(name) for name, value in values.items()))
    recovered_fields = F.inline(F.when(~is_unchanged, F.array(row)))
    return parsed_df.select(*id_cols, "element_index", recovered_fields).distinct()


def _find_repair_candidates(
    records_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Pair each ``object`` in the repaired payloads with the ``normal_row`` at the same index.

    Single-line UTF-8 payloads that parse without errors need no repair and are skipped.
    """
    payload, text = F.col("payload"), F.col("text")
    is_utf8 = is_valid_utf8(payload)
    is_candidate = (
        ~is_utf8 | text.contains("\n") | F.array_max("normal_rows.fault").isNotNull()
    )
    decoded_text = F.when(is_utf8, text).otherwise(decode(payload, LATIN_1))
    paired_rows = F.transform(
        _split_json_objects(F.col("mended")),
        lambda obj, index: F.struct(index, obj, F.get("normal_rows", index)),
    )
    return (
        with_text(records_df)
        .withColumn("reading", parse_json_object(text, schema))
        .withColumn("normal_rows", build_json_rows(F.col("reading"), schema))
        .withColumn(
            "mended",
            F.when(is_candidate, F.regexp_replace(decoded_text, _BYTE_ORDER_MARK, "")),
        )
        .select(
            *keep, F.inline(paired_rows).alias("element_index", "object", "normal_row")
        )
    )


def _split_json_objects(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: ~is_blank(line))
    return F.when(F.forall(lines, starts_with_object), lines).otherwise(
        extract_json_objects(text)
    )


def _coerce_field_value(field: StructField, is_lenient: bool) -> Column:
    strict_value = F.col("strict")[field.name]
    if not is_lenient:
        return strict_value
    text = F.when(
        json_type(F.col("outlines")[field.name]) == "string", F.col("texts")[field.name]
    )
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(strict_value, F.when(text.isNotNull(), F.array(text)))
    return F.coalesce(
        strict_value,
        F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast(field.dataType)),
    )

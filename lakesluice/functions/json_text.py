"""Extract objects, typed fields and shapes from JSON payloads.

Only the first JSON value in a payload is parsed; trailing text is ignored. An object yields one
record, and an array of objects yields one per element. Null, blank text and ``[]`` yield no
records. Anything else is *malformed*. Single quotes are accepted, keys are case-sensitive, and
duplicate keys resolve to their last value.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakesluice.functions.columns import any_of, bind_once
from lakesluice.functions.text import is_blank, skip_white_space

MALFORMED = "malformed"
MISTYPED = "mistyped"

# Extra options for Spark's JSON parser.
Options = Mapping[str, str] | None

# Spark copies an object's raw text into this field when any part of it fails to parse.
_CORRUPT_RECORD_COLUMN = "_lakesluice_rejected_text"
_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}

_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
# These patterns resume from the previous match and capture everything before, respectively, the
# next string value (not a key) and the next run of at most 18 digits outside a string.
_STRING_VALUE_PATTERN = (
    rf"""\G((?:[^"']++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}"""
)
_SHORT_DIGITS_PATTERN = rf"""\G((?:[^"'\d]++|{_STRING_PATTERN}|\d{{19,}}+)*+)\d++"""

# JSON types accepted by each Spark type. String columns accept any type, as compact JSON text.
_ACCEPTED_TYPES = (
    (IntegralType, ["integer"]),
    ((DoubleType, FloatType, DecimalType), ["integer", "number"]),
    (BooleanType, ["boolean"]),
    (ArrayType, ["array"]),
    ((StructType, MapType), ["object"]),
)


def starts_with_object(text: Column) -> Column:
    """Check whether the text starts with a complete JSON object, without converting any values."""
    valid_result = F.expr(
        f"named_struct('{_CORRUPT_RECORD_COLUMN}', CAST(NULL AS STRING))"
    )
    return parse_json_object(text, StructType()).eqNullSafe(valid_result)


def extract_json_objects(text: Column) -> Column:
    """Return the text of each object in a payload, or null if the payload is blank or malformed."""
    return F.when(starts_with_object(text), F.array(text)).otherwise(
        _array_elements(text)
    )


def is_malformed(text: Column) -> Column:
    return ~(starts_with_object(text) | is_blank(text) | _is_array_of_objects(text))


def json_row_count(text: Column) -> Column:
    """Count the rows that :func:`build_json_rows` would return. Only arrays need to be parsed."""
    element_count = F.when(_is_array_of_objects(text), F.json_array_length(text))
    return F.when(is_blank(text), 0).otherwise(F.coalesce(element_count, F.lit(1)))


def parse_json_object(
    text: Column, schema: StructType, options: Options = None
) -> Column:
    """Parse the text as one object with a corrupt record column, for :func:`build_json_rows`."""
    parser_schema = StructType(
        [*schema, StructField(_corrupt_record_column_name(schema), StringType())]
    )
    return F.from_json(text, parser_schema, _build_parser_options(schema, options))


def build_json_rows(
    parsed: Column, schema: StructType, options: Options = None
) -> Column:
    """Convert a :func:`parse_json_object` result to an array of ``struct<fields, fault>`` rows.

    A malformed payload yields one row with null fields. A type mismatch nulls only the affected
    field and sets the row's ``fault`` to ``mistyped``. A blank payload yields null.

    Valid objects are parsed only once. Only records that Spark flagged as corrupt are reparsed.
    """
    corrupt_text = parsed[_corrupt_record_column_name(schema)]
    elements = F.transform(
        _array_elements(corrupt_text),
        lambda element: parse_json_object(element, schema, options),
    )
    if any(isinstance(leaf, DecimalType) for leaf in _leaf_types(schema)):
        elements = _restore_decimal_precision(elements, corrupt_text, schema, options)
    parsed_records = F.coalesce(elements, F.array(parsed))
    reparsed_rows = F.transform(
        parsed_records, lambda record: build_json_row(record, schema)
    )
    valid_rows = F.array(_build_row_struct(parsed, F.lit(None)))
    return F.when(corrupt_text.isNotNull(), reparsed_rows).when(
        parsed.isNotNull(), valid_rows
    )


def build_json_row(parsed: Column, schema: StructType) -> Column:
    """Convert the :func:`parse_json_object` result of a non-array to ``struct<fields, fault>``."""
    corrupt_text = parsed[_corrupt_record_column_name(schema)]
    return (
        F.when(corrupt_text.isNull(), _build_row_struct(parsed, F.lit(None)))
        .when(starts_with_object(corrupt_text), _resolve_mistyped_row(parsed, schema))
        .otherwise(_build_row_struct(F.lit(None), F.lit(MALFORMED)))
    )


def json_shape(object_text: Column) -> Column:
    """Return a valid object's shape: its text with keys and types intact and values normalised.

    Strings become empty and digit runs become 0, so a stream has few distinct shapes. Runs of 19
    or more digits are preserved because their magnitude determines their type.
    """
    return F.regexp_replace(
        _blank_string_values(object_text), _SHORT_DIGITS_PATTERN, r"$1\0"
    )


def parse_shape_fields(object_shape: Column) -> Column:
    """Return the top-level fields of a shape as an array of ``struct<key, value>``."""
    parsed = F.from_json(object_shape, MapType(StringType(), StringType()), _OPTIONS)
    return deduplicate_map_entries(F.map_entries(parsed))


def deduplicate_map_entries(entries: Column) -> Column:
    """Sort map entries by key and keep each key's last value, as Spark retains duplicate keys."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def is_last_for_key(entry: Column, index: Column) -> Column:
            return ~entry["key"].eqNullSafe(F.get(sorted_entries, index + 1)["key"])

        return F.transform(
            F.filter(sorted_entries, is_last_for_key),
            lambda entry: entry.dropFields("at"),
        )

    def add_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("at"), entry["value"].alias("value")
        )

    return bind_once(F.sort_array(F.transform(entries, add_index)), keep_last_per_key)


def extract_raw_values(object_text: Column, field_names: list[str]) -> Column:
    """Extract the given fields into a struct of strings, regardless of their JSON types."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )
    return F.from_json(object_text, string_schema, _build_parser_options(string_schema))


def extract_value_shapes(object_text: Column, field_names: list[str]) -> Column:
    """Extract a struct of the given fields' shapes from a valid object, for :func:`json_type`."""
    return extract_raw_values(_blank_string_values(object_text), field_names)


def json_type(value_shape: Column) -> Column:
    """Return the JSON type of a field's shape. Integers that overflow 64 bits are a ``number``."""
    return (
        F.when(value_shape.isNull(), "null")
        .when(value_shape == "", "string")
        .when(value_shape.startswith("{"), "object")
        .when(value_shape.startswith("["), "array")
        .when(value_shape.isin("true", "false"), "boolean")
        .when(value_shape.try_cast("bigint").isNotNull(), "integer")
        .otherwise("number")
    )


def is_compatible_type(type_name: Column, data_type: DataType) -> Column:
    """Check whether a column of ``data_type`` accepts values of the given JSON type."""
    for column_types, accepted_types in _ACCEPTED_TYPES:
        if isinstance(data_type, column_types):
            return type_name.isin("null", *accepted_types)
    return F.lit(True)


def _build_parser_options(
    schema: StructType, extra_options: Options = None
) -> dict[str, str]:
    return {
        **_OPTIONS,
        "columnNameOfCorruptRecord": _corrupt_record_column_name(schema),
        **(extra_options or {}),
    }


def _corrupt_record_column_name(schema: StructType) -> str:
    """Return a corrupt record column name that does not collide with any schema field."""
    name = _CORRUPT_RECORD_COLUMN
    while name in map(str.lower, schema.names):
        name += "_"
    return name


def _is_array_of_objects(text: Column) -> Column:
    elements = F.from_json(text, ArrayType(StructType()), _OPTIONS)
    all_objects = F.coalesce(
        F.forall(elements, lambda element: element.isNotNull()), F.lit(False)
    )
    return skip_white_space(text).startswith("[") & all_objects


def _array_elements(text: Column) -> Column:
    return F.when(
        _is_array_of_objects(text), F.from_json(text, "array<string>", _OPTIONS)
    )


def _restore_decimal_precision(
    elements: Column, text: Column, schema: StructType, options: Options
) -> Column:
    """Reparse the full text for exact decimals, as splitting an array converts them to doubles."""
    exact_rows = F.from_json(
        text, ArrayType(schema), _build_parser_options(schema, options)
    )
    return F.zip_with(
        elements,
        exact_rows,
        lambda element, row: row.withField(
            _corrupt_record_column_name(schema),
            element[_corrupt_record_column_name(schema)],
        ),
    )


def _resolve_mistyped_row(parsed: Column, schema: StructType) -> Column:
    """Resolve each field by its last value, as Spark may keep or flag any duplicate key's value."""
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    may_have_nested_mismatch = any(
        _has_non_string_nested_type(field.dataType) for field in non_string_fields
    )

    def resolve_row(shapes: Column) -> Column:
        values = {
            name: parsed[name]
            for name in (*schema.names, _corrupt_record_column_name(schema))
        }
        for field in non_string_fields:
            values[field.name] = _resolve_last_value(
                values[field.name], shapes[field.name], field.dataType
            )
        has_mismatch = any_of(
            shapes[f.name].isNotNull() & values[f.name].isNull()
            for f in non_string_fields
        )
        fields = F.struct(*(value.alias(name) for name, value in values.items()))
        return _build_row_struct(
            fields, F.when(has_mismatch | F.lit(may_have_nested_mismatch), MISTYPED)
        )

    return bind_once(
        extract_value_shapes(
            parsed[_corrupt_record_column_name(schema)],
            [field.name for field in non_string_fields],
        ),
        resolve_row,
    )


def _resolve_last_value(
    value: Column, last_shape: Column, data_type: DataType
) -> Column:
    """Recursively null out parsed values whose last occurrence has an incompatible type."""
    resolved = value
    if isinstance(data_type, StructType) and _has_non_string_nested_type(data_type):

        def resolve_fields(shapes: Column) -> Column:
            nested_fields = (
                _resolve_last_value(value[f.name], shapes[f.name], f.dataType).alias(
                    f.name
                )
                for f in data_type
            )
            return F.when(value.isNotNull(), F.struct(*nested_fields))

        resolved = bind_once(
            extract_raw_values(last_shape, data_type.names), resolve_fields
        )
    elif isinstance(data_type, ArrayType) and _has_non_string_nested_type(
        data_type.elementType
    ):
        element_shapes = F.from_json(last_shape, "array<string>", _OPTIONS)
        resolved = F.zip_with(
            value,
            element_shapes,
            lambda element, shape: _resolve_last_value(
                element, shape, data_type.elementType
            ),
        )
    return F.when(is_compatible_type(json_type(last_shape), data_type), resolved)


def _has_non_string_nested_type(data_type: DataType) -> bool:
    leaves = _leaf_types(data_type)
    return any(
        not isinstance(leaf, StringType) and leaf is not data_type for leaf in leaves
    )


def _build_row_struct(fields: Column, error_code: Column) -> Column:
    return F.struct(fields.alias("fields"), error_code.cast("string").alias("fault"))


def _blank_string_values(object_text: Column) -> Column:
    return F.regexp_replace(object_text, _STRING_VALUE_PATTERN, '$1""')


def _leaf_types(data_type: DataType) -> Iterator[DataType]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_types(field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _leaf_types(data_type.elementType)
    elif isinstance(data_type, MapType):
        yield from _leaf_types(data_type.valueType)
    else:
        yield data_type

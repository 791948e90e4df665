"""Infer a schema from a sample record.

JSON values are merged into a single *example*: a value with the same structure whose types are wide
enough for all of them. Merging is order-independent, so each task can reduce its own partition.
"""

import json
import re
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_BIGINT_RANGE = range(-(2**63), 2**63)
_BIGINT_AS_DECIMAL = 10**20 - 1
_MAX_DECIMAL_DIGITS = 38

_QUOTED_STRING_PATTERN = re.compile(r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'""")


def infer_sample_schema(sample: str | None) -> StructType | None:
    """Infer the schema of a JSON object or array of objects, with fields sorted by name.

    Return None for any other input, or if the sample contains only empty objects.
    """
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    try:
        value, _ = decoder.raw_decode(
            _QUOTED_STRING_PATTERN.sub(_to_double_quoted, sample or "").lstrip(
                " \t\r\n"
            )
        )
    except (ValueError, RecursionError):
        return None
    records = value if isinstance(value, list) else [value]
    if not records or not all(isinstance(record, dict) for record in records):
        return None
    return data_type(build_merged_example(records))


def build_merged_example(values: Iterable[Any]) -> Any:
    """Merge JSON values into a single example whose types cover all of them."""
    return reduce(_merge_examples, map(_to_example, values), None)


def data_type(example: Any) -> DataType | None:
    """Return the Spark type of an example, or None if it contains only empty objects."""
    if isinstance(example, dict):
        field_types = [(name, data_type(example[name])) for name in sorted(example)]
        fields = [
            StructField(name, field_type)
            for name, field_type in field_types
            if field_type is not None
        ]
        return StructType(fields) if fields else None
    if isinstance(example, list):
        element_type = data_type(example[0])
        return None if element_type is None else ArrayType(element_type)
    if isinstance(example, bool):
        return BooleanType()
    if isinstance(example, int):
        return DecimalType(len(str(example)), 0) if example else LongType()
    return DoubleType() if isinstance(example, float) else StringType()


def _to_example(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _to_example(field_value) for name, field_value in value.items()}
    if isinstance(value, list):
        return [build_merged_example(value)]
    if isinstance(value, int) and value not in _BIGINT_RANGE:
        digits = len(str(abs(value)))
        return 10**digits - 1 if digits <= _MAX_DECIMAL_DIGITS else 0.0
    return type(value)()


def _merge_examples(left: Any, right: Any) -> Any:
    if left is None or right is None:
        return right if left is None else left
    value_types = {type(left), type(right)}
    if value_types == {dict}:
        for name, field_value in right.items():
            left[name] = _merge_examples(left.get(name), field_value)
        return left
    if value_types == {list}:
        return [_merge_examples(left[0], right[0])]
    if value_types == {int} and left != right:
        return max(left or _BIGINT_AS_DECIMAL, right or _BIGINT_AS_DECIMAL)
    if value_types == {int, float}:
        return 0.0
    return left if len(value_types) == 1 else ""


def _to_double_quoted(string: re.Match) -> str:
    replacements = {"\\'": "'", '"': '\\"'}
    return (
        '"'
        + re.sub(
            r'\\.|"',
            lambda match: replacements.get(match[0], match[0]),
            string[0][1:-1],
        )
        + '"'
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")

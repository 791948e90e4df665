"""Pure-Python, record-at-a-time reference parsers used to verify Spark's results."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

WHITE_SPACE = " \t\r\n"

_JSON_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*(
        [{}\[\]:,] | "(?:[^"\\]|\\.)*" | '(?:[^'\\]|\\.)*' | true | false | null
        | -?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?
    )""",
    re.VERBOSE,
)


def decode_payload(payload: bytes | None) -> str:
    return (payload or b"").decode(errors="replace")


@cache
def parse_json_objects(text: str) -> list[dict] | None:
    """Return a payload's JSON objects, or None if malformed. Do not mutate the cached result."""
    if not text.strip(WHITE_SPACE):
        return []
    try:
        tokens = _tokenize(text)
        value = _parse_value(next(tokens), tokens)
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(obj, dict) for obj in objects) else None


def explode_json_objects(records: Iterable[dict]) -> list[tuple[dict, dict]]:
    """Return a ``(record, object)`` pair for each JSON object in the records' payloads."""
    return [
        (r, obj)
        for r in records
        for obj in parse_json_objects(decode_payload(r["payload"])) or []
    ]


def json_type(value) -> str:
    if type(value) is int:
        return "integer" if -(2**63) <= value < 2**63 else "number"
    type_names = {
        Decimal: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "null")


def decimals_to_floats(value):
    """Return a copy of a parsed JSON value with all Decimals converted to floats."""
    return json.loads(json.dumps(value, default=float))


def cast_value(value, data_type: DataType):
    """Cast a JSON value to the given Spark type. Raise TypeError if it is incompatible."""
    value_type = json_type(value)
    if value is None:
        return None
    if isinstance(data_type, StringType):
        compact_json = json.dumps(
            value, separators=(",", ":"), ensure_ascii=False, default=float
        )
        return value if value_type == "string" else compact_json
    if (type(data_type), value_type) in (
        (LongType, "integer"),
        (BooleanType, "boolean"),
    ):
        return value
    if isinstance(data_type, DoubleType) and value_type in ("integer", "number"):
        return float(value)
    if isinstance(data_type, DecimalType) and value_type in ("integer", "number"):
        rounded = Context(200, ROUND_HALF_UP).quantize(
            Decimal(value), Decimal(10) ** -data_type.scale
        )
        if len(rounded.as_tuple().digits) <= data_type.precision:
            return rounded
    if isinstance(data_type, ArrayType) and value_type == "array":
        return [cast_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, MapType) and value_type == "object":
        return {
            key: cast_value(item, data_type.valueType) for key, item in value.items()
        }
    if isinstance(data_type, StructType) and value_type == "object":
        return {
            field.name: _try_cast(value.get(field.name), field.dataType)
            for field in data_type
        }
    raise TypeError(value_type)


def parse_json(records: Iterable[dict], schema: StructType) -> list[dict]:
    """Parse JSON into rows with record columns, ``element_index``, ``fault`` and schema fields."""
    rows = []
    for record in records:
        objects = parse_json_objects(decode_payload(record["payload"]))
        if objects is None:
            nulls = dict.fromkeys(schema.names)
            rows.append({**record, "element_index": 0, "fault": "malformed", **nulls})
        for index, obj in enumerate(objects or []):
            fields = cast_value(obj, schema)
            cast_failed = any(
                obj.get(name) is not None and fields[name] is None for name in fields
            )
            parse_error = "mistyped" if cast_failed else None
            rows.append(
                {**record, "element_index": index, "fault": parse_error, **fields}
            )
    return rows


def split_csv_fields(text: str) -> list[str]:
    cells, in_quotes, prev_char = [""], False, ""
    for char in text:
        if char == '"':
            in_quotes = not in_quotes
            cells[-1] += '"' if in_quotes and prev_char == '"' else ""
        elif char == "\n" and not in_quotes:
            break
        elif char == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += char
        prev_char = char
    return cells


def parse_csv(records: Iterable[dict], schema: StructType) -> list[dict]:
    """Parse CSV into rows with record columns, ``fault`` and schema fields (string or bigint)."""
    rows = []
    for record in records:
        text = decode_payload(record["payload"])
        if not text.strip(WHITE_SPACE):
            continue
        cells = split_csv_fields(text)
        fields = dict.fromkeys(schema.names)
        parse_error = None
        for field, cell in zip(schema, cells):
            if cell and isinstance(field.dataType, StringType):
                fields[field.name] = cell
            elif (
                re.fullmatch(r"[+-]?[0-9]+", cell) and json_type(int(cell)) == "integer"
            ):
                fields[field.name] = int(cell)
            elif cell:
                parse_error = "mistyped"
        if len(cells) != len(schema):
            parse_error = (
                "too_few_fields" if len(cells) < len(schema) else "too_many_fields"
            )
        rows.append(
            {
                **record,
                "fault": "header" if cells == schema.names else parse_error,
                **fields,
            }
        )
    return rows


def is_utf8(payload: bytes) -> bool:
    return decode_payload(payload).encode() == payload


def parse_event_time(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)"
    if not re.fullmatch(pattern, text or "", re.ASCII | re.IGNORECASE):
        return None
    try:
        return datetime.fromisoformat(text.upper()).astimezone(UTC)
    except ValueError:
        return None


def date_folders(timestamp: datetime) -> dict:
    return {
        "year": f"{timestamp.year:04}",
        "month": f"{timestamp.month:02}",
        "day": f"{timestamp.day:02}",
    }


def ingest_date(row: dict) -> date:
    return date(
        int(row["ingest_year"]), int(row["ingest_month"]), int(row["ingest_day"])
    )


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _try_cast(value, data_type: DataType):
    try:
        return cast_value(value, data_type)
    except TypeError:
        return None


def _tokenize(text: str) -> Iterator[str]:
    position = 0
    while match := _JSON_TOKEN_PATTERN.match(text, position):
        position = match.end()
        yield match[1]
    raise ValueError(f"no token at {position}")


def _parse_value(token: str, tokens: Iterator[str]):
    if token == "[":
        return [
            _parse_value(first_token, tokens)
            for first_token in _iter_items(tokens, "]")
        ]
    if token == "{":
        return dict(
            _parse_entry(first_token, tokens)
            for first_token in _iter_items(tokens, "}")
        )
    if "'" in token:
        chars = re.findall(r"\\.|.", token[1:-1], re.DOTALL)
        token = (
            '"'
            + "".join({"\\'": "'", '"': '\\"'}.get(char, char) for char in chars)
            + '"'
        )
    return json.loads(token, parse_float=Decimal)


def _parse_entry(key_token: str, tokens: Iterator[str]) -> tuple:
    if key_token[0] not in "\"'" or next(tokens) != ":":
        raise ValueError("no name")
    return _parse_value(key_token, tokens), _parse_value(next(tokens), tokens)


def _iter_items(tokens: Iterator[str], closing_bracket: str) -> Iterator[str]:
    """Yield the first token of each array element or object entry until the closing bracket."""
    token = next(tokens)
    if token == closing_bracket:
        return
    yield token
    while (token := next(tokens)) == ",":
        yield next(tokens)
    if token != closing_bracket:
        raise ValueError("no comma")

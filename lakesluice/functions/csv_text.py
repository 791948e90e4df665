"""Parse headerless CSV payloads into typed fields.

A payload is one line, terminated by the first unquoted line feed. Fields may be enclosed in double
quotes, with embedded quotes escaped by doubling. Backslashes and whitespace are treated literally.

Lines are split with string functions because ``from_csv`` reads past the line feed and cannot
distinguish too few fields from too many.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from lakesluice.functions.columns import any_of

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
HEADER = "header"
MISTYPED = "mistyped"

# Match a comma, any quoted segments, then unquoted text. \G stops matching at the end of the line.
_CSV_CELL_PATTERN = r'\G,((?:"[^"]*+")*+[^,\n]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_csv_line(text: Column) -> Column:
    """Split a CSV line into an array of unquoted strings."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(_CSV_CELL_PATTERN), 1
    )
    plain_cells = F.split(F.substring_index(text, "\n", 1), ",")
    return F.when(
        text.contains('"'), F.transform(quoted_cells, _unquote_cell)
    ).otherwise(plain_cells)


def parse_csv_fields(cells: Column, schema: StructType) -> list[Column]:
    """Cast cells to the schema by position. Empty, missing and mistyped cells become null."""
    return [
        _cast_cell(F.get(cells, index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def detect_csv_error(cells: Column, schema: StructType) -> Column:
    """Return the code of the line's first validation error, or null if it is valid."""
    non_string_cells = [
        (F.get(cells, index), field.dataType)
        for index, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    return (
        F.when(F.size(cells) < len(schema), TOO_FEW_FIELDS)
        .when(F.size(cells) > len(schema), TOO_MANY_FIELDS)
        .when(cells == F.lit(schema.names), HEADER)
        .when(
            any_of(
                (cell != "") & _cast_cell(cell, data_type).isNull()
                for cell, data_type in non_string_cells
            ),
            MISTYPED,
        )
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, r'\A"|"\r?\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(cell != "", cell)
    if isinstance(data_type, IntegralType):
        cell = F.when(cell.rlike(_INTEGER_PATTERN), cell)
    return cell.try_cast(data_type)

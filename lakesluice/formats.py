"""Supported input and output formats, and their compatibility checks."""

from pyspark.sql.types import ArrayType, MapType, StructType

from lakesluice.errors import JobRefused

PARQUET = "PARQUET"
JSON = "JSON"
CSV = "CSV"

INPUT_FORMATS = (JSON, CSV)
OUTPUT_FORMATS = (PARQUET, JSON, CSV)


def validate_format(name: str, allowed: tuple[str, ...]) -> None:
    """Raise ``JobRefused`` unless the format name exactly matches one of ``allowed``."""
    if name not in allowed:
        raise JobRefused("bad_format", f"{name!r} is not one of {', '.join(allowed)}")


def validate_flat_schema(schema: StructType) -> None:
    """Raise ``JobRefused`` for array, map or struct fields, which CSV does not support."""
    nested_fields = [
        f.name
        for f in schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
    if nested_fields:
        raise JobRefused(
            "nested_csv", f"CSV cannot hold the nested fields {nested_fields}"
        )

"""Schema drift and payload shape reports.

Streams typically contain only a few payload shapes, so both reports aggregate by shape first and
inspect only the distinct shapes.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesluice.functions.columns import any_of
from lakesluice.functions.json_text import (
    is_compatible_type,
    extract_json_objects,
    json_type,
    json_shape,
    parse_shape_fields,
)
from lakesluice.operators.records import explode_objects, with_text
from lakesluice.schemas import RECORD_ID_COLUMNS


def detect_schema_drift(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the count, first and last arrival, and status per top-level field and JSON type.

    The status describes how ``schema`` handles the value: ``kept``, ``mistyped`` (set to null),
    ``dropped`` (unknown field) or ``wrong_case`` (dropped because of a case mismatch).
    """
    shapes_df = (
        explode_objects(records_df, keep=["arrival_ts"])
        .groupBy(json_shape(F.col("object_text")).alias("outline"))
        .agg(
            F.count("*").alias("objects"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )
    name = F.col("field_name")
    value_type = F.col("json_type")
    is_mistyped = any_of(
        (name == field.name) & ~is_compatible_type(value_type, field.dataType)
        for field in schema
    )
    ascii_case_insensitive_pattern = (
        rf"(?i)\A({'|'.join(map(re.escape, schema.names))})\z"
    )
    status = (
        F.when(is_mistyped, "mistyped")
        .when(name.isin(schema.names), "kept")
        .when(name.rlike(ascii_case_insensitive_pattern), "wrong_case")
        .otherwise("dropped")
    )
    return (
        shapes_df.select("*", F.inline(parse_shape_fields(F.col("outline"))))
        .groupBy(
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.sum("objects").alias("objects"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("status", status)
    )


def summarize_payload_shapes(records_df: DataFrame) -> DataFrame:
    """Count objects per set of top-level field names, with the earliest record as an example."""
    shapes = F.transform(extract_json_objects(F.col("text")), _field_signature)
    # Count shapes within each record to avoid copying a large array's payload for every element.
    shape_counts = F.transform(
        F.array_distinct("shapes"),
        lambda shape: F.struct(
            shape.alias("shape"),
            F.size(F.filter("shapes", lambda x: x == shape)).alias("held"),
        ),
    )
    example = F.struct("arrival_ts", *RECORD_ID_COLUMNS, "payload")
    return (
        with_text(records_df)
        .withColumn("shapes", shapes)
        .select("*", F.inline(shape_counts))
        .groupBy("shape")
        .agg(F.sum("held").alias("objects"), F.min(example).alias("earliest"))
        .select("shape", "objects", "earliest.*")
        .drop("arrival_ts")
    )


def _field_signature(object_text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(F.json_object_keys(object_text))), ","
    )

"""Schema inference from a sample record, sample files or an entire stream."""

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesluice.errors import JobRefused
from lakesluice.functions import samples
from lakesluice.functions.json_text import json_shape, parse_shape_fields
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS
from lakesluice.operators.records import explode_objects
from lakesluice.operators.running import running_count, with_running_aggregates
from lakesluice.storage import new_work_dir

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(samples)

# Spark reads JSON up to 1,000 levels deep, and merging an example takes a few calls per level.
_RECURSION_LIMIT = 10_000
_PARTITION_PREFIX = "ingest_"


def schema_from_sample(sample: str | None) -> StructType:
    """Infer a schema from an inline sample record, with fields sorted by name at every level."""
    schema = samples.infer_sample_schema(sample)
    if schema is None:
        raise JobRefused(
            "bad_sample", "the sample must be a JSON object with at least one field"
        )
    return schema


def schema_from_files(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> StructType:
    """Infer a schema from the sample records under ``path``, stored one per line or one per file.

    Falls back to multiline mode if the first line is not a complete record, as in indented JSON.
    """
    corrupt_col = "_unreadable_sample"
    try:
        samples_df = spark.read.json(
            path, multiLine=multi_line, columnNameOfCorruptRecord=corrupt_col
        )
    except (AnalysisException, IllegalArgumentException) as error:
        raise JobRefused("bad_sample", f"no sample can be read from {path}") from error
    if (
        corrupt_col in samples_df.columns
        and not multi_line
        and _is_first_line_corrupt(samples_df, corrupt_col)
    ):
        return schema_from_files(spark, path, multi_line=True)
    if not samples_df.columns or corrupt_col in samples_df.columns:
        raise JobRefused(
            "bad_sample", f"the samples in {path} are malformed or have no field"
        )
    return samples_df.schema


def _is_first_line_corrupt(df: DataFrame, corrupt_col: str) -> bool:
    return df.columns == [corrupt_col] or df.first()[corrupt_col] is not None


def describe_samples(samples_df: DataFrame) -> DataFrame:
    """List the fields inferred from ``sample_text`` for each ``sample_name``.

    An invalid sample produces a single row with position 0 and null field details.
    """

    @F.udf("array<struct<field_name:string,data_type:string>>", useArrow=True)
    def infer_fields(sample: str | None) -> list[tuple[str, str]]:
        return [
            (f.name, f.dataType.simpleString())
            for f in samples.infer_sample_schema(sample) or []
        ]

    fields = F.posexplode_outer(infer_fields("sample_text")).alias("place", "field")
    position = F.coalesce(F.col("place") + 1, F.lit(0)).alias("position")
    return samples_df.select("sample_name", fields).select(
        "sample_name", position, "field.*"
    )


def describe_stream(records_df: DataFrame, work_path: str | None = None) -> DataFrame:
    """Infer the merged schema of all JSON objects in ``records_df``, one row per top-level field.

    ``example`` is a JSON value that is inferred as the field's ``data_type`` in a sample record.
    Field numbering is distributed because using IDs as field names makes the field count unbounded.
    The result is backed by a table at ``work_path``, by default a new path in the shared directory.
    """
    work_path = work_path or new_work_dir(records_df.sparkSession, "fields")
    fields_df = _infer_stream_fields(records_df)
    numbered_df = with_running_aggregates(
        fields_df, [], ["field_name"], work_path, position=running_count()
    )
    return numbered_df.select(F.col("position").cast("int"), *fields_df.columns)


def _infer_stream_fields(records_df: DataFrame) -> DataFrame:
    """Return the ``field_name``, ``data_type`` and ``example`` of each top-level field, unordered.

    Each field's JSON shapes are deduplicated and then pre-aggregated within each partition, so
    the final merge receives at most one example per field and partition.
    """

    def merge_examples(json_strings) -> object:
        sys.setrecursionlimit(_RECURSION_LIMIT)
        return samples.build_merged_example(map(json.loads, json_strings))

    def merge_partition_examples(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        examples: dict[str, str] = {}
        for batch in batches:
            for name, json_strings in batch.groupby("field_name")["example"]:
                examples[name] = json.dumps(
                    merge_examples([examples.get(name, "null"), *json_strings])
                )
        yield pd.DataFrame(
            list(examples.items()), columns=["field_name", "example"], dtype=object
        )

    @F.udf("data_type string, example string", useArrow=True)
    def describe_field(json_strings: list[str]) -> tuple[str | None, str]:
        example = merge_examples(json_strings)
        data_type = samples.data_type(example)
        return data_type and data_type.simpleString(), json.dumps(
            example, sort_keys=True
        )

    example_json = F.when(F.col("value") == "", '""').otherwise(
        F.coalesce("value", F.lit("null"))
    )
    shapes_df = (
        explode_objects(records_df)
        .select(F.inline(parse_shape_fields(json_shape(F.col("object_text")))))
        .select(F.col("key").alias("field_name"), example_json.alias("example"))
        .distinct()
    )
    return (
        shapes_df.mapInPandas(
            merge_partition_examples, "field_name string, example string"
        )
        .groupBy("field_name")
        .agg(F.collect_list("example").alias("examples"))
        .select("field_name", F.inline(F.array(describe_field("examples"))))
        .where(F.col("data_type").isNotNull())
    )


def infer_stream_sample(records_df: DataFrame) -> DataFrame:
    """Return one row with a ``record_sample`` whose schema neither drops nor nulls any input value.

    ``date_folders`` lists partition column names that do not conflict with the sample's fields.
    Both columns are named after the corresponding job settings.
    """
    quoted_name = F.regexp_extract(
        F.to_json(F.array("field_name")), r"(?s)\A\[(.*)\]\z", 1
    )
    entry = F.struct(
        "field_name", F.concat(quoted_name, F.lit(": "), "example").alias("entry")
    )
    entries = F.sort_array(F.collect_list(entry))["entry"]

    lower_name = F.lower("field_name")
    prefix = F.lit(_PARTITION_PREFIX)
    has_conflict = lower_name.rlike(
        rf"\A({_PARTITION_PREFIX})*({'|'.join(DATE_PARTITION_COLUMNS)})\z"
    )
    prefix_count = F.coalesce(
        F.max(F.when(has_conflict, F.regexp_count(lower_name, prefix) + 1)), F.lit(0)
    )
    partition_names = (
        F.concat(F.repeat(prefix, prefix_count), F.lit(name))
        for name in DATE_PARTITION_COLUMNS
    )
    return _infer_stream_fields(records_df).agg(
        F.count("*").alias("fields"),
        F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")).alias(
            "record_sample"
        ),
        F.concat_ws(",", *partition_names).alias("date_folders"),
    )

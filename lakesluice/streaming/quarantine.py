"""Quarantine invalid records with their raw payload and a reason, instead of writing null rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesluice.functions.columns import quote_identifier
from lakesluice.functions.json_text import MALFORMED
from lakesluice.functions.text import is_valid_utf8
from lakesluice.operators.folders import DATE_PARTITION_COLUMNS, Clock, with_write_date
from lakesluice.operators.records import parse_records, validate_no_column_conflicts
from lakesluice.sinks.dataset import Dataset
from lakesluice.streaming.fan_out import FanOutTarget, fan_out
from lakesluice.streaming.job import StreamJob, get_checkpoint_path

OUTCOME_LANDED = "landed"
INVALID_UTF8 = "invalid_utf8"


def classify_records(
    records: DataFrame, schema: StructType, input_format: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse records and add an ``outcome`` column: ``landed``, or the first validation error.

    A valid record produces its parsed rows with a null ``payload``. An invalid record produces one
    row containing its payload, so it can be repaired and replayed in full.
    """
    validate_no_column_conflicts(schema, ["outcome"], "column_clash")
    flagged_df = records.withColumn("valid_utf8", is_valid_utf8(F.col("payload")))
    validation_columns = ["payload", "valid_utf8", "element_index", "record_fault"]
    outcome = (
        F.when(F.col("record_fault") == MALFORMED, MALFORMED)
        .when(~F.col("valid_utf8"), INVALID_UTF8)
        .otherwise(F.coalesce("record_fault", F.lit(OUTCOME_LANDED)))
    )
    is_valid = F.col("outcome") == OUTCOME_LANDED
    payload = F.when(~is_valid, F.col("payload")).alias("payload")
    return (
        parse_records(
            flagged_df, schema, input_format, keep=[*keep, *validation_columns]
        )
        .withColumn("outcome", outcome)
        .filter(is_valid | (F.col("element_index") == 0))
        .select(*keep, "outcome", *map(quote_identifier, schema.names), payload)
    )


def land_with_quarantine(
    records: DataFrame,
    schema: StructType,
    input_format: str,
    path: str,
    *,
    keep: Sequence[str] = (),
    clock: Clock = None,
) -> StreamJob:
    """Write valid rows to ``path/landed`` and invalid records to ``path/quarantine``.

    Both are Parquet datasets partitioned by write date. The job's output is their union, with
    ``outcome`` distinguishing the two.
    """
    classified_df = with_write_date(
        classify_records(records, schema, input_format, keep), clock
    )
    landed_schema_df = classified_df.drop("outcome", "payload")
    quarantine_schema_df = classified_df.select(
        *keep, "outcome", "payload", *DATE_PARTITION_COLUMNS
    )
    landed = Dataset.for_rows(landed_schema_df, f"{path}/landed", batch_folders=True)
    quarantine = Dataset.for_rows(
        quarantine_schema_df, f"{path}/quarantine", batch_folders=True
    )

    def read_output() -> DataFrame:
        valid_df = landed.read(classified_df.sparkSession).withColumn(
            "outcome", F.lit(OUTCOME_LANDED)
        )
        return valid_df.unionByName(
            quarantine.read(classified_df.sparkSession), allowMissingColumns=True
        )

    is_valid = F.col("outcome") == OUTCOME_LANDED
    targets = [FanOutTarget(landed, is_valid), FanOutTarget(quarantine, ~is_valid)]
    return fan_out(classified_df, targets, get_checkpoint_path(path), read_output)

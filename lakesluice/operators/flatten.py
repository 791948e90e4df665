"""Flatten nested documents into rows that can be written as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesluice.functions.columns import quoted_col, quote_identifier


def flatten_documents(documents: DataFrame, array_column: str) -> DataFrame:
    """Explode ``array_column`` into one row per element, and expand structs into their fields.

    The element's position is added as ``<array_column>_index``. A document whose array is null,
    empty or contains a null element produces a single row with a null entry.
    """
    array = quoted_col(array_column)
    index_column = f"{array_column}_index"
    valid_array = F.when(F.forall(array, lambda entry: entry.isNotNull()), array)
    exploded = F.posexplode_outer(valid_array).alias(index_column, array_column)
    df = documents.select(
        *(exploded if c == array_column else quoted_col(c) for c in documents.columns)
    )
    while struct_columns := {
        f.name for f in df.schema if isinstance(f.dataType, StructType)
    }:
        df = df.select(
            *(
                (
                    f"{quote_identifier(c)}.*"
                    if c in struct_columns
                    else quote_identifier(c)
                )
                for c in df.columns
            )
        )
    return df

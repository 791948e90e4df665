"""Apply vectorised functions to a DataFrame's text column in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakesluice.functions.columns import quoted_col
from lakesluice.llm.support.arrays import lengths_to_offsets

CHUNK_BYTES = 1 << 20


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        sanitise_text(text_column).alias("text"),
    )


def other_columns(df: DataFrame, excluded_names: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` whose lower-cased names are not in ``excluded_names``."""
    return [
        quoted_col(name) for name in df.columns if name.lower() not in excluded_names
    ]


def with_text_annotations(
    df: DataFrame,
    text_column: str,
    annotate: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns defined by ``schema_ddl``, replacing existing columns of the same name.

    ``annotate`` takes a chunk of complete texts and returns one array per field. Only the text
    column is sent to Python, and no shuffle is required.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                columns = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(annotate(chunk), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Filters on the new columns are never pushed below a generator, so the UDF runs only once.
    annotations = F.inline(
        F.array(F.arrow_udf(annotate_batches, schema)(sanitise_text(text_column)))
    )
    return df.select(*other_columns(df, schema.names), annotations)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offset of each text."""
    utf32_bytes = str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )

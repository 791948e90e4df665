"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lakesluice import read_capture
from lakesluice.storage import Location

RECORD_ARROW_SCHEMA = pa.schema(
    {
        "sequence_number": pa.int64(),
        "shard_id": pa.string(),
        "partition_key": pa.string(),
        "arrival_ts": pa.timestamp("us", "UTC"),
        "payload": pa.binary(),
    }
)


def require_generated_dir(name: str) -> str:
    """Return a directory of generated tables, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string without a time zone as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_record(
    payload, number=1, shard="s1", key="k", arrival="2024-03-01T12:00:00"
) -> dict:
    return {
        "sequence_number": number,
        "shard_id": shard,
        "partition_key": key,
        "arrival_ts": parse_utc(arrival) if isinstance(arrival, str) else arrival,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def make_numbered_records(payloads: Iterable) -> list[dict]:
    return [
        make_record(payload, sequence_number)
        for sequence_number, payload in enumerate(payloads)
    ]


def make_records_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(records, RECORD_ARROW_SCHEMA))


class FakeStreamSource:
    """File-based streaming source for tests. Each `deliver` call writes one Parquet file."""

    def __init__(self, spark: SparkSession, source_dir: Path):
        self.spark, self.folder = spark, source_dir
        source_dir.mkdir()

    def deliver(self, *records: dict) -> None:
        staging_path = self.folder / "_draft"
        pq.write_table(
            pa.Table.from_pylist(list(records), RECORD_ARROW_SCHEMA), staging_path
        )
        staging_path.rename(
            self.folder / f"{len(list(self.folder.iterdir())):04}.parquet"
        )

    def stream(self, **options: str) -> DataFrame:
        schema = from_arrow_schema(RECORD_ARROW_SCHEMA)
        return read_capture(self.spark, str(self.folder), schema=schema, **options)


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before that batch committed."""
    delete_last_log_entry(Path(checkpoint_dir, "commits"))


def delete_last_log_entry(log_dir: Path) -> None:
    last_batch_id = max(
        int(entry.name) for entry in log_dir.iterdir() if entry.name.isdigit()
    )
    for entry in (log_dir / str(last_batch_id), log_dir / f".{last_batch_id}.crc"):
        entry.unlink(missing_ok=True)


@contextmanager
def crash_after_moves(monkeypatch: pytest.MonkeyPatch, moves: int) -> Iterator[None]:
    """Allow `moves` renames, then inject an OSError on the next and assert the block raises it."""
    original_move_to = Location.move_to
    completed_moves = []

    def move_or_fail(source: Location, target: Location) -> None:
        if len(completed_moves) == moves:
            raise OSError("interrupted")
        completed_moves.append(original_move_to(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


def list_data_files(path: str) -> set[str]:
    """Return the data files visible to directory-listing readers, relative to the dataset root."""
    files = (file.relative_to(path) for file in Path(path).rglob("part-*"))
    return {str(file) for file in files if not file.parts[0].startswith("_")}


def read_dataset_text(path: str) -> str:
    return "".join(
        Path(path, name).read_bytes().decode() for name in sorted(list_data_files(path))
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted((row if len(columns) > 1 else row[0] for row in rows), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert rows match in any order, counting duplicates and tolerating float rounding error."""
    actual_counts = Counter(map(_normalize_value, collect_rows(df)))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert _is_close(tuple(unexpected), tuple(missing)), (
        f"{len(unexpected)} surplus rows, such as {str(unexpected[:3])[:1500]}\n"
        f"{len(missing)} missing rows, such as {str(missing[:3])[:1500]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted(
                (name, _normalize_value(field_value))
                for name, field_value in value.items()
            )
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return "tuple", tuple(map(_sort_key, value))
    if isinstance(value, float):
        return "float", float(f"{value:.6g}")
    return type(value).__name__, 0 if value is None else value


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right

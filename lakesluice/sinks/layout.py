"""Dataset layout metadata (format, partitioning and schema) and write compatibility checks.

A single file with a different partition depth or field type can make a dataset unreadable. Each
writer therefore saves its layout under ``_layouts/`` before writing data, and is rejected if it
conflicts with a saved layout. Files written by other tools are instead inspected once, when the
first layout is saved for the dataset.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql.types import ArrayType, DataType, StructType

from lakesluice.errors import JobRefused
from lakesluice.formats import CSV, OUTPUT_FORMATS, PARQUET
from lakesluice.storage import Location, escape_glob

_LAYOUTS_DIR = "_layouts"


@dataclass(frozen=True)
class DatasetLayout:
    file_format: str
    levels: list[str]
    schema: StructType

    def check(self, root: Location) -> list[DatasetLayout]:
        """Validate this layout against the dataset and return the layouts not yet saved."""
        if self._file(root).exists():
            return []
        saved = [
            _parse_layout((root / name).read_text())
            for name in root.glob(f"{_LAYOUTS_DIR}/[0-9a-f]*")
        ]
        inferred = [] if saved else self._inspect(root)
        for other in saved + inferred:
            self._require_agreement(other, root.path)
        return [*inferred, self]

    def claim(self, root: Location) -> None:
        """Validate and save this layout so that it is enforced on later writes."""
        for layout in self.check(root):
            with suppress(FileExistsError):
                layout._file(root).write_text(layout._text)

    @property
    def _text(self) -> str:
        return json.dumps(
            [self.file_format, self.levels, self.schema.toNullable().jsonValue()]
        )

    def _file(self, root: Location) -> Location:
        return root / _LAYOUTS_DIR / hashlib.sha256(self._text.encode()).hexdigest()

    def _require_agreement(self, other: DatasetLayout, path: str) -> None:
        if (other.file_format, other.levels) != (self.file_format, self.levels):
            raise JobRefused(
                "foreign_dataset",
                f"{path} has {other.file_format} under {other.levels}",
            )
        if self.file_format == CSV and other.schema.names != self.schema.names:
            raise JobRefused(
                "changed_schema", f"the CSV fields of {path} are {other.schema.names}"
            )
        if changes := list(_find_type_changes(other.schema, self.schema)):
            raise JobRefused("changed_schema", f"in {path}, {' and '.join(changes)}")

    def _inspect(self, root: Location) -> list[DatasetLayout]:
        """Infer the layout of a dataset that has none saved, sampling one file per partition."""
        files = list(_iter_partition_sample_files(root, self.levels))
        other_suffixes = tuple(
            f".{name.lower()}" for name in OUTPUT_FORMATS if name != self.file_format
        )
        if any(file.endswith(other_suffixes) for file in files):
            raise JobRefused(
                "foreign_dataset",
                f"{root.path} has files that are not {self.file_format}",
            )
        if not files or self.file_format != PARQUET:
            return []
        try:
            sample_df = root.spark.read.parquet(
                *map(escape_glob, files), mergeSchema=True
            )
        except Py4JJavaError as error:
            raise JobRefused(
                "foreign_dataset", f"{root.path} has no one Parquet schema"
            ) from error
        return [replace(self, schema=sample_df.drop(*self.levels).schema)]


def _parse_layout(text: str) -> DatasetLayout:
    file_format, partition_cols, schema = json.loads(text)
    return DatasetLayout(file_format, partition_cols, StructType.fromJson(schema))


def _iter_partition_sample_files(
    directory: Location, partition_cols: list[str]
) -> Iterator[str]:
    entries = directory.visible_entries()
    for name in entries:
        if not (
            name.startswith(f"{partition_cols[0]}=")
            if partition_cols
            else "=" not in name
        ):
            raise JobRefused(
                "foreign_dataset", f"{(directory / name).path} is of another layout"
            )
    if partition_cols:
        for name in entries:
            yield from _iter_partition_sample_files(
                directory / name, partition_cols[1:]
            )
    elif entries:
        first_entry = directory / entries[0]
        if not first_entry.is_file():
            raise JobRefused(
                "foreign_dataset", f"{first_entry.path} is of another layout"
            )
        yield first_entry.path


def _find_type_changes(
    old: DataType, new: DataType, field_path: str = ""
) -> Iterator[str]:
    """Yield a message for each type change at any depth, ignoring added and removed fields."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        for field in (field for field in new if field.name in old.names):
            yield from _find_type_changes(
                old[field.name].dataType, field.dataType, f"{field_path}.{field.name}"
            )
    elif isinstance(old, ArrayType) and isinstance(new, ArrayType):
        yield from _find_type_changes(
            old.elementType, new.elementType, f"{field_path}[]"
        )
    elif old.simpleString() != new.simpleString():
        yield f"{field_path[1:]} is {old.simpleString()}, not {new.simpleString()}"

"""Large literals for column expressions."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETED_MAP = "array<map<string, int>>"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimiser constant-folds once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def build_bucketed_map(mapping: Mapping[str, int]) -> list[dict[str, int]]:
    """Build a ``BUCKETED_MAP`` for ``look_up``, avoiding Spark's linear search of a plain map."""
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return buckets


def look_up(buckets: Column, key: Column) -> Column:
    """Return the value for ``key`` in a ``BUCKETED_MAP``, or null. ``key`` is evaluated twice."""
    return buckets[(F.crc32(key.cast("binary")) % F.size(buckets)).cast("int")][key]

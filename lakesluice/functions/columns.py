"""Small helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a field name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return F.col(quote_identifier(name))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown of filters on it.

    Catalyst pushes a filter below a projection by inlining the expression, which evaluates it
    again. It never pushes a filter below the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def cache_per_context(build: Callable) -> Callable:
    """Cache the expressions returned by ``build`` per SparkContext. Arguments must be hashable.

    Building a large expression takes hundreds of JVM calls, and some jobs replan every batch.
    """
    cached_build = lru_cache(maxsize=64)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))

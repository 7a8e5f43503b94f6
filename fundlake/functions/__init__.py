"""Column expressions that use only Spark built-in functions, so they stay within whole-stage codegen."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per SparkContext, for expressions that take hundreds of JVM calls to build."""
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(get_active_spark_context(), *args))

"""Helpers for building column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept a column name, caching expressions built by name.

    Every step of building an expression is a call into the JVM. For large expressions, that
    overhead exceeds the run time of a small streaming micro-batch.
    """

    @cache
    def build_cached(name: str, *args: object, **kwargs: object) -> Column:
        return build(col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args: object, **kwargs: object) -> Column:
        return (build_cached if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return wrapper


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters read the value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projection's expressions, even into
    a lambda that runs once per array element. It does not push filters below a generator.
    """
    return explode_outer(array(value))

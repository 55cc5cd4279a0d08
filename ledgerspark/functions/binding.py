"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, transform


def cached_column_expr(function: Callable[[Column], Column], name: str) -> Column:
    """Apply ``function`` to the named column, caching the expression per SparkContext.

    Building a parser expression takes thousands of JVM calls, which would otherwise repeat for every micro-batch.
    """
    return _build_cached_expr(SparkContext.getOrCreate(), function, name)


@lru_cache
def _build_cached_expr(
    _context: SparkContext, function: Callable[[Column], Column], name: str
) -> Column:
    return function(col(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if several branches use it."""
    # The lambda hides any optional parameter of ``body``, which Spark would fill with an index.
    return get(transform(array(value), lambda x: body(x)), 0)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would
    parse each mail or document once per condition. Passing the computed values through a single-row
    generator blocks this predicate pushdown.
    """
    column_list = ", ".join(columns)
    return rows.withColumns(columns).selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )

"""General-purpose helpers for column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    first, *rest = cases
    case_expr = reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))
    return case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small static mapping."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def ordinal_position(
    key: Column, categories: Iterable[Any], default: int | None = None
) -> Column:
    """Return the 1-based position of ``key`` in ``categories``, for use as a sort key."""
    return lookup(
        key, {value: index for index, value in enumerate(categories, start=1)}, default
    )


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so that ``column`` is evaluated only once per row.

    Catalyst inlines a column's expression into every filter it pushes down, which repeats
    expensive parsing. It never pushes a filter through the generator that produced the column,
    so exploding a single-element array prevents this without changing the value.
    """
    return F.explode(F.array(column))

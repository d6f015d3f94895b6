"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, without re-evaluating them in later filters.

    Predicate pushdown inlines a projected expression into every filter that references it. Such
    filters cannot be pushed below a generator, so the columns are produced by a single-row
    generator. Filters on the other columns are still pushed down to the scan.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]

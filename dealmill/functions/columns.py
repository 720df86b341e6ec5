"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as ``pyspark.sql.functions`` does."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    column = as_column(value)
    return when(column < low, low).when(column > high, high).otherwise(column)


def lookup_value(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return lookup_map[as_column(key)]

"""Null-safe comparisons and helpers that label rows with the conditions they match."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat_ws,
    equal_null,
    explode,
    lit,
    nullif,
    when,
)


def is_true(condition: Column | str) -> Column:
    """Return whether a nullable condition is true, treating null as false."""
    return equal_null(condition, lit(True))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of matching conditions in the given order, or null if none match."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode the names of matching conditions into one row per match."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return explode(array_compact(names))

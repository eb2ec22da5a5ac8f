"""Binary search over a small sorted array embedded in the query plan."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, sort_array, when
from pyspark.sql.types import ArrayType, DataType


def count_below(value: Column, bounds: Sequence[str], bound_type: DataType) -> Column:
    """Count the ``bounds`` that are less than ``value``, using O(log n) comparisons.

    Each bound is JSON-encoded so that a single literal can hold them all, regardless of type.
    """
    sorted_bounds = sort_array(
        from_json(lit(f"[{','.join(bounds)}]"), ArrayType(bound_type))
    )
    strides = [1 << bit for bit in reversed(range(max(len(bounds), 1).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda acc, stride: acc
        + when(get(sorted_bounds, acc + stride - 1) < value, stride).otherwise(0),
    )

"""Set operations by key, using null-safe equality."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, equal_null

from changefold.session import MAX_BROADCAST_ROWS, get_setting


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows fit within the broadcast row limit."""
    return row_count <= get_setting(spark, MAX_BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df.sparkSession, row_count) else df


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    right_keys = right.select(*(col(name).alias(f"_other_{name}") for name in key))
    return left.join(
        right_keys, [equal_null(name, f"_other_{name}") for name in key], "left_anti"
    )


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace all ``target`` rows whose key is in ``updates``, and insert new keys. Keys are never deleted."""
    return anti_join(target, updates, key).unionByName(updates)

"""Deduplicate at-least-once deliveries into a log with one row per change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number


def dedupe_changes(
    deliveries: DataFrame, seq: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the entire first row for each ``seq``, ordered by ``order_by`` (ascending, nulls last).

    Rows with a null ``seq`` are treated as duplicates of one change. Spark applies the rank filter
    map-side before the shuffle, so each task shuffles at most one row per change, regardless of
    the number of duplicates.
    """
    window = Window.partitionBy(seq).orderBy(
        *(asc_nulls_last(name) for name in order_by)
    )
    return (
        deliveries.withColumn("_copy", row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )

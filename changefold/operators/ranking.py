"""Exact ranks and medians, computed without moving a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from changefold.functions.compare import is_distinct_from
from changefold.operators import ordered
from changefold.session import checkpoint


def get_top_n(
    df: DataFrame, order_cols: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``, with a 1-based row number prepended as ``output_col``.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_cols)).cast("bigint")
    return df.orderBy(*order_cols).limit(n).select(row_number.alias(output_col), "*")


def rank_descending(
    df: DataFrame, score_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows with a higher score.

    ``score_col`` must be non-null. ``id_col`` uniquely identifies rows, so that even a score shared
    by most rows is distributed across tasks.
    """
    scored = checkpoint(df.withColumn("_behind", -col(score_col)))
    is_new_score = is_distinct_from("_behind", "_ahead._behind")
    return (
        ordered.build_window(scored, [], ["_behind", id_col])
        .calculate(_place=ordered.row_number(), _ahead=ordered.lag("_behind"))
        .calculate(**{output_col: ordered.highest(when(is_new_score, col("_place")))})
        .rows()
        .select(*df.columns, output_col)
    )


def exact_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of ``value_col`` per key as the double ``output_col``, omitting keys with no values.

    Spark's built-in exact median holds all of a group's distinct values in memory. This builds a
    histogram instead and selects the values at which the cumulative count crosses the midpoint.
    """
    histogram = checkpoint(
        df.dropna(subset=value_col)
        .groupBy(*key_cols, value_col)
        .agg(count("*").alias("_rows"))
    )
    cumulative_counts = (
        ordered.build_window(histogram, key_cols, [value_col])
        .calculate(
            _through=ordered.total("_rows"),
            _all=ordered.total("_rows", ordered.UNBOUNDED_FRAME),
        )
        .rows()
    )
    middle_values = cumulative_counts.where(
        "2 * _through >= _all and 2 * (_through - _rows) <= _all"
    )
    return middle_values.groupBy(*key_cols).agg(
        avg(value_col).cast("double").alias(output_col)
    )

"""Skew-resistant window calculations.

A standard window processes each group in a single task. This module splits oversized groups into
segments (contiguous ranges of the sort order) and evaluates a calculation in three steps:

1. apply a standard window within each segment;
2. aggregate each segment of a split group to one summary row, and apply a window over the
   summaries to compute the value each segment inherits from the others;
3. join the inherited values back and combine them with the results of step 1.

Segment boundaries come from a bounded sample. They only affect how work is distributed: the result
is exact for any boundaries. Small groups are not split, and without skew the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from changefold.functions.search import count_below
from changefold.session import (
    MIN_SEGMENT_ROWS,
    checkpoint,
    get_setting,
    shuffle_partitions,
)

_MIN_TASKS = 8
_SEGMENTS_PER_TASK = 8
_MAX_SEGMENTS = 16_384
_SAMPLES_PER_SEGMENT = 32

# Window frames, as (start, end) bounds for rowsBetween.
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
Frame = tuple[int, int]


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per segment and merged across segments."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within a single segment."""
    summary: Callable[[Column], Column]
    """Aggregates a segment to one summary value, given the sort key."""
    inherited: Callable[[Column, WindowSpec], Column]
    """Computes the value a segment inherits from its group's segment summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial result with the inherited value. Either may be null."""


def aggregate_over(
    agg_func: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    value: Column | str,
    frame: Frame = CUMULATIVE_FRAME,
) -> WindowMeasure:
    """Build a measure from an aggregate that supports re-aggregation; ``combine`` merges two partial results."""
    is_unbounded = frame == UNBOUNDED_FRAME
    return WindowMeasure(
        within=lambda window: agg_func(value).over(window.rowsBetween(*frame)),
        summary=lambda _: agg_func(value),
        inherited=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*(frame if is_unbounded else PRECEDING_FRAME))
        ),
        combine=_prefer_inherited if is_unbounded else combine,
    )


def _prefer_inherited(within: Column, inherited: Column) -> Column:
    return coalesce(inherited, within)


def highest(value: Column | str, frame: Frame = CUMULATIVE_FRAME) -> WindowMeasure:
    """Compute the maximum non-null value in the frame. For a boolean, this is whether any row is true."""
    return aggregate_over(F.max, greatest, value, frame)


def lowest(value: Column | str, frame: Frame = CUMULATIVE_FRAME) -> WindowMeasure:
    """Compute the minimum non-null value in the frame."""
    return aggregate_over(F.min, least, value, frame)


def total(value: Column | str, frame: Frame = CUMULATIVE_FRAME) -> WindowMeasure:
    """Sum the non-null values in the frame."""
    return aggregate_over(
        F.sum, lambda left, right: coalesce(left + right, left, right), value, frame
    )


def row_number() -> WindowMeasure:
    """Number the rows of each group, starting at 1."""
    return total(lit(1))


def lag(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the previous row, or null for a group's first row."""
    row = struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: max_by(row, sort_key),
        inherited=lambda summary, window: F.lag(summary).over(window),
        combine=coalesce,
    )


def lead(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the next row, or null for a group's last row."""
    row = struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        inherited=lambda summary, window: F.lead(summary).over(window),
        combine=coalesce,
    )


def first(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the group's first row."""
    row = struct(*columns)
    return WindowMeasure(
        within=lambda window: F.first(row).over(window.rowsBetween(*CUMULATIVE_FRAME)),
        summary=lambda sort_key: min_by(row, sort_key),
        inherited=lambda summary, window: F.first(summary).over(
            window.rowsBetween(*CUMULATIVE_FRAME)
        ),
        combine=_prefer_inherited,
    )


@dataclass(frozen=True)
class SegmentedWindow:
    """Rows partitioned and ordered by :func:`build_window`. Chained calculations share one shuffle."""

    _rows: DataFrame
    _key: Sequence[str]
    _order: Sequence[str]
    _is_cut: Column | None

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns calculated so far."""
        return self._rows.drop("_segment")

    def where(self, condition: Column) -> SegmentedWindow:
        """Filter the rows before the next calculation."""
        return replace(self, _rows=self._rows.where(condition))

    def checkpointed(self) -> SegmentedWindow:
        """Checkpoint the segmented rows if any group is split, since each calculation then reads them twice."""
        return (
            self
            if self._is_cut is None
            else replace(self, _rows=checkpoint(self._rows))
        )

    def calculate(self, **measures: WindowMeasure) -> SegmentedWindow:
        """Add one column per measure."""
        key_cols = list(self._key)
        segment_cols = key_cols if self._is_cut is None else [*key_cols, "_segment"]
        segment_window = Window.partitionBy(*segment_cols).orderBy(*self._order)
        partials = self._rows.withColumns(
            {name: measure.within(segment_window) for name, measure in measures.items()}
        )
        if self._is_cut is None:
            return replace(self, _rows=partials)

        summaries = (
            self._rows.where(self._is_cut)
            .groupBy(*segment_cols)
            .agg(
                *(
                    measure.summary(struct(*self._order)).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        summary_window = Window.partitionBy(*key_cols).orderBy("_segment")
        inherited_cols = (
            measure.inherited(col(name), summary_window).alias(name)
            for name, measure in measures.items()
        )
        inherited = summaries.select(
            struct(*segment_cols, *inherited_cols).alias("_inherited")
        )
        # Safe to broadcast: there is one row per segment, and the sample size limit bounds the segment count.
        join_condition = [
            equal_null(name, f"_inherited.{name}") for name in segment_cols
        ]
        joined = partials.join(broadcast(inherited), join_condition, "left")
        results = {
            name: measure.combine(col(name), col("_inherited")[name])
            for name, measure in measures.items()
        }
        return replace(self, _rows=joined.withColumns(results).drop("_inherited"))


def build_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    like: DataFrame | None = None,
    row_weight: int = 1,
) -> SegmentedWindow:
    """Build a window over ``df``, partitioned by ``key_cols`` and ordered by ``order_cols`` (ascending, nulls first).

    If ``key_cols`` is empty, the whole table is one group. ``order_cols`` should be unique within a
    group, because tied rows always share a segment.

    Skew detection eagerly scans the key and order columns. If ``df`` is expensive to compute, pass
    a cheaper DataFrame with a similar distribution of these columns as ``like``.
    ``row_weight`` is the size of a row relative to a typical one; wider rows lower the split threshold.
    """
    group_hash = xxhash64(*key_cols) if key_cols else lit(0)
    sort_key = struct(group_hash.alias("_group"), *order_cols)
    sort_keys = (df if like is None else like).select(sort_key.alias("place"))
    bounds_by_group = _sample_segment_boundaries(sort_keys, row_weight)
    if not bounds_by_group:
        return SegmentedWindow(df, key_cols, order_cols, None)
    is_split = group_hash.isin(list(bounds_by_group))
    bounds = [
        bound for group_bounds in bounds_by_group.values() for bound in group_bounds
    ]
    segment_id = when(
        is_split, count_below(sort_key, bounds, sort_keys.schema["place"].dataType)
    ).otherwise(-1)
    return SegmentedWindow(
        df.withColumn("_segment", segment_id), key_cols, order_cols, is_split
    )


def with_global_measures(
    df: DataFrame, order_cols: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add measures over an entire derived table, such as running totals over one row per file."""
    return build_window(checkpoint(df), [], order_cols).calculate(**measures).rows()


def _sample_segment_boundaries(
    sort_keys: DataFrame, row_weight: int
) -> dict[int, list[str]]:
    """Return sampled segment boundaries for each skewed group, as JSON strings.

    Splitting requires a second pass, so a group only counts as skewed if it fills two segments and
    also exceeds the average row count per shuffle task.
    """
    spark = sort_keys.sparkSession
    row_count = sort_keys.count()
    num_tasks = shuffle_partitions(spark)
    num_segments = min(_SEGMENTS_PER_TASK * num_tasks, _MAX_SEGMENTS)
    rows_per_segment = max(
        row_count // num_segments, get_setting(spark, MIN_SEGMENT_ROWS) // row_weight, 1
    )
    skew_threshold = max(2 * rows_per_segment, row_count // max(num_tasks, _MIN_TASKS))
    if row_count <= skew_threshold:
        return {}
    stride = min(_SAMPLES_PER_SEGMENT, rows_per_segment)
    fraction = stride / rows_per_segment
    sample = (
        sort_keys.sample(fraction, seed=0)
        .orderBy("place")
        .select("place._group", to_json("place"))
        .limit(2 * num_segments * stride)
        .collect()
    )
    keys_by_group = {
        group: [sort_key for _, sort_key in rows]
        for group, rows in groupby(sample, lambda row: row[0])
    }
    return {
        group: keys[stride::stride]
        for group, keys in keys_by_group.items()
        if len(keys) > skew_threshold * fraction
    }

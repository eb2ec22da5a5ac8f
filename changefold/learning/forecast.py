"""Forecast one week of hourly change volume.

Each hourly forecast is the product of three components fitted on all preceding weeks: the weekday level,
the week-over-week growth rate, and the hour's share of daily volume. Level and growth use medians,
so a single spike does not carry into the forecast.

There are three methods. ``daily_shape`` pools hourly shares across all days to reduce noise;
``weekly_shape`` fits a separate share for each hour of the week; and ``week_before`` repeats the previous week
(seasonal naive). Each is backtested on the last observed week, and the one with the lowest error is used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    lead,
    least,
    lit,
    median,
    try_divide,
    zeroifnull,
)

from changefold.functions.measures import hour_start, hours_interval, seconds_between
from changefold.plans.log import deduplicate_changes
from changefold.session import checkpoint

HOURS_PER_WEEK = 168
_IDLE_SHARE = 0.05
# Ordered so that ties go to the method with the most smoothing.
_METHODS = ("daily_shape", "weekly_shape", "week_before")


def count_hourly_changes(landing: DataFrame) -> DataFrame:
    """Count applied ``changes`` per clock hour of source time. Hours with no changes are omitted."""
    changes = deduplicate_changes(landing, "changed_at").where("changed_at is not null")
    return changes.groupBy(hour_start(col("changed_at")).alias("hour_start")).agg(
        count("*").alias("changes")
    )


def forecast_week(counts: DataFrame, held_out: bool = False) -> DataFrame:
    """Forecast the 168 hours following ``counts``, or its final 168 hours if ``held_out`` is set.

    Returns ``hour_start``, ``actual_changes``, ``forecast_changes``, the selected ``method``, and the previous
    week's count as ``week_before``. Only hours before the forecast week are used for fitting.
    """
    last_hour = counts.agg(
        F.max("hour_start") + hours_interval(0 if held_out else HOURS_PER_WEEK)
    ).scalar()
    hours_back = (
        (seconds_between(col("hour_start"), last_hour) / 3600)
        .cast("bigint")
        .alias("hours_back")
    )
    candidates = checkpoint(
        _build_candidate_forecasts(checkpoint(counts.select(hours_back, "changes")))
    )

    backtest_errors = [
        F.round(F.sum(F.abs(col(method) - col("changes"))), 6) for method in _METHODS
    ]
    min_error_index = array_position(
        array(*backtest_errors), least(*backtest_errors)
    ).cast("int")
    method_index = candidates.where("week = 1").agg(min_error_index).scalar()
    return (
        candidates.where("week = 0")
        .select(
            (last_hour - hours_interval(col("hours_back"))).alias("hour_start"),
            col("changes").alias("actual_changes"),
            F.round(element_at(array(*_METHODS), method_index), 6).alias(
                "forecast_changes"
            ),
            element_at(lit(list(_METHODS)), method_index).alias("method"),
            "week_before",
        )
        .dropna(subset="hour_start")
    )


def _build_candidate_forecasts(counts: DataFrame) -> DataFrame:
    """Compute each method's hourly forecasts for ``week`` 0 and 1, each fitted only on earlier weeks."""
    calendar_cols = {
        "weeks_back": expr(f"hours_back div {HOURS_PER_WEEK}"),
        "day": expr("hours_back div 24 % 7"),
        "hour": col("hours_back") % 24,
    }
    history = (
        counts.withColumns(calendar_cols)
        .withColumn("week", explode(lit([0, 1])))
        .where("weeks_back > week")
    )
    by_hour = history.groupBy("week", "day", "hour").agg(
        F.sum("changes").alias("seen"),
        F.sum(expr("if(weeks_back = week + 1, changes, 0)")).alias("week_before"),
    )
    hour_spine = (
        counts.sparkSession.range(2 * HOURS_PER_WEEK)
        .toDF("hours_back")
        .withColumns(calendar_cols)
    )
    grid = (
        hour_spine.withColumnRenamed("weeks_back", "week")
        .join(counts, "hours_back", "left")
        .join(by_hour, ["week", "day", "hour"], "left")
        .join(_estimate_daily_totals(history), ["week", "day"], "left")
        .fillna(0)
    )

    def total_by(*keys: str) -> Column:
        return F.sum("seen").over(Window.partitionBy("week", *keys))

    shares = {
        "daily_shape": (total_by("hour"), total_by()),
        "weekly_shape": (col("seen"), total_by("day")),
    }
    return grid.withColumns(
        {
            name: col("level") * zeroifnull(try_divide(*args))
            for name, args in shares.items()
        }
    )


def _estimate_daily_totals(history: DataFrame) -> DataFrame:
    """Estimate the total for each ``week`` and ``day``, using only days on which the feed was active.

    Low-volume days, from an outage or a few records that predate the feed, would distort level and growth.
    """
    days = history.groupBy("week", "day", expr("weeks_back - week as age")).agg(
        F.sum("changes").alias("total")
    )
    daily_mean = avg("total").over(Window.partitionBy("week"))
    days = days.withColumn("mean_day", daily_mean).where(
        col("total") > _IDLE_SHARE * col("mean_day")
    )
    age_window = Window.partitionBy("week", "day").orderBy("age")
    weeks_apart = lead("age").over(age_window) - col("age")
    ratio = F.pow(col("total") / lead("total").over(age_window), 1 / weeks_apart)
    growth = coalesce(median("ratio").over(Window.partitionBy("week")), lit(1.0))
    projected = days.withColumn("ratio", ratio).withColumn(
        "level", col("total") * F.pow(growth, "age")
    )
    return (
        projected.where(col("level") < math.inf)
        .groupBy("week", "day")
        .agg(median("level").alias("level"))
    )


def compute_forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of a held-out forecast and the previous-week baseline."""
    return backtest.agg(
        avg(F.abs(col("forecast_changes") - col("actual_changes"))).alias(
            "forecast_error"
        ),
        avg(F.abs(col("week_before") - col("actual_changes"))).alias(
            "repeated_week_error"
        ),
    )

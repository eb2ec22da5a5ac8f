"""Arithmetic on monetary amounts and UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hour, lit, make_dt_interval, unix_seconds

MONEY_TOTAL_TYPE = "decimal(20,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, truncated to whole seconds."""
    return lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=unix_seconds(timestamp)
    )


def hours_interval(num_hours: Column | int) -> Column:
    """Return an interval of ``num_hours`` whole hours."""
    return make_dt_interval(hours=lit(num_hours).cast("int"))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + hours_interval(
        hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")

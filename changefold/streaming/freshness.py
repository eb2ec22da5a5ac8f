"""Monitor feed freshness: backlog, latency from arrival to publication, and stalls.

The monitor reads a stream of file events and maintains hourly counts by event time. Each micro-batch
stores the feed's health, including alarms, up to its latest event. A stall produces no events, so a run
ends by extending that table to the current time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from changefold.functions.compare import concat_matching_names
from changefold.functions.measures import hour_start, hours_interval, seconds_between
from changefold.operators import ordered
from changefold.operators.keyed import union_all, upsert
from changefold.session import checkpoint
from changefold.sinks.warehouse import Transaction, Warehouse
from changefold.streaming.backfill import NotificationFeed
from changefold.streaming.consumer import Consumer

FEED_ACTIVITY = "feed_activity"
FEED_HEALTH = "feed_health"
# The state is a few rows per hour, regardless of feed volume.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
_MAX_DATE = "9999-12-31"
_COUNT_COLUMNS = ["files_arrived", "files_published", "files_timed"]
_DELAY_COLUMNS = ["mean_delay_seconds", "max_delay_seconds"]


def build_file_events(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build an ``arrived`` event for each change file, and a ``published`` event for each one in the ledger.

    A legacy ledger has a load order but no ``loaded_at``, so ``delay_seconds`` is null. Its files are treated
    as published at the earliest possible time: once the file and all those loaded before it had arrived.
    """
    arrivals = files.select("source_file", col("modified_at").alias("arrived_at"))
    load_window = ordered.build_window(
        arrivals.join(ledger, "source_file"),
        [],
        ["load_no", "source_file"],
        like=ledger,
    )
    loaded_at = (
        col("loaded_at")
        if "loaded_at" in ledger.columns
        else lit(None).cast("timestamp_ntz")
    )
    published = (
        load_window.calculate(earliest=ordered.highest("arrived_at"))
        .rows()
        .select(
            *arrivals.columns,
            coalesce(loaded_at, "earliest").alias("event_at"),
            lit("published").alias("event"),
            seconds_between(col("arrived_at"), loaded_at)
            .cast("double")
            .alias("delay_seconds"),
        )
    )
    return union_all(
        [
            arrivals.withColumns(
                {"event_at": col("arrived_at"), "event": lit("arrived")}
            ),
            published,
        ]
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events from :func:`build_file_events` by event hour and file arrival hour."""
    is_published = col("event") == "published"
    event_hour = hour_start(col("event_at"))
    arrival_hour = hour_start(col("arrived_at"))
    return events.groupBy(
        event_hour.alias("hour_start"), arrival_hour.alias("arrived_in")
    ).agg(
        count_if(~is_published).alias("files_arrived"),
        count_if(is_published).alias("files_published"),
        count("delay_seconds").alias("files_timed"),
        F.sum("delay_seconds").alias("total_delay_seconds"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )


def compute_feed_health(
    activity: DataFrame,
    now: Column | None = None,
    stall_hours: int = 6,
    max_delay_hours: int = 1,
) -> DataFrame:
    """Return one row per hour from the first event until ``now``, with its closing ``backlog`` and ``alarms``.

    Delays cover only ``files_timed``, the files with a known publication time, and are null if there are none.
    ``oldest_waiting_hours`` is the age of the backlog. The alarms are ``feed_stalled``: no file has
    arrived for ``stall_hours``; ``loading_stalled``: files have been pending that long without any
    being published; ``file_overdue``: a file has been pending that long while others were published; and
    ``slow_publication``: a file published in that hour had waited more than ``max_delay_hours``.
    """
    hour = col("hour_start")
    backlog = col("backlog")
    arrived = col("files_arrived")
    published = col("files_published")
    has_progress = (published > 0) | (backlog == arrived)
    active_hours = (
        ordered.build_window(
            _aggregate_active_hours(activity), [], ["hour_start"], like=activity
        )
        .calculate(
            backlog=ordered.total(arrived - published), after=ordered.lead("hour_start")
        )
        .calculate(
            last_arrival=ordered.highest(when(arrived > 0, hour)),
            last_progress=ordered.highest(when(has_progress, hour)),
            waiting_since=ordered.highest("now_oldest"),
        )
        .rows()
    )
    hours_since_arrival = _whole_hours_between(col("last_arrival"), hour)
    oldest_waiting_hours = when(
        backlog > 0, _whole_hours_between(col("waiting_since"), hour)
    )
    loading_stalled = (backlog > 0) & (
        _whole_hours_between(col("last_progress"), hour) >= stall_hours
    )
    alarms = {
        "feed_stalled": hours_since_arrival >= stall_hours,
        "loading_stalled": loading_stalled,
        "file_overdue": ~loading_stalled & (oldest_waiting_hours >= stall_hours),
        "slow_publication": col("max_delay_seconds") > 3600 * max_delay_hours,
    }
    return _fill_missing_hours(active_hours, now).select(
        "hour_start",
        *_COUNT_COLUMNS,
        "backlog",
        oldest_waiting_hours.alias("oldest_waiting_hours"),
        *_DELAY_COLUMNS,
        hours_since_arrival.alias("hours_since_arrival"),
        concat_matching_names(alarms).alias("alarms"),
    )


def _aggregate_active_hours(activity: DataFrame) -> DataFrame:
    """Return one row per hour with events. ``now_oldest`` is set when the oldest pending arrival hour changes.

    An hourly cohort becomes the oldest once all earlier files are published, unless it is fully published too.
    """
    all_published = F.sum("files_published") >= F.sum("files_arrived")
    cleared_hour = when(all_published, F.max("hour_start")).otherwise(
        lit(_MAX_DATE).cast("timestamp_ntz")
    )
    cohorts = activity.groupBy("arrived_in").agg(cleared_hour.alias("cleared_in"))
    oldest_pending = (
        ordered.with_global_measures(
            cohorts,
            ["arrived_in"],
            earlier_cleared_in=ordered.highest("cleared_in", ordered.PRECEDING_FRAME),
        )
        .withColumn("hour_start", greatest("arrived_in", "earlier_cleared_in"))
        .where("hour_start < cleared_in")
        .select("hour_start", col("arrived_in").alias("now_oldest"))
    )
    totals = activity.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        try_divide(F.sum("total_delay_seconds"), F.sum("files_timed")).alias(
            "mean_delay_seconds"
        ),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
    return totals.join(oldest_pending, "hour_start", "left")


def _whole_hours_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) / 3600).cast("bigint")


def _fill_missing_hours(active_hours: DataFrame, now: Column | None) -> DataFrame:
    """Add rows for the idle hours after each active hour, since a stall produces no events."""
    hour = col("hour_start")
    last_hour = hour if now is None else greatest(hour, hour_start(now))
    span_hours = _whole_hours_between(
        hour, coalesce("after.hour_start", last_hour + hours_interval(1))
    )
    exploded = active_hours.withColumn(
        "later", explode(sequence(lit(0), span_hours - 1))
    )
    masked_metrics = {
        name: when(col("later") == 0, col(name))
        for name in (*_COUNT_COLUMNS, *_DELAY_COLUMNS)
    }
    return exploded.withColumns(
        {"hour_start": hour + hours_interval(col("later")), **masked_metrics}
    ).fillna(0, _COUNT_COLUMNS)


def _store_activity(draft: Transaction, updated_hours: DataFrame) -> None:
    if FEED_ACTIVITY in draft:
        updated_hours = upsert(
            draft.read(FEED_ACTIVITY),
            checkpoint(updated_hours),
            ["hour_start", "arrived_in"],
        )
    draft.replace(
        FEED_HEALTH, compute_feed_health(draft.replace(FEED_ACTIVITY, updated_hours))
    )


FRESHNESS_CONSUMER = Consumer(
    "freshness",
    _store_activity,
    prepare=hourly_activity,
    settings=_SMALL_STATE_SETTINGS,
)
"""Maintains ``feed_activity`` and ``feed_health`` from the output of :func:`build_file_events`."""


def monitor_freshness(
    events: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Stream new events from :func:`build_file_events`, then store and return feed health up to ``now`` (UTC)."""
    feed = NotificationFeed(warehouse, events.schema)
    if not feed.is_new:
        FRESHNESS_CONSUMER.run(feed.stream(), warehouse)
    for _ in feed.post(
        events.join(feed.entries(), ["source_file", "event"], "left_anti"),
        "event_at",
        lit(1),
    ):
        FRESHNESS_CONSUMER.run(feed.stream(), warehouse)
    end_time = lit(now.isoformat()).cast("timestamp_ntz")
    return warehouse.save(
        FEED_HEALTH, compute_feed_health(warehouse.read(FEED_ACTIVITY), end_time)
    )

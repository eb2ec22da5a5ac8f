"""Jobs that backfill a stream consumer from the input tables and return its output.

The input is delivered in chunks. The consumer stops after each and resumes from its checkpoint.
Rerunning a job on the same warehouse processes only the input added since the previous run.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, lit, percentile_approx

from changefold.schema import (
    DIM_ORDER,
    FACT,
    ORDER_STATE,
    RAW_LANDING,
    RAW_LANDING_SCHEMA,
)
from changefold.sinks.warehouse import Version, Warehouse
from changefold.sources.incoming import IncomingFolder
from changefold.sources.tables import read_change_files, read_landing, read_table
from changefold.streaming import alerts, audit, freshness, history, tables, totals
from changefold.streaming.backfill import backfill
from changefold.streaming.consumer import Consumer


def _backfill_oldest_first(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, consumer: Consumer
) -> Version:
    return backfill(
        read_landing(spark, data_dir), consumer, Warehouse(spark, warehouse_dir)
    )


def _backfill_newest_first(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, consumer: Consumer
) -> Version:
    """Backfill in reverse so recent changes are available first. The consumer must accept out-of-order input."""
    return backfill(
        read_landing(spark, data_dir),
        consumer,
        Warehouse(spark, warehouse_dir),
        newest_first=True,
    )


def stream_land_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Watch a folder for new change files, and ingest each file exactly once.

    Returns the raw landing table: every record as untrimmed text, with its source file and row number.
    The older half of the archive is unpacked and ingested first, then the stream resumes for the rest.
    """
    files = read_table(spark, data_dir, "change_files")
    warehouse = Warehouse(spark, warehouse_dir)
    median_modified_at = files.agg(percentile_approx("modified_at", 0.5)).scalar()
    for file_filter in (col("modified_at") <= median_modified_at, lit(True)):
        incoming = IncomingFolder.unpack(
            files.where(file_filter), f"{warehouse.root}/incoming"
        )
        tables.make_landing_consumer(incoming).run(incoming.arrivals(), warehouse)
    return warehouse.live().read_or_empty(RAW_LANDING, RAW_LANDING_SCHEMA)


def stream_dedupe_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the deduplicated change log with delivery counts, however late duplicates arrive.

    Keeps the record with the lowest source file name and row number rather than the first to arrive, so
    the result matches a batch run regardless of arrival order.
    """
    return _backfill_newest_first(
        spark, data_dir, warehouse_dir, tables.DEDUPE_CONSUMER
    ).read(tables.COUNTED_CHANGE_LOG)


def stream_order_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of each order, handling out-of-order deliveries.

    A late duplicate from a file whose name sorts earlier retracts the change it replaces, even if that
    change is a delete.
    """
    return _backfill_newest_first(
        spark, data_dir, warehouse_dir, tables.ORDER_STATE_CONSUMER
    ).read(ORDER_STATE)


def stream_publish_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Continuously publish the dimension and fact tables, and return the orders with their fact row counts.

    Each micro-batch upserts all three tables and appends their row counts to the audit table in one commit.
    """
    live_version = _backfill_oldest_first(
        spark, data_dir, warehouse_dir, tables.PUBLISH_CONSUMER
    )
    fact_counts = (
        live_version.read(FACT)
        .groupBy(col("order_id").alias("fact_order_id"))
        .agg(count("*").alias("fact_rows"))
    )
    orders = live_version.read(DIM_ORDER).join(
        fact_counts, equal_null("order_id", "fact_order_id"), "left"
    )
    return orders.drop("published_at", "fact_order_id")


def stream_batch_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record each file's row counts and rule failures exactly once.

    Returns one row per file. Rows missing an order ID, a sequence number or a valid op are counted and
    saved as ``failing_rows`` without stopping the stream.
    """
    live_version = _backfill_oldest_first(
        spark, data_dir, warehouse_dir, audit.AUDIT_CONSUMER
    )
    return live_version.read(audit.BATCH_AUDIT).drop("invocation_id", "loaded_at")


def stream_open_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the count and total amount of open orders by status.

    Each order is counted only under its current status. A late-arriving change updates no values, but a
    late-arriving delete still closes the order.
    """
    return _backfill_oldest_first(
        spark, data_dir, warehouse_dir, totals.OPEN_TOTALS_CONSUMER
    ).read(totals.OPEN_TOTALS)


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts by op, excluding redeliveries but including late-arriving changes.

    Windows use event time (``changed_at``) with no watermark, so a change updates its window however late
    it arrives.
    """
    return _backfill_oldest_first(
        spark, data_dir, warehouse_dir, totals.HOURLY_CHANGES_CONSUMER
    ).read(totals.HOURLY_CHANGES)


def stream_order_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 order history, correcting validity ranges for late-arriving changes.

    Returns one row per change, valid until the order's next change. A late change splits the range it
    falls in, and a late delete flags all subsequent ranges.
    """
    return _backfill_oldest_first(
        spark, data_dir, warehouse_dir, history.HISTORY_CONSUMER
    ).read(history.ORDER_HISTORY)


def stream_post_delete_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit one alert per post-delete change, whether the change or the delete arrives first.

    ``detected_in`` is the first file by which both the change and a delete with a lower ``tx_seq`` have arrived.
    """
    return _backfill_oldest_first(
        spark, data_dir, warehouse_dir, alerts.POST_DELETE_CONSUMER
    ).read(alerts.POST_DELETE_ALERTS)


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the list of orders that were not paid, cancelled or deleted within a day of opening.

    An order is listed once the feed's latest event time passes its ``due_at``. An on-time payment that
    arrives late removes it from the list.
    """
    return alerts.find_unpaid_orders(
        _backfill_oldest_first(
            spark, data_dir, warehouse_dir, alerts.SETTLEMENT_CONSUMER
        )
    )


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Monitor hourly feed freshness: arrivals, publications, backlog, latency and alerts.

    Metrics run up to ``now`` (UTC, defaulting to the current time) and are saved as ``feed_health``. Alerts
    fire when files stop arriving, pending files stop loading, or a file is pending for too long. Where
    the ledger has no timestamps, latency is null and the backlog is a lower bound.
    """
    events = freshness.build_file_events(
        read_change_files(spark, data_dir), read_table(spark, data_dir, "load_ledger")
    )
    return freshness.monitor_freshness(
        events,
        Warehouse(spark, warehouse_dir),
        now or datetime.now(UTC).replace(tzinfo=None),
    )

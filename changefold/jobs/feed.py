"""Reporting jobs for the change feed: batches, deliveries and run history."""

from pyspark.sql import DataFrame, SparkSession

from changefold.plans import batches, deliveries, runs
from changefold.sinks.warehouse import Warehouse
from changefold.sources.tables import read_landing, read_table


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed: total, open and deleted orders, applied changes and ignored redeliveries.

    Always returns one row. A redelivery is a row whose ``tx_seq`` appears in an earlier file. Duplicates
    within the first file containing that ``tx_seq`` are also dropped, but are not counted.
    """
    return deliveries.summary(read_landing(spark, data_dir))


def classify_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing row as applied, redelivered or a duplicate within its file.

    Use this to trace why a record had no effect: ``applied_record_key`` identifies the applied copy,
    and ``delivery_rank`` ranks all copies in landing order.
    """
    return deliveries.classified(read_landing(spark, data_dir))


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropped duplicates whose values differ from the applied change.

    A source should never send two versions of one ``tx_seq``. ``differing_columns`` lists the mismatches,
    and ``lost_delete`` flags the worst case, in which only the dropped duplicate was a delete.
    """
    return deliveries.find_conflicting_duplicates(read_landing(spark, data_dir))


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize redelivery delays, measured in files, to size a consumer's deduplication window.

    Returns one row per distance in files between a redelivery and its applied copy. ``share_so_far`` is
    the cumulative share of redeliveries that a window of that many files would catch.
    """
    return deliveries.redelivery_delays(read_landing(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing sequence number ranges to re-request from the source.

    Returns one row per gap between the lowest and highest landed sequence numbers, with the first files
    that contain the numbers on either side of the gap.
    """
    return deliveries.find_sequence_gaps(read_landing(spark, data_dir))


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's record counts and its effect on the published tables.

    Returns one row per file. Redeliveries are counted separately and all other records by op.
    ``fact_rows`` and ``orders_open`` are totals after the load, while ``orders_added`` and
    ``orders_deleted`` are per-file deltas.
    """
    return batches.build_load_report(read_landing(spark, data_dir))


def batch_offsets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the offset table, which shows what a reader filtering on the high-water mark would miss.

    Returns one row per file, with its range of applied sequence numbers and the resulting ``watermark``.
    ``late_changes`` fall below the previous file's watermark, and ``max_lag`` is their largest lag.
    """
    return Warehouse(spark, warehouse_dir).save(
        "batch_offsets", batches.offsets(read_landing(spark, data_dir))
    )


def batch_net_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each load's net order changes, partitioned by batch so each can be read independently.

    Returns one row per file and order ``added``, ``updated`` or ``deleted``, with before and after
    values. Downstream systems can apply these without handling redeliveries or late-arriving changes.
    """
    changes = batches.compute_net_changes(read_landing(spark, data_dir)).hint(
        "rebalance", "batch"
    )
    saved_changes = Warehouse(spark, warehouse_dir).save(
        "batch_net_changes", changes, partition_by=["batch"]
    )
    # Spark reads an empty-string partition value back as null.
    return saved_changes.fillna("", ["batch"])


def orders_touched_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch that supplied each order's current values, and whether it is the latest batch.

    Redeliveries and late-arriving changes with a lower ``tx_seq`` update no values and are ignored.
    """
    return batches.get_latest_batch_per_order(read_landing(spark, data_dir))


def open_book_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of open orders by status at the end of each batch.

    This summarizes the point-in-time mart over time, so it also includes late-arriving changes.
    """
    return batches.summarize_open_orders_by_batch(read_landing(spark, data_dir))


def as_of_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point-in-time mart rows restated by changes that arrived after their batch was loaded.

    Returns one row per batch and order whose values now (``final_``) differ from those computed from the
    files up to that batch (``known_``). Reports generated at the time used the known values.
    """
    return batches.find_restatements(read_landing(spark, data_dir))


def recent_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 rows of the row-count audit.

    ``recency`` ranks them newest first across all models.
    """
    return runs.recent_audit(read_table(spark, data_dir, "model_audit"))


def audit_row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's row count across builds, flagging decreases and incomplete builds.

    Upserts never remove rows, so a dimension or fact table may shrink only on a reset, which is a build
    whose counts are all 0. A build is complete if it audited all five models.
    """
    return runs.detect_row_count_drift(read_table(spark, data_dir, "model_audit"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last twelve runs since the latest reset.

    Runs are ordered oldest first and include failures. The reset itself is the first history entry.
    """
    return runs.recent_runs(read_table(spark, data_dir, "run_log"))


def run_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-run deltas for orders opened, orders deleted and redeliveries ignored.

    Returns one row per successful load, with the difference between its totals and those of the previous
    successful run. A missing total is treated as 0.
    """
    return runs.run_deltas(read_table(spark, data_dir, "run_log"))

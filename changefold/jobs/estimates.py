"""Jobs for approximate aggregation, prediction and anomaly detection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changefold.learning import deletion, forecast, outliers
from changefold.operators.bloom import BloomFilter
from changefold.plans import estimates
from changefold.schema import LINEAGE_COLUMNS
from changefold.session import checkpoint, run_concurrently
from changefold.sinks.warehouse import Warehouse
from changefold.sources.tables import read_landing, read_table
from changefold.workflows.summaries import sketch_new_files

log = logging.getLogger(__name__)


def approx_distinct_by_batch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct order and customer counts from stored per-file sketches.

    The sketches are mergeable, so adding a file does not require rescanning earlier ones. Their standard
    error is below 1%. All landed rows are included, and null IDs are ignored.
    """
    return estimates.estimate_distinct_ids(
        sketch_new_files(Warehouse(spark, warehouse_dir), read_landing(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of open order amounts by status.

    ``p50``, ``p90`` and ``p99`` are observed amounts with a rank error of at most 0.01% of the
    group size.
    """
    return estimates.estimate_amount_quantiles(read_landing(spark, data_dir))


def approx_hot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot order and customer keys (heavy hitters) in the feed without counting every key.

    Returns every ID that accounts for at least 1% of the landed rows, and none below 0.5%. Hot keys are
    an early sign of a retry loop at the source.
    """
    return estimates.find_hot_keys(read_landing(spark, data_dir))


def approx_seen_sequence_filter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the published sequence numbers and test landed rows against it.

    One row per landed row with a non-null ``tx_seq``. If ``maybe_published`` is false, the change is
    definitely new, so only the remaining rows need an exact lookup.
    """
    bloom_filter = BloomFilter.build(
        read_table(spark, data_dir, "stored_changes"), "tx_seq"
    )
    saved_filter = BloomFilter(
        Warehouse(spark, warehouse_dir).save("published_sequences", bloom_filter.ranges)
    )
    deliveries_df = (
        read_landing(spark, data_dir)
        .where("tx_seq is not null")
        .select(*LINEAGE_COLUMNS, "tx_seq")
    )
    return saved_filter.screen(deliveries_df, "tx_seq", "maybe_published")


def predict_order_deletion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the deletion model, then score a 20% holdout set of orders.

    ``delete_probability`` is the probability that an order is later deleted, based only on its insert.
    Holdout log loss and ROC AUC are written to ``deletion_model_quality``.
    """
    labelled_df = checkpoint(
        deletion.get_labelled_inserts(read_landing(spark, data_dir))
    )
    is_holdout = col("order_id") % 5 == 0
    draft = Warehouse(spark, warehouse_dir).draft()
    deletion.DeletionModel.fit(labelled_df.where(~is_holdout)).save(draft)
    model = deletion.DeletionModel.load(draft)
    predictions_df = model.score(labelled_df.where(is_holdout)).select(
        "order_id", "was_deleted", "delete_probability"
    )
    metrics_df = draft.replace(
        "deletion_model_quality",
        deletion.evaluate_predictions(predictions_df, model.base_rate),
    )
    draft.commit()
    log.info("Held-out quality of the deletion model: %s", metrics_df.first().asDict())
    return predictions_df


def forecast_hourly_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save next week's hourly forecast and return a backtest of the same model on the last week.

    Forecasting the volume of applied changes helps with capacity planning. The backtest predicts the last
    168 hours from earlier data only. Its error and that of a seasonal naive baseline (repeating the
    previous week) are written to ``forecast_errors``.
    """
    hourly_counts_df = checkpoint(
        forecast.count_hourly_changes(read_landing(spark, data_dir))
    )
    draft = Warehouse(spark, warehouse_dir).draft()
    backtest_df, _ = run_concurrently(
        spark,
        lambda: draft.replace(
            "forecast_last_week",
            forecast.forecast_week(hourly_counts_df, held_out=True),
        ),
        lambda: draft.replace(
            "forecast_next_week",
            forecast.forecast_week(hourly_counts_df).drop("actual_changes"),
        ),
    )
    errors_df = draft.replace(
        "forecast_errors", forecast.compute_forecast_errors(backtest_df)
    )
    draft.commit()
    log.info("Mean absolute errors over the last week: %s", errors_df.first().asDict())
    return backtest_df.drop("week_before", "method")


def score_unusual_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch for anomalies in size, op distribution, nulls, lateness and redeliveries.

    One row per file. ``score`` is the largest absolute robust z-score relative to the median across
    batches, and ``unusual_traits`` lists the anomalous metrics.
    """
    return outliers.score_batches(
        checkpoint(outliers.profile_batches(read_landing(spark, data_dir)))
    )

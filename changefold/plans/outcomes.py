"""Outcome metrics for each load in the ledger, computed for all loads at once.

Loads run in ledger order, but duplicates of a change are ranked by file name, so a later load can supersede a change
that an earlier one applied. Records are pre-aggregated per load, so a window partition has at most one row per load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, zeroifnull

from changefold.functions.compare import is_true
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.keyed import broadcast_if_small, union_all
from changefold.plans.batches import OP_COUNT_COLUMNS, op_count_aggregates
from changefold.session import checkpoint


def summarize_load_outcomes(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each ledger entry, count valid ``records`` by op, redeliveries, and fact rows and open orders after the load."""
    numbered_ledger = ordered.with_global_measures(
        ledger, ["load_no", "source_file"], run_no=ordered.row_number()
    )
    runs = checkpoint(numbered_ledger.select("run_no", "source_file"))
    deliveries = checkpoint(
        _aggregate_deliveries(
            records.join(broadcast_if_small(runs, runs.count()), "source_file")
        )
    )

    is_redelivery = is_true(col("kept.source_file") < col("own.source_file"))
    applied_changes = deliveries.where(~is_redelivery)
    partial_metrics = [
        runs,
        deliveries.where(is_redelivery).select(
            "run_no", col("records").alias("redelivered")
        ),
        applied_changes.select(
            "run_no", *OP_COUNT_COLUMNS, isnull("kept").cast("int").alias("fact_rows")
        ),
        _compute_open_order_deltas(applied_changes),
    ]
    measures = (*OP_COUNT_COLUMNS, "redelivered", "fact_rows", "orders_open")
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in measures)
    per_run = (
        union_all(partial_metrics)
        .groupBy("run_no")
        .agg(F.max("source_file").alias("source_file"), *sum_exprs)
    )
    return ordered.with_global_measures(
        per_run, ["run_no"], **{name: ordered.total(name) for name in measures[-2:]}
    )


def _aggregate_deliveries(records: DataFrame) -> DataFrame:
    """Count records per change and load, with the top-ranked delivery of that load (``own``) and prior loads (``kept``)."""
    delivery = struct(
        "source_file", "row_num", "order_id", is_delete().cast("int").alias("deletes")
    )
    per_load = records.groupBy("tx_seq", "run_no")
    delivery_counts = per_load.agg(
        count("*").alias("records"),
        *op_count_aggregates(),
        F.min(delivery).alias("own")
    )
    prior_loads_window = (
        Window.partitionBy("tx_seq")
        .orderBy("run_no")
        .rowsBetween(*ordered.PRECEDING_FRAME)
    )
    return delivery_counts.withColumn("kept", F.min("own").over(prior_loads_window))


def _compute_open_order_deltas(applied_changes: DataFrame) -> DataFrame:
    """Return ``orders_open`` deltas: 1 or -1 where a load opens or closes an order by adding or superseding a change."""
    signed_changes = applied_changes.selectExpr(
        "run_no", "stack(2, own, 1, kept, -1) as (copy, sign)"
    ).where("copy is not null")
    net_counts = signed_changes.groupBy("copy.order_id", "run_no").agg(
        F.sum("sign").alias("changes"),
        F.sum(col("sign") * col("copy.deletes")).alias("deletes"),
    )

    def is_open(frame: ordered.Frame) -> Column:
        window = Window.partitionBy("order_id").orderBy("run_no").rowsBetween(*frame)
        return is_true(
            (F.sum("changes").over(window) > 0) & (F.sum("deletes").over(window) == 0)
        ).cast("int")

    return net_counts.select(
        "run_no",
        (is_open(ordered.CUMULATIVE_FRAME) - is_open(ordered.PRECEDING_FRAME)).alias(
            "orders_open"
        ),
    )

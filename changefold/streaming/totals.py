"""Consumers that maintain running totals by applying each micro-batch's additions and retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from changefold.functions.measures import hour_start, sum_money
from changefold.operators.keyed import union_all
from changefold.plans.batches import OP_COUNT_COLUMNS, op_conditions
from changefold.plans.models import is_open
from changefold.sinks.warehouse import Transaction
from changefold.streaming.consumer import Consumer
from changefold.streaming.sequential import MicroBatch, build_sequential_consumer
from changefold.streaming.tables import advance_state

OPEN_TOTALS = "open_totals"
HOURLY_CHANGES = "hourly_changes"


def _union_with_stored(
    draft: Transaction, table: str, deltas: list[DataFrame]
) -> DataFrame:
    return union_all([*deltas, draft.read(table)] if table in draft else deltas)


def _update_open_totals(draft: Transaction, deliveries: DataFrame) -> None:
    def compute_deltas(states: DataFrame, sign: int) -> DataFrame:
        return states.where(is_open()).select(
            "status",
            lit(sign).alias("open_orders"),
            (col("amount") * sign).alias("open_amount"),
        )

    before, after = advance_state(draft, deliveries)
    totals = (
        _union_with_stored(
            draft, OPEN_TOTALS, [compute_deltas(after, 1), compute_deltas(before, -1)]
        )
        .groupBy("status")
        .agg(
            F.sum("open_orders").alias("open_orders"),
            sum_money("open_amount").alias("open_amount"),
        )
    )
    draft.replace(OPEN_TOTALS, totals.where("open_orders > 0"))


def _update_hourly_changes(draft: Transaction, batch: MicroBatch) -> None:
    op_indicators = (
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in op_conditions().items()
    )
    deltas = batch.changes().select(
        hour_start(col("changed_at")).alias("hour_start"), *op_indicators
    )
    totals = (
        _union_with_stored(draft, HOURLY_CHANGES, [deltas])
        .groupBy("hour_start")
        .agg(*(F.sum(name).alias(name) for name in OP_COUNT_COLUMNS))
    )
    draft.replace(HOURLY_CHANGES, totals)


OPEN_TOTALS_CONSUMER = Consumer("open_totals", _update_open_totals)
"""Maintains ``open_totals``: the count and total amount of open orders by current status."""

HOURLY_CHANGES_CONSUMER = build_sequential_consumer(
    "hourly_changes", _update_hourly_changes, "op", "changed_at"
)
"""Maintains ``hourly_changes``: counts of applied changes by op and event-time hour."""

"""Consumers that detect post-delete changes and unpaid orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from changefold.functions.compare import is_true
from changefold.functions.measures import hours_interval
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.lookup import BatchKeyFilter
from changefold.schema import CHANGE_LOG, INSERT
from changefold.session import checkpoint
from changefold.sinks.warehouse import Transaction, Version
from changefold.streaming.sequential import (
    LAST_FILE_KEY,
    MicroBatch,
    build_sequential_consumer,
)

POST_DELETE_ALERTS = "post_delete_alerts"
SETTLEMENTS = "order_settlements"
_SETTLED_STATUSES = ("paid", "shipped", "cancelled")


def _emit_post_delete_alerts(draft: Transaction, batch: MicroBatch) -> None:
    """Emit each alert in the micro-batch that contains the change or the delete, whichever arrives later.

    The only historical rows needed are therefore deletes, and changes with a higher ``tx_seq`` than a new delete.
    """
    changes = draft.append(CHANGE_LOG, batch.order_changes().drop("row_num"))
    is_new_alert = lit(True)
    if draft.base.row_count(CHANGE_LOG):
        new_delete_seq = F.min(when(is_delete(), col("tx_seq"))).alias("new_delete_seq")
        key_filter = BatchKeyFilter(changes, "order_id")
        is_relevant = is_delete() | (col("tx_seq") > col("new_delete_seq"))
        prior_changes = draft.base.read(
            CHANGE_LOG,
            lambda log: key_filter.rows_where(log, new_delete_seq, is_relevant),
        )
        changes = changes.unionByName(checkpoint(prior_changes))
        is_new_alert = col("detected_in") > draft.base.marks[LAST_FILE_KEY]

    order_window = ordered.build_window(changes, ["order_id"], ["tx_seq"]).calculate(
        delete_file=ordered.lowest(when(is_delete(), col("source_file")))
    )
    violations = order_window.rows().where(
        col("delete_file").isNotNull() & ~is_true(is_delete())
    )
    alerts = violations.select(
        "tx_seq",
        "order_id",
        "op",
        "status",
        "amount",
        greatest("source_file", "delete_file").alias("detected_in"),
    )
    draft.append(POST_DELETE_ALERTS, alerts.where(is_new_alert))


def _track_settlements(draft: Transaction, batch: MicroBatch) -> None:
    """Update the three min/max aggregates that determine if an order is unpaid. They merge in any arrival order."""
    is_settlement = is_delete() | col("status").isin(*_SETTLED_STATUSES)
    updates = batch.order_changes().select(
        "order_id",
        when(
            col("op") == INSERT, struct("tx_seq", "customer_id", "amount", "changed_at")
        ).alias("opening"),
        when(is_settlement, col("changed_at")).alias("settled_at"),
        col("changed_at").alias("last_changed_at"),
    )
    if draft.row_count(SETTLEMENTS):
        draft.rewrite(
            SETTLEMENTS,
            "order_id",
            batch.deliveries,
            lambda stored: _aggregate_settlements(updates.unionByName(stored)),
        )
    else:
        draft.append(SETTLEMENTS, _aggregate_settlements(updates))


def _aggregate_settlements(df: DataFrame) -> DataFrame:
    return df.groupBy("order_id").agg(
        F.min("opening").alias("opening"),
        F.min("settled_at").alias("settled_at"),
        F.max("last_changed_at").alias("last_changed_at"),
    )


def find_unpaid_orders(version: Version, grace_hours: int = 24) -> DataFrame:
    """Return the orders not settled or deleted within the grace period, as of the feed's latest event time."""
    orders = version.read(SETTLEMENTS)
    max_event_time = orders.agg(F.max("last_changed_at")).scalar()
    due_at = col("opening.changed_at") + hours_interval(grace_hours)
    return orders.where(
        (due_at < max_event_time) & ~is_true(col("settled_at") <= due_at)
    ).select(
        "order_id",
        "opening.customer_id",
        "opening.amount",
        col("opening.changed_at").alias("opened_at"),
        due_at.alias("due_at"),
    )


POST_DELETE_CONSUMER = build_sequential_consumer(
    "post_delete_alerts", _emit_post_delete_alerts, "op", "order_id", "status", "amount"
)
"""Appends each change that follows a delete of its order to ``post_delete_alerts``, exactly once."""

SETTLEMENT_CONSUMER = build_sequential_consumer("unpaid_orders", _track_settlements)
"""Maintains ``order_settlements``, the table queried by :func:`find_unpaid_orders`."""

"""Maintain the point-in-time (SCD Type 2) history of every order, correcting it for late-arriving changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from changefold.files import escape_glob_path
from changefold.functions.compare import is_distinct_from, is_true
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.keyed import union_all
from changefold.operators.lookup import BatchKeyFilter
from changefold.session import temporary_folder
from changefold.sinks.warehouse import Transaction
from changefold.streaming.sequential import MicroBatch, build_sequential_consumer

ORDER_HISTORY = "order_history"
_HISTORY_COLUMNS = (
    "order_id",
    "valid_from_seq",
    "valid_to_seq",
    "status",
    "amount",
    "is_deleted",
)


def _upsert_history(draft: Transaction, batch: MicroBatch) -> None:
    """Upsert the new validity ranges, and only those stored ranges that they split or mark as deleted.

    Ranges that end before an order's earliest new change cannot change, and are skipped. The first
    range that is read carries their delete flag forward.
    """
    changes = batch.order_changes().select(
        "order_id",
        col("tx_seq").alias("valid_from_seq"),
        "status",
        "amount",
        is_true(is_delete()).alias("is_deleted"),
    )
    with temporary_folder(draft.spark, "history") as temp_dir:
        changes = _materialize(changes, f"{temp_dir}/entries")
        stored = changes.limit(0).withColumn("valid_to_seq", col("valid_from_seq"))
        if draft.row_count(ORDER_HISTORY):
            key_filter = BatchKeyFilter(changes, "order_id")
            min_new_seq = F.min("valid_from_seq").alias("new_seq")
            may_change = col("valid_to_seq").isNull() | (
                col("valid_to_seq") > col("new_seq")
            )
            stored = _materialize(
                key_filter.rows_where(
                    draft.read(ORDER_HISTORY), min_new_seq, may_change
                ),
                f"{temp_dir}/stored",
            )
        draft.upsert(
            ORDER_HISTORY,
            _find_changed_ranges(changes, stored),
            "valid_from_seq",
            among=stored,
        )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` as Parquet. Most scans need only one or two columns, and a checkpoint would decode all."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def _find_changed_ranges(changes: DataFrame, stored: DataFrame) -> DataFrame:
    range_state = struct("valid_to_seq", "is_deleted")
    order_window = ordered.build_window(
        union_all([changes, stored.withColumn("was", range_state)]),
        ["order_id"],
        ["valid_from_seq"],
    )
    with_next = order_window.calculate(
        after=ordered.lead("valid_from_seq"), deleted=ordered.highest("is_deleted")
    ).rows()
    ranges = with_next.withColumns(
        {"valid_to_seq": col("after.valid_from_seq"), "is_deleted": col("deleted")}
    )
    return ranges.where(is_distinct_from("was", range_state)).select(*_HISTORY_COLUMNS)


HISTORY_CONSUMER = build_sequential_consumer(
    "order_history", _upsert_history, "op", "order_id", "status", "amount"
)
"""Maintains ``order_history``: one row per change, valid until its order's next change."""

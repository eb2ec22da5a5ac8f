"""Reconcile and merge the change log with a previously published order table.

Key uniqueness is not enforced on stored tables, so an order may have any number of rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when, zeroifnull

from changefold.functions.compare import (
    any_of,
    is_distinct_from,
    explode_matching_names,
    is_true,
)
from changefold.operators.apply import is_delete, merge_states
from changefold.operators.keyed import union_all
from changefold.plans.log import get_valid_changes
from changefold.plans.models import build_order_states, changes_to_order_states
from changefold.schema import ORDER_VALUE_COLUMNS, STATE_COLUMNS


def _merge_with_changes(
    stored_orders: DataFrame, changes: DataFrame, stored_wins_ties: bool
) -> DataFrame:
    stored_states = stored_orders.where("order_id is not null").select(*STATE_COLUMNS)
    deleted_at = when(col("is_deleted"), col("deleted_at"))
    candidates = [
        stored_states.withColumns(
            {"wins_ties": lit(stored_wins_ties), "deleted_at": deleted_at}
        ),
        changes_to_order_states(changes).withColumn(
            "wins_ties", lit(not stored_wins_ties)
        ),
    ]
    precedence = ["latest_tx_seq", "wins_ties", *ORDER_VALUE_COLUMNS]
    return merge_states(union_all(candidates), ["order_id"], precedence).drop(
        "wins_ties"
    )


def upsert_orders(stored_orders: DataFrame, landing: DataFrame) -> DataFrame:
    """Incrementally upsert new changes into the stored orders, preserving deletes from both sides.

    The stored row takes precedence on equal sequence numbers, so the merge is idempotent.
    """
    states = _merge_with_changes(
        stored_orders, get_valid_changes(landing), stored_wins_ties=True
    )
    return states.withColumn("is_deleted", is_true("is_deleted"))


def compute_repairs(stored_orders: DataFrame, stored_changes: DataFrame) -> DataFrame:
    """Return the corrected state and ``repair`` type for each missing, duplicated or incorrect order.

    The history may also be missing changes, so it is merged with the stored rows instead of replacing
    them. A repair therefore never undoes a delete or reverts to an earlier sequence number.
    """
    history = stored_changes.where("order_id is not null and tx_seq is not null")
    state = struct(*STATE_COLUMNS)
    stored_summary = stored_orders.groupBy("order_id").agg(
        count("*").alias("stored_rows"), F.max(state).alias("stored")
    )
    repair_type = (
        when(col("stored_rows").isNull(), "restored")
        .when(col("stored_rows") > 1, "collapsed")
        .when(is_distinct_from("stored", state), "corrected")
    )
    repaired_states = _merge_with_changes(
        stored_orders, history, stored_wins_ties=False
    ).join(stored_summary, "order_id", "left")
    return repaired_states.select(*STATE_COLUMNS, repair_type.alias("repair")).where(
        "repair is not null"
    )


def preview_upsert(stored_orders: DataFrame, landing: DataFrame) -> DataFrame:
    """Report an upsert's effect on each order, and whether it would undo a delete or lower the sequence number."""
    values = struct("latest_tx_seq", *ORDER_VALUE_COLUMNS)
    stored_summary = (
        stored_orders.where("order_id is not null")
        .groupBy("order_id")
        .agg(
            count("*").alias("stored_rows"),
            F.max(values).alias("old"),
            bool_or("is_deleted").alias("was_deleted"),
        )
    )
    incoming_states = build_order_states(get_valid_changes(landing)).select(
        "order_id", values.alias("new"), "is_deleted"
    )
    effect = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "keep")
        .when(
            (col("stored_rows") == 1) & ~is_distinct_from("old", "new"), "same_values"
        )
        .otherwise("replace")
    )
    return stored_summary.join(incoming_states, "order_id", "full").select(
        "order_id",
        effect.alias("effect"),
        zeroifnull("stored_rows").alias("stored_rows"),
        (
            is_true("was_deleted") & col("new").isNotNull() & ~is_true("is_deleted")
        ).alias("would_undelete"),
        is_true(col("old.latest_tx_seq") > col("new.latest_tx_seq")).alias(
            "would_go_back"
        ),
    )


def diff_states(old_states: DataFrame, new_states: DataFrame) -> DataFrame:
    """Return orders that are in only one state table or differ in sequence number, status, amount or delete flag."""
    fields = ("tx_seq", "status", "amount", "deleted")
    state = struct(
        col("latest_tx_seq").alias("tx_seq"),
        "status",
        "amount",
        is_true("is_deleted").alias("deleted"),
    )
    joined_states = old_states.select("order_id", state.alias("old")).join(
        new_states.select("order_id", state.alias("new")), "order_id", "full"
    )
    effect = (
        when(col("new").isNull(), "removed")
        .when(col("old").isNull(), "added")
        .otherwise("changed")
    )
    return joined_states.where(is_distinct_from("old", "new")).select(
        "order_id",
        effect.alias("effect"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in fields
        ),
    )


def find_inconsistencies(
    stored_orders: DataFrame, stored_changes: DataFrame
) -> DataFrame:
    """Return one row per order and type of inconsistency between the order table and the published history.

    The tables are unioned and aggregated by values, then by sequence number, then by order. A join
    would fan out when both sides have duplicate keys.
    """
    published_orders = stored_orders.where("order_id is not null").select(
        "order_id",
        col("latest_tx_seq").alias("tx_seq"),
        *ORDER_VALUE_COLUMNS,
        lit(1).alias("order_rows"),
        struct("is_deleted").alias("flag"),
    )
    history = stored_changes.where(
        "order_id is not null and tx_seq is not null"
    ).select(
        "order_id",
        "tx_seq",
        *ORDER_VALUE_COLUMNS,
        lit(True).alias("in_history"),
        is_delete().alias("is_deleted"),
    )
    combined = union_all([published_orders, history]).withColumns(
        {"least_flag": col("flag"), "greatest_flag": col("flag")}
    )
    rollup_exprs = [
        F.sum("order_rows").alias("order_rows"),
        F.min("least_flag").alias("least_flag"),
        F.max("greatest_flag").alias("greatest_flag"),
        bool_or("in_history").alias("in_history"),
        bool_or("is_deleted").alias("is_deleted"),
    ]
    by_values = combined.groupBy("order_id", "tx_seq", *ORDER_VALUE_COLUMNS).agg(
        *rollup_exprs
    )
    by_seq = by_values.groupBy("order_id", "tx_seq").agg(
        *rollup_exprs, bool_or(col("in_history").isNull()).alias("unexplained_values")
    )
    change = when(
        col("in_history"), struct("tx_seq", "order_rows", "unexplained_values")
    )
    by_order = by_seq.groupBy("order_id").agg(
        *rollup_exprs, F.max(change).alias("latest")
    )
    in_both_tables = col("in_history") & col("order_rows").isNotNull()
    problem_conditions = {
        "missing_order": col("order_rows").isNull(),
        "no_history": col("in_history").isNull(),
        "repeated_order": col("order_rows") > 1,
        "stale": in_both_tables & is_distinct_from("latest.order_rows", "order_rows"),
        "wrong_values": col("latest.unexplained_values"),
        "wrong_flag": in_both_tables
        & (
            is_distinct_from("least_flag.is_deleted", "is_deleted")
            | is_distinct_from("greatest_flag.is_deleted", "is_deleted")
        ),
    }
    return by_order.where(any_of(problem_conditions.values())).select(
        "order_id", explode_matching_names(problem_conditions).alias("problem")
    )

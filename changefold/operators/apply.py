"""Reduce changes to one state per key, using last-write-wins semantics with permanent deletes.

The merge is associative, commutative and idempotent. It therefore runs as an aggregation that
combines hot keys before the shuffle, and it can update a stored state without replaying its history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, max_by, struct, when

from changefold.operators.dedupe import dedupe_changes
from changefold.schema import DELETE


def is_delete(op: str = "op") -> Column:
    """Return whether a change is a delete, or null if its op is null."""
    return col(op) == DELETE


def changes_to_states(
    changes: DataFrame, op: str = "op", time: str = "changed_at"
) -> DataFrame:
    """Convert each change to a standalone state row by adding ``is_deleted`` and ``deleted_at``."""
    return changes.withColumns(
        {"is_deleted": is_delete(op), "deleted_at": when(is_delete(op), col(time))}
    )


def merge_states(
    states: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Merge states into one row per key.

    Values come from the row that ranks highest by ``precedence`` (nulls lowest). ``is_deleted`` is
    true if it is true on any row, and null if it is null on all. The earliest ``deleted_at`` is kept.
    """
    sort_key = struct(*precedence)
    value_columns = [
        name
        for name in states.columns
        if name not in {*key, *precedence, "is_deleted", "deleted_at"}
    ]
    merged = states.groupBy(*key).agg(
        (
            max_by(struct(*precedence, *value_columns), sort_key)
            if value_columns
            else F.max(sort_key)
        ).alias("_winner"),
        bool_or("is_deleted").alias("is_deleted"),
        F.min("deleted_at").alias("deleted_at"),
    )
    return merged.select(*key, "_winner.*", "is_deleted", "deleted_at").select(
        *states.columns
    )


def apply_changes(
    changes: DataFrame,
    key: Sequence[str],
    seq: str,
    op: str = "op",
    time: str = "changed_at",
) -> DataFrame:
    """Return the change with the highest ``seq`` per ``key``, plus ``is_deleted`` and ``deleted_at``.

    A change after a delete still updates the values but does not clear the flag. ``changes``
    must be deduplicated first, or a duplicate that should be dropped could mark its key as deleted.
    """
    return merge_states(changes_to_states(changes, op, time), key, [seq])


def current_state(
    deliveries: DataFrame,
    key: Sequence[str],
    seq: str,
    op: str = "op",
    time: str = "changed_at",
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate an at-least-once log on ``seq`` and apply it, renaming ``seq`` to ``latest_<seq>``.

    Among duplicates, the first row ordered by ``first_by`` is kept. By default, duplicates are ordered
    by all columns in schema order.
    """
    changes = dedupe_changes(
        deliveries,
        seq,
        first_by or [name for name in deliveries.columns if name != seq],
    )
    return apply_changes(changes, key, seq, op, time).withColumnRenamed(
        seq, f"latest_{seq}"
    )

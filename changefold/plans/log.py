"""Derive the change log from the landing table. All other plans build on this module."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    inline,
    struct,
    when,
)

from changefold.functions.keys import record_key
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.dedupe import dedupe_changes
from changefold.schema import LANDING_COLUMNS, LINEAGE_COLUMNS


def stage_landing(landing: DataFrame) -> DataFrame:
    """Return the landing rows with ``record_key`` as the first column."""
    return landing.select(record_key().alias("record_key"), *LANDING_COLUMNS)


def select_fields(landing: DataFrame, *fields: str) -> DataFrame:
    """Select the lineage columns, ``tx_seq`` and ``fields`` (all fields by default)."""
    return landing.select(
        [
            name
            for name in LANDING_COLUMNS
            if not fields or name in {*LINEAGE_COLUMNS, "tx_seq", *fields}
        ]
    )


def deduplicate_changes(landing: DataFrame, *fields: str) -> DataFrame:
    """Keep the earliest delivery of each ``tx_seq``, with its lineage columns and ``fields`` (all by default).

    Rows are sorted by the lineage columns, then by the fields. This breaks ties between rows with equal
    lineage and gives all branches of a plan the same shuffle, which Spark runs once and reuses.
    """
    deliveries = select_fields(landing, *fields)
    return dedupe_changes(
        deliveries, "tx_seq", [name for name in deliveries.columns if name != "tx_seq"]
    )


def get_valid_changes(landing: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated changes with a non-null ``tx_seq`` and ``order_id``."""
    selected_fields = ("order_id", *fields) if fields else ()
    return deduplicate_changes(
        landing.where("tx_seq is not null"), *selected_fields
    ).where("order_id is not null")


def build_order_window(landing: DataFrame, *fields: str) -> ordered.SegmentedWindow:
    """Build a window over the valid changes, partitioned by ``order_id`` and ordered by ``tx_seq``."""
    return ordered.build_window(
        get_valid_changes(landing, *fields),
        ["order_id"],
        ["tx_seq"],
        like=landing.where("tx_seq is not null and order_id is not null"),
    )


def compact_changes(landing: DataFrame) -> DataFrame:
    """Compact each order's history to the one to three changes that reproduce its current state.

    Keeps the latest change, the latest change with a non-null op, and the earliest delete by event time.
    """
    change = struct(
        "tx_seq",
        *(name for name in LANDING_COLUMNS if name not in {"tx_seq", "order_id"})
    )
    time_sort_key = struct(
        col("changed_at").isNull(), "changed_at", change.alias("change")
    )
    retained_changes = array(
        F.max(change),
        F.max(when(col("op").isNotNull(), change)),
        F.min(when(is_delete(), time_sort_key))["change"],
    )
    per_order = (
        get_valid_changes(landing)
        .groupBy("order_id")
        .agg(retained_changes.alias("needed"))
    )
    return per_order.select(
        "order_id", inline(array_distinct(array_compact("needed")))
    ).select(*LANDING_COLUMNS)

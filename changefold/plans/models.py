"""The published models: two dimensions, the change fact table and two marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from changefold.functions.keys import surrogate_key
from changefold.functions.measures import MONEY_TOTAL_TYPE
from changefold.operators import ordered
from changefold.operators.apply import changes_to_states, merge_states
from changefold.operators.as_of import (
    BatchCutoffs,
    count_states_as_of,
    count_keys_at_first_cutoffs,
    reindex_spans,
    build_state_spans,
)
from changefold.operators.keyed import union_all
from changefold.schema import (
    DIM_ORDER,
    FACT,
    OPEN_ORDERS,
    ORDER_AS_OF,
    ORDER_VALUE_COLUMNS,
    STATE_COLUMNS,
)

FACT_COLUMNS = (
    "tx_seq",
    "order_id",
    "customer_id",
    "op",
    "status",
    "amount",
    "changed_at",
    "source_file",
)


def changes_to_order_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the order state it would produce in isolation."""
    return (
        changes_to_states(changes)
        .withColumnRenamed("tx_seq", "latest_tx_seq")
        .select(*STATE_COLUMNS)
    )


def merge_order_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one state per order."""
    return merge_states(
        states.select(*STATE_COLUMNS),
        ["order_id"],
        ["latest_tx_seq", *ORDER_VALUE_COLUMNS],
    )


def build_order_states(changes: DataFrame) -> DataFrame:
    """Build the current state of each order from a deduplicated change log."""
    return merge_order_states(changes_to_order_states(changes))


def is_open() -> Column:
    """Return whether an order is open. An order whose ops are all null is neither open nor deleted."""
    return ~col("is_deleted")


def dim_order(states: DataFrame, published_at: Column) -> DataFrame:
    """Build the order dimension from order states."""
    return states.select(
        surrogate_key("order_id").alias("order_key"),
        surrogate_key("customer_id").alias("customer_key"),
        *STATE_COLUMNS,
        published_at.alias("published_at"),
    )


def build_dim_customer(customers: DataFrame, published_at: Column) -> DataFrame:
    """Build the customer dimension from customer IDs."""
    customer_key = surrogate_key("customer_id")
    return customers.select(
        customer_key.alias("customer_key"),
        "customer_id",
        published_at.alias("published_at"),
    )


def get_distinct_customers(changes: DataFrame) -> DataFrame:
    """Return the distinct customer IDs across all changes, including former owners of an order."""
    return changes.select("customer_id").distinct()


def build_fact_order_change(changes: DataFrame, published_at: Column) -> DataFrame:
    """Build the change fact table from applied changes."""
    return changes.select(*FACT_COLUMNS, published_at.alias("published_at"))


def get_open_orders(orders: DataFrame) -> DataFrame:
    """Return the current values of orders that were never deleted, regardless of status."""
    return orders.where(is_open()).select("order_id", *ORDER_VALUE_COLUMNS)


def build_order_as_of(changes: DataFrame) -> DataFrame:
    """Build a snapshot of every order as of each batch's highest sequence number."""
    cutoffs = BatchCutoffs(changes, "source_file", "tx_seq")
    return expand_spans_by_batch(build_order_spans(changes, cutoffs), cutoffs)


def build_order_spans(changes: DataFrame, cutoffs: BatchCutoffs) -> DataFrame:
    """Return one row per :func:`build_order_as_of` state with its cutoff range, breaking ties by highest amount."""
    return build_state_spans(changes, cutoffs, ["order_id"], ["amount", "status"])


def expand_spans_by_batch(spans: DataFrame, cutoffs: BatchCutoffs) -> DataFrame:
    """Expand spans from :func:`build_order_spans` into the per-batch rows of :func:`build_order_as_of`."""
    return cutoffs.expand(spans).select(
        "batch", "order_id", "status", "amount", "is_deleted"
    )


def preview_order_as_of(
    changes: DataFrame,
    limit: int,
    materialized: tuple[DataFrame, DataFrame] | None = None,
    until_full: bool = False,
) -> DataFrame:
    """Return the :func:`build_order_as_of` rows for the first ``limit`` non-empty snapshots by batch name.

    If ``materialized`` provides the spans and cutoff table for ``changes``, they are read instead of replaying the log.
    They also give each snapshot's size, so ``until_full`` can stop after the first one with at least ``limit`` rows.
    """
    if materialized is None:
        min_seq = changes.where("order_id is not null").agg(F.min("tx_seq")).scalar()
        batch_max_seqs = changes.groupBy("source_file").agg(
            F.max("tx_seq").alias("tx_seq")
        )
        batches = batch_max_seqs.where(col("tx_seq") >= min_seq)
        cutoffs = BatchCutoffs(
            batches.orderBy("source_file").limit(limit), "source_file", "tx_seq"
        )
        spans = build_order_spans(changes, cutoffs)
    else:
        all_spans, all_cutoffs = materialized
        snapshot_sizes = count_keys_at_first_cutoffs(all_spans, limit)

        def has_min_rows(min_rows: int) -> Column:
            first_cutoff_no = min(
                (
                    cutoff_no
                    for cutoff_no, size in snapshot_sizes.items()
                    if size >= min_rows
                ),
                default=None,
            )
            return col("cut_no") >= lit(first_cutoff_no)

        batches = all_cutoffs.where(has_min_rows(1)).orderBy("batch").limit(limit)
        if until_full:
            prior_full_batches = count_if(has_min_rows(limit)).over(
                Window.orderBy("batch").rowsBetween(*ordered.PRECEDING_FRAME)
            )
            batches = batches.withColumn("full_before", prior_full_batches).where(
                "full_before = 0"
            )
        cutoffs = BatchCutoffs(batches, "batch", "cut_no")
        spans = reindex_spans(
            all_spans, [cutoff.cut_seq for cutoff in cutoffs.table.collect()]
        )
    return expand_spans_by_batch(spans.where("from_cut < to_cut"), cutoffs)


def count_order_as_of_rows(
    changes: DataFrame, cutoffs: BatchCutoffs | None = None
) -> int:
    """Count the rows of :func:`build_order_as_of`, which is far cheaper than building them."""
    return count_states_as_of(changes, ["order_id"], "tx_seq", "source_file", cutoffs)


def with_marts(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the three published tables and the two marts derived from them, keyed by name."""
    return {
        **tables,
        OPEN_ORDERS: get_open_orders(tables[DIM_ORDER]),
        ORDER_AS_OF: build_order_as_of(tables[FACT]),
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count, total amount (if it has amounts) and soft-deleted row count.

    If a table has a ``copies`` column, each row is weighted by that value.
    """

    def compute_table_totals(table_name: str, df: DataFrame) -> DataFrame:
        defaults = {"copies": 1, "amount": None, "is_deleted": False}
        weight, amount, is_deleted = (
            col(name) if name in df.columns else lit(value)
            for name, value in defaults.items()
        )
        return df.select(
            lit(table_name).alias("table_name"),
            zeroifnull(F.sum(weight)).alias("row_count"),
            F.sum(amount * weight).cast(MONEY_TOTAL_TYPE).alias("amount_sum"),
            zeroifnull(F.sum(when(is_deleted, weight))).alias("deleted_rows"),
        )

    return union_all(
        compute_table_totals(table_name, df) for table_name, df in tables.items()
    )


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Return a single row with the total, open and deleted order counts."""
    return orders.agg(
        count("*").alias("orders_total"),
        count_if(is_open()).alias("orders_open"),
        count_if("is_deleted").alias("orders_deleted"),
    )

"""Order and customer summaries. Every plan takes the landing table as input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
)

from changefold.functions.keys import surrogate_key
from changefold.functions.measures import sum_money
from changefold.operators import ordered
from changefold.operators.apply import apply_changes, is_delete
from changefold.operators.components import connected_components
from changefold.operators.keyed import union_all
from changefold.operators.ranking import rank_descending
from changefold.plans.log import deduplicate_changes, get_valid_changes
from changefold.plans.models import get_distinct_customers, is_open, build_order_states
from changefold.schema import CHANGE_FIELDS, INSERT
from changefold.session import checkpoint


def build_customer_order_states(landing: DataFrame) -> DataFrame:
    """Build the latest state of each (customer, order) pair by applying the change log on that composite key."""
    key_columns = ["customer_id", "order_id"]
    states = apply_changes(
        deduplicate_changes(landing).select(*CHANGE_FIELDS), key_columns, "tx_seq"
    )
    return states.select(
        surrogate_key(*key_columns).alias("pair_key"),
        *key_columns,
        "status",
        "amount",
        "changed_at",
        col("tx_seq").alias("latest_tx_seq"),
        "is_deleted",
        "deleted_at",
    )


def build_daily_funnel(landing: DataFrame) -> DataFrame:
    """Count orders that were ever paid, shipped, cancelled or deleted, grouped by the date of their first insert."""
    funnel_stages = {
        f"ever_{status}": col("status") == status
        for status in ("paid", "shipped", "cancelled")
    }
    funnel_stages["ever_deleted"] = is_delete()
    insert_seq = when(col("op") == INSERT, col("tx_seq"))
    orders = (
        get_valid_changes(landing, "op", "status", "amount", "changed_at")
        .groupBy("order_id")
        .agg(
            F.min(insert_seq).alias("opening_seq"),
            min_by("changed_at", insert_seq).alias("opened_at"),
            min_by("amount", insert_seq).alias("amount"),
            *(
                bool_or(condition).alias(name)
                for name, condition in funnel_stages.items()
            ),
        )
    )
    return (
        orders.where("opening_seq is not null")
        .groupBy(col("opened_at").cast("date").alias("opened_on"))
        .agg(
            count("*").alias("orders_opened"),
            sum_money("amount").alias("opened_amount"),
            *(count_if(name).alias(name) for name in funnel_stages),
        )
    )


def build_customer_summary(landing: DataFrame) -> DataFrame:
    """Return current order counts, open amount and rank by open amount for every customer in the log."""
    changes = get_valid_changes(landing)
    customers = (
        union_all([build_order_states(changes), get_distinct_customers(changes)])
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("orders_total"),
            count_if(is_open()).alias("orders_open"),
            count_if("is_deleted").alias("orders_deleted"),
            sum_money(when(is_open(), col("amount"))).alias("open_amount"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    return rank_descending(customers, "open_amount", "customer_id", "amount_rank")


def find_linked_customers(landing: DataFrame) -> DataFrame:
    """Find the connected components of customers linked, directly or transitively, by shared orders.

    Each customer on an order is linked only to that order's minimum customer ID. This yields the same
    components as linking all pairs, with just one edge per customer on the order.
    """
    order_customers = get_valid_changes(landing, "customer_id").where(
        "customer_id is not null"
    )
    order_customers = checkpoint(
        order_customers.select("order_id", "customer_id").distinct()
    )
    edges = ordered.build_window(
        order_customers, ["order_id"], ["customer_id"]
    ).calculate(least=ordered.lowest("customer_id"))
    components = connected_components(edges.rows(), "customer_id", "least")
    group_members = checkpoint(
        get_distinct_customers(order_customers)
        .join(components, col("customer_id") == col("node"), "left")
        .select("customer_id", coalesce("component", "customer_id").alias("group_id"))
    )
    group_window = ordered.build_window(group_members, ["group_id"], ["customer_id"])
    return group_window.calculate(
        group_size=ordered.total(lit(1), ordered.UNBOUNDED_FRAME)
    ).rows()

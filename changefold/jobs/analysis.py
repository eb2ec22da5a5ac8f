"""Jobs that analyse orders, their histories and their customers."""

from pyspark.sql import DataFrame, SparkSession

from changefold.plans import history, orders, runs
from changefold.sinks.warehouse import Warehouse
from changefold.sources.tables import read_landing, read_table


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's changes in sequence, flagging those that follow its delete.

    ``step`` numbers an order's history from 1, and ``is_current`` flags the latest change. ``after_delete``
    is informational only: those changes still update the order's values.
    """
    return history.build_timeline(read_landing(spark, data_dir))


def noop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find no-op updates, which should not be treated as real changes.

    An update is a no-op if its customer, status and amount match the previous change in the order's
    history, ``previous_tx_seq``. Comparisons are null-safe.
    """
    return history.noop_updates(read_landing(spark, data_dir))


def column_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each column changed by an update.

    One row per update and changed column (customer, status or amount), with both values as strings.
    """
    return history.get_column_changes(read_landing(spark, data_dir))


def order_history_intervals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 order history so that past states can be queried without replaying the log.

    A new version starts when the customer, status, amount or delete flag changes. It is valid from
    ``valid_from_seq`` (inclusive) to ``valid_to_seq`` (exclusive), which is null for the current version.
    """
    return Warehouse(spark, warehouse_dir).save(
        "order_versions", history.build_scd2_history(read_landing(spark, data_dir))
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up an order's state as of a log position for each row in ``asof_requests``.

    One row per request, from the order's latest change at or before that position. ``found`` is false if
    there is no such change or the request contains a null.
    """
    return history.lookup_orders_as_of(
        read_landing(spark, data_dir), read_table(spark, data_dir, "asof_requests")
    )


def clock_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose source timestamps are out of order relative to their sequence numbers.

    Each is ``seconds_behind`` the maximum preceding timestamp in its order's history, so sorting by
    timestamp would misplace it. If ``is_current`` is true, that would produce the wrong current state.
    """
    return history.clock_regressions(read_landing(spark, data_dir))


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing inserts, repeated inserts, repeated deletes and changes after a delete.

    One row per change and ``anomaly``, each suggesting a faulty source. Orders in ``stored_orders``
    predate the log and do not require an insert.
    """
    return history.lifecycle_anomalies(
        read_landing(spark, data_dir), read_table(spark, data_dir, "stored_orders")
    )


def post_delete_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that changed after deletion, with their values at deletion and their current values.

    The order table shows the latest values even for deleted orders. ``values_differ`` flags orders whose
    latest values differ from those at deletion.
    """
    return history.post_delete_overwrites(read_landing(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in the preceding status.

    One row per status pair, with transition and order counts and the mean and exact median
    duration in seconds. Changes with a null status are ignored.
    """
    return history.status_transitions(read_landing(spark, data_dir))


def open_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open orders that have been pending or paid for at least three days.

    An update that leaves the status unchanged does not reset the age. Age is measured against the latest
    timestamp in the log, so the result does not depend on when the job runs.
    """
    return history.find_stuck_orders(read_landing(spark, data_dir))


def daily_amount_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily increases and decreases in open order value, with a running balance up to the current total.

    Each change sets its order's value to its amount, or to 0 once the order is deleted, and is attributed to
    its ``changed_at`` date. Changes without a timestamp come first, under a null date.
    """
    return history.compute_daily_value_changes(read_landing(spark, data_dir))


def order_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each daily cohort that were later paid, shipped, cancelled or deleted.

    An order's first insert determines its cohort, and orders without an insert are excluded. An order can
    be counted in several columns.
    """
    return orders.build_daily_funnel(read_landing(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's current orders and open order value, and rank customers by that value.

    Orders are attributed to their current customer, so a previous customer may have only zeros. Ties
    share a rank.
    """
    return orders.build_customer_summary(read_landing(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customer IDs linked by reassigned orders.

    Linked IDs often belong to the same real customer. One row per customer, with its component's
    smallest ID and size. Links are followed transitively, with no depth limit.
    """
    return orders.find_linked_customers(read_landing(spark, data_dir))


def sample_published_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the stored orders: the first 120 rows sorted by all columns.

    Nulls sort last. The sample changes only if the table does.
    """
    return runs.sample(read_table(spark, data_dir, "stored_orders"))

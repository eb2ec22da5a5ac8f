"""Jobs that derive current or point-in-time state from a change log."""

from pyspark.sql import DataFrame, SparkSession

from changefold.plans import batches, log, models, orders, stored
from changefold.schema import CHANGE_LOG, OPEN_ORDERS, ORDER_AS_OF, ORDER_STATE
from changefold.sinks.warehouse import Transaction, Warehouse
from changefold.sources.tables import read_landing, read_table
from changefold.workflows.adopt import migrate_tables
from changefold.workflows.bad_files import rebuild_without_bad_files
from changefold.workflows.marts import count_model_rows, register_views, store_as_of
from changefold.workflows.records import record_audit


def dedupe_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated change log, keeping the first landed record of each change.

    Returns one row per ``tx_seq``, treating null as a single key. The first record is kept as is, even
    if a later duplicate has different values, so redelivering a file has no effect.
    """
    changes = log.stage_landing(log.deduplicate_changes(read_landing(spark, data_dir)))
    return Warehouse(spark, warehouse_dir).save(CHANGE_LOG, changes)


def order_current_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each order's current state using last-write-wins semantics. Deletes are never reverted.

    Returns one row per ``order_id``, with the values of its highest applied ``tx_seq``, regardless of arrival
    order or ``changed_at``. A post-delete change still updates values, but ``is_deleted`` stays true and
    ``deleted_at`` keeps the time of the earliest delete. ``is_deleted`` is null if every op is null.
    """
    states = models.build_order_states(
        log.deduplicate_changes(read_landing(spark, data_dir))
    )
    return Warehouse(spark, warehouse_dir).save(ORDER_STATE, states)


def _register_mart(txn: Transaction, mart_name: str) -> DataFrame:
    record_audit(txn, {mart_name: count_model_rows(txn, mart_name)})
    txn.commit()
    register_views(txn, [mart_name])
    return txn.spark.table(mart_name)


def open_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, audit and register the ``dm_open_orders`` mart of orders that were never deleted.

    This reporting table has one row per open order with its current values. It is not filtered by status,
    so a cancelled order is included until it is deleted. The mart is materialized as its own table, and
    remains valid until the order dimension is next published.
    """
    txn = Warehouse(spark, warehouse_dir).draft()
    states = models.build_order_states(
        log.deduplicate_changes(read_landing(spark, data_dir))
    )
    txn.replace(OPEN_ORDERS, models.get_open_orders(states))
    return _register_mart(txn, OPEN_ORDERS)


def order_as_of_batch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, audit and register the ``dm_order_as_of`` mart of order snapshots at the end of each batch.

    A batch's cutoff is its highest applied ``tx_seq``. Each snapshot includes all of an order's changes up
    to that cutoff, even those that arrived in later files. Files containing only redeliveries produce no
    rows, and an order has no rows before its first change.
    """
    landing = read_landing(spark, data_dir)
    txn = Warehouse(spark, warehouse_dir).draft()
    store_as_of(
        txn,
        log.get_valid_changes(landing, "op", "status", "amount"),
        batches.compute_batch_cutoffs(landing),
    )
    return _register_mart(txn, ORDER_AS_OF)


def apply_changes_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log by composite key, returning the latest state per customer and order.

    A reassigned order appears under each of its customers, and a delete applies only to the customer
    on the delete record. ``pair_key`` is the surrogate key derived from the two IDs.
    """
    return orders.build_customer_order_states(read_landing(spark, data_dir))


def compact_change_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a compacted log containing only the changes needed to rebuild each order's current state.

    Keeps each order's latest change, latest change with a non-null op, and earliest delete. A new consumer
    can bootstrap from this table instead of replaying the full log, which is left unchanged.
    """
    return Warehouse(spark, warehouse_dir).save(
        "compacted_log", log.compact_changes(read_landing(spark, data_dir))
    )


def merge_log_into_stored_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new changes into a copy of ``stored_orders``, without requiring earlier history.

    Returns one row per order. Values come from the highest sequence number on either side, deletes on
    either side are preserved, and stored rows are deduplicated. The merge is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    migrate_tables(
        warehouse, {ORDER_STATE: read_table(spark, data_dir, "stored_orders")}
    )
    return warehouse.save(
        ORDER_STATE,
        stored.upsert_orders(
            warehouse.read(ORDER_STATE), read_landing(spark, data_dir)
        ),
    )


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-order effect of an upsert into ``stored_orders`` without writing anything.

    ``effect`` is ``insert``, ``replace``, ``same_values`` or ``keep``. An upsert overwrites entire rows, so
    ``would_undelete`` and ``would_go_back`` flag orders where a log with incomplete history would revert
    a delete or restore stale values. A merge is safer in those cases.
    """
    return stored.preview_upsert(
        read_table(spark, data_dir, "stored_orders"), read_landing(spark, data_dir)
    )


def withdraw_bad_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the orders excluding files that fail staging checks, and return the orders whose state changes.

    A file fails if any row is missing an order ID, a sequence number or a valid op. Each returned order
    has its old and new state, and is marked ``removed``, ``changed`` or ``added`` (when a duplicate from
    another file is applied instead).
    """
    landing = read_landing(spark, data_dir)
    rebuilt_states = rebuild_without_bad_files(Warehouse(spark, warehouse_dir), landing)
    return stored.diff_states(
        models.build_order_states(log.get_valid_changes(landing)), rebuilt_states
    )

"""Data quality jobs for the landing table and the stored tables. Each writes its results to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from changefold.operators.keyed import union_all
from changefold.plans import models, stored
from changefold.quality import checks, rules, suite
from changefold.schema import DIM_ORDER, FACT, LANDING, OPS, STATUSES
from changefold.session import run_concurrently
from changefold.sinks.warehouse import Warehouse
from changefold.sources.tables import read_landing, read_stored_tables, read_table
from changefold.workflows.build import build

# Constraints on each input table: primary key, parent table, required columns and accepted values.
_PRIMARY_KEYS = {
    "stored_orders": "order_id",
    "stored_customers": "customer_id",
    "stored_changes": "tx_seq",
}
_PARENT_TABLES = {
    "stored_orders": "stored_customers",
    "stored_changes": "stored_orders",
}
_REQUIRED_COLUMNS = {
    "order_changes": ("op", "order_id", "tx_seq"),
    "stored_orders": ("order_id", "customer_id", "is_deleted"),
    "stored_customers": ("customer_id",),
    "stored_changes": ("tx_seq", "order_id", "op"),
}
_ACCEPTED_VALUES = {
    "order_changes": {"op": OPS},
    "stored_orders": {"status": STATUSES},
    "stored_changes": {"op": OPS, "status": STATUSES},
}


def run_build_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_red: suite.FailureCallback = suite.warn,
) -> DataFrame:
    """Build every layer, run all declared checks and return their results.

    One row for each of the 38 checks, with its failing row count. A failed check doesn't stop the
    others, but blocks the build from being published. Failing rows are written to ``check_failures``.
    """
    report = build(
        Warehouse(spark, warehouse_dir), read_landing(spark, data_dir)
    ).checks
    report.tell(on_red)
    return report.as_table(spark)


def check_unique_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find duplicate primary key values in the stored tables.

    Uniqueness is not enforced, and duplicate keys cause join fan-out. Nulls are ignored.
    """
    failures_df = union_all(
        checks.check_duplicate_keys(read_table(spark, data_dir, table), key)
        .failures()
        .select(
            lit(f"{table}.{key}").alias("target"),
            col(key).alias("key_value"),
            col("failing_rows").alias("occurrences"),
        )
        for table, key in _PRIMARY_KEYS.items()
    )
    return Warehouse(spark, warehouse_dir).save("repeated_keys", failures_df)


def check_not_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per null in a required column, with the failing row's available IDs.

    Covers the keys, ops and delete flags of the landing table and the stored tables. Empty strings are not
    treated as null.
    """
    failures_df = union_all(
        suite.find_row_failures(
            read_table(spark, data_dir, table).withColumnRenamed(
                "latest_tx_seq", "tx_seq"
            ),
            [suite.not_null(f"{table}.{column}") for column in columns],
        )
        for table, columns in _REQUIRED_COLUMNS.items()
    )
    failure_ids_df = failures_df.select("target", "order_id", "customer_id", "tx_seq")
    return Warehouse(spark, warehouse_dir).save("missing_values", failure_ids_df)


def check_accepted_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find ops and statuses outside the accepted values, with a row count for each.

    Strings must match exactly, since ``d`` or a padded ``D`` would not be applied as a delete. Nulls pass.
    """
    invalid_values_df = union_all(
        read_table(spark, data_dir, table)
        .where(checks.is_unaccepted(column, accepted_values))
        .select(
            lit(f"{table}.{column}").alias("target"), col(column).alias("bad_value")
        )
        for table, columns in _ACCEPTED_VALUES.items()
        for column, accepted_values in columns.items()
    )
    failures_df = invalid_values_df.groupBy("target", "bad_value").agg(
        count("*").alias("failing_rows")
    )
    return Warehouse(spark, warehouse_dir).save("unaccepted_values", failures_df)


def check_relationships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the referential integrity of the stored tables and return orphaned foreign key values.

    Orders without a customer and changes without an order are dropped by joins. A deleted order is a valid
    parent, and null keys pass.
    """

    def find_orphan_keys(child: str, parent: str) -> DataFrame:
        key = _PRIMARY_KEYS[parent]
        orphans_df = checks.check_orphan_keys(
            read_table(spark, data_dir, child), read_table(spark, data_dir, parent), key
        ).failures()
        return orphans_df.select(
            lit(f"{child}.{key}").alias("target"),
            col(key).alias("missing_value"),
            "failing_rows",
        )

    failures_df = union_all(
        find_orphan_keys(child, parent) for child, parent in _PARENT_TABLES.items()
    )
    return Warehouse(spark, warehouse_dir).save("orphaned_keys", failures_df)


def check_no_deleted_order_open(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find deleted orders that still appear in the open orders mart.

    This happens when a faulty write leaves two versions of an order. ``failing_rows`` is the order's
    open row count multiplied by its deleted row count.
    """
    orders_df = read_table(spark, data_dir, "stored_orders")
    failures_df = checks.check_deleted_but_open(
        models.get_open_orders(orders_df), orders_df
    ).failures()
    return Warehouse(spark, warehouse_dir).save("deleted_but_open", failures_df)


def check_no_resurrection(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find orders that have a delete in their history but are not flagged as deleted.

    Later changes never undo a delete. ``failing_rows`` is the order's delete count multiplied by its
    non-deleted row count.
    """
    tables = read_stored_tables(spark, data_dir)
    failures_df = checks.check_lost_deletes(tables[FACT], tables[DIM_ORDER]).failures()
    return Warehouse(spark, warehouse_dir).save("resurrected_orders", failures_df)


def reconcile_stored_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored order table against a replay of the stored history.

    One row per order and mismatch: ``missing_order``, ``no_history``, ``repeated_order``, a ``stale``
    sequence number, ``wrong_values`` at the correct sequence number, or a ``wrong_flag``.
    """
    tables = read_stored_tables(spark, data_dir)
    mismatches_df = stored.find_inconsistencies(tables[DIM_ORDER], tables[FACT])
    return Warehouse(spark, warehouse_dir).save("order_disagreements", mismatches_df)


def quarantine_bad_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split landed rows into a valid landing table and a quarantine table, and return the quarantined rows.

    Valid rows pass the build checks. Each quarantined row lists its ``reasons``, and
    ``has_valid_copy`` indicates whether another delivery has a valid copy of the change or it must be
    requested again.
    """
    landing_df = read_landing(spark, data_dir)
    draft = Warehouse(spark, warehouse_dir).draft()
    quarantined_df, _ = run_concurrently(
        spark,
        lambda: draft.replace(
            "quarantined_changes", rules.get_invalid_rows(landing_df)
        ),
        lambda: draft.replace(LANDING, rules.get_valid_rows(landing_df)),
    )
    draft.commit()
    return quarantined_df

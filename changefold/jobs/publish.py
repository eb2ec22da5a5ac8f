"""Jobs that publish, export and report on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, isnotnull, lit, when

from changefold.operators.keyed import union_all
from changefold.plans import batches, models, stored
from changefold.plans.log import deduplicate_changes
from changefold.quality.suite import FailureCallback, warn
from changefold.schema import (
    AUDIT,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LANDING,
    MARTS,
    OPEN_ORDERS,
    ORDER_AS_OF,
    PUBLISHED_TABLES,
    STATE_COLUMNS,
    STATE_SCHEMA,
)
from changefold.session import scale_partitions_for
from changefold.sinks.export import export_tables
from changefold.sinks.warehouse import Transaction, Warehouse
from changefold.sources.tables import (
    read_change_files,
    read_landing,
    read_stored_tables,
    read_table,
)
from changefold.workflows.adopt import migrate_tables
from changefold.workflows.bad_files import publish_until_check_failure
from changefold.workflows.build import WriteMode, build, publish
from changefold.workflows.marts import control_totals, register_views, read_as_of_tables
from changefold.workflows.records import record_audit
from changefold.workflows.report import (
    publish_report,
    publish_sections,
    get_relations,
    flatten_report,
    compute_sample_bounds,
    build_sample_sections,
)

# Leading columns of each build layer, used as the sort key for its sample.
_LAYER_KEYS = {
    "landing": ("source_file", "row_num"),
    "stage": ("record_key",),
    "change": ("record_key",),
    "current": ("order_id",),
    FACT: ("tx_seq",),
    DIM_ORDER: ("order_key",),
    DIM_CUSTOMER: ("customer_key",),
    OPEN_ORDERS: ("order_id",),
    ORDER_AS_OF: ("batch", "order_id"),
}


def _create_draft_from_stored(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, name: str
) -> Transaction:
    warehouse = Warehouse(spark, warehouse_dir)
    migrate_tables(warehouse, {name: read_stored_tables(spark, data_dir)[name]})
    return warehouse.draft()


def _upsert_and_audit(txn: Transaction, name: str, updates: DataFrame) -> DataFrame:
    """Upsert, audit and commit. Returns the full table, with ``refreshed`` flagging rows written by this run."""
    publish(txn, name, updates)
    record_audit(txn, {name: txn.row_count(name)})
    txn.commit()
    return (
        txn.read(name)
        .withColumn("refreshed", col("published_at") == txn.run_time)
        .drop("published_at")
    )


def publish_dim_order(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the current order states into the order dimension, using soft deletes.

    The dimension is initialized from ``stored_orders``. Each order in the log replaces all its stored
    rows; other rows are unchanged. Returns the full table with its surrogate keys, with ``refreshed``
    flagging rows written by this run.
    """
    txn = _create_draft_from_stored(spark, data_dir, warehouse_dir, DIM_ORDER)
    states = models.build_order_states(
        deduplicate_changes(read_landing(spark, data_dir))
    )
    return _upsert_and_audit(txn, DIM_ORDER, models.dim_order(states, txn.run_time))


def publish_dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert every customer referenced by an applied change into the customer dimension.

    The dimension is initialized from ``stored_customers``. An order's previous customers are included to
    preserve referential integrity. Returns the full table, with ``refreshed`` flagging rows written by this run.
    """
    txn = _create_draft_from_stored(spark, data_dir, warehouse_dir, DIM_CUSTOMER)
    customers = models.get_distinct_customers(
        deduplicate_changes(read_landing(spark, data_dir), "customer_id")
    )
    return _upsert_and_audit(
        txn, DIM_CUSTOMER, models.build_dim_customer(customers, txn.run_time)
    )


def publish_fact_order_change(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the applied changes into the change fact table.

    The fact table is initialized from ``stored_changes`` and serves as the full audit log: it retains
    deletes, post-delete changes and invalid values. Returns the full table, with ``refreshed`` flagging
    rows written by this run.
    """
    txn = _create_draft_from_stored(spark, data_dir, warehouse_dir, FACT)
    changes = deduplicate_changes(read_landing(spark, data_dir))
    return _upsert_and_audit(
        txn, FACT, models.build_fact_order_change(changes, txn.run_time)
    )


def repair_stored_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair the order dimension from the published history, rewriting only the affected orders.

    Returns their new states. ``repair`` is ``restored`` for a missing order, ``collapsed`` for a
    deduplicated one, or ``corrected`` for one with wrong values. Deletes are never reverted, and the job
    is idempotent.
    """
    txn = _create_draft_from_stored(spark, data_dir, warehouse_dir, DIM_ORDER)
    history = read_table(spark, data_dir, "stored_changes")
    repairs = txn.replace(
        "order_repairs", stored.compute_repairs(txn.read(DIM_ORDER), history)
    )
    publish(txn, DIM_ORDER, models.dim_order(repairs, txn.run_time))
    record_audit(txn, {DIM_ORDER: txn.row_count(DIM_ORDER)})
    txn.commit()
    return repairs


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_red: FailureCallback = warn,
) -> DataFrame:
    """Run a build with data quality checks, and return its control totals whether or not it is published.

    A published build's marts are registered as views under their own names. A blocked build's marts
    are registered as ``unpublished_<name>`` for debugging.
    """
    result = build(Warehouse(spark, warehouse_dir), read_landing(spark, data_dir))
    result.checks.tell(on_red)
    register_views(
        result.tables, MARTS, prefix="" if result.is_live else "unpublished_"
    )
    return control_totals(result.tables)


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_red: FailureCallback = warn,
) -> DataFrame:
    """Publish files until one fails its data quality checks, and return the published orders.

    This keeps the order table consistent for readers until the failing file is fixed.
    ``published_through`` is the last published file, and the rows that block the next file are saved as
    ``blocking_rows``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    result = publish_until_check_failure(warehouse, read_landing(spark, data_dir))
    if result.red_file is not None:
        on_red(
            f"{result.red_file} and later files are held back by {result.blocking_rows} rows"
        )
    orders = warehouse.live().read_or_empty(DIM_ORDER, STATE_SCHEMA)
    return orders.select(
        *STATE_COLUMNS,
        lit(result.published_through).cast("string").alias("published_through"),
    )


def reset_and_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_red: FailureCallback = warn,
) -> DataFrame:
    """Run each write mode in turn on the stored tables, and return the row counts after each.

    Returns one row per table and phase: as initially ``stored``; after an ``incremental`` upsert, which
    keeps keys missing from the log; after a ``full_refresh``, which drops them; and after a ``reset``,
    which keeps only the audit. Check failures are recorded and reported, but are non-blocking. The log
    is deduplicated and applied once, and the incremental and full-refresh builds share the result.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    migrate_tables(
        warehouse,
        read_stored_tables(spark, data_dir) | {LANDING: read_landing(spark, data_dir)},
    )
    versions_by_phase = {"stored": warehouse.live()}
    result = None
    for mode in (WriteMode.INCREMENTAL, WriteMode.FULL_REFRESH, WriteMode.RESET):
        result = build(warehouse, mode=mode, blocking=False, reusing=result)
        result.checks.tell(on_red)
        versions_by_phase[mode.value] = result.tables
    return union_all(
        version.read(name).select(
            lit(phase).alias("phase"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for phase, version in versions_by_phase.items()
        for name in PUBLISHED_TABLES
    )


def audit_trail_by_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the audit table with each model's row count after each load, without replaying the loads.

    Returns one row per batch and model, based on the applied changes up to and including that file. Each
    load is appended to the audit table with its own run ID.
    """
    row_counts = batches.count_model_rows_by_load(read_landing(spark, data_dir))
    txn = Warehouse(spark, warehouse_dir).draft()
    load_id = concat(lit(f"{txn.run_id}:"), "batch").alias("invocation_id")
    txn.append(
        AUDIT,
        row_counts.select(
            "model_name", "row_count", load_id, txn.run_time.alias("loaded_at")
        ),
    )
    txn.commit()
    return row_counts


def export_published_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the stored tables and their marts as JSON, and return control totals read back from the files.

    Returns one row per table, with its row count, amount sum and latest change, so consumers can verify
    that their copy is complete. The new export replaces the old one only if it passes read-back validation.
    """
    return export_tables(
        models.with_marts(read_stored_tables(spark, data_dir)),
        Warehouse(spark, warehouse_dir),
    )


def publish_run_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the status report as JSON, and return its entries by section.

    The report gives operators the queue status, row counts, summary metrics, a sample of each model,
    the latest audit rows and the recent runs, without requiring access to the tables.
    """
    report = publish_report(
        Warehouse(spark, warehouse_dir),
        read_stored_tables(spark, data_dir),
        files=read_change_files(spark, data_dir).drop("file_text"),
        ledger=read_table(spark, data_dir, "load_ledger"),
        audit=read_table(spark, data_dir, "model_audit"),
        run_log=read_table(spark, data_dir, "run_log"),
    )
    return flatten_report(report)


def sample_every_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_red: FailureCallback = warn,
) -> DataFrame:
    """Run a build, and publish the first 120 rows of each of its nine layers for the status report.

    Samples are written as JSON to ``report`` in the warehouse, with all columns, even if the build is
    blocked. Returns the sampled rows with their sort key (``row_key``) and the main order columns.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing = read_landing(spark, data_dir)
    result = build(warehouse, landing)
    result.checks.tell(on_red)
    with scale_partitions_for(spark, result.tables.row_count(FACT)):
        relations = get_relations(result.tables, landing)
        sections = build_sample_sections(
            relations,
            read_as_of_tables(result.tables),
            compute_sample_bounds(relations["change"]),
        )
        report = publish_sections(
            Warehouse(spark, f"{warehouse.root}/report"), sections
        )
    samples = union_all(
        report.read(f"sample_{layer}").withColumns(
            {
                "layer": lit(layer),
                "row_key": when(isnotnull(key_cols[-1]), concat_ws(":", *key_cols)),
            }
        )
        for layer, key_cols in _LAYER_KEYS.items()
    )
    return samples.select(
        "layer", "sample_no", "row_key", "order_id", "status", "amount", "is_deleted"
    )

"""Build and publish the status report after a run."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, to_json, zeroifnull

from changefold.operators.keyed import union_all
from changefold.plans import models, runs
from changefold.plans.files import build_queue_report
from changefold.plans.log import stage_landing
from changefold.schema import (
    AUDIT,
    AUDIT_SCHEMA,
    CHANGE_LOG,
    DIM_ORDER,
    FACT,
    LANDING,
    OPEN_ORDERS,
    ORDER_AS_OF,
    ORDER_STATE,
    PUBLISHED_SCHEMAS,
    RUN_LOG,
    RUN_LOG_SCHEMA,
    RUN_OUTCOMES,
    RUN_OUTCOMES_SCHEMA,
)
from changefold.session import run_concurrently, create_local_df
from changefold.sinks.warehouse import Version, Warehouse
from changefold.sources.incoming import IncomingFolder
from changefold.workflows.records import read_ledger

_SUMMARY_SCHEMA = (
    "generated_at timestamp_ntz, files_loaded bigint, files_pending bigint, next_file string, orders_total bigint, "
    "orders_open bigint, orders_deleted bigint, changes_applied bigint, redelivered_ignored bigint"
)
# Larger than the sample size, so a few late or null changes don't loosen the bound. Affects performance only.
_SAMPLE_BOUND_CHANGE_COUNT = 10 * runs.SAMPLE_ROWS


def get_relations(
    version: Version, landing: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return a version's published tables and any intermediate layers. ``landing`` overrides its landing table."""
    relations = {
        name: version.read_or_empty(name, schema)
        for name, schema in PUBLISHED_SCHEMAS.items()
    }
    layer_tables = {"landing": LANDING, "change": CHANGE_LOG, "current": ORDER_STATE}
    relations |= {
        layer: version.read(name)
        for layer, name in layer_tables.items()
        if name in version
    }
    if landing is not None:
        relations["landing"] = landing
    if "landing" in relations:
        relations["stage"] = stage_landing(relations["landing"])
    return relations


def compute_sample_bounds(change_log: DataFrame) -> dict[str, Column]:
    """Return predicates that all sample rows satisfy, for some layers of the build that wrote ``change_log``.

    Every change has its own row in the landing, stage and fact layers, and its order has a state row. The 120th
    key of any subset of changes is thus an upper bound on the layer's 120th key, which enables Parquet data skipping.
    """
    changes = change_log.select("source_file", "record_key", "tx_seq", "order_id").take(
        _SAMPLE_BOUND_CHANGE_COUNT
    )

    def build_predicate(column: str, keys: Iterable) -> Column:
        sorted_keys = sorted(key for key in keys if key is not None)
        return (
            col(column) <= sorted_keys[runs.SAMPLE_ROWS - 1]
            if len(sorted_keys) >= runs.SAMPLE_ROWS
            else lit(True)
        )

    record_keys = [change.record_key for change in changes]
    return {
        "landing": build_predicate(
            "source_file", (change.source_file for change in changes)
        ),
        # Stage keys are derived, so filter on the file name, which prefixes each key and thus sorts before it.
        "stage": build_predicate("source_file", record_keys),
        "change": build_predicate("record_key", record_keys),
        "current": build_predicate("order_id", {change.order_id for change in changes}),
        FACT: build_predicate("tx_seq", (change.tx_seq for change in changes)),
    }


def build_sample_sections(
    relations: Mapping[str, DataFrame],
    as_of: tuple[DataFrame, DataFrame] | None = None,
    bounds: Mapping[str, Column] | None = None,
) -> dict[str, DataFrame]:
    """Build a ``sample_<name>`` section for each relation and for both marts derived from the published tables.

    ``as_of`` holds the spans and batch cutoffs of the point-in-time mart, if a build has stored them.
    ``bounds`` is the result of :func:`compute_sample_bounds` for that build.
    """
    # The point-in-time mart sorts by batch first, so its sample only needs the earliest batches.
    marts = {
        OPEN_ORDERS: models.get_open_orders(relations[DIM_ORDER]),
        ORDER_AS_OF: models.preview_order_as_of(
            relations[FACT], runs.SAMPLE_ROWS, as_of, until_full=True
        ),
    }
    filtered = {
        name: relations[name].where(bound) for name, bound in (bounds or {}).items()
    }
    return {
        f"sample_{name}": runs.sample(df)
        for name, df in {**relations, **filtered, **marts}.items()
    }


def publish_sections(target: Warehouse, sections: Mapping[str, DataFrame]) -> Version:
    """Overwrite the given report sections, leaving the others unchanged."""
    txn = target.draft()
    writes = (
        partial(txn.replace, name, df, file_format="json")
        for name, df in sections.items()
    )
    run_concurrently(target.spark, *writes)
    txn.commit()
    return txn


def publish_version_report(
    version: Version, incoming: IncomingFolder, target: Warehouse
) -> Version:
    """Publish the report for a warehouse version and its incoming folder."""
    return publish_report(
        target,
        get_relations(version),
        files=incoming.files().listing(),
        ledger=read_ledger(version),
        audit=version.read_or_empty(AUDIT, AUDIT_SCHEMA),
        run_log=version.read_or_empty(RUN_LOG, RUN_LOG_SCHEMA),
        outcomes=version.read_or_empty(RUN_OUTCOMES, RUN_OUTCOMES_SCHEMA),
    )


def publish_report(
    target: Warehouse,
    tables: Mapping[str, DataFrame],
    files: DataFrame,
    ledger: DataFrame,
    audit: DataFrame,
    run_log: DataFrame,
    outcomes: DataFrame | None = None,
) -> Version:
    """Write the report to ``target`` as one JSON table per section, replacing the previous report.

    ``tables`` holds the three published tables and any intermediate layers by name, and ``files`` lists the
    incoming folder. The sections are ``summary``, ``row_counts``, ``files_loaded``, ``files_pending``,
    ``recent_audit``, a ``sample_<name>`` for each table and mart, and ``run_history``, which also includes
    the load ``outcomes`` if provided.
    """
    spark, txn = target.spark, target.draft()
    write_section = partial(txn.replace, file_format="json")
    history_df = runs.recent_runs(run_log)
    sections = {
        "files_loaded": ledger,
        "files_pending": build_queue_report(files, ledger),
        "recent_audit": runs.recent_audit(audit),
        "run_history": (
            history_df
            if outcomes is None
            else history_df.join(outcomes, "run_id", "left")
        ),
        **build_sample_sections(tables),
    }
    latest_redelivered = zeroifnull(
        max_by("redelivered_ignored", struct("run_at", "run_id"))
    )
    row_counts, order_totals, as_of_count, redelivered_count, *_ = run_concurrently(
        spark,
        lambda: {name: tables[name].count() for name in PUBLISHED_SCHEMAS},
        lambda: models.compute_order_totals(tables[DIM_ORDER]).first(),
        lambda: models.count_order_as_of_rows(tables[FACT]),
        lambda: run_log.where("failed = 0").agg(latest_redelivered).first()[0],
        *(partial(write_section, name, df) for name, df in sections.items()),
    )
    row_counts |= {OPEN_ORDERS: order_totals.orders_open, ORDER_AS_OF: as_of_count}
    next_file = (
        txn.read("files_pending")
        .agg(min_by("source_file", "queue_position"))
        .first()[0]
    )
    queue_stats = (
        txn.row_count("files_loaded"),
        txn.row_count("files_pending"),
        next_file,
    )
    summary = (
        txn.run_at,
        *queue_stats,
        *order_totals,
        row_counts[FACT],
        redelivered_count,
    )
    write_section(
        "row_counts",
        create_local_df(
            spark, row_counts.items(), "model_name string, row_count bigint"
        ).coalesce(1),
    )
    write_section("summary", create_local_df(spark, [summary], _SUMMARY_SCHEMA))
    txn.commit()
    return txn


def flatten_report(report: Version) -> DataFrame:
    """Union all report sections into one table, with the ``section`` name and each row as a JSON ``entry``."""
    entry = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("entry")
    return union_all(
        report.read(name).select(lit(name).alias("section"), entry)
        for name in report.names()
    )

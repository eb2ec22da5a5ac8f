"""The recurring incremental load: ingest pending files, update the published tables, and export them."""

import logging
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, when, zeroifnull

from changefold.operators.as_of import BatchCutoffs
from changefold.operators.lookup import BatchKeyFilter
from changefold.plans.batches import op_conditions
from changefold.plans.files import get_pending_files
from changefold.quality.suite import CheckReport, Layers, build_layers, run_checks
from changefold.schema import (
    CHANGE_LOG,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LANDING,
    LOAD_NEXT,
    OPEN_ORDERS,
    ORDER_STATE,
    RAW_LANDING,
    REDELIVERED_TOTAL,
    REQUIRED_FIELDS,
    RUN_OUTCOMES,
    RUN_OUTCOMES_SCHEMA,
)
from changefold.session import checkpoint, run_concurrently, create_local_df
from changefold.sinks.warehouse import Transaction, Warehouse
from changefold.sources.incoming import ChangeFiles, IncomingFolder
from changefold.workflows.incremental import LogUpdate, upsert_dimensions, upsert_fact
from changefold.workflows.landing import append_landing
from changefold.workflows.marts import as_of_cuts, export_models
from changefold.workflows.records import (
    VersionStats,
    commit_run,
    read_ledger,
    record_loads,
    record_run,
    compute_version_stats,
)

log = logging.getLogger(__name__)

_DELIVERY_KEY = ["tx_seq", "source_file"]


class CheckScope(StrEnum):
    """Which rows the data quality checks validate before a load is published."""

    NONE = "none"
    TOUCHED = "touched"
    """The newly loaded rows, and all stored rows that share their keys."""
    ALL = "all"
    """Every row of every table."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. If failed checks blocked publishing, its files remain pending."""

    files: int = 0
    last_file: str | None = None
    checks: CheckReport = field(default_factory=CheckReport)
    cuts: BatchCutoffs | None = field(default=None, compare=False, repr=False)
    """The fact table's batch cutoffs after the load, shared by the audit and the export."""

    def __str__(self) -> str:
        return (
            f"{self.files} file(s) through {self.last_file}: {self.checks}"
            if self.files
            else "nothing to load"
        )


def load(
    warehouse: Warehouse,
    incoming: IncomingFolder,
    max_files: int | None = None,
    among: DataFrame | None = None,
    checks: CheckScope = CheckScope.TOUCHED,
    export_to: Warehouse | None = None,
    blocking: bool = True,
    gzip: bool = False,
) -> LoadResult:
    """Load pending files in name order, optionally limited to the first ``max_files`` or those listed in ``among``.

    Records that are malformed or lack an op, order id or sequence number are quarantined. The ledger
    is committed atomically with the tables, so a run can be interrupted at any point and safely retried.
    If no files are pending, the run is a no-op, except that it catches up on a missed export.
    Every run audits and exports all five models. Failed checks prevent publishing only if ``blocking`` is set.
    Each export is a full snapshot, so frequent runs should set ``gzip`` to compress the JSON files.
    """
    draft = warehouse.draft()
    result = load_into(draft, incoming.files(), max_files, among, checks, blocking)
    if result.files:
        commit_run(draft, result.checks)
    if result.checks.holds_back:
        log.warning(
            "The load through %s was not published: %s", result.last_file, result.checks
        )
    elif export_to and DIM_ORDER in draft:
        live_version = warehouse.live()
        export_models(
            live_version,
            export_to,
            gzip=gzip,
            cuts=result.cuts if live_version.number == draft.number else None,
        )
    return result


def load_into(
    draft: Transaction,
    files: ChangeFiles,
    max_files: int | None = None,
    among: DataFrame | None = None,
    checks: CheckScope = CheckScope.TOUCHED,
    blocking: bool = True,
) -> LoadResult:
    """Stage all writes of a :func:`load` in the ``draft`` transaction without committing it."""
    if draft.row_count(RAW_LANDING):
        raise ValueError(
            f"{draft.warehouse.root} is built from its raw landing table, which a load would bypass."
        )
    candidates = (
        files.listing()
        if among is None
        else files.listing().join(among, "source_file", "left_semi")
    )
    pending_files = get_pending_files(candidates, read_ledger(draft))
    batch_files = checkpoint(
        pending_files
        if max_files is None
        else pending_files.where(col("queue_position") <= max_files)
    )
    file_count, last_file = batch_files.agg(
        count("*"), max_by("source_file", "queue_position")
    ).first()
    if not file_count:
        return LoadResult()

    landed = append_landing(
        draft, files.records(among=record_loads(draft, batch_files)), REQUIRED_FIELDS
    )
    update = upsert_fact(draft, landed)
    delivery_counts, superseded_count, _ = run_concurrently(
        draft.spark,
        lambda: _count_deliveries(landed, update),
        lambda: _count_superseded(draft, update),
        lambda: upsert_dimensions(draft, update),
    )
    draft.marks[REDELIVERED_TOTAL] = (
        draft.marks.get(REDELIVERED_TOTAL, 0)
        + delivery_counts.redelivered
        + superseded_count
    )
    # Intermediate tables from an earlier build are now stale.
    draft.drop(CHANGE_LOG)
    draft.drop(ORDER_STATE)

    def run_load_checks() -> CheckReport:
        if checks == CheckScope.NONE:
            return CheckReport()
        layers = (
            _read_all_layers(draft)
            if checks == CheckScope.ALL
            else _read_affected_layers(draft, landed)
        )
        return run_checks(draft, layers, blocking=blocking)

    def compute_stats() -> tuple[VersionStats, BatchCutoffs]:
        cutoffs = as_of_cuts(draft.read(FACT))
        return compute_version_stats(draft, cutoffs), cutoffs

    report, (stats, cutoffs) = run_concurrently(
        draft.spark, run_load_checks, compute_stats
    )
    outcome_row = (
        draft.number,
        *delivery_counts,
        stats.sizes[FACT],
        stats.sizes[OPEN_ORDERS],
    )
    run_concurrently(
        draft.spark,
        lambda: record_run(draft, LOAD_NEXT, stats, report, last_file),
        lambda: draft.append(
            RUN_OUTCOMES,
            create_local_df(draft.spark, [outcome_row], RUN_OUTCOMES_SCHEMA),
        ),
    )
    return LoadResult(file_count, last_file, report, cutoffs)


def _read_all_layers(draft: Transaction) -> Layers:
    return build_layers(
        *(draft.read(name) for name in (LANDING, DIM_ORDER, DIM_CUSTOMER, FACT))
    )


def _read_affected_layers(draft: Transaction, landed: DataFrame) -> Layers:
    def read_affected_rows(table: str, batch: DataFrame, key: str) -> DataFrame:
        """Read the rows matching the batch's keys. A table that was empty before the load needs no filter."""
        rows = draft.read(table)
        return checkpoint(
            BatchKeyFilter(batch, key).rows_of(rows)
            if draft.base.row_count(table)
            else rows
        )

    facts = read_affected_rows(FACT, landed, "tx_seq")
    orders = read_affected_rows(DIM_ORDER, facts, "order_id")
    customers = checkpoint(
        draft.read(DIM_CUSTOMER, BatchKeyFilter(orders, "customer_id").rows_of)
    )
    return build_layers(landed, orders, customers, facts)


def _count_deliveries(landed: DataFrame, update: LogUpdate) -> Row:
    """Count a load's rows by op. Rows whose change was applied from another file count as ``redelivered`` instead."""
    applied_keys = update.added.select(*_DELIVERY_KEY, lit(True).alias("is_first"))
    grouped_counts = (
        landed.groupBy(*_DELIVERY_KEY, "op")
        .count()
        .join(applied_keys, _DELIVERY_KEY, "left")
    )
    conditions = {
        name: condition & col("is_first") for name, condition in op_conditions().items()
    }
    conditions["redelivered"] = isnull("is_first")
    totals = (
        zeroifnull(F.sum(when(condition, col("count")))).alias(name)
        for name, condition in conditions.items()
    )
    return grouped_counts.agg(*totals).first()


def _count_superseded(draft: Transaction, update: LogUpdate) -> int:
    """Count previously landed rows that become redeliveries because a late-arriving file supersedes their change."""
    if update.displaced is None:
        return 0
    candidates = draft.read(
        LANDING, BatchKeyFilter(update.displaced, "tx_seq").rows_near
    )
    superseded_counts = (
        candidates.groupBy(_DELIVERY_KEY)
        .count()
        .join(update.displaced, _DELIVERY_KEY, "left_semi")
    )
    return superseded_counts.agg(zeroifnull(F.sum("count"))).first()[0]

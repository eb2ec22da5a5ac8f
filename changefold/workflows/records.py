"""Run metadata: the ledger of loaded files, the model audit table and the run log."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from changefold.operators.as_of import BatchCutoffs
from changefold.plans import models
from changefold.quality.suite import CheckReport
from changefold.schema import (
    AUDIT,
    AUDIT_SCHEMA,
    CHECK_FAILURES,
    DIM_ORDER,
    FACT,
    LEDGER,
    LEDGER_SCHEMA,
    OPEN_ORDERS,
    ORDER_AS_OF,
    PUBLISHED_TABLES,
    REDELIVERED_TOTAL,
    RUN_LOG,
    RUN_LOG_SCHEMA,
)
from changefold.session import run_concurrently, create_local_df
from changefold.sinks.warehouse import Transaction, Version
from changefold.workflows.marts import count_model_rows


def read_ledger(version: Version) -> DataFrame:
    """Return the files loaded so far, with their ``load_no`` and, if known, ``loaded_at``."""
    return version.read_or_empty(LEDGER, LEDGER_SCHEMA)


def record_loads(txn: Transaction, files_df: DataFrame) -> DataFrame:
    """Append files to the ledger in ``queue_position`` order and return the new entries."""
    load_no = zeroifnull(read_ledger(txn).agg(F.max("load_no")).scalar()) + col(
        "queue_position"
    )
    entries_df = files_df.select(
        "source_file", load_no.alias("load_no"), txn.run_time.alias("loaded_at")
    )
    return txn.append(LEDGER, entries_df)


def record_audit(txn: Transaction, row_counts: Mapping[str, int]) -> None:
    """Append model row counts to the audit table, with the transaction's run id and timestamp."""
    rows = [
        (name, row_count, txn.run_id, txn.run_at)
        for name, row_count in row_counts.items()
    ]
    txn.append(AUDIT, create_local_df(txn.spark, rows, AUDIT_SCHEMA).coalesce(1))


class VersionStats(NamedTuple):
    """Per-model row counts and run log totals for a warehouse version."""

    sizes: dict[str, int]
    totals: tuple[int, int, int, int, int]


def compute_version_stats(
    version: Version, cutoffs: BatchCutoffs | None = None
) -> VersionStats:
    """Count the rows of all five models. The point-in-time mart is counted without materializing it."""
    order_totals, as_of_count = run_concurrently(
        version.spark,
        models.compute_order_totals(version.read(DIM_ORDER)).first,
        lambda: count_model_rows(version, ORDER_AS_OF, cutoffs),
    )
    row_counts = {name: version.row_count(name) for name in PUBLISHED_TABLES}
    row_counts |= {OPEN_ORDERS: order_totals.orders_open, ORDER_AS_OF: as_of_count}
    return VersionStats(
        row_counts,
        (*order_totals, row_counts[FACT], version.marks.get(REDELIVERED_TOTAL, 0)),
    )


def record_run(
    txn: Transaction,
    action: str,
    stats: VersionStats,
    report: CheckReport,
    loaded_file: str | None = None,
) -> None:
    """Append a run to the audit table and the run log. Totals are null if quality checks block the run."""
    num_failed = len(report.failures)
    totals = [None] * len(stats.totals) if report.holds_back else stats.totals
    entry = (
        txn.number,
        txn.run_at,
        action,
        loaded_file,
        len(report.results) - num_failed,
        num_failed,
        *totals,
    )
    run_concurrently(
        txn.spark,
        lambda: record_audit(txn, stats.sizes),
        lambda: txn.append(
            RUN_LOG, create_local_df(txn.spark, [entry], RUN_LOG_SCHEMA).coalesce(1)
        ),
    )


def commit_run(txn: Transaction, report: CheckReport) -> None:
    """Commit a run. If quality checks block it, commit only the failing rows and the run metadata."""
    txn.commit(only=[CHECK_FAILURES, AUDIT, RUN_LOG] if report.holds_back else None)

"""Full builds that transform a landing table into validated, audited and published tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changefold.plans import models
from changefold.plans.deliveries import count_redeliveries
from changefold.plans.log import deduplicate_changes, stage_landing
from changefold.quality.suite import BUILD_CHECKS, CheckReport, build_layers, run_checks
from changefold.schema import (
    AUDIT,
    CHANGE_LOG,
    CHECK_FAILURES,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LANDING,
    LANDING_SCHEMA,
    LAST_RESET,
    ORDER_STATE,
    PUBLISHED_SCHEMAS,
    RAW_LANDING,
    REDELIVERED_TOTAL,
)
from changefold.session import run_concurrently, session_settings, scale_partitions_for
from changefold.sinks.warehouse import Transaction, Version, Warehouse
from changefold.workflows.landing import replace_landing
from changefold.workflows.marts import drop_stored_mart, store_as_of
from changefold.workflows.records import (
    VersionStats,
    commit_run,
    record_run,
    compute_version_stats,
)

log = logging.getLogger(__name__)

# Upsert on natural keys, because 64-bit surrogate keys can collide across billions of ids.
_UPSERT_KEYS = {DIM_ORDER: "order_id", DIM_CUSTOMER: "customer_id", FACT: "tx_seq"}
# Checked layers that depend only on the landing table, not on the write mode or previously published rows.
_WORKING_LAYERS = ("stage", "change", "current")
# Steps share written tables, never shuffle output. By default Spark keeps shuffle files until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class WriteMode(StrEnum):
    """How a build handles previously published rows."""

    INCREMENTAL = "incremental"
    """Upsert the built rows by key, and keep all other rows."""
    FULL_REFRESH = "full_refresh"
    """Overwrite the published tables with the built rows."""
    RESET = "reset"
    """Truncate every table except the audit, including the ledger and the run log."""


@dataclass(frozen=True)
class UpstreamTables:
    """A build's landing table, and the ``rows`` derived from it, as written to each published table."""

    landing: DataFrame
    landing_size: int
    rows: Mapping[str, DataFrame]


@dataclass(frozen=True)
class BuildResult:
    """The result of a build. Its ``tables`` are readable even if they were not published."""

    tables: Version
    checks: CheckReport
    upstream: UpstreamTables | None = None

    @property
    def is_live(self) -> bool:
        """Whether the build was published."""
        return not self.checks.holds_back


def publish(
    draft: Transaction,
    name: str,
    rows: DataFrame,
    mode: WriteMode = WriteMode.INCREMENTAL,
) -> DataFrame:
    """Write one of the three published tables, and return ``rows`` as written."""
    drop_stored_mart(draft, name)
    if mode == WriteMode.INCREMENTAL:
        return draft.upsert(name, rows, _UPSERT_KEYS[name])
    return draft.replace(name, rows)


def build(
    warehouse: Warehouse,
    landing: DataFrame | None = None,
    mode: WriteMode = WriteMode.INCREMENTAL,
    checked: bool = True,
    blocking: bool = True,
    reusing: BuildResult | None = None,
) -> BuildResult:
    """Deduplicate and apply ``landing`` (default: the warehouse's landing table), and publish the result.

    If both ``checked`` and ``blocking`` are set, the new tables are published only when all checks
    pass. The failing rows, the audit and the run log are saved either way.

    To republish the same landing table in another mode, pass the build that was just published as
    ``reusing`` and omit ``landing``. Its intermediate layers are then neither recomputed nor rechecked.
    """
    spark, draft, mode = warehouse.spark, warehouse.draft(), WriteMode(mode)
    if mode == WriteMode.RESET:
        return _reset_warehouse(draft)
    if reusing:
        if landing is not None or not _is_based_on_build(draft, reusing):
            raise ValueError(
                "Only the build that made the live version can be reused, and with its own landing table."
            )
        landing, landing_size = reusing.upstream.landing, reusing.upstream.landing_size
    elif landing is None:
        landing = _read_landing(draft)
        landing_size = draft.row_count(LANDING)
    else:
        landing_size = landing.count()

    with scale_partitions_for(
        spark, max(landing_size, draft.row_count(FACT))
    ), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        if reusing:
            rows = _republish_tables(draft, reusing.upstream.rows, mode)
        else:
            draft.marks[REDELIVERED_TOTAL], rows = run_concurrently(
                spark,
                lambda: count_redeliveries(landing),
                lambda: _publish_tables(draft, landing, mode),
            )
        report, stats = run_concurrently(
            spark,
            lambda: (
                _check_layers(draft, landing, blocking, reusing)
                if checked
                else CheckReport()
            ),
            lambda: _build_marts_and_count(draft),
        )
    record_run(draft, mode.value, stats, report)
    commit_run(draft, report)
    if report.holds_back:
        log.warning("The build was not published: %s", report)
    return BuildResult(draft, report, UpstreamTables(landing, landing_size, rows))


def _is_based_on_build(draft: Transaction, prior_build: BuildResult) -> bool:
    """Return whether ``draft`` is based on ``prior_build``, inheriting its intermediate tables and redelivery count."""
    is_base = (prior_build.tables.warehouse.root, prior_build.tables.number) == (
        draft.warehouse.root,
        draft.base.number,
    )
    return is_base and prior_build.is_live and prior_build.upstream is not None


def _read_landing(draft: Transaction) -> DataFrame:
    if draft.row_count(RAW_LANDING):
        return replace_landing(draft, draft.read(RAW_LANDING))
    return draft.read_or_empty(LANDING, LANDING_SCHEMA)


def _build_marts_and_count(draft: Transaction) -> VersionStats:
    store_as_of(draft, draft.read(FACT))
    return compute_version_stats(draft)


def _publish_tables(
    draft: Transaction, landing: DataFrame, mode: WriteMode
) -> dict[str, DataFrame]:
    changes = draft.replace(CHANGE_LOG, stage_landing(deduplicate_changes(landing)))

    def publish_orders() -> DataFrame:
        states = draft.replace(ORDER_STATE, models.build_order_states(changes))
        return publish(draft, DIM_ORDER, models.dim_order(states, draft.run_time), mode)

    orders, customers, facts = run_concurrently(
        draft.spark,
        publish_orders,
        lambda: publish(
            draft,
            DIM_CUSTOMER,
            models.build_dim_customer(
                models.get_distinct_customers(changes), draft.run_time
            ),
            mode,
        ),
        lambda: publish(
            draft, FACT, models.build_fact_order_change(changes, draft.run_time), mode
        ),
    )
    return {DIM_ORDER: orders, DIM_CUSTOMER: customers, FACT: facts}


def _republish_tables(
    draft: Transaction, tables: Mapping[str, DataFrame], mode: WriteMode
) -> dict[str, DataFrame]:
    timestamped = {
        name: rows.withColumn("published_at", draft.run_time)
        for name, rows in tables.items()
    }
    written = run_concurrently(
        draft.spark,
        *(
            partial(publish, draft, name, rows, mode)
            for name, rows in timestamped.items()
        )
    )
    return dict(zip(timestamped, written, strict=True))


def _check_layers(
    draft: Transaction, landing: DataFrame, blocking: bool, reusing: BuildResult | None
) -> CheckReport:
    tables = (DIM_ORDER, DIM_CUSTOMER, FACT, CHANGE_LOG, ORDER_STATE)
    layers = build_layers(landing, *(draft.read(name) for name in tables))
    if reusing is None or not reusing.checks.results:
        return run_checks(draft, layers, blocking=blocking)

    reused_targets = [
        check.target for check in BUILD_CHECKS if check.layer in _WORKING_LAYERS
    ]
    report = run_checks(
        draft,
        layers,
        [check for check in BUILD_CHECKS if check.target not in reused_targets],
    )
    draft.append(
        CHECK_FAILURES,
        reusing.tables.read(CHECK_FAILURES).where(col("target").isin(reused_targets)),
    )
    new_results = {
        (result.check_kind, result.target): result for result in report.results
    }
    return CheckReport(
        [
            new_results.get((prior.check_kind, prior.target), prior)
            for prior in reusing.checks.results
        ],
        blocking,
    )


def _reset_warehouse(draft: Transaction) -> BuildResult:
    for name, schema in {LANDING: LANDING_SCHEMA, **PUBLISHED_SCHEMAS}.items():
        draft.create(name, StructType.fromDDL(schema))
    for name in set(draft.names()) - {AUDIT}:
        draft.truncate(name)
    draft.marks = {LAST_RESET: draft.number}
    record_run(
        draft, WriteMode.RESET.value, compute_version_stats(draft), CheckReport()
    )
    draft.commit()
    return BuildResult(draft, CheckReport())

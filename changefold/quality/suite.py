"""The 38 data quality checks declared for every build, and the runner that executes them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, to_json

from changefold.operators.keyed import union_all
from changefold.plans.log import stage_landing
from changefold.plans.models import get_open_orders
from changefold.quality import checks
from changefold.schema import CHECK_FAILURES, OPS, STATUSES
from changefold.session import create_local_df, scale_partitions_for
from changefold.sinks.warehouse import Transaction

log = logging.getLogger(__name__)

Layers = Mapping[str, DataFrame]
FailureCallback = Callable[[str], object]
"""Callback that a job invokes with a failure description for each run whose checks fail."""


class ChecksFailedError(RuntimeError):
    """Work cannot go on because declared checks failed."""


def warn(description: str) -> None:
    """Log a warning about failed checks. This is the default failure callback for jobs."""
    log.warning("Red run: %s", description)


def build_layers(
    landing: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    facts: DataFrame,
    changes: DataFrame | None = None,
    states: DataFrame | None = None,
) -> Layers:
    """Return the DataFrames to validate, keyed by layer name.

    If a run has no separate change log or order state table, the fact table and order dimension are used instead.
    """
    return {
        "stage": stage_landing(landing),
        "change": facts if changes is None else changes,
        "current": orders if states is None else states,
        "dim_order": orders,
        "dim_customer": customers,
        "fact": facts,
        "open": get_open_orders(orders),
    }


@dataclass(frozen=True)
class Check:
    """A data quality check on a ``target`` of the form ``layer.name``.

    Defined by either a SQL ``condition`` that matches failing rows, or a ``query`` over the layers that
    returns a key comparison or any DataFrame with a ``failing_rows`` column.
    """

    kind: str
    target: str
    condition: str | None = None
    query: Callable[[Layers], checks.KeyComparison | DataFrame] | None = None

    @property
    def layer(self) -> str:
        """The name of the layer this check validates."""
        return self.target.split(".")[0]

    @property
    def labels(self) -> list[str]:
        """The SQL expressions that label failure records with this check's kind and target."""
        return [f"'{self.kind}' as check_kind", f"'{self.target}' as target"]


_CheckComparison = tuple[Check, checks.KeyComparison]


def not_null(target: str) -> Check:
    """Build a check that the column contains no nulls."""
    _, column = target.split(".")
    return Check("not_null", target, condition=checks.is_missing(column))


def accepted_values(target: str, accepted: Sequence[str]) -> Check:
    """Build a check that every non-null value in the column is in ``accepted``."""
    _, column = target.split(".")
    return Check(
        "accepted_values", target, condition=checks.is_unaccepted(column, accepted)
    )


def unique(target: str) -> Check:
    """Build a check that the column contains no duplicate values."""
    layer, column = target.split(".")
    return Check(
        "unique",
        target,
        query=lambda layers: checks.check_duplicate_keys(layers[layer], column),
    )


def relationship(target: str, parent: str) -> Check:
    """Build a referential integrity check that every value in the column exists in the ``parent`` layer."""
    layer, column = target.split(".")
    return Check(
        "relationships",
        target,
        query=lambda layers: checks.check_orphan_keys(
            layers[layer], layers[parent], column
        ),
    )


# Primary keys of the layers, which must be unique and non-null, followed by the other required columns.
_KEY_COLUMNS = (
    "stage.record_key",
    "change.tx_seq",
    "current.order_id",
    "dim_order.order_key",
    "dim_order.order_id",
    "dim_customer.customer_key",
    "dim_customer.customer_id",
    "fact.tx_seq",
    "open.order_id",
)
_REQUIRED_NON_KEY_COLUMNS = (
    "stage.op",
    "stage.order_id",
    "stage.tx_seq",
    "change.op",
    "current.is_deleted",
    "dim_order.customer_key",
    "dim_order.customer_id",
    "dim_order.is_deleted",
    "fact.order_id",
    "fact.op",
)
BUILD_CHECKS = (
    *(unique(target) for target in _KEY_COLUMNS),
    *(not_null(target) for target in (*_KEY_COLUMNS, *_REQUIRED_NON_KEY_COLUMNS)),
    *(accepted_values(target, OPS) for target in ("stage.op", "change.op", "fact.op")),
    *(
        accepted_values(target, STATUSES)
        for target in ("change.status", "dim_order.status", "fact.status")
    ),
    relationship("dim_order.customer_id", "dim_customer"),
    relationship("fact.order_id", "dim_order"),
    Check(
        "rule",
        "open.no_deleted",
        query=lambda layers: checks.check_deleted_but_open(
            layers["open"], layers["dim_order"]
        ),
    ),
    Check(
        "rule",
        "dim_order.no_resurrection",
        query=lambda layers: checks.check_lost_deletes(
            layers["fact"], layers["dim_order"]
        ),
    ),
)


class CheckResult(NamedTuple):
    """The result of a single check."""

    check_kind: str
    target: str
    failing_rows: int


@dataclass(frozen=True)
class CheckReport:
    """The results of all checks in a run. If ``blocking`` is false, failures are only stored and reported."""

    results: Sequence[CheckResult] = ()
    blocking: bool = True

    @property
    def failures(self) -> list[CheckResult]:
        """The results with at least one failing row."""
        return [result for result in self.results if result.failing_rows]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failures

    @property
    def holds_back(self) -> bool:
        """Whether failures block the run from being published."""
        return self.blocking and not self.passed

    def tell(self, on_red: FailureCallback) -> None:
        """Call ``on_red`` with a failure summary if any check failed."""
        if not self.passed:
            on_red(str(self))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        results_df = create_local_df(
            spark, self.results, "check_kind string, target string, failing_rows bigint"
        )
        return results_df.withColumn("passed", col("failing_rows") == 0)

    def __str__(self) -> str:
        if self.passed:
            return (
                f"all {len(self.results)} checks passed"
                if self.results
                else "not checked"
            )
        details = ", ".join(
            f"{kind} {target} ({row_count} rows)"
            for kind, target, row_count in self.failures
        )
        return f"{len(self.failures)} of {len(self.results)} checks failed: {details}"


def find_row_failures(df: DataFrame, row_checks: Sequence[Check]) -> DataFrame:
    """Return each row once per check it fails, with ``check_kind`` and ``target``, using a single scan."""
    failing_df = df.where(" or ".join(f"({check.condition})" for check in row_checks))
    labels_sql = ", ".join(
        f"if({check.condition}, struct({', '.join(check.labels)}), null)"
        for check in row_checks
    )
    return failing_df.selectExpr(f"inline(array({labels_sql}))", "*").where(
        "target is not null"
    )


def _group_by_shared_scan(
    comparisons: Sequence[_CheckComparison],
) -> list[list[_CheckComparison]]:
    """Group comparisons that scan the same table by the same key, merging groups transitively."""
    groups = []
    for check, comparison in comparisons:
        merged_group = [(check, comparison)]
        disjoint_groups = []
        for group in groups:
            if any(comparison.scans & other.scans for _, other in group):
                merged_group += group
            else:
                disjoint_groups.append(group)
        groups = [*disjoint_groups, merged_group]
    return groups


def _find_key_failures(group: Sequence[_CheckComparison]) -> DataFrame:
    """Return each key once per comparison it fails, using a single aggregation."""

    def build_failure_struct(check: Check, result: Column) -> Column:
        failure_json = to_json(
            result.dropFields("failing_rows"), {"ignoreNullFields": "false"}
        ).alias("failure")
        return struct(
            *map(expr, check.labels),
            failure_json,
            result["failing_rows"].alias("failing_rows"),
        )

    results_df = checks.run_comparisons(
        {f"check_{index}": comparison for index, (_, comparison) in enumerate(group)}
    )
    failures = (
        build_failure_struct(check, col(name))
        for (check, _), name in zip(group, results_df.columns, strict=True)
    )
    return results_df.select(inline(array(*failures))).where("failing_rows > 0")


def find_failures(
    layers: Layers, declared: Sequence[Check] = BUILD_CHECKS
) -> DataFrame:
    """Return all check failures, with columns ``check_kind``, ``target``, ``failure`` (JSON) and ``failing_rows``."""

    def build_json_expr(df: DataFrame) -> str:
        columns_sql = ", ".join(
            f"`{name}`" for name in df.columns if name != "failing_rows"
        )
        return f"to_json(struct({columns_sql}), map('ignoreNullFields', 'false')) as failure"

    failure_dfs = []
    for layer, df in layers.items():
        if row_checks := [
            check for check in declared if check.condition and check.layer == layer
        ]:
            failing_df = find_row_failures(df, row_checks)
            failure_dfs.append(
                failing_df.selectExpr(
                    "check_kind", "target", build_json_expr(df), "1L as failing_rows"
                )
            )
    comparisons = []
    for check in declared:
        if check.query:
            result = check.query(layers)
            if isinstance(result, checks.KeyComparison):
                comparisons.append((check, result))
            else:
                failure_dfs.append(
                    result.selectExpr(
                        *check.labels, build_json_expr(result), "failing_rows"
                    )
                )
    return union_all(
        [*failure_dfs, *map(_find_key_failures, _group_by_shared_scan(comparisons))]
    )


def run_checks(
    txn: Transaction,
    layers: Layers,
    declared: Sequence[Check] = BUILD_CHECKS,
    blocking: bool = True,
) -> CheckReport:
    """Run all checks as one Spark query, write the failures partitioned by check, and return a report."""
    if missing_layers := {check.layer for check in declared} - set(layers):
        raise ValueError(
            f"Checks are declared on layers that were not given: {sorted(missing_layers)}."
        )
    with scale_partitions_for(
        txn.spark, max(map(txn.row_count, txn.names()), default=0)
    ):
        failures_df = txn.replace(
            CHECK_FAILURES,
            find_failures(layers, declared),
            partition_by=["check_kind", "target"],
        )
    totals = (
        failures_df.groupBy("check_kind", "target").agg(F.sum("failing_rows")).collect()
    )
    failure_counts = {(kind, target): row_count for kind, target, row_count in totals}
    results = [
        CheckResult(
            check.kind, check.target, failure_counts.get((check.kind, check.target), 0)
        )
        for check in declared
    ]
    return CheckReport(results, blocking)

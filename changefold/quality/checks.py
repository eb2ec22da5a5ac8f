"""Data quality check types: row-level predicates, and comparisons across rows and tables.

A comparison validates each key value using its row counts in one or more tables. The counts come from one aggregation
with no join, so duplicate keys are partially aggregated before the shuffle and several comparisons can share the counts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from changefold.functions.compare import any_of
from changefold.operators.apply import is_delete
from changefold.operators.keyed import union_all
from changefold.plans.models import is_open


def is_missing(column: str) -> str:
    """Return a SQL predicate matching nulls in a required column. Empty strings are not considered missing."""
    return f"{column} is null"


def is_unaccepted(column: str, accepted_values: Sequence[str]) -> str:
    """Return a SQL predicate matching values outside ``accepted_values``. Nulls pass the check."""
    escaped_values = (
        value.replace("\\", "\\\\").replace("'", "\\'") for value in accepted_values
    )
    return "{} not in ('{}')".format(column, "', '".join(escaped_values))


def _always() -> Column:
    return lit(True)


def _is_deleted() -> Column:
    return col("is_deleted")


@dataclass(frozen=True)
class KeyAggregate:
    """A per-key aggregate of the ``rows`` matching ``condition``: a count, or the minimum of column ``least`` if set."""

    rows: DataFrame
    condition: Callable[[], Column] = _always
    least: str | None = None


@dataclass(frozen=True)
class KeyComparison:
    """A check that computes ``failing_rows`` for each non-null ``key`` from its ``counts``.

    Keys with at least one failing row are reported along with their ``details``.
    """

    key: str
    counts: Sequence[KeyAggregate]
    failing_rows: Callable[..., Column]
    details: Mapping[str, KeyAggregate] = field(default_factory=dict)

    @property
    def totals(self) -> list[KeyAggregate]:
        """All per-key aggregates that this check requires."""
        return [*self.counts, *self.details.values()]

    @property
    def scans(self) -> set[tuple[DataFrame, str]]:
        """The (table, key column) pairs that this check scans."""
        return {(aggregate.rows, self.key) for aggregate in self.totals}

    def failures(self) -> DataFrame:
        """Return one row per failing key value, with its ``failing_rows`` count and details."""
        return run_comparisons({"outcome": self}).select("outcome.*")


def _aggregate_by_key(key: str, aliases: Mapping[KeyAggregate, str]) -> DataFrame:
    """Return one row per non-null ``key``, with each aggregate under its alias. Each table is scanned once."""

    def select_aggregate_inputs(df: DataFrame) -> DataFrame:
        input_exprs = {
            agg: col(agg.least) if agg.least else lit(1)
            for agg in aliases
            if agg.rows is df
        }
        matching_rows = df.where(
            isnotnull(key) & any_of(agg.condition() for agg in input_exprs)
        )
        return matching_rows.select(
            key,
            *(
                when(agg.condition(), input_exprs[agg]).alias(aliases[agg])
                for agg in input_exprs
            ),
        )

    tables = dict.fromkeys(agg.rows for agg in aliases)
    agg_exprs = (
        (F.min(name) if agg.least else F.count(name)).alias(name)
        for agg, name in aliases.items()
    )
    return union_all(map(select_aggregate_inputs, tables)).groupBy(key).agg(*agg_exprs)


def run_comparisons(comparisons: Mapping[str, KeyComparison]) -> DataFrame:
    """Run comparisons that share a key column together, returning one row per key value that fails any of them.

    Each comparison produces a struct column under its name, containing the key, ``failing_rows`` and its details.
    """
    (key,) = {comparison.key for comparison in comparisons.values()}
    aggregates = dict.fromkeys(
        agg for comparison in comparisons.values() for agg in comparison.totals
    )
    aliases = {agg: f"_total_{index}" for index, agg in enumerate(aggregates)}

    def build_result_struct(comparison: KeyComparison) -> Column:
        failing_rows = comparison.failing_rows(
            *(col(aliases[count]) for count in comparison.counts)
        )
        details = (
            col(aliases[agg]).alias(name) for name, agg in comparison.details.items()
        )
        return struct(key, failing_rows.alias("failing_rows"), *details)

    results = _aggregate_by_key(key, aliases).select(
        *(
            build_result_struct(comparison).alias(name)
            for name, comparison in comparisons.items()
        )
    )
    return results.where(
        any_of(col(f"{name}.failing_rows") > 0 for name in comparisons)
    )


def check_duplicate_keys(df: DataFrame, column: str) -> KeyComparison:
    """Build a check for non-null key values that occur more than once."""
    return KeyComparison(
        column, [KeyAggregate(df)], lambda count: when(count > 1, count).otherwise(0)
    )


def check_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> KeyComparison:
    """Build a check for non-null foreign keys with no match in the parent table's column of the same name."""
    counts = [KeyAggregate(child_df), KeyAggregate(parent_df)]
    return KeyComparison(
        column,
        counts,
        lambda child_count, parent_count: when(
            parent_count == 0, child_count
        ).otherwise(0),
    )


def check_deleted_but_open(open_orders: DataFrame, orders: DataFrame) -> KeyComparison:
    """Build a check for orders in the open orders mart that have a row flagged as deleted in the order table."""
    counts = [KeyAggregate(orders, _is_deleted), KeyAggregate(open_orders)]
    return KeyComparison(
        "order_id", counts, lambda deleted_count, open_count: deleted_count * open_count
    )


def check_lost_deletes(changes: DataFrame, orders: DataFrame) -> KeyComparison:
    """Build a check for orders that are still open despite a delete in their change history."""
    counts = [KeyAggregate(changes, is_delete), KeyAggregate(orders, is_open)]
    details = {"first_delete_tx_seq": KeyAggregate(changes, is_delete, least="tx_seq")}
    return KeyComparison(
        "order_id",
        counts,
        lambda delete_count, open_count: delete_count * open_count,
        details,
    )

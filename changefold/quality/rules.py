"""Row-level validation rules that landing data must pass, evaluated without running a build."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from changefold.functions.compare import is_true, concat_matching_names
from changefold.operators import ordered
from changefold.operators.keyed import union_all
from changefold.operators.lookup import BatchKeyFilter
from changefold.plans.log import deduplicate_changes
from changefold.quality.checks import is_missing, is_unaccepted
from changefold.schema import LANDING_COLUMNS, OPS, LINEAGE_COLUMNS, STATUSES

_VIOLATIONS = {
    "null_op": is_missing("op"),
    "bad_op": is_unaccepted("op", OPS),
    "null_order_id": is_missing("order_id"),
    "null_customer_id": is_missing("customer_id"),
    "bad_status": is_unaccepted("status", STATUSES),
    "null_tx_seq": is_missing("tx_seq"),
}
# These rules fail a build even if deduplication drops the violating row. The others only affect applied rows.
_STAGING_RULES = ("null_op", "bad_op", "null_order_id", "null_tx_seq")


def violation_reasons() -> Column:
    """Return the comma-separated names of the rules a row violates, or null if the row is valid."""
    return concat_matching_names(
        {name: expr(condition) for name, condition in _VIOLATIONS.items()}
    )


def violates_any_rule() -> Column:
    """Return whether a row violates any rule. Like ``fails_staging``, the result may be null instead of false."""
    return expr(" or ".join(_VIOLATIONS.values()))


def fails_staging() -> Column:
    """Return whether a row is missing ``order_id``, ``tx_seq`` or a valid ``op``."""
    return expr(" or ".join(_VIOLATIONS[name] for name in _STAGING_RULES))


def get_valid_rows(landing_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule."""
    return landing_df.where(~is_true(violates_any_rule()))


def get_invalid_rows(landing_df: DataFrame) -> DataFrame:
    """Return invalid rows with their ``reasons``. ``has_valid_copy`` flags changes that also have a valid row."""
    invalid_df = landing_df.where(violates_any_rule())
    valid_keys_df = (
        BatchKeyFilter(invalid_df, "tx_seq")
        .rows_of(get_valid_rows(landing_df))
        .select("tx_seq")
        .distinct()
    )
    # A valid key sorts before its invalid duplicates, so the window propagates its flag to any number of them.
    combined_df = union_all(
        [invalid_df, valid_keys_df.withColumn("is_valid", lit(True))]
    )
    flagged = ordered.build_window(
        combined_df, ["tx_seq"], LINEAGE_COLUMNS, like=invalid_df
    ).calculate(has_valid_copy=ordered.highest("is_valid"))
    return (
        flagged.rows()
        .where("is_valid is null")
        .select(
            *LANDING_COLUMNS,
            violation_reasons().alias("reasons"),
            is_true("has_valid_copy").alias("has_valid_copy")
        )
    )


def find_first_blocking_rows(landing_df: DataFrame) -> DataFrame:
    """Return the blocking rows, with their ``reasons``, from the first file that fails any build including it.

    Only changes with a row that passes staging but violates another rule are deduplicated, to see if it is applied.
    """
    fails_after_staging = violates_any_rule() & ~is_true(fails_staging())
    applied_df = deduplicate_changes(
        BatchKeyFilter(landing_df.where(fails_after_staging), "tx_seq").rows_near(
            landing_df
        )
    )
    blocking_df = landing_df.where(fails_staging()).unionByName(
        applied_df.where(fails_after_staging)
    )
    first_file = blocking_df.agg(F.min("source_file")).scalar()
    return blocking_df.where(col("source_file") == first_file).withColumn(
        "reasons", violation_reasons()
    )


def find_invalid_files(landing_df: DataFrame) -> DataFrame:
    """Return the files containing rows that fail staging, with a count of those rows per file."""
    return (
        landing_df.where(fails_staging())
        .groupBy("source_file")
        .agg(count("*").alias("failing_rows"))
    )

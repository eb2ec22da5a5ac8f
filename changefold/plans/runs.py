"""Monitoring views over the run log, the row-count audit and the published tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, row_number, zeroifnull

from changefold.functions.compare import is_true
from changefold.operators import ordered
from changefold.operators.ranking import get_top_n
from changefold.schema import MODELS, PUBLISHED_TABLES, RESET

# Row limits for each section of the status report.
SAMPLE_ROWS = 120
AUDIT_ROWS = 200
HISTORY_RUNS = 12


def sample(table: DataFrame, count: int = SAMPLE_ROWS) -> DataFrame:
    """Return a deterministic preview: the first ``count`` rows sorted by all columns, nulls last."""
    return get_top_n(
        table, [asc_nulls_last(name) for name in table.columns], count, "sample_no"
    )


def recent_audit(audit: DataFrame, count: int = AUDIT_ROWS) -> DataFrame:
    """Return the most recent rows of the row-count audit."""
    return get_top_n(
        audit,
        [desc("loaded_at"), asc("invocation_id"), asc("model_name")],
        count,
        "recency",
    )


def recent_runs(run_log: DataFrame, count: int = HISTORY_RUNS) -> DataFrame:
    """Return the most recent runs since the latest reset (inclusive), numbered oldest first."""
    latest_runs = get_top_n(run_log, [desc("run_at"), desc("run_id")], count, "recency")
    has_later_reset = F.max(col("run_action") == RESET).over(
        Window.orderBy("recency").rowsBetween(*ordered.PRECEDING_FRAME)
    )
    entry_no = row_number().over(Window.orderBy(desc("recency"))).cast("bigint")
    return (
        latest_runs.withColumn("reset_later", has_later_reset)
        .where(~is_true("reset_later"))
        .select(
            entry_no.alias("entry_no"),
            "run_id",
            "run_at",
            "run_action",
            "loaded_file",
            "passed",
            "failed",
        )
    )


def run_deltas(run_log: DataFrame) -> DataFrame:
    """Compute the change in published totals between each successful load and the previous successful run."""
    delta_to_total = {
        "orders_opened": "orders_total",
        "orders_newly_deleted": "orders_deleted",
        "redeliveries_ignored": "redelivered_ignored",
    }
    run_window = ordered.build_window(
        run_log.where("failed = 0"), [], ["run_at", "run_id"]
    )
    runs_with_previous = run_window.calculate(
        before=ordered.lag("run_id", *delta_to_total.values())
    ).rows()
    return runs_with_previous.where(col("run_action") != RESET).select(
        "run_id",
        "run_at",
        "loaded_file",
        col("before.run_id").alias("previous_run_id"),
        *(
            (zeroifnull(total) - zeroifnull(f"before.{total}")).alias(name)
            for name, total in delta_to_total.items()
        ),
    )


def detect_row_count_drift(audit: DataFrame) -> DataFrame:
    """Compare each audit row with the model's previous one, flagging row-count drops and incomplete builds."""
    builds = ordered.build_window(audit, ["invocation_id"], ["model_name"]).calculate(
        has_rows=ordered.highest(col("row_count") != 0, ordered.UNBOUNDED_FRAME),
        models_built=ordered.total(
            col("model_name").isin(*MODELS).cast("int"), ordered.UNBOUNDED_FRAME
        ),
    )
    model_window = ordered.build_window(
        builds.rows(), ["model_name"], ["loaded_at", "invocation_id"], like=audit
    )
    row_delta = col("row_count") - col("before.row_count")
    return (
        model_window.calculate(before=ordered.lag("row_count"))
        .rows()
        .select(
            "model_name",
            "invocation_id",
            "loaded_at",
            "row_count",
            col("before.row_count").alias("previous_count"),
            row_delta.alias("row_delta"),
            is_true(
                (row_delta < 0)
                & col("model_name").isin(*PUBLISHED_TABLES)
                & col("has_rows")
            ).alias("shrank"),
            (col("models_built") == len(MODELS)).alias("build_complete"),
        )
    )

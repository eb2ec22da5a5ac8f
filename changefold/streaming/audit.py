"""Streaming audit of each source file."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from changefold.operators import ordered
from changefold.operators.bitsets import get_first_batch_per_seq
from changefold.operators.keyed import union_all
from changefold.quality import rules
from changefold.sinks.warehouse import Transaction
from changefold.streaming.sequential import MicroBatch, build_sequential_consumer

BATCH_AUDIT = "batch_audit"
FAILING_ROWS = "failing_rows"


def _audit_batch(draft: Transaction, batch: MicroBatch) -> None:
    failing_rows = batch.deliveries.where(rules.fails_staging()).withColumn(
        "reasons", rules.violation_reasons()
    )
    rows_by_metric = {
        "landed_rows": batch.deliveries,
        "applied_rows": get_first_batch_per_seq(batch.unseen, "tx_seq", "source_file"),
        "failing_rows": draft.append(FAILING_ROWS, failing_rows),
    }
    counts_per_file = (
        union_all(
            df.select("source_file", lit(True).alias(name))
            for name, df in rows_by_metric.items()
        )
        .groupBy("source_file")
        .agg(*(count(name).alias(name) for name in rows_by_metric))
    )
    prior_fact_count = (
        draft.read_or_empty(BATCH_AUDIT, "fact_rows bigint")
        .agg(F.max("fact_rows"))
        .scalar()
    )
    audit_rows = ordered.with_global_measures(
        counts_per_file, ["source_file"], applied_so_far=ordered.total("applied_rows")
    ).select(
        "source_file",
        "landed_rows",
        "applied_rows",
        "failing_rows",
        (col("failing_rows") == 0).alias("passed"),
        (col("applied_so_far") + zeroifnull(prior_fact_count)).alias("fact_rows"),
        lit(draft.run_id).alias("invocation_id"),
        draft.run_time.alias("loaded_at"),
    )
    draft.append(BATCH_AUDIT, audit_rows)


AUDIT_CONSUMER = build_sequential_consumer("batch_audit", _audit_batch)
"""Appends a row per file to ``batch_audit``, and the rows that fail staging to ``failing_rows``."""

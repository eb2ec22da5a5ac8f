"""Approximate aggregates from fixed-size sketches that are built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.plans.log import get_valid_changes
from changefold.plans.models import is_open

# 2^14 registers give a standard error of 0.8% from a sketch of at most 16 KiB.
_REGISTER_BITS = 14
_SKETCH_ROW_WEIGHT = 64
# Quantile rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 512
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_ID_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def build_id_sketches(landing: DataFrame) -> DataFrame:
    """Compute each file's row count and HyperLogLog sketches of its ``orders`` and ``customers``."""
    return landing.groupBy("source_file").agg(
        count("*").alias("landed_rows"),
        *(
            hll_sketch_agg(column, _REGISTER_BITS).alias(name)
            for name, column in _ID_COLUMNS.items()
        ),
    )


def _union_sketches(sketch: Column, earlier: Column) -> Column:
    """Merge two sketches, skipping an empty ``earlier``: an empty union has Spark's incompatible default precision."""
    return when(hll_sketch_estimate(earlier) > 0, hll_union(sketch, earlier)).otherwise(
        sketch
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate per-file and cumulative distinct orders and customers using only :func:`build_id_sketches` output."""
    unions = {
        f"{name}_so_far": ordered.aggregate_over(hll_union_agg, _union_sketches, name)
        for name in _ID_COLUMNS
    }
    cumulative = (
        ordered.build_window(
            sketches, [], ["source_file"], row_weight=_SKETCH_ROW_WEIGHT
        )
        .calculate(**unions)
        .rows()
    )
    return cumulative.select(
        "source_file",
        "landed_rows",
        *(hll_sketch_estimate(name).alias(f"{name}_in_batch") for name in _ID_COLUMNS),
        *(hll_sketch_estimate(name).alias(name) for name in unions),
    )


def estimate_amount_quantiles(landing: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of open order amounts by status."""
    orders = (
        get_valid_changes(landing, "op", "status", "amount")
        .groupBy("order_id")
        .agg(
            F.max(struct("tx_seq", "status", "amount")).alias("latest"),
            bool_or(is_delete()).alias("is_deleted"),
        )
    )
    amounts = (
        orders.where(is_open())
        .select("latest.status", "latest.amount")
        .where("amount is not null")
    )
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return amounts.groupBy("status").agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_hot_keys(landing: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find orders and customers that account for at least ``min_share`` of landed rows, in a single scan.

    A frequent-items sketch with 40/min_share counters has an error below 10% of ``min_share``. The
    reporting threshold is 75% of ``min_share``, so there are no false negatives and no key below
    50% of it is reported.
    """
    num_candidates = int(2 / min_share) + 1
    num_counters = int(40 / min_share)
    # A scan may have a million tasks, so their sketches are merged in two stages.
    sketches = landing.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(order_id, {num_counters})").alias("order"),
        expr(f"approx_top_k_accumulate(customer_id, {num_counters})").alias("customer"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    key_counts = (
        sketches.unpivot("rows", ["order", "customer"], "key_kind", "sketch")
        .groupBy("key_kind")
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("top"))
        .select(
            "key_kind", inline("top").alias("key_value", "estimated_rows"), "total_rows"
        )
    )
    return key_counts.where(
        col("key_value").isNotNull()
        & (col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )

"""Delivery checks for the at-least-once feed: duplicates, conflicts and sequence gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    min_by,
    struct,
    when,
    zeroifnull,
)

from changefold.functions.compare import (
    is_distinct_from,
    is_true,
    concat_matching_names,
)
from changefold.functions.keys import record_key
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.bitsets import find_missing_ranges
from changefold.schema import CHANGE_FIELDS, LINEAGE_COLUMNS

APPLIED = "applied"
REDELIVERED = "redelivered"
REPEAT = "repeat"


def with_delivery_outcomes(landing: DataFrame) -> DataFrame:
    """Add each row's ``delivery_rank``, ``outcome``, and the lineage columns of the ``applied`` record.

    A dropped duplicate is a redelivery if its ``tx_seq`` occurs in an earlier file, otherwise a repeat.
    """
    ranked = (
        ordered.build_window(landing, ["tx_seq"], LINEAGE_COLUMNS)
        .calculate(
            delivery_rank=ordered.row_number(), applied=ordered.first(*LINEAGE_COLUMNS)
        )
        .rows()
    )
    in_later_file = col("tx_seq").isNotNull() & (
        col("applied.source_file") < col("source_file")
    )
    outcome = (
        when(col("delivery_rank") == 1, APPLIED)
        .when(in_later_file, REDELIVERED)
        .otherwise(REPEAT)
    )
    return ranked.withColumn("outcome", outcome)


def count_redeliveries(landing: DataFrame) -> int:
    """Count redelivered rows. Only sequence numbers, file names and counts are shuffled."""
    delivery_counts = (
        landing.where("tx_seq is not null").groupBy("tx_seq", "source_file").count()
    )
    redelivery_counts = delivery_counts.groupBy("tx_seq").agg(
        (F.sum("count") - min_by("count", "source_file")).alias("rows")
    )
    return redelivery_counts.agg(zeroifnull(F.sum("rows"))).first()[0]


def classified(landing: DataFrame) -> DataFrame:
    """Return the record key and delivery outcome of every landed row."""
    return with_delivery_outcomes(landing).select(
        record_key().alias("record_key"),
        "tx_seq",
        "order_id",
        "delivery_rank",
        record_key("applied.source_file", "applied.row_num").alias(
            "applied_record_key"
        ),
        "outcome",
    )


def redelivery_delays(landing: DataFrame) -> DataFrame:
    """Count redeliveries by delay (number of files since the applied record), with their cumulative share."""
    file_positions = ordered.with_global_measures(
        landing.select("source_file").distinct(),
        ["source_file"],
        place=ordered.row_number(),
    )
    file_pairs = (
        with_delivery_outcomes(landing)
        .where(col("outcome") == REDELIVERED)
        .groupBy("source_file", col("applied.source_file").alias("applied_file"))
        .count()
    )
    delays = (
        file_pairs.join(file_positions, "source_file")
        .join(file_positions.toDF("applied_file", "applied_place"), "applied_file")
        .groupBy(expr("place - applied_place as files_later"))
        .agg(F.sum("count").alias("redeliveries"))
    )
    running_total = ordered.total("redeliveries")
    grand_total = ordered.total("redeliveries", ordered.UNBOUNDED_FRAME)
    totals = ordered.with_global_measures(
        delays, ["files_later"], so_far=running_total, in_all=grand_total
    )
    return totals.selectExpr(
        "files_later", "redeliveries", "so_far / in_all as share_so_far"
    )


def find_conflicting_duplicates(landing: DataFrame) -> DataFrame:
    """Return dropped duplicates that differ from the applied record, flagging any lost deletes."""
    compare_cols = [name for name in CHANGE_FIELDS if name != "tx_seq"]
    deliveries = (
        ordered.build_window(
            landing.where("tx_seq is not null"), ["tx_seq"], LINEAGE_COLUMNS
        )
        .calculate(applied=ordered.first(*LINEAGE_COLUMNS, *compare_cols))
        .rows()
    )
    differs_from_applied = is_distinct_from(
        struct(*compare_cols), struct(*(f"applied.{name}" for name in compare_cols))
    )
    return deliveries.where(differs_from_applied).select(
        *LINEAGE_COLUMNS,
        "tx_seq",
        col("applied.source_file").alias("applied_file"),
        col("applied.row_num").alias("applied_row_num"),
        concat_matching_names(
            {name: is_distinct_from(name, f"applied.{name}") for name in compare_cols}
        ).alias("differing_columns"),
        (is_true(is_delete()) & ~is_true(is_delete("applied.op"))).alias("lost_delete"),
    )


def find_sequence_gaps(landing: DataFrame) -> DataFrame:
    """Return each range of missing sequence numbers, with the source files of the changes on either side."""
    return find_missing_ranges(landing, "tx_seq", "source_file").selectExpr(
        "before.tx_seq + 1 as gap_start",
        "after.tx_seq - 1 as gap_end",
        "after.tx_seq - (before.tx_seq + 1) as missing_count",
        "before.source_file as file_before",
        "after.source_file as file_after",
    )


def summary(landing: DataFrame) -> DataFrame:
    """Return a single row of summary metrics for the whole feed."""
    is_applied = col("outcome") == APPLIED
    order_stats = (
        with_delivery_outcomes(landing)
        .groupBy("order_id")
        .agg(
            count_if(is_applied).alias("changes"),
            count_if(col("outcome") == REDELIVERED).alias("redelivered"),
            bool_or(when(is_applied, is_delete())).alias("is_deleted"),
        )
    )
    return order_stats.agg(
        count_if(col("changes") > 0).alias("orders_total"),
        count_if(~col("is_deleted")).alias("orders_open"),
        count_if("is_deleted").alias("orders_deleted"),
        zeroifnull(F.sum("changes")).alias("changes_applied"),
        zeroifnull(F.sum("redelivered")).alias("redelivered_ignored"),
    )

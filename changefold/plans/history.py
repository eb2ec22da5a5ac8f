"""Readings of each order's changes in sequence. All take the landing table.

A retry loop can give one order a large share of the log, so none of them uses a plain window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from changefold.functions.compare import (
    any_of,
    is_distinct_from,
    explode_matching_names,
    is_true,
)
from changefold.functions.measures import MONEY_TOTAL_TYPE, sum_money, seconds_between
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.as_of import lookup_state_as_of
from changefold.operators.keyed import union_all
from changefold.operators.ranking import exact_median
from changefold.plans.log import build_order_window, get_valid_changes
from changefold.schema import INSERT, UPDATE
from changefold.session import checkpoint

TRACKED_COLUMNS = ("customer_id", "status", "amount")
IN_PROGRESS_STATUSES = ("pending", "paid")


def _has_prior_delete() -> ordered.WindowMeasure:
    return ordered.highest(is_delete(), ordered.PRECEDING_FRAME)


def _differs_from_previous(*columns: str) -> Column:
    """Whether the change is its order's first, or differs from the struct ``before`` in ``columns``."""
    return col("before").isNull() | any_of(
        is_distinct_from(name, f"before.{name}") for name in columns
    )


def build_timeline(landing: DataFrame) -> DataFrame:
    """Every change with its step in its order, marking the current one and those after a delete."""
    changes = build_order_window(
        landing, "op", "status", "amount", "changed_at"
    ).calculate(
        step=ordered.row_number(),
        deleted_earlier=_has_prior_delete(),
        after=ordered.lead("tx_seq"),
    )
    return changes.rows().select(
        "order_id",
        "step",
        "tx_seq",
        "op",
        "status",
        "amount",
        "changed_at",
        (is_true("deleted_earlier") & ~is_true(is_delete())).alias("after_delete"),
        col("after").isNull().alias("is_current"),
    )


def _get_updates_with_previous(landing: DataFrame, *carried: str) -> DataFrame:
    """The updates that follow another change of their order, which is in the struct ``before``."""
    changes = build_order_window(landing, "op", *TRACKED_COLUMNS, *carried).calculate(
        before=ordered.lag("tx_seq", *TRACKED_COLUMNS)
    )
    return changes.rows().where((col("op") == UPDATE) & col("before").isNotNull())


def noop_updates(landing: DataFrame) -> DataFrame:
    """The updates that left customer, status and amount as they were."""
    return (
        _get_updates_with_previous(landing, "changed_at")
        .where(~_differs_from_previous(*TRACKED_COLUMNS))
        .select(
            "tx_seq",
            "order_id",
            col("before.tx_seq").alias("previous_tx_seq"),
            "changed_at",
            "source_file",
        )
    )


def get_column_changes(landing: DataFrame) -> DataFrame:
    """One row per update and column that it changed, with the old and the new value as text."""
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"before.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in TRACKED_COLUMNS
    ]
    changed = [
        when(is_distinct_from(name, f"before.{name}"), both)
        for name, both in zip(TRACKED_COLUMNS, comparisons, strict=True)
    ]
    return (
        _get_updates_with_previous(landing)
        .select("tx_seq", "order_id", inline(array(*changed)))
        .where("column_name is not null")
    )


def build_scd2_history(landing: DataFrame) -> DataFrame:
    """Each order's history as versions that are valid over half-open ranges of sequence numbers."""
    first_delete = is_true(is_delete()) & ~is_true("deleted_earlier")
    openers = (
        build_order_window(landing)
        .calculate(
            step=ordered.row_number(),
            steps=ordered.total(lit(1), ordered.UNBOUNDED_FRAME),
            before=ordered.lag(*TRACKED_COLUMNS),
            deleted_earlier=_has_prior_delete(),
        )
        .where(_differs_from_previous(*TRACKED_COLUMNS) | first_delete)
        .calculate(
            version_no=ordered.row_number(), successor=ordered.lead("tx_seq", "step")
        )
    )
    return openers.rows().select(
        "order_id",
        "version_no",
        *TRACKED_COLUMNS,
        is_true(is_delete() | col("deleted_earlier")).alias("is_deleted"),
        col("tx_seq").alias("valid_from_seq"),
        col("successor.tx_seq").alias("valid_to_seq"),
        col("changed_at").alias("valid_from_at"),
        (coalesce("successor.step", col("steps") + 1) - col("step")).alias(
            "change_count"
        ),
        col("successor").isNull().alias("is_current"),
    )


def lookup_orders_as_of(landing: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the state of its ``order_id`` at the log position ``as_of_tx_seq``."""
    answered = lookup_state_as_of(
        requests,
        get_valid_changes(landing, "op", *TRACKED_COLUMNS),
        ["order_id"],
        "tx_seq",
        TRACKED_COLUMNS,
        at="as_of_tx_seq",
        question_id="request_id",
        like=landing,
    )
    return answered.select(
        *requests.columns,
        col("matched").isNotNull().alias("found"),
        col("matched.tx_seq").alias("matched_tx_seq"),
        *(f"matched.{name}" for name in TRACKED_COLUMNS),
        "is_deleted",
    )


def clock_regressions(landing: DataFrame) -> DataFrame:
    """The changes stamped earlier than a change that precedes them in their order's sequence."""
    changes = build_order_window(landing, "changed_at").calculate(
        prior_changed_at=ordered.highest("changed_at", ordered.PRECEDING_FRAME),
        after=ordered.lead("tx_seq"),
    )
    behind = seconds_between(col("changed_at"), col("prior_changed_at"))
    return (
        changes.rows()
        .where("changed_at < prior_changed_at")
        .select(
            "tx_seq",
            "order_id",
            "changed_at",
            "prior_changed_at",
            floor(behind).cast("bigint").alias("seconds_behind"),
            col("after").isNull().alias("is_current"),
        )
    )


def lifecycle_anomalies(landing: DataFrame, known_orders: DataFrame) -> DataFrame:
    """One row per change and way in which it doesn't fit the cycle of insert, updates and delete.

    ``known_orders`` were opened before the log starts and need no insert. Each joins its history as
    a row without a sequence number, which sorts first.
    """
    entries = union_all(
        [get_valid_changes(landing, "op"), known_orders.select("order_id").distinct()]
    )
    inserts = col("op") == INSERT
    changes = ordered.build_window(
        entries, ["order_id"], ["tx_seq"], like=landing
    ).calculate(
        step=ordered.row_number(),
        inserted_earlier=ordered.highest(inserts, ordered.PRECEDING_FRAME),
        deleted_earlier=_has_prior_delete(),
    )
    anomalies = {
        "no_insert": (col("step") == 1) & ~is_true(inserts),
        "repeat_insert": col("inserted_earlier") & inserts,
        "repeat_delete": col("deleted_earlier") & is_delete(),
        "change_after_delete": col("deleted_earlier") & ~is_true(is_delete()),
    }
    return (
        changes.rows()
        .where(col("tx_seq").isNotNull() & any_of(anomalies.values()))
        .select(
            "tx_seq",
            explode_matching_names(anomalies).alias("anomaly"),
            "order_id",
            "op",
            "source_file",
        )
    )


def post_delete_overwrites(landing: DataFrame) -> DataFrame:
    """For each order that changed after its first delete, the values at that delete and now."""
    changes = build_order_window(landing, "op", "status", "amount").calculate(
        deleted=ordered.highest(is_delete())
    )
    change = struct("tx_seq", "status", "amount")
    ends = (
        changes.rows()
        .where("deleted")
        .groupBy("order_id")
        .agg(
            F.min(change).alias("then"),
            F.max(change).alias("now"),
            (count("*") - 1).alias("later_changes"),
        )
    )
    return ends.where("later_changes > 0").select(
        "order_id",
        col("then.tx_seq").alias("delete_tx_seq"),
        col("now.tx_seq").alias("latest_tx_seq"),
        "later_changes",
        col("then.status").alias("status_at_delete"),
        col("then.amount").alias("amount_at_delete"),
        col("now.status").alias("current_status"),
        col("now.amount").alias("current_amount"),
        (
            is_distinct_from("then.status", "now.status")
            | is_distinct_from("then.amount", "now.amount")
        ).alias("values_differ"),
    )


def status_transitions(landing: DataFrame) -> DataFrame:
    """How often orders move from one status to another, and how long they stayed before moving.

    A stay whose length is unknown or negative counts as a move but not towards the durations.
    """
    stays = (
        build_order_window(landing, "status", "changed_at")
        .where(col("status").isNotNull())
        .calculate(before=ordered.lag("status"))
        .where(_differs_from_previous("status"))
        .calculate(ended=ordered.lag("changed_at"))
    )
    seconds = seconds_between(col("ended.changed_at"), col("changed_at"))
    pair = ["from_status", "to_status"]
    moves = checkpoint(
        stays.rows()
        .where("before is not null")
        .select(
            col("before.status").alias("from_status"),
            col("status").alias("to_status"),
            "order_id",
            when(seconds >= 0, seconds).cast("double").alias("seconds"),
        )
    )
    counts = moves.groupBy(*pair).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("order_count"),
        avg("seconds").alias("mean_seconds"),
    )
    return counts.join(
        exact_median(moves, pair, "seconds", "median_seconds"), pair, "left"
    )


def find_stuck_orders(landing: DataFrame, min_age_hours: int = 72) -> DataFrame:
    """The open orders that have been pending or paid for ``min_age_hours`` by the feed's own clock."""
    histories = build_order_window(landing)
    now = histories.rows().agg(F.max("changed_at")).scalar()
    orders = (
        histories.calculate(before=ordered.lag("status"))
        .rows()
        .groupBy("order_id")
        .agg(
            F.max(struct("tx_seq", *TRACKED_COLUMNS)).alias("latest"),
            max_by(
                "changed_at", when(_differs_from_previous("status"), col("tx_seq"))
            ).alias("status_since"),
            bool_or(is_delete()).alias("is_deleted"),
        )
    )
    age_hours = floor(seconds_between(col("status_since"), now) / 3600).cast("bigint")
    return (
        orders.where(
            ~col("is_deleted") & col("latest.status").isin(*IN_PROGRESS_STATUSES)
        )
        .select(
            "order_id",
            *(f"latest.{name}" for name in TRACKED_COLUMNS),
            "status_since",
            age_hours.alias("age_hours"),
        )
        .where(col("age_hours") >= min_age_hours)
    )


def compute_daily_value_changes(landing: DataFrame) -> DataFrame:
    """By day of source time, how the value of undeleted orders rose and fell, with a running balance."""
    changes = build_order_window(landing, "op", "amount", "changed_at").calculate(
        before=ordered.lag("amount"), deleted_earlier=_has_prior_delete()
    )
    value_after = zeroifnull(when(~is_true(is_delete()), col("amount")))
    movement = when(
        ~is_true("deleted_earlier"), value_after - zeroifnull("before.amount")
    )
    days = (
        changes.rows()
        .groupBy(col("changed_at").cast("date").alias("change_date"))
        .agg(
            sum_money(when(movement > 0, movement)).alias("increases"),
            sum_money(when(movement < 0, movement)).alias("decreases"),
        )
        .withColumn(
            "net_amount", (col("increases") + col("decreases")).cast(MONEY_TOTAL_TYPE)
        )
    )
    balanced = ordered.with_global_measures(
        days, ["change_date"], balance=ordered.total("net_amount")
    )
    return balanced.withColumn("balance", col("balance").cast(MONEY_TOTAL_TYPE))

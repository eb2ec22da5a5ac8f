"""Per-batch load metrics, computed for all batches at once. Files load in byte order of their names.

Changes are aggregated by order and file before windowing, so a window processes one row per batch
even for the most frequently changed order.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from changefold.functions.compare import any_of, is_distinct_from, is_true
from changefold.functions.measures import MONEY_TOTAL_TYPE, sum_money
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.as_of import BatchCutoffs, build_state_spans
from changefold.operators.bitsets import get_first_batch_per_seq
from changefold.operators.keyed import broadcast_if_small, union_all
from changefold.plans.deliveries import APPLIED, REDELIVERED, with_delivery_outcomes
from changefold.plans.history import TRACKED_COLUMNS
from changefold.plans.log import deduplicate_changes, get_valid_changes
from changefold.plans.models import is_open
from changefold.schema import (
    DELETE,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    INSERT,
    MODELS,
    OPEN_ORDERS,
    OPS,
    ORDER_AS_OF,
    UPDATE,
)
from changefold.session import checkpoint, shuffle_partitions

OP_COUNT_COLUMNS = ("inserts", "updates", "deletes", "other_ops")


def op_conditions() -> dict[str, Column]:
    """Map each name in ``OP_COUNT_COLUMNS`` to the predicate for the rows it counts."""
    op = col("op")
    return dict(
        zip(
            OP_COUNT_COLUMNS,
            (op == INSERT, op == UPDATE, op == DELETE, ~is_true(op.isin(*OPS))),
            strict=True,
        )
    )


def op_count_aggregates(row_filter: Column | None = None) -> list[Column]:
    """Build the ``OP_COUNT_COLUMNS`` aggregates, optionally restricted to rows matching ``row_filter``."""
    return [
        count_if(is_op if row_filter is None else is_op & row_filter).alias(name)
        for name, is_op in op_conditions().items()
    ]


def _order_file_window() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy("source_file")


def _get_applied_seqs(landing: DataFrame) -> DataFrame:
    """Return only ``source_file`` and ``tx_seq`` for applied changes, which is much cheaper than full rows."""
    return get_first_batch_per_seq(landing, "tx_seq", "source_file")


def compute_batch_cutoffs(landing: DataFrame) -> BatchCutoffs:
    """Compute the cutoff (highest applied ``tx_seq``) for each file that has an applied change."""
    return BatchCutoffs(_get_applied_seqs(landing), "source_file", "tx_seq")


def _with_order_deltas(order_batches: DataFrame) -> DataFrame:
    """Derive order count deltas per order and file from the ``changes`` count and ``deletes_order`` flag.

    Adds ``orders_added`` and ``orders_deleted`` (0 or 1) and ``open_delta`` (-1, 0 or 1).
    """
    preceding_window = _order_file_window().rowsBetween(*ordered.PRECEDING_FRAME)
    has_changes = col("changes") > 0
    with_prior_state = order_batches.withColumns(
        {
            "was_known": F.max(has_changes).over(preceding_window),
            "was_deleted": F.max("deletes_order").over(preceding_window),
        }
    )
    is_open_now = is_true(~greatest("was_deleted", "deletes_order"))
    return with_prior_state.withColumns(
        {
            "orders_added": (has_changes & ~is_true("was_known")).cast("int"),
            "orders_deleted": (is_true("deletes_order") & ~is_true("was_deleted")).cast(
                "int"
            ),
            "open_delta": is_open_now.cast("int")
            - is_true(~col("was_deleted")).cast("int"),
        }
    )


def build_load_report(landing: DataFrame) -> DataFrame:
    """Report each file's row counts by op, redeliveries, and effect on the published tables."""
    is_applied = col("outcome") == APPLIED
    is_redelivered = col("outcome") == REDELIVERED
    order_batches = (
        with_delivery_outcomes(landing)
        .groupBy("order_id", "source_file")
        .agg(
            count("*").alias("landed_rows"),
            *op_count_aggregates(~is_redelivered),
            count_if(is_redelivered).alias("redelivered"),
            count_if(is_applied).alias("changes"),
            bool_or(when(is_applied, is_delete())).alias("deletes_order"),
        )
    )
    delivery_cols = ["landed_rows", *OP_COUNT_COLUMNS, "redelivered"]
    sum_cols = [
        *delivery_cols,
        "changes",
        "open_delta",
        "orders_added",
        "orders_deleted",
    ]
    file_totals = (
        _with_order_deltas(order_batches)
        .groupBy("source_file")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    report = ordered.with_global_measures(
        file_totals,
        ["source_file"],
        fact_rows=ordered.total("changes"),
        orders_open=ordered.total("open_delta"),
    )
    return report.select(
        "source_file",
        *delivery_cols,
        "fact_rows",
        "orders_open",
        "orders_added",
        "orders_deleted",
    )


def compute_watermarks(landing: DataFrame) -> DataFrame:
    """Compute the ``tx_seq`` high watermark before (``previous_mark``) and after (``watermark``) each file."""
    max_seqs = landing.groupBy("source_file").agg(F.max("tx_seq").alias("top"))
    watermarks = ordered.with_global_measures(
        max_seqs,
        ["source_file"],
        previous_mark=ordered.highest("top", ordered.PRECEDING_FRAME),
        watermark=ordered.highest("top"),
    )
    return watermarks.drop("top")


def with_lag(changes: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``lag``: the file's previous watermark minus ``tx_seq`` for late changes, otherwise null."""
    joined = changes.join(
        broadcast_if_small(watermarks, watermarks.count()), "source_file"
    )
    lag = when(
        col("tx_seq") < col("previous_mark"), col("previous_mark") - col("tx_seq")
    )
    return joined.select(*changes.columns, lag.alias("lag"))


def offsets(landing: DataFrame) -> DataFrame:
    """Report each file's applied sequence range, resulting watermark, and late-arriving changes."""
    watermarks = compute_watermarks(landing)
    seq_ranges = (
        with_lag(_get_applied_seqs(landing), watermarks)
        .groupBy("source_file")
        .agg(
            count("*").alias("applied_changes"),
            F.min("tx_seq").alias("min_tx_seq"),
            F.max("tx_seq").alias("max_tx_seq"),
            count("lag").alias("late_changes"),
            F.max("lag").alias("max_lag"),
        )
    )
    return (
        watermarks.join(seq_ranges, "source_file", "left")
        .fillna(0, ["applied_changes", "late_changes"])
        .select(
            "source_file",
            "applied_changes",
            "min_tx_seq",
            "max_tx_seq",
            "watermark",
            "late_changes",
            "max_lag",
        )
    )


def count_model_rows_by_load(landing: DataFrame) -> DataFrame:
    """Compute each model's row count after each load as a running total of per-load deltas.

    A file that lowers an order's first sequence number adds the order to more cutoffs in the
    point-in-time mart. Each such row appears once both that file and the cutoff's batch are loaded.
    Each batch is therefore assigned its final row count, and only late-arriving rows are
    reattributed to the files that delivered them.
    """
    cuts = compute_batch_cutoffs(landing)
    changes = deduplicate_changes(landing, "op", "order_id", "customer_id")
    customers = changes.groupBy("customer_id").agg(
        F.min("source_file").alias("source_file")
    )
    deltas = checkpoint(
        union_all(
            [
                _count_added_rows_per_order(changes, cuts),
                customers.select("source_file", lit(1).alias(DIM_CUSTOMER)),
            ]
        )
        .groupBy("source_file", "from_cut", "to_cut")
        .agg(*(F.sum(model).alias(model) for model in MODELS))
    )
    entries = deltas.where("from_cut < to_cut").select(
        "source_file", "from_cut", "to_cut", ORDER_AS_OF
    )
    late_deltas = _expand_late_entries(entries, cuts).selectExpr(
        f"stack(2, batch, -{ORDER_AS_OF}, source_file, {ORDER_AS_OF}) as (source_file, {ORDER_AS_OF})"
    )
    delta_dfs = [
        landing.select("source_file").distinct(),
        deltas.drop(ORDER_AS_OF),
        _count_rows_per_cutoff(entries, cuts),
        late_deltas,
    ]
    batch_deltas = (
        union_all(delta_dfs)
        .groupBy(col("source_file").alias("batch"))
        .agg(*(zeroifnull(F.sum(model)).alias(model) for model in MODELS))
    )
    row_counts = ordered.with_global_measures(
        batch_deltas, ["batch"], **{model: ordered.total(model) for model in MODELS}
    )
    return row_counts.unpivot("batch", list(MODELS), "model_name", "row_count")


def _count_rows_per_cutoff(entries: DataFrame, cuts: BatchCutoffs) -> DataFrame:
    """Count each batch's final rows in the point-in-time mart, using a running sum of range starts and ends."""
    deltas = entries.selectExpr(
        f"stack(2, from_cut, {ORDER_AS_OF}, to_cut, -{ORDER_AS_OF}) as (cut_no, step)"
    )
    cutoff_deltas = cuts.table.join(
        deltas.groupBy("cut_no").agg(F.sum("step").alias("step")), "cut_no", "left"
    )
    row_counts = ordered.with_global_measures(
        cutoff_deltas, ["cut_no"], **{ORDER_AS_OF: ordered.total("step")}
    )
    return row_counts.select(col("batch").alias("source_file"), ORDER_AS_OF)


def _with_max_prior_cutoff(rows: DataFrame, cuts: BatchCutoffs) -> DataFrame:
    """Add ``reach``: the highest ``cut_no`` among batches loaded before the row's ``source_file``."""
    prior_cutoffs = ordered.build_window(cuts.table, [], ["batch"]).calculate(
        reach=ordered.highest("cut_no", ordered.PRECEDING_FRAME)
    )
    cutoffs_by_file = prior_cutoffs.rows().selectExpr("batch as source_file", "reach")
    return rows.join(broadcast_if_small(cutoffs_by_file, cuts.count), "source_file")


def _expand_late_entries(entries: DataFrame, cuts: BatchCutoffs) -> DataFrame:
    """Expand each cutoff range to one row per batch in the range that was loaded before its ``source_file``."""
    late_entries = _with_max_prior_cutoff(entries, cuts).withColumn(
        "to_cut", least("to_cut", zeroifnull(col("reach") + 1))
    )
    repartitioned = late_entries.where("from_cut < to_cut").repartition(
        shuffle_partitions(entries.sparkSession)
    )
    return cuts.expand(repartitioned).where("batch < source_file")


def _count_added_rows_per_order(changes: DataFrame, cuts: BatchCutoffs) -> DataFrame:
    """Count rows added to each model per order and file. The point-in-time count applies to each cutoff in a range."""
    order_batches = changes.groupBy("order_id", "source_file").agg(
        count("*").alias("changes"),
        bool_or(is_delete()).alias("deletes_order"),
        F.min(when(col("order_id").isNotNull(), col("tx_seq"))).alias("tx_seq"),
    )
    prior_first_cutoff = F.min("from_cut").over(
        _order_file_window().rowsBetween(*ordered.PRECEDING_FRAME)
    )
    return _with_order_deltas(cuts.locate(order_batches)).select(
        "source_file",
        "from_cut",
        coalesce(prior_first_cutoff, lit(cuts.count)).alias("to_cut"),
        col("changes").alias(FACT),
        col("orders_added").alias(DIM_ORDER),
        col("open_delta").alias(OPEN_ORDERS),
        lit(1).alias(ORDER_AS_OF),
    )


def get_latest_batch_per_order(landing: DataFrame) -> DataFrame:
    """Return the batch of each order's latest change, and whether it is the last file in the feed."""
    last_file = (
        landing.select("source_file").distinct().agg(F.max("source_file")).scalar()
    )
    seq_and_batch = struct(
        col("tx_seq").alias("latest_tx_seq"), col("source_file").alias("batch")
    )
    orders = (
        deduplicate_changes(landing, "order_id")
        .groupBy("order_id")
        .agg(F.max(seq_and_batch).alias("latest"))
    )
    return orders.select("order_id", "latest.*").withColumn(
        "in_last_load", col("batch") == last_file
    )


def compute_net_changes(landing: DataFrame) -> DataFrame:
    """Return the orders whose state changed in each batch, with their before and after values."""
    order_batches = (
        get_valid_changes(landing, "op", *TRACKED_COLUMNS)
        .groupBy("order_id", "source_file")
        .agg(
            F.max(struct("tx_seq", *TRACKED_COLUMNS)).alias("latest"),
            bool_or(is_true(is_delete())).alias("deletes_order"),
        )
    )
    preceding_window = _order_file_window().rowsBetween(*ordered.PRECEDING_FRAME)
    states = order_batches.withColumns(
        {
            "old": F.max("latest").over(preceding_window),
            "was_deleted": F.max("deletes_order").over(preceding_window),
        }
    ).withColumns(
        {
            "new": greatest("old", "latest"),
            "is_deleted": greatest("was_deleted", "deletes_order"),
        }
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("is_deleted") & ~col("was_deleted"), "deleted")
        .when(
            any_of(
                is_distinct_from(f"old.{name}", f"new.{name}")
                for name in TRACKED_COLUMNS
            ),
            "updated",
        )
    )
    return states.select(
        col("source_file").alias("batch"),
        "order_id",
        change_kind.alias("change_kind"),
        *(col(f"old.{name}").alias(f"old_{name}") for name in TRACKED_COLUMNS),
        *(f"new.{name}" for name in TRACKED_COLUMNS),
        "is_deleted",
    ).where("change_kind is not null")


def summarize_open_orders_by_batch(landing: DataFrame) -> DataFrame:
    """Compute the count and total amount of open orders by status at each batch cutoff.

    An order enters a status at one cutoff and leaves it at another. Taking a running sum of these
    deltas avoids materializing the point-in-time mart.
    """
    cuts = compute_batch_cutoffs(landing)
    changes = deduplicate_changes(landing, "op", "order_id", "status", "amount")
    deltas = (
        build_state_spans(changes, cuts, ["order_id"], ["status", "amount"])
        .where(is_open())
        .selectExpr(
            "status",
            "stack(2, from_cut, 1, amount, to_cut, -1, -amount) as (from_cut, orders, amount)",
        )
        .groupBy("status", "from_cut")
        .agg(F.sum("orders").alias("orders"), sum_money("amount").alias("amount"))
    )
    status_window = Window.partitionBy("status").orderBy("from_cut")
    running_totals = deltas.select(
        "status",
        "from_cut",
        lead("from_cut").over(status_window).alias("to_cut"),
        F.sum("orders").over(status_window).alias("open_orders"),
        F.sum("amount").over(status_window).cast(MONEY_TOTAL_TYPE).alias("open_amount"),
    )
    return cuts.expand(running_totals.where("open_orders > 0")).select(
        "batch",
        "status",
        col("cut_seq").alias("cut_tx_seq"),
        "open_orders",
        "open_amount",
    )


def find_restatements(landing: DataFrame) -> DataFrame:
    """Return the point-in-time mart rows that have changed since their batch was loaded."""
    cuts = compute_batch_cutoffs(landing)
    snapshots = (
        cuts.expand(
            _find_restatement_candidates(
                get_valid_changes(landing, "op", "status", "amount"), cuts
            )
        )
        .groupBy("order_id", "batch")
        .agg(
            F.max(when(col("source_file") <= col("batch"), col("latest"))).alias(
                "known"
            ),
            F.max("latest").alias("final"),
            F.min("delete_file").alias("delete_file"),
        )
    )
    comparison = snapshots.select(
        "batch",
        "order_id",
        isnotnull("known").alias("was_known"),
        col("known.status").alias("known_status"),
        col("known.amount").alias("known_amount"),
        when(isnotnull("known"), is_true(col("delete_file") <= col("batch"))).alias(
            "known_deleted"
        ),
        col("final.status").alias("final_status"),
        col("final.amount").alias("final_amount"),
        isnotnull("delete_file").alias("final_deleted"),
    )
    diff_conditions = (
        is_distinct_from(f"known_{name}", f"final_{name}")
        for name in ("status", "amount", "deleted")
    )
    return comparison.where(any_of(diff_conditions))


def _find_restatement_candidates(changes: DataFrame, cuts: BatchCutoffs) -> DataFrame:
    """Return the ``latest`` change per order, file and cutoff, with the cutoff range to check for restatements.

    A change is late if it is at or below the cutoff of a previously loaded batch, and only those
    cutoffs can be restated. Most orders have no late changes. An on-time change supersedes all
    earlier changes from its cutoff onward; their deletes are carried forward in ``delete_file``,
    the earliest file with a delete up to that change.
    """
    latest_changes = (
        cuts.locate(changes)
        .groupBy("order_id", "source_file", "from_cut")
        .agg(
            F.max(struct("tx_seq", "status", "amount")).alias("latest"),
            bool_or(is_delete()).alias("deletes"),
        )
        .transform(_with_max_prior_cutoff, cuts)
    )
    from_cut = col("from_cut")
    order_window = Window.partitionBy("order_id")
    is_late = from_cut <= col("reach")
    cumulative_window = order_window.orderBy("latest.tx_seq").rowsBetween(
        *ordered.CUMULATIVE_FRAME
    )
    following_window = order_window.orderBy(desc("latest.tx_seq")).rowsBetween(
        *ordered.PRECEDING_FRAME
    )
    restatement_bounds = {
        "first_in_doubt": F.min(when(is_late, from_cut)).over(order_window),
        "last_in_doubt": F.max(when(is_late, col("reach"))).over(order_window),
    }
    return (
        latest_changes.repartition(shuffle_partitions(changes.sparkSession), "order_id")
        .withColumns(restatement_bounds)
        .where("first_in_doubt is not null")
        .select(
            "order_id",
            "source_file",
            "latest",
            F.min(when(col("deletes"), col("source_file")))
            .over(cumulative_window)
            .alias("delete_file"),
            greatest(from_cut, "first_in_doubt").alias("from_cut"),
            least(
                F.min(when(~is_late, from_cut)).over(following_window),
                col("last_in_doubt") + 1,
            ).alias("to_cut"),
        )
        .where("from_cut < to_cut")
    )

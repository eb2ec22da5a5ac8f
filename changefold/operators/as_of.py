"""Point-in-time (as-of) queries over a change log, by sequence number.

The state as of a sequence number includes all changes at or below it, regardless of arrival time. These
operators avoid range joins, which would pair every change of a key with every requested position.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import LongType

from changefold.functions.compare import any_of
from changefold.functions.search import count_below
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.keyed import broadcast_if_small, union_all
from changefold.session import (
    MAX_BROADCAST_ROWS,
    checkpoint,
    create_local_df,
    get_setting,
    shuffle_partitions,
)


class BatchCutoffs:
    """The cutoff (highest sequence number) of each batch in a log.

    ``table`` has the columns ``batch``, ``cut_seq`` and ``cut_no``. Cutoffs are numbered from 0 in
    sequence order, which may differ from batch name order. A batch with only null sequence
    numbers has no cutoff.
    """

    def __init__(self, changes: DataFrame, batch: str, seq: str) -> None:
        spark = changes.sparkSession
        limit = get_setting(spark, MAX_BROADCAST_ROWS)
        order_by = ["cut_seq", "batch"]
        cutoffs = changes.groupBy(col(batch).alias("batch")).agg(
            F.max(seq).cast("bigint").alias("cut_seq")
        )
        cutoffs = cutoffs.dropna(subset="cut_seq")
        cutoff_rows = cutoffs.orderBy(*order_by).limit(limit + 1).collect()
        self.seq = seq
        if len(cutoff_rows) <= limit:
            schema = cutoffs.withColumn("cut_no", lit(0)).schema
            self.table = create_local_df(
                spark, [(*row, index) for index, row in enumerate(cutoff_rows)], schema
            )
            self.count = len(cutoff_rows)
            self._bounds = [str(row.cut_seq) for row in cutoff_rows]
        else:
            numbered = ordered.with_global_measures(
                cutoffs, order_by, cut_no=ordered.row_number()
            )
            self.table = checkpoint(
                numbered.withColumn("cut_no", (col("cut_no") - 1).cast("int"))
            )
            self.count = self.table.count()
            self._bounds = None

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``from_cut``, the first cutoff at or above each row's sequence number, or null if that number is null.

        Uses a binary search during the scan. If there are too many cutoffs to send to every task,
        cutoffs and rows are sorted together instead, and each row gets a running count of preceding cutoffs.
        """
        seq = col(self.seq)
        if self._bounds is not None:
            located = df.withColumn(
                "_cuts_below", count_below(seq, self._bounds, LongType())
            )
        else:
            markers = self.table.select(
                col("cut_seq").alias(self.seq), lit(1).alias("_is_cut")
            )
            merged = union_all([df.withColumn("_is_cut", lit(0)), markers])
            counted = ordered.with_global_measures(
                merged, [self.seq, "_is_cut"], _cuts_below=ordered.total("_is_cut")
            )
            located = counted.where("_is_cut = 0")
        return located.select(
            *df.columns,
            when(seq.isNotNull(), expr("int(_cuts_below)")).alias("from_cut"),
        )

    def expand(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per cutoff in ``[from_cut, to_cut)``."""
        exploded = spans.withColumn(
            "cut_no", explode(sequence("from_cut", col("to_cut") - 1, lit(1)))
        )
        return exploded.drop("from_cut", "to_cut").join(
            broadcast_if_small(self.table, self.count), "cut_no"
        )


def _filter_valid_changes(
    changes: DataFrame, key: Sequence[str], seq: str
) -> DataFrame:
    """Drop changes with a null key column or sequence number."""
    return changes.where(~any_of(isnull(name) for name in (*key, seq)))


def build_state_spans(
    changes: DataFrame,
    cutoffs: BatchCutoffs,
    key: Sequence[str],
    values: Sequence[str],
    op: str = "op",
) -> DataFrame:
    """Return each non-null key's ``values`` and ``is_deleted`` with their validity interval ``[from_cut, to_cut)``.

    Changes are pre-aggregated by key and cutoff, so the window sees at most one row per batch even
    for a hot key. Ties on sequence number are broken by ``values``.
    """
    latest_per_cutoff = (
        cutoffs.locate(_filter_valid_changes(changes, key, cutoffs.seq))
        .groupBy(*key, "from_cut")
        .agg(
            F.max(struct(cutoffs.seq, *values)).alias("_latest"),
            bool_or(is_delete(op)).alias("is_deleted"),
        )
    )
    window = Window.partitionBy(*key).orderBy("from_cut")
    # Expanding spans multiplies the row count, so stop Spark from coalescing partitions based on their current size.
    return latest_per_cutoff.repartition(
        shuffle_partitions(changes.sparkSession), *key
    ).select(
        *key,
        *(f"_latest.{name}" for name in values),
        bool_or("is_deleted")
        .over(window.rowsBetween(*ordered.CUMULATIVE_FRAME))
        .alias("is_deleted"),
        "from_cut",
        lead("from_cut", default=cutoffs.count).over(window).alias("to_cut"),
    )


def reindex_spans(spans: DataFrame, cutoff_indices: Sequence[int]) -> DataFrame:
    """Reindex spans against a subset of cutoffs, renumbered from 0. Some resulting spans may be empty."""
    bounds = [str(index) for index in cutoff_indices]
    started_spans = spans.where(col("from_cut") <= max(cutoff_indices, default=-1))
    return started_spans.withColumns(
        {
            name: count_below(col(name), bounds, LongType())
            for name in ("from_cut", "to_cut")
        }
    )


def count_keys_at_first_cutoffs(spans: DataFrame, limit: int) -> dict[int, int]:
    """Return the cumulative key count at each of the first ``limit`` cutoffs that add keys. Keys are never removed."""
    deltas = spans.selectExpr("stack(2, from_cut, 1, to_cut, -1) as (cut_no, step)")
    new_key_counts = (
        deltas.groupBy("cut_no")
        .agg(F.sum("step").alias("new_keys"))
        .where("new_keys > 0")
    )
    counts_by_cutoff = dict(new_key_counts.orderBy("cut_no").take(limit))
    return dict(
        zip(counts_by_cutoff, accumulate(counts_by_cutoff.values()), strict=True)
    )


def state_as_of(
    changes: DataFrame,
    key: Sequence[str],
    seq: str,
    batch: str,
    values: Sequence[str],
    op: str = "op",
) -> DataFrame:
    """Return one row per batch and key, with ``values`` and ``is_deleted`` as of the batch's highest ``seq``.

    A key is absent from the batches that end before its first change.
    """
    cutoffs = BatchCutoffs(changes, batch, seq)
    return cutoffs.expand(build_state_spans(changes, cutoffs, key, values, op)).select(
        "batch", *key, *values, "is_deleted"
    )


def count_states_as_of(
    changes: DataFrame,
    key: Sequence[str],
    seq: str,
    batch: str,
    cutoffs: BatchCutoffs | None = None,
) -> int:
    """Count the rows of :func:`state_as_of` without generating them. Pass precomputed ``cutoffs`` to save a scan."""
    cutoffs = cutoffs or BatchCutoffs(changes, batch, seq)
    first_changes = cutoffs.locate(
        _filter_valid_changes(changes, key, seq)
        .groupBy(*key)
        .agg(F.min(seq).alias(seq))
    )
    return first_changes.agg(F.sum(cutoffs.count - col("from_cut"))).first()[0] or 0


def lookup_state_as_of(
    queries: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    seq: str,
    values: Sequence[str],
    *,
    at: str,
    question_id: str,
    op: str = "op",
    like: DataFrame | None = None,
) -> DataFrame:
    """As-of join each query row to the state of its ``key`` at the sequence number in column ``at``.

    Adds ``matched``, a struct of ``seq`` and ``values`` from the key's latest change at or below that
    number, and ``is_deleted``; both are null if there is no such change. ``changes`` must have no null
    keys or sequence numbers, and ``question_id`` must not be null. ``like`` is a cheaper proxy
    for ``changes``, as in :func:`~changefold.operators.ordered.build_window`.

    Queries are unioned and sorted with the changes, so each query picks up the running state at its position.
    """
    query_rows = queries.select(
        *key,
        col(at).alias(seq),
        col(question_id).alias("_question_id"),
        struct(*queries.columns).alias("_question"),
    )
    change_rows = changes.select(
        *key,
        seq,
        struct(seq, *values).alias("_change"),
        is_delete(op).alias("_deletes"),
    )
    distribution_proxy = union_all(
        [query_rows, (changes if like is None else like).select(*key, seq)]
    )
    # Changes have a null _question_id, so they sort before queries with the same sequence number.
    window = ordered.build_window(
        union_all([query_rows, change_rows]),
        key,
        [seq, "_question_id"],
        like=distribution_proxy,
    )
    with_state = window.calculate(
        matched=ordered.highest("_change"), is_deleted=ordered.highest("_deletes")
    ).rows()
    return with_state.where(col("_question_id").isNotNull()).select(
        "_question.*", "matched", "is_deleted"
    )

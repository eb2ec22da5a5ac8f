"""Look up a batch's keys in a much larger table without shuffling that table."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, shiftright

from changefold.operators.bitsets import WORD_BITS, bitset_contains, pack_bitset
from changefold.operators.keyed import broadcast_if_small, fits_broadcast

# Keys are summarised in blocks of 2^20 consecutive values, and the blocks are merged into ranges.
_BLOCK_BITS = 20
_MAX_BLOCKS = 10_000
# Every scanned row is tested against the ranges. With dozens, the generated code is too large for the JVM to compile.
_MAX_RANGES = 8


def merge_ranges(
    spans: Sequence[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge ascending ``spans`` into at most ``max_ranges`` ranges, splitting at the widest gaps."""
    if not spans:
        return []
    split_points = heapq.nlargest(
        max_ranges - 1,
        range(1, len(spans)),
        key=lambda i: spans[i][0] - spans[i - 1][1],
    )
    return [
        (spans[start][0], spans[end - 1][1])
        for start, end in pairwise([0, *sorted(split_points), len(spans)])
    ]


class BatchKeyFilter:
    """Null-safe filter on the values of an integer ``key`` column in a batch. The batch is read more than once.

    A few range predicates covering the keys are pushed down to the table scan, so Parquet can skip the
    data between them. The exact keys are broadcast as a bitset if it is small enough, which holds for
    up to tens of millions of sequential ids.
    """

    def __init__(self, batch: DataFrame, key: str) -> None:
        key_stats = (F.min(key), F.max(key), F.count(key))
        block_stats = batch.groupBy(shiftright(key, _BLOCK_BITS).alias("block")).agg(
            *key_stats
        )
        blocks = block_stats.orderBy("block").drop("block").take(_MAX_BLOCKS + 1)
        self._has_null = bool(blocks) and blocks[0][0] is None
        blocks = (
            batch.agg(*key_stats).collect()
            if len(blocks) > _MAX_BLOCKS
            else blocks[self._has_null :]
        )
        self._ranges = ranges = merge_ranges(
            [(low, high) for low, high, _ in blocks], _MAX_RANGES
        )
        self._batch = batch
        self._key = key
        self._in_range = " or ".join(
            [
                f"{key} is null",
                *(f"{key} between {low} and {high}" for low, high in ranges),
            ]
        )
        self.at_most = 1 + sum(
            min(count, high - low + 1) for low, high, count in blocks
        )
        self._max_words = 1 + sum(
            min(count, high // WORD_BITS - low // WORD_BITS + 1)
            for low, high, count in blocks
        )

    def may_be_between(self, min_key: int | None, max_key: int | None) -> bool:
        """Return whether any batch key may lie in ``[min_key, max_key]``, with null ordered first."""
        if min_key is None and self._has_null:
            return True
        upper_bounds = (
            high for low, high in self._ranges if max_key is not None and low <= max_key
        )
        return any(min_key is None or min_key <= high for high in upper_bounds)

    def _words(self) -> DataFrame:
        return broadcast_if_small(pack_bitset(self._batch, self._key), self._max_words)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch."""
        return self.rows_among(df.where(self._in_range))

    def rows_among(self, df: DataFrame) -> DataFrame:
        """Like :meth:`rows_of`, but without the range filter, for computed keys where pushdown cannot skip data."""
        return df.join(self._words(), bitset_contains(self._key), "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the batch."""
        return df.join(self._words(), bitset_contains(self._key), "left_anti")

    def rows_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of :meth:`rows_of`, applying only the filters that do not shuffle ``df``."""
        if fits_broadcast(df.sparkSession, self._max_words):
            return self.rows_of(df)
        return df.where(self._in_range)

    def rows_where(
        self, df: DataFrame, agg_expr: Column, condition: Column
    ) -> DataFrame:
        """Return the rows whose key is in the batch and that satisfy ``condition``.

        ``condition`` may reference ``agg_expr``, an aggregate over the batch rows with the same key.
        """
        aggregates = self._batch.groupBy(col(self._key).alias("_touched")).agg(agg_expr)
        join_conditions = [equal_null(self._key, "_touched"), condition]
        if fits_broadcast(df.sparkSession, self.at_most):
            return df.where(self._in_range).join(
                broadcast(aggregates), join_conditions, "left_semi"
            )
        return self.rows_near(df).join(aggregates, join_conditions, "left_semi")

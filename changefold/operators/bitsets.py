"""Integer bitsets for membership tests, deduplication and gap detection on sequence numbers.

Batches mostly contain long runs of consecutive numbers. Each task packs them into 64-bit words, so only
a small fraction of the rows is shuffled. Sparse numbers cost at most one word each.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    expr,
    isnotnull,
    shiftleft,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from changefold.operators import ordered

WORD_BITS = 64


def _word_index_sql(column: str) -> str:
    return f"shiftright(bigint({column}), 6)"


def _bit_mask_sql(column: str) -> str:
    """Return SQL for a value's bit position within its word. Null maps to bit 0 of the null word."""
    return f"int(ifnull({column} & 63, 0))"


def pack_bitset(df: DataFrame, column: str, *group_by: str) -> DataFrame:
    """Pack the values of ``column`` into one ``_bits`` mask per ``_word`` index and ``group_by`` group."""
    grouped = df.groupBy(expr(f"{_word_index_sql(column)} as _word"), *group_by)
    return grouped.agg(expr(f"bit_or(shiftleft(1L, {_bit_mask_sql(column)})) as _bits"))


def bitset_contains(column: str) -> Column:
    """Return a join condition that tests whether the value of ``column`` is set in a :func:`pack_bitset` word."""
    return expr(
        f"{_word_index_sql(column)} <=> _word and bit_get(_bits, {_bit_mask_sql(column)}) = 1"
    )


def _unpack_bitset(words: DataFrame, bits_sql: str, column: str) -> DataFrame:
    """Return one row per ``_bit`` set in the expression ``bits_sql``, with the decoded integer in ``column``."""
    exploded = words.where(f"({bits_sql}) <> 0").selectExpr(
        "*", "explode(sequence(0, 63)) as _bit"
    )
    return exploded.where(f"bit_get({bits_sql}, _bit) = 1").withColumn(
        column, expr("shiftleft(_word, 6) + _bit")
    )


def get_first_batch_per_seq(df: DataFrame, seq: str, batch: str) -> DataFrame:
    """Return each distinct ``seq``, including null, with the lowest ``batch`` that contains it."""
    preceding_window = (
        Window.partitionBy("_word").orderBy(batch).rowsBetween(*ordered.PRECEDING_FRAME)
    )
    words = pack_bitset(df, seq, batch).withColumn(
        "_seen", zeroifnull(bit_or("_bits").over(preceding_window))
    )
    return _unpack_bitset(words, "_bits & ~_seen", seq).select(batch, seq)


def find_missing_ranges(df: DataFrame, seq: str, batch: str) -> DataFrame:
    """Return one row per gap between observed sequence numbers.

    The ``before`` and ``after`` structs hold the ``seq`` on each side of the gap and its lowest ``batch``.
    """
    present_bits = bit_or("_bits").over(Window.partitionBy("_word"))
    words = pack_bitset(df.where(isnotnull(seq)), seq, batch).withColumns(
        {
            "_preceded": shiftleft(present_bits, 1),
            "_followed": shiftrightunsigned(present_bits, 1),
        }
    )
    # Only a number with no predecessor or no successor within its word can be a gap boundary.
    boundaries = (
        _unpack_bitset(words, "_bits & ~(_preceded & _followed)", seq)
        .groupBy("_word", seq, bit_get("_preceded", "_bit").alias("_has_predecessor"))
        .agg(F.min(batch).alias(batch))
    )
    with_previous = ordered.with_global_measures(
        boundaries, [seq], before=ordered.lag(seq, batch)
    )
    gaps = with_previous.where(
        (col("_has_predecessor") == 0) & (col("before")[seq] + 1 < col(seq))
    )
    return gaps.select("before", struct(seq, batch).alias("after"))

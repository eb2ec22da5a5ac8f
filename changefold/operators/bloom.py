"""A split-block Bloom filter for integers, stored as a table with one row per range of 65,536 values.

Each value hashes to one block within its range and sets two bits in each of the block's words. At twelve values
per block, the filter uses 21 bits per value and has a false positive rate below 1 in 2,000. New sequence values
fall into few ranges, so a probe reads only a small part of the filter, however large it grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from changefold.functions.compare import any_of, is_true
from changefold.operators.keyed import broadcast_if_small, union_all
from changefold.operators.lookup import BatchKeyFilter
from changefold.session import MAX_BROADCAST_BYTES, checkpoint, get_setting

_RANGE_BITS = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_VALUES_PER_BLOCK = 12
_BYTES_PER_ROW = 64


def _range_id(column: str) -> Column:
    return shiftright(col(column).cast("bigint"), _RANGE_BITS).alias("_value_range")


def _block(column: str, block_count: Column) -> Column:
    return pmod(xxhash64(col(column).cast("bigint")), block_count).cast("int")


def _bit_masks(column: str) -> list[Column]:
    """Return a value's bit mask for each word, taking bit positions from six-bit slices of a second hash."""
    bit_hash = xxhash64(col(column).cast("bigint"), lit("bits"))

    def bit_mask(slice_index: int) -> Column:
        bit_position = (
            shiftrightunsigned(bit_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    return [
        bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index in range(len(_WORD_COLUMNS))
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose ``ranges`` table holds the ``_words`` of all blocks in each non-empty ``_value_range``."""

    ranges: DataFrame

    @staticmethod
    def build(df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from the non-null values of ``column``."""
        values = df.where(isnotnull(column)).select(column, _range_id(column))
        block_count = ceil(
            least(count("*"), lit(1 << _RANGE_BITS)) / _VALUES_PER_BLOCK
        ).cast("int")
        range_sizes = checkpoint(
            values.groupBy("_value_range").agg(block_count.alias("_blocks"))
        )

        masks = (
            mask.alias(word)
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(column), strict=True)
        )
        with_sizes = values.join(
            broadcast_if_small(range_sizes, range_sizes.count()), "_value_range"
        )
        block_masks = with_sizes.select(
            "_value_range", _block(column, col("_blocks")).alias("block"), *masks
        )
        all_blocks = range_sizes.selectExpr(
            "_value_range", "explode(sequence(0, _blocks - 1)) as block"
        )
        words = array(*(zeroifnull(bit_or(word)) for word in _WORD_COLUMNS)).alias(
            "words"
        )
        blocks = (
            union_all([block_masks, all_blocks])
            .groupBy("_value_range", "block")
            .agg(words)
        )
        ordered_words = flatten(
            sort_array(collect_list(struct("block", "words")))["words"]
        )
        return BloomFilter(
            blocks.groupBy("_value_range")
            .agg(ordered_words.alias("_words"))
            .orderBy("_value_range")
        )

    def screen(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` that is false only if the value of ``column`` is definitely absent.

        Only the ranges that ``df`` needs are read. They are broadcast if they fit within the broadcast byte limit.
        """
        probe_ranges = checkpoint(
            BatchKeyFilter(df.select(_range_id(column)), "_value_range").rows_of(
                self.ranges
            )
        )
        size_bytes = probe_ranges.agg(
            zeroifnull(F.sum(8 * size("_words") + _BYTES_PER_ROW))
        ).first()[0]
        if size_bytes <= get_setting(df.sparkSession, MAX_BROADCAST_BYTES):
            probe_ranges = broadcast(probe_ranges)
        word_offset = _block(column, floor(size("_words") / len(_WORD_COLUMNS))) * len(
            _WORD_COLUMNS
        )
        words = (
            get("_words", word_offset + index) for index in range(len(_WORD_COLUMNS))
        )
        bit_missing = any_of(
            word.bitwiseAND(mask) != mask
            for word, mask in zip(words, _bit_masks(column), strict=True)
        )
        joined = df.select("*", _range_id(column)).join(
            probe_ranges, "_value_range", "left"
        )
        return joined.select(*df.columns, is_true(~bit_missing).alias(output_column))

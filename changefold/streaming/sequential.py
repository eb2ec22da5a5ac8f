"""Shared logic for consumers whose output cannot be retracted.

These consumers require complete source files, arriving in file name order. The first delivery of a
change is then never superseded, so deduplication needs only one bit of state per change.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from changefold.operators.bitsets import bitset_contains, pack_bitset
from changefold.operators.dedupe import dedupe_changes
from changefold.operators.keyed import broadcast_if_small, fits_broadcast
from changefold.operators.lookup import BatchKeyFilter
from changefold.plans.log import select_fields
from changefold.schema import LINEAGE_COLUMNS
from changefold.session import checkpoint, run_concurrently
from changefold.sinks.warehouse import Transaction, Version
from changefold.streaming.consumer import Consumer

SEEN_SEQUENCE_NUMBERS = "seen_sequence_numbers"
# Metadata key for the high-water mark: the greatest source file name consumed so far.
LAST_FILE_KEY = "last_file"


class OutOfOrderError(RuntimeError):
    """Raised when a source file is split across micro-batches or arrives out of name order."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ``deliveries``, and the ``unseen`` subset whose ``tx_seq`` was in no earlier batch."""

    deliveries: DataFrame
    unseen: DataFrame

    def changes(self) -> DataFrame:
        """Return the new changes, deduplicated by ``tx_seq``."""
        return dedupe_changes(self.unseen, "tx_seq", LINEAGE_COLUMNS)

    def order_changes(self) -> DataFrame:
        """Return the new changes with a non-null ``tx_seq`` and ``order_id``."""
        return self.changes().where("tx_seq is not null and order_id is not null")


def build_sequential_consumer(
    name: str, process_batch: Callable[[Transaction, MicroBatch], None], *fields: str
) -> Consumer:
    """Build a consumer that reads ``fields`` (default: all) and tracks files and sequence numbers for ``process_batch``."""

    def process_with_tracking(draft: Transaction, deliveries: DataFrame) -> None:
        batch_bitset = pack_bitset(deliveries, "tx_seq").toDF("word", "bits")
        if draft.row_count(SEEN_SEQUENCE_NUMBERS):
            # Checkpoint the batch bitset because merging it with the stored one reads it several times.
            batch_bitset = checkpoint(batch_bitset)
        run_concurrently(
            draft.spark,
            lambda: _advance_last_file(draft, deliveries),
            lambda: _record_seen_seqs(draft, batch_bitset),
            lambda: process_batch(
                draft,
                MicroBatch(
                    deliveries,
                    _filter_unseen_deliveries(draft.base, deliveries, batch_bitset),
                ),
            ),
        )

    return Consumer(
        name,
        process_with_tracking,
        prepare=lambda stream: select_fields(stream, *fields),
    )


def _filter_unseen_deliveries(
    version: Version, deliveries: DataFrame, batch_bitset: DataFrame
) -> DataFrame:
    word_count = version.row_count(SEEN_SEQUENCE_NUMBERS)
    if not word_count:
        return deliveries
    if fits_broadcast(version.spark, word_count):
        seen = version.read(SEEN_SEQUENCE_NUMBERS)
    else:
        seen = version.read(
            SEEN_SEQUENCE_NUMBERS, BatchKeyFilter(batch_bitset, "word").rows_of
        )
        word_count = batch_bitset.count()
    return deliveries.join(
        broadcast_if_small(seen.toDF("_word", "_bits"), word_count),
        bitset_contains("tx_seq"),
        "left_anti",
    )


def _record_seen_seqs(draft: Transaction, batch_bitset: DataFrame) -> None:
    def merge_bitsets(stored: DataFrame) -> DataFrame:
        return (
            stored.union(batch_bitset).groupBy("word").agg(bit_or("bits").alias("bits"))
        )

    if draft.row_count(SEEN_SEQUENCE_NUMBERS):
        draft.rewrite(SEEN_SEQUENCE_NUMBERS, "word", batch_bitset, merge_bitsets)
    else:
        draft.append(SEEN_SEQUENCE_NUMBERS, batch_bitset.sortWithinPartitions("word"))


def _advance_last_file(draft: Transaction, deliveries: DataFrame) -> None:
    # Grouping is cheaper per row than comparing strings. Spark optimizes it away unless the counts are used.
    file_counts = deliveries.groupBy("source_file").count()
    first_file, last_file, row_count = file_counts.agg(
        F.min("source_file"), F.max("source_file"), F.sum("count")
    ).first()
    if not row_count or first_file is None:
        return
    last_consumed = draft.marks.get(LAST_FILE_KEY)
    if last_consumed is not None and first_file <= last_consumed:
        raise OutOfOrderError(
            f"Rows of {first_file!r} arrived after {last_consumed!r} was consumed."
        )
    draft.marks[LAST_FILE_KEY] = last_file

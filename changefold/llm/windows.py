"""Runs of fixed-length windows, and a duplicate-window prefilter with no false negatives.

Every window has an *anchor*: a substring of just over half its length, whose position depends only on the window's
content (Groot Koerkamp and Pibiri, "The mod-minimizer", WABI 2024). Identical windows have identical anchors, so a
window whose anchor occurs once in the corpus is unique. About a dozen consecutive windows share an anchor, which
keeps this check cheap.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changefold.llm.arrays import GOLDEN_GAMMA, mix64, owners, runs_from_mask
from changefold.llm.batches import Batches, iter_chunks, to_list_array, numbers
from changefold.llm.parcels import (
    PAYLOAD_SCHEMA,
    RECORDS_IN_MEMORY,
    coalesce_arrays,
    unpack_bucket,
    parcels,
    partition_by_key,
    route_to_buckets,
    filter_shared_keys,
)
from changefold.llm.staging import choose_group_count

SPANS_TYPE = "array<struct<start: int, end: int>>"
_RUN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("count", "i4")])
_ANCHORED_RUN_DTYPE = np.dtype([("key", "u8"), *_RUN_DTYPE.descr, ("shared", "?")])


class NgramHashes(NamedTuple):
    """Hashes of the ``length``-symbol n-gram at each position in a batch of texts.

    Text i occupies positions ``offsets[i]:offsets[i + 1]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    length: int


class AnchoredRuns(NamedTuple):
    """Runs of ``count`` windows beginning at ``start`` in text ``row``, with their anchor at ``start + lead``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def split_into_anchored_runs(ngrams: NgramHashes, window_size: int) -> AnchoredRuns:
    """Split the windows of a batch of texts into runs that share an anchor."""
    modulus = max((window_size - ngrams.length + 1) // 2, 1)
    num_candidates = min(2 * modulus, window_size - ngrams.length + 1)
    num_windows = max(int(ngrams.offsets[-1]) - window_size + 1, 0)

    # Pack the position into the low 32 bits of each hash, so the sliding-window minimum also gives the argmin.
    min_hashes = ngrams.hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(ngrams.hashes), dtype=np.uint64
    )
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    anchor_pos = min_hashes[:num_windows].astype(np.int32)
    anchor_pos -= (
        anchor_pos - np.arange(num_windows, dtype=np.int32) >= modulus
    ) * np.int32(modulus)

    is_run_start = np.diff(anchor_pos, prepend=np.int32(-1)) != 0
    boundaries = np.concatenate((ngrams.offsets, ngrams.offsets - window_size + 1))
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
    starts, counts = runs_from_mask(is_run_start)
    row = owners(np.diff(np.searchsorted(starts, ngrams.offsets)))
    in_bounds = starts + window_size <= ngrams.offsets[row + 1]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    row = row[in_bounds]

    anchor_starts = anchor_pos[starts].astype(np.int64)
    last_ngram_offset = window_size - modulus + 1 - ngrams.length
    anchor_hash = np.zeros(len(anchor_starts), np.uint64)
    for step in (*range(0, last_ngram_offset, ngrams.length), last_ngram_offset):
        anchor_hash = (
            anchor_hash ^ anchor_hash >> np.uint64(32)
        ) * GOLDEN_GAMMA + ngrams.hashes[anchor_starts + step]
    return AnchoredRuns(
        row,
        starts - ngrams.offsets[row],
        counts,
        anchor_starts - starts,
        mix64(anchor_hash),
    )


def find_candidate_duplicate_spans(
    texts: DataFrame,
    hash_ngrams: Callable[[pa.Array], NgramHashes],
    window_size: int,
    num_symbols: float,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` covering every duplicated window, plus a few false positives.

    ``num_symbols`` is the approximate size of the corpus.
    """
    num_buckets = choose_group_count(
        texts.sparkSession, num_symbols * min(3.5 / window_size, 1), RECORDS_IN_MEMORY
    )

    def extract_runs(chunk: pa.RecordBatch) -> np.ndarray:
        anchored_runs = split_into_anchored_runs(
            hash_ngrams(chunk["text"]), window_size
        )
        runs = np.zeros(len(anchored_runs.row), _ANCHORED_RUN_DTYPE)
        runs["key"], runs["doc_id"] = (
            anchored_runs.anchor,
            numbers(chunk["doc_id"])[anchored_runs.row],
        )
        runs["start"], runs["count"] = anchored_runs.start, anchored_runs.count
        return runs

    def partition_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for runs in coalesce_arrays(map(extract_runs, iter_chunks(batches))):
            yield partition_by_key(runs, num_buckets)

    def filter_candidate_runs(bucket: pa.Table) -> pa.Table:
        runs = filter_shared_keys(bucket, _ANCHORED_RUN_DTYPE)
        return pa.table(
            pack_runs_by_document(
                runs["doc_id"], runs["start"], runs["count"], num_buckets
            )
        )

    bucketed = route_to_buckets(
        texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            partition_runs, PAYLOAD_SCHEMA
        ),
        _ANCHORED_RUN_DTYPE,
        num_buckets,
    )
    return merge_runs_into_spans(
        bucketed.groupBy("bucket").applyInArrow(filter_candidate_runs, PAYLOAD_SCHEMA),
        window_size,
        num_buckets,
    )


def pack_runs_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray | int, num_buckets: int
) -> pa.RecordBatch:
    """Pack window runs into shuffle payloads bucketed by document, for ``merge_runs_into_spans``."""
    runs = np.empty(len(doc_ids), _RUN_DTYPE)
    runs["doc_id"], runs["start"], runs["count"] = doc_ids, starts, counts
    return parcels(runs, doc_ids, num_buckets)


def merge_runs_into_spans(
    runs: DataFrame, window_size: int, num_buckets: int
) -> DataFrame:
    """Merge the output of ``pack_runs_by_document`` into maximal, end-exclusive ``spans`` per ``doc_id``."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        bucket_runs = unpack_bucket(bucket, _RUN_DTYPE)
        doc_ids, doc_index = np.unique(bucket_runs["doc_id"], return_inverse=True)
        starts = (doc_index << 32) + bucket_runs["start"]
        starts, ends = np.sort(starts), np.sort(
            starts + bucket_runs["count"] + (window_size - 1)
        )
        first_run, run_counts = runs_from_mask(
            np.concatenate(([True], starts[1:] > ends[:-1]))
        )
        starts = starts[first_run]
        ends = ends[first_run + run_counts - 1]
        return pa.table(
            {
                "doc_id": doc_ids,
                "spans": build_span_array(starts, ends, np.bincount(starts >> 32)),
            }
        )

    return (
        route_to_buckets(runs, _RUN_DTYPE, num_buckets)
        .groupBy("bucket")
        .applyInArrow(merge_bucket, f"doc_id long, spans {SPANS_TYPE}")
    )


def join_spans(texts: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Join texts to the output of ``merge_runs_into_spans`` with a shuffle hash join.

    The spans grow with the corpus, but each partition of them fits in a hash table.
    """
    return texts.join(spans.hint("shuffle_hash"), "doc_id", how)


def build_span_array(
    starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build a ``SPANS_TYPE`` column with ``lengths[i]`` spans in row i."""
    bounds = [pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))]
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), lengths)


class Spans(NamedTuple):
    """The spans of a batch of texts in ascending order, each as a row index and a symbol range within that text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, offsets: np.ndarray) -> "Spans":
        """Read a ``SPANS_TYPE`` column, clipping spans to the text lengths in ``offsets`` and dropping empty ones."""
        row = owners(numbers(pc.list_value_length(column).fill_null(0)))
        start, end = (
            np.minimum(numbers(bound), np.diff(offsets)[row])
            for bound in column.flatten().flatten()
        )
        return cls(row[start < end], start[start < end], end[start < end], offsets)

    def column(self) -> pa.ListArray:
        """Return the spans as a ``SPANS_TYPE`` column."""
        return build_span_array(
            self.start, self.end, np.bincount(self.row, minlength=len(self.offsets) - 1)
        )

    def covered(self) -> np.ndarray:
        """Return the number of symbols covered by spans in each text."""
        return np.bincount(
            self.row, self.end - self.start, len(self.offsets) - 1
        ).astype(np.int64)

    def outside(self) -> np.ndarray:
        """Return a boolean mask that is true for each symbol not covered by a span."""
        bounds = (
            np.column_stack((self.start, self.end)) + self.offsets[self.row, None]
        ).ravel()
        lengths = np.diff(bounds, prepend=0, append=self.offsets[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

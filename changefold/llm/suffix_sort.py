"""Exact substring deduplication across documents, using a suffix sort with hash-based comparisons.

Suffixes are truncated to the window length. Those known to be unique are filtered out, and the rest are shuffled as
short text segments that Spark sorts by anchor (see ``windows``). Each task then builds a suffix array per batch of
segments with merge sort. Two suffixes are compared by binary searching polynomial prefix hashes for their longest
common prefix (LCP), then comparing the next byte. The finished array is verified against the raw bytes and re-sorted
with a different hash if a collision corrupted the order, so the result is exact.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from changefold.llm.arrays import (
    GOLDEN_GAMMA,
    find_equal_runs,
    lengths_to_offsets,
    owners,
    ranges,
    runs_from_mask,
)
from changefold.llm.batches import (
    Batches,
    Texts,
    to_binary_array,
    iter_chunks,
    to_list_array,
    numbers,
)
from changefold.llm.parcels import PAYLOAD_SCHEMA, RECORDS_IN_MEMORY, batch_by_weight
from changefold.llm.staging import (
    Stage,
    choose_group_count,
    select_id_and_bytes,
    staging,
    materialize,
    sum_text_bytes,
)
from changefold.llm.windows import (
    SPANS_TYPE,
    NgramHashes,
    Spans,
    split_into_anchored_runs,
    merge_runs_into_spans,
    find_candidate_duplicate_spans,
    pack_runs_by_document,
    join_spans,
)

# Odd multipliers for the polynomial hash, tried in order.
HASH_BASES = (
    0xD1342543DE82EF95,
    0xF1357AEA2E62A9C5,
    0xAF251AF3B0F025B5,
    0x2545F4914F6CDD1D,
)

_MATCHES_SCHEMA = f"seen array<struct<{PAYLOAD_SCHEMA}>>, open array<struct<doc_id long, start long, text binary>>"


def remove_seen_strings(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the removed byte ranges) and ``kept`` (the remaining
    bytes) for each input row. ``kept`` is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicates within a document are kept.
    Rows with the same id are not deduplicated against each other, and spans found in any of them are removed from all
    of them. Rows with a null id are not compared.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte.")
    spark = docs.sparkSession
    texts = select_id_and_bytes(docs, id_column, text_column)
    with staging(spark, "suffix-sort") as stage:
        regions = stage(
            _find_candidate_regions(texts.where("doc_id is not null"), window)
        )
        n_buckets = choose_group_count(
            spark, sum_text_bytes(regions) * min(3.5 / window, 1), RECORDS_IN_MEMORY
        )
        matches = stage(
            _sort_pieces(_split_by_anchor(regions, window), window, n_buckets)
        )
        cross_batch_duplicates = _find_cross_batch_duplicates(
            matches.select(inline("open")), n_buckets, stage
        )
        duplicates = matches.select(inline("seen")).union(cross_batch_duplicates)
        spans = materialize(
            merge_runs_into_spans(duplicates, window, n_buckets), "seen-strings"
        )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return join_spans(texts, spans).mapInArrow(_remove_spans, schema)


class PrefixHashes:
    """Compares the first ``depth`` bytes of suffixes in logarithmic time. Hashes are taken modulo 2 ** 64."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        self._data, self._depth = data, depth
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(data * self._powers))
        )

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        sums, powers = self._sums, self._powers
        return (sums[left + length] - sums[left]) * powers[right] == (
            sums[right + length] - sums[right]
        ) * powers[left]

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of suffixes has the same hash over the first ``depth`` bytes."""
        return self._agree(left, right, self._depth)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of suffixes, capped at ``depth``."""
        lcp = np.full(len(left), self._depth)
        mismatches = np.flatnonzero(~self.equal(left, right))
        left = left[mismatches]
        right = right[mismatches]
        matched_length = np.zeros(len(mismatches), np.int64)
        for power in reversed(range((self._depth - 1).bit_length())):
            trial_length = np.minimum(matched_length + (1 << power), self._depth - 1)
            matched_length = np.where(
                self._agree(left, right, trial_length), trial_length, matched_length
            )
        lcp[mismatches] = matched_length
        return lcp

    def less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the corresponding right suffix."""
        offset = np.minimum(self.common_extension(left, right), self._depth - 1)
        return self._data[left + offset] < self._data[right + offset]


def _merge_sort(
    hashes: PrefixHashes, suffixes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the indices that sort consecutive buckets of the given sizes. Each merge pass is vectorized."""
    order = np.arange(len(suffixes))
    ends = np.cumsum(sizes)
    width = 1
    while (needs_merge := sizes > width).any():
        sizes = sizes[needs_merge]
        ends = ends[needs_merge]
        merge_counts = (sizes + width - 1) // (2 * width)
        middle = (
            np.repeat(ends - sizes, merge_counts)
            + ranges(0, merge_counts) * 2 * width
            + width
        )
        end = np.minimum(middle + width, np.repeat(ends, merge_counts))
        out_of_order = hashes.less(suffixes[order[middle]], suffixes[order[middle - 1]])
        middle = middle[out_of_order]
        end = end[out_of_order]

        # Shift each right-half suffix ahead of the larger left-half suffixes, then fill the gaps from the left half.
        right = ranges(middle, end - middle)
        right_start = np.repeat(middle, end - middle)
        right_suffixes = suffixes[order[right]]
        shift = np.zeros(len(right), np.int64)
        for power in reversed(range(width.bit_length())):
            trial_shift = np.minimum(shift + (1 << power), width)
            shift = np.where(
                hashes.less(right_suffixes, suffixes[order[right_start - trial_shift]]),
                trial_shift,
                shift,
            )
        # Hash collisions can make comparisons inconsistent. Monotonic insertion points keep the order a permutation.
        shift = right_start - np.maximum.accumulate(right_start - shift)
        gaps = np.zeros(len(order), bool)
        gaps[ranges(middle - width, end - middle + width)] = True
        gaps[right - shift] = False
        order[right - shift], order[gaps] = (
            order[right],
            order[ranges(middle - width, np.full(len(middle), width))],
        )
        width *= 2
    return order


def _compare_bytes(
    texts: Texts, left: np.ndarray, right: np.ndarray, depth: int
) -> tuple[np.ndarray, bool]:
    """Compare suffix pairs on raw bytes. Return an equality mask and whether left <= right for every pair."""
    strings = np.ndarray(
        len(texts.data) - depth + 1, f"S{depth}", texts.data, strides=(1,)
    )
    left_bytes = strings[left]
    right_bytes = strings[right]
    is_equal = left_bytes == right_bytes
    return is_equal, bool((left_bytes[~is_equal] < right_bytes[~is_equal]).all())


def sort_suffixes(
    texts: Texts,
    suffixes: np.ndarray,
    sizes: np.ndarray,
    depth: int,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive buckets of suffixes by their first ``depth`` bytes.

    Returns the sort indices and a mask of the sorted suffixes that equal their predecessor in the same bucket.
    """
    non_first = ranges(lengths_to_offsets(sizes)[:-1] + 1, sizes - 1)
    for base in bases:
        # Collapse runs of adjacent equal suffixes so that only one suffix per run is sorted.
        hashes = PrefixHashes(texts.data, depth, base)
        is_run_start = np.ones(len(suffixes), bool)
        is_run_start[non_first] = ~hashes.equal(
            suffixes[non_first - 1], suffixes[non_first]
        )
        run_starts, run_lengths = runs_from_mask(is_run_start)
        run_order = _merge_sort(
            hashes,
            suffixes[run_starts],
            np.diff(np.searchsorted(run_starts, lengths_to_offsets(sizes))),
        )
        order = ranges(run_starts[run_order], run_lengths[run_order])
        is_equal, is_sorted = _compare_bytes(
            texts, suffixes[order[non_first - 1]], suffixes[order[non_first]], depth
        )
        if is_sorted:
            equals_previous = np.zeros(len(suffixes), bool)
            equals_previous[non_first] = is_equal
            return order, equals_previous
    raise ArithmeticError(
        f"Suffixes of {depth} bytes collide under every hash; use a shorter window."
    )


def _byte_ngrams(texts: Texts, window: int) -> NgramHashes:
    length = min(7, window)
    return NgramHashes(
        (texts.eights() & np.uint64(256**length - 1)) * GOLDEN_GAMMA,
        texts.offsets,
        length,
    )


def _find_candidate_regions(texts: DataFrame, window: int) -> DataFrame:
    """Return the text regions that may contain duplicates, each with its starting byte offset."""
    candidates = find_candidate_duplicate_spans(
        texts,
        lambda text: _byte_ngrams(Texts.of(text), window),
        window,
        sum_text_bytes(texts),
    )
    regions_expr = "transform(spans, s -> struct(s.start as start, substring(text, s.start + 1, s.end - s.start) as text))"
    return join_spans(texts, candidates, "inner").select(
        "doc_id", inline(expr(regions_expr))
    )


def _split_by_anchor(regions: DataFrame, window: int) -> DataFrame:
    """Split regions into overlapping segments, each containing the windows that share an anchor."""

    def split_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = Texts.of(chunk["text"])
            runs = split_into_anchored_runs(_byte_ngrams(texts, window), window)
            lengths = runs.count + window - 1
            data = texts.data[ranges(texts.offsets[runs.row] + runs.start, lengths)]
            yield pa.record_batch(
                {
                    "anchor": runs.anchor.view(np.int64),
                    "doc_id": chunk["doc_id"].take(runs.row),
                    "start": numbers(chunk["start"])[runs.row] + runs.start,
                    "lead": runs.lead,
                    "text": to_binary_array(data, lengths_to_offsets(lengths)),
                }
            )

    return regions.mapInArrow(
        split_regions, "anchor long, doc_id long, start long, lead long, text binary"
    )


def _find_batch_duplicates(
    segments: pa.RecordBatch, window: int
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the window runs also found under a smaller id in this batch, and the windows to check across batches."""
    texts = Texts.of(segments["text"])
    anchors = numbers(segments["anchor"])
    window_counts = np.diff(texts.offsets) - window + 1
    segment_ids = owners(window_counts)
    window_offsets = ranges(0, window_counts)
    suffixes = texts.offsets[segment_ids] + window_offsets
    doc_ids = numbers(segments["doc_id"])[segment_ids]

    # Equal windows have the same anchor at the same offset, so it is enough to sort within those buckets.
    bucket = (owners(find_equal_runs(anchors)[1]) * window + numbers(segments["lead"]))[
        segment_ids
    ] - window_offsets
    by_bucket = np.argsort(bucket, kind="stable")
    order, equals_previous = sort_suffixes(
        texts, suffixes[by_bucket], find_equal_runs(bucket[by_bucket])[1], window
    )
    suffix_array = by_bucket[order]
    sorted_doc_ids, (run_starts, run_lengths) = doc_ids[suffix_array], runs_from_mask(
        ~equals_previous
    )
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[suffix_array] = sorted_doc_ids > np.repeat(
        np.minimum.reduceat(sorted_doc_ids, run_starts), run_lengths
    )

    starts = numbers(segments["start"])[segment_ids] + window_offsets
    run_starts, run_lengths = find_equal_runs(segment_ids, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    runs = np.rec.fromarrays(
        [doc_ids[run_starts], starts[run_starts], run_lengths],
        names="doc_id,start,count",
    )
    unresolved = np.flatnonzero(
        ~is_duplicate
        & ((anchors == anchors[0]) | (anchors == anchors[-1]))[segment_ids]
    )
    data = texts.data[(suffixes[unresolved, None] + np.arange(window)).ravel()]
    fields = [
        doc_ids[unresolved],
        starts[unresolved],
        to_binary_array(data, np.arange(len(unresolved) + 1) * window),
    ]
    return runs, pa.StructArray.from_arrays(fields, ["doc_id", "start", "text"])


def _sort_pieces(segments: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Sort segments by anchor and find duplicates per batch. Range partitioning splits skewed anchors evenly."""

    def combine_results(
        results: list[tuple[np.ndarray, pa.StructArray]],
    ) -> pa.RecordBatch:
        runs = np.concatenate([runs for runs, _ in results])
        windows = pa.concat_arrays([unresolved for _, unresolved in results])
        duplicates = pack_runs_by_document(
            runs["doc_id"], runs["start"], runs["count"], n_buckets
        ).to_struct_array()
        return pa.record_batch(
            {
                "seen": to_list_array(duplicates, [len(duplicates)]),
                "open": to_list_array(windows, [len(windows)]),
            }
        )

    def find_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        results = (
            _find_batch_duplicates(batch, window) for batch in iter_chunks(batches)
        )
        yield from map(
            combine_results,
            batch_by_weight(
                results, lambda result: len(result[0]) + window * len(result[1])
            ),
        )

    sort_keys = ("anchor", "doc_id", "start")
    return (
        segments.repartitionByRange(n_buckets, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_duplicates, _MATCHES_SCHEMA)
    )


def _find_cross_batch_duplicates(
    windows: DataFrame, n_buckets: int, stage: Stage
) -> DataFrame:
    """Find duplicates for anchors that span batches by comparing the earliest windows from each batch."""

    def pack_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack_runs_by_document(
                numbers(batch["doc_id"]), numbers(batch["start"]), 1, n_buckets
            )

    earliest = stage(windows.groupBy("text").agg(F.min("doc_id").alias("earliest")))
    return (
        windows.join(earliest, "text")
        .where("doc_id > earliest")
        .select("doc_id", "start")
        .mapInArrow(pack_duplicates, PAYLOAD_SCHEMA)
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=1 << 21):
        texts = Texts.of(chunk["text"])
        spans = Spans.of(chunk["spans"], texts.offsets)
        n_bytes = np.diff(texts.offsets)
        n_removed = spans.covered()
        remaining = to_binary_array(
            texts.data[: texts.offsets[-1]][spans.outside()],
            lengths_to_offsets(n_bytes - n_removed),
        )
        counts = {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_removed": n_removed}
        yield pa.record_batch(counts | {"spans": spans.column(), "kept": remaining})

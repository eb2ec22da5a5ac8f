"""Remove repeated passages using prefix-partitioned suffix trees.

Based on Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (VLDB 2011). The word-level
suffix tree of the corpus is truncated at a depth of one window and is never fully materialized:

1. Filter out suffixes that are guaranteed to be leaves above that depth (see ``windows``).
2. Count the remaining suffixes by prefix, extending hot prefixes until each identifies a small subtree.
3. Partition the subtrees into groups that fit in memory. Each task builds one group's subtrees top down.
4. Treat each full-depth node with multiple leaves as a repeat, and merge its leaves into maximal repeated passages.

To avoid shuffling the words themselves, each suffix is encoded as the 64-bit labels of a few edges of increasing
length. Two different windows produce a false match only if their labels collide on every edge where they differ.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changefold.llm.arrays import (
    GOLDEN_GAMMA,
    find_equal_runs,
    search_sorted,
    hash_ngrams,
    mix64,
    owners,
    ranges,
)
from changefold.llm.batches import Batches, Words, iter_chunks, numbers
from changefold.llm.parcels import (
    PAYLOAD_SCHEMA,
    coalesce_arrays,
    unpack_bucket,
    parcels,
    route_to_buckets,
)
from changefold.llm.staging import (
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
    merge_runs_into_spans,
    find_candidate_duplicate_spans,
    pack_runs_by_document,
    join_spans,
)

_BYTES_PER_WORD = 5
_SUBTREES_PER_GROUP = 8


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_suffixes: int = 250_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Returns one row per input row with ``doc_id``, ``n_words``,
    ``n_removed``, the removed ``spans`` as word offsets, and ``text`` (the remaining words joined by single spaces).
    Each task holds about ``group_suffixes`` suffixes.

    Null text is treated as empty, and no words are removed from text shorter than the window. A duplicate row counts
    as a second occurrence of its text. If rows share an id, spans found in any of them are removed from all of them.
    Rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_id_and_bytes(docs, id_column, text_column)
    with staging(docs.sparkSession, "suffix-trees") as stage:
        regions = stage(
            _find_candidate_regions(texts.where("doc_id is not null"), window)
        )
        repeats = materialize(
            _find_maximal_repeats(regions, window, group_suffixes), "repeated-passages"
        )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    deduplicated = join_spans(texts, repeats).mapInArrow(_remove_spans, schema)
    return deduplicated.withColumn("text", col("text").cast("string"))


def _word_ngrams(column: pa.Array) -> NgramHashes:
    words = Words.of(column)
    return NgramHashes(words.hashes(), words.offsets, 1)


def _find_candidate_regions(texts: DataFrame, window: int) -> DataFrame:
    """Return the text regions whose suffixes must be indexed, with their starting word offsets and word counts."""

    def extract_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            spans = Spans.of(chunk["spans"], words.offsets)
            lengths = spans.end - spans.start
            text = words.joined(
                ranges(words.offsets[spans.row] + spans.start, lengths), lengths
            )
            doc_ids = chunk["doc_id"].take(spans.row)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": spans.start,
                    "n_words": lengths,
                    "text": text,
                }
            )

    candidate_spans = find_candidate_duplicate_spans(
        texts, _word_ngrams, window, sum_text_bytes(texts) / _BYTES_PER_WORD
    )
    schema = "doc_id long, start long, n_words long, text binary"
    return join_spans(texts, candidate_spans, "inner").mapInArrow(
        extract_regions, schema
    )


def edge_depths(window: int) -> list[int]:
    """Return the depths, in words, at which the tree can branch: 1, 4, 16 and so on, ending with ``window``."""
    return [
        *(4**power for power in range(window.bit_length()) if 4**power < window),
        window,
    ]


def _suffix_dtype(window: int) -> np.dtype:
    return np.dtype(
        [
            ("edges", "u8", (len(edge_depths(window)),)),
            ("doc_id", "i8"),
            ("start", "i4"),
            ("crowded", "?"),
        ]
    )


def _iter_suffixes(regions: Batches, window: int) -> Iterator[np.ndarray]:
    """Yield arrays of the suffixes that have at least ``window`` words, encoded as edge labels."""
    depths = edge_depths(window)
    for chunk in iter_chunks(regions):
        words = _word_ngrams(chunk["text"])
        counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        first_word = ranges(words.offsets[:-1], counts)
        suffixes = np.zeros(len(first_word), _suffix_dtype(window))
        suffixes["doc_id"] = np.repeat(numbers(chunk["doc_id"]), counts)
        suffixes["start"] = ranges(numbers(chunk["start"]), counts)
        for level, (start_depth, end_depth) in enumerate(
            zip([0, *depths], depths, strict=False)
        ):
            suffixes["edges"][:, level] = hash_ngrams(
                words.hashes, end_depth - start_depth
            )[first_word + start_depth]
        yield suffixes


def _assign_prefixes(
    edges: np.ndarray, hot_prefixes: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's shortest non-hot prefix, and the indices of suffixes that are hot at every given level."""
    prefixes = edges[:, 0].copy()
    hot_indices = np.arange(len(edges))
    for level, level_hot_prefixes in enumerate(hot_prefixes, start=1):
        hot_indices = hot_indices[
            search_sorted(level_hot_prefixes, prefixes[hot_indices])[1]
        ]
        if level < edges.shape[1]:
            prefixes[hot_indices] = mix64(
                prefixes[hot_indices] * GOLDEN_GAMMA + edges[hot_indices, level]
            )
    return prefixes, hot_indices


def find_hot_prefixes(regions: DataFrame, window: int, limit: int) -> list[np.ndarray]:
    """Return, for each tree level, the prefixes shared by more than ``limit`` suffixes, in ascending order.

    Only extensions of the previous level's hot prefixes are counted. The number of hot prefixes per level is bounded
    by the suffix count divided by ``limit``, which is only a few per group.
    """
    hot_prefixes: list[np.ndarray] = []

    def count_extensions(batches: Batches) -> Iterator[pa.RecordBatch]:
        def extend_hot_prefixes(suffixes: np.ndarray) -> np.ndarray:
            prefixes, hot_indices = _assign_prefixes(suffixes["edges"], hot_prefixes)
            return prefixes[hot_indices]

        for prefix_batch in coalesce_arrays(
            map(extend_hot_prefixes, _iter_suffixes(batches, window)), 1 << 21
        ):
            prefixes, suffix_counts = np.unique(prefix_batch, return_counts=True)
            yield pa.record_batch(
                {"prefix": prefixes.view(np.int64), "suffixes": suffix_counts}
            )

    for _ in edge_depths(window):
        level_hot_prefixes = np.empty(0, np.uint64)
        if not hot_prefixes or len(hot_prefixes[-1]):
            partial_counts = regions.mapInArrow(
                count_extensions, "prefix long, suffixes long"
            ).groupBy("prefix")
            hot_counts = partial_counts.agg(F.sum("suffixes").alias("suffixes")).where(
                col("suffixes") > limit
            )
            level_hot_prefixes = np.sort(
                numbers(hot_counts.select("prefix").toArrow()["prefix"]).view(np.uint64)
            )
        hot_prefixes.append(level_hot_prefixes)
    return hot_prefixes


class TreeLevel(NamedTuple):
    """The internal nodes at one depth of a set of subtrees, as parallel arrays of leaves and their ancestor nodes."""

    leaves: np.ndarray
    nodes: np.ndarray


def build_subtrees(edges: np.ndarray) -> Iterator[TreeLevel]:
    """Build suffix subtrees top down, one level at a time. Each node's leaves are partitioned among its children by
    their next edge label. A child with a single leaf is itself a leaf, so it is not expanded further.
    """
    leaves = np.arange(len(edges))
    nodes = np.zeros(len(edges), np.int64)
    for labels in edges.T:
        order = np.lexsort((labels[leaves], nodes))
        leaves = leaves[order]
        _, sizes = find_equal_runs(nodes[order], labels[leaves])
        leaves = leaves[np.repeat(sizes > 1, sizes)]
        nodes = owners(sizes[sizes > 1])
        yield TreeLevel(leaves, nodes)


def _find_maximal_repeats(
    regions: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    n_suffixes = regions.agg(F.sum(col("n_words") - window + 1)).first()[0] or 0
    n_groups = choose_group_count(regions.sparkSession, n_suffixes, group_suffixes)
    hot_prefixes = find_hot_prefixes(
        regions, window, max(group_suffixes // _SUBTREES_PER_GROUP, 1)
    )

    def partition_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for suffixes in coalesce_arrays(_iter_suffixes(batches, window)):
            prefixes, hot_indices = _assign_prefixes(suffixes["edges"], hot_prefixes)
            # A prefix that is still hot at full depth is a known repeat, so its suffixes need not be co-located.
            suffixes["crowded"][hot_indices] = True
            prefixes[hot_indices] = mix64(suffixes["doc_id"][hot_indices]) + suffixes[
                "start"
            ][hot_indices].astype(np.uint64)
            yield parcels(suffixes, prefixes, n_groups)

    def find_repeated_suffixes(group: pa.Table) -> pa.Table:
        suffixes = unpack_bucket(group, _suffix_dtype(window))
        *_, deepest_level = build_subtrees(suffixes["edges"])
        is_repeated = suffixes["crowded"].copy()
        is_repeated[deepest_level.leaves] = True
        return pa.table(
            pack_runs_by_document(
                suffixes["doc_id"][is_repeated],
                suffixes["start"][is_repeated],
                1,
                n_groups,
            )
        )

    subtrees = route_to_buckets(
        regions.mapInArrow(partition_suffixes, PAYLOAD_SCHEMA),
        _suffix_dtype(window),
        n_groups,
    ).groupBy("bucket")
    return merge_runs_into_spans(
        subtrees.applyInArrow(find_repeated_suffixes, PAYLOAD_SCHEMA), window, n_groups
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        spans = Spans.of(chunk["spans"], words.offsets)
        n_words = np.diff(words.offsets)
        n_removed = spans.covered()
        remaining_text = words.joined(
            np.flatnonzero(spans.outside()), n_words - n_removed
        )
        counts = {"doc_id": chunk["doc_id"], "n_words": n_words, "n_removed": n_removed}
        yield pa.record_batch(
            counts | {"spans": spans.column(), "text": remaining_text}
        )

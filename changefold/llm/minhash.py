"""Cluster near-duplicate documents using a multi-index Hamming join on MinHash signatures (see ``signatures``).

Two documents are linked if their signatures are within the index's radius and their full shingle sets meet the
similarity threshold. Clusters are the connected components of these edges, computed without expanding groups of
duplicates into all pairs:

1. Deduplicate identical texts, keeping one representative.
2. Pick the most central document in each index bucket. Buckets with the same centre form a *candidate group*.
3. Compare each centre with its group, which resolves nearly all duplicates in linear time.
4. In groups that still span several clusters, compare the documents outside the largest cluster with all members.

Comparisons run in tiles of bounded size, which emit only the edges that merge two clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    least,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)

from changefold.llm.arrays import (
    find_equal_runs,
    hash_ngrams,
    union_sets,
    lengths_to_offsets,
    owners,
    ranges,
)
from changefold.llm.batches import (
    Batches,
    Words,
    binary_to_matrix,
    iter_chunks,
    iter_groups,
    numbers,
    matrix_to_binary,
)
from changefold.llm.parcels import (
    PAYLOAD_SCHEMA,
    RECORDS_IN_MEMORY,
    batch_by_weight,
    coalesce_arrays,
    partition_by_key,
    route_to_buckets,
    filter_shared_keys,
)
from changefold.llm.signatures import SignatureIndex
from changefold.llm.staging import (
    Stage,
    choose_group_count,
    select_id_and_bytes,
    staging,
    materialize,
    assign_tiles,
    exclude_ids,
)
from changefold.operators.components import connected_components

_BUCKET_ENTRY_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("shared", "?")])
_ROW_OVERHEAD_BYTES = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    index: SignatureIndex | None = None,
    tile_bytes: int = 1 << 21,
) -> DataFrame:
    """Cluster documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per id with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component),
    ``kept`` (whether the row has that id) and ``n_rows``. ASCII letters are lowercased. A text shorter than a shingle
    counts as one shingle; null or blank texts have none and match nothing. Duplicate ids resolve to the text with the
    smallest digest. Rows with a null id are dropped.
    """
    texts = select_id_and_bytes(docs, id_column, text_column).where(
        "doc_id is not null"
    )
    search = _MinHashSearch(
        index or SignatureIndex.for_threshold(threshold),
        shingle_words,
        Fraction(str(threshold)),
    )
    with staging(docs.sparkSession, "minhash") as stage:
        signatures = stage(_compute_signatures(search, texts))
        by_digest = signatures.where("n_shingles > 0").groupBy("digest")
        unique_docs = stage(
            by_digest.agg(
                F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
            )
        )
        bucket_members = stage(_find_shared_buckets(search.index, unique_docs))
        candidates = stage(
            _get_candidate_docs(texts, unique_docs, bucket_members, stage)
        )
        groups = stage(_group_by_centre(bucket_members, candidates, stage))

        def find_edges(group_members: DataFrame) -> DataFrame:
            joined_df = group_members.join(
                candidates.select("doc_id", "signature", "text", "bytes"), "doc_id"
            )
            tiles = assign_tiles(
                joined_df,
                "centre",
                "doc_id",
                least(col("bytes") / tile_bytes, lit(1)),
                stage,
            )
            return stage(tiles.mapInArrow(search.link, "node long, component long"))

        clusters = connected_components(
            find_edges(_mark_centres_as_probes(groups)), "node", "component"
        )
        unresolved_groups = stage(
            _add_minority_probes(_with_cluster_id(groups, clusters), stage)
        )
        if (
            not unresolved_groups.isEmpty()
            and not (edges := find_edges(unresolved_groups)).isEmpty()
        ):
            clusters = connected_components(clusters.union(edges), "node", "component")

        cluster_by_digest = _with_cluster_id(unique_docs, clusters).select(
            "digest", "class"
        )
        component = coalesce("class", "doc_id")
        is_canonical = (col("doc_id") == component).alias("kept")
        result = signatures.join(cluster_by_digest, "digest", "left")
        return materialize(
            result.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_canonical,
                "n_rows",
            ),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_near_duplicates`` cluster, plus all rows with a null id.

    If several rows share that id, keep one with the text that was compared, breaking ties by smallest JSON encoding.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, threshold, id_column, text_column
    )
    unique_docs = exclude_ids(docs, id_column, clusters.where("not kept or n_rows > 1"))
    duplicate_ids = clusters.where("kept and n_rows > 1").select(
        col("doc_id").alias(id_column)
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicates_by_id = docs.join(duplicate_ids, id_column, "left_semi").groupBy(
        col(id_column).alias("id")
    )
    row = struct("*")
    digest = sha2(coalesce(col(text_column).cast("string"), lit("")), 256)
    deduped_df = duplicates_by_id.agg(
        min_by(row, struct(digest, to_json(row))).alias("row")
    )
    return unique_docs.unionByName(deduped_df.select("row.*"))


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined_df = df.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined_df.select(*df.columns, coalesce("component", "doc_id").alias("class"))


def _compute_signatures(search: _MinHashSearch, texts: DataFrame) -> DataFrame:
    """Return one row per id with ``n_rows``, ``digest``, ``n_shingles`` and ``signature``."""
    schema = "doc_id long, digest binary, n_shingles long, signature binary"
    by_id = (
        texts.withColumn("digest", _text_digest())
        .mapInArrow(search.sketch, schema)
        .groupBy("doc_id")
    )
    min_by_digest = F.min(struct("digest", "n_shingles", "signature")).alias("least")
    return by_id.agg(F.count("*").alias("n_rows"), min_by_digest).select(
        "doc_id", "n_rows", "least.*"
    )


def _find_shared_buckets(index: SignatureIndex, unique_docs: DataFrame) -> DataFrame:
    """Return ``key`` and ``doc_id`` for the index buckets that contain more than one document."""
    num_groups = choose_group_count(
        unique_docs.sparkSession,
        unique_docs.count() * index.key_count,
        RECORDS_IN_MEMORY,
    )

    def build_entries(chunk: pa.RecordBatch) -> np.ndarray:
        keys = index.keys(binary_to_matrix(chunk["signature"], np.uint8))
        entries = np.zeros(keys.shape, _BUCKET_ENTRY_DTYPE)
        entries["key"], entries["doc_id"] = keys, numbers(chunk["doc_id"])[:, None]
        return entries.ravel()

    def partition_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_arrays(
            map(build_entries, iter_chunks(batches, "signature"))
        ):
            yield partition_by_key(entries, num_groups)

    def find_collisions(group: pa.Table) -> pa.Table:
        entries = filter_shared_keys(group, _BUCKET_ENTRY_DTYPE)
        return pa.table(
            {"key": entries["key"].astype(np.int64), "doc_id": entries["doc_id"].copy()}
        )

    # Repartition first, because expanding signatures into keys grows the data tenfold.
    signatures = unique_docs.select("doc_id", "signature").repartition(
        math.ceil(num_groups / 4), "doc_id"
    )
    routed_df = route_to_buckets(
        signatures.sortWithinPartitions("doc_id").mapInArrow(
            partition_entries, PAYLOAD_SCHEMA
        ),
        _BUCKET_ENTRY_DTYPE,
        num_groups,
    )
    return routed_df.groupBy("bucket").applyInArrow(
        find_collisions, "key long, doc_id long"
    )


def _get_candidate_docs(
    texts: DataFrame, unique_docs: DataFrame, bucket_members: DataFrame, stage: Stage
) -> DataFrame:
    """Return documents that share a bucket, with signature, text, ``bytes`` and summed bucket sizes (``company``)."""
    with_sizes = bucket_members.join(
        stage(bucket_members.groupBy("key").count()), "key"
    )
    candidates = unique_docs.join(
        with_sizes.groupBy("doc_id").agg(F.sum("count").alias("company")), "doc_id"
    )
    with_text = (
        texts.join(candidates, "doc_id")
        .where(_text_digest() == col("digest"))
        .drop("digest")
    )
    return with_text.dropDuplicates(["doc_id"]).withColumn(
        "bytes", octet_length("text") + _ROW_OVERHEAD_BYTES
    )


def _group_by_centre(
    bucket_members: DataFrame, candidates: DataFrame, stage: Stage
) -> DataFrame:
    """Merge buckets with the same centre into candidate groups, returning ``centre`` and ``doc_id``.

    A bucket's centre is the member with the largest summed bucket size (``company``), typically the source of the
    duplicates. A document's primary group (``home``) is that of its highest-ranked centre. A group is dropped if its
    members all have the same other group as their primary, since that group already covers all of its pairs.
    """
    by_bucket = bucket_members.join(
        candidates.select("doc_id", "company"), "doc_id"
    ).groupBy("key")
    centres = stage(by_bucket.agg(F.max(struct("company", "doc_id")).alias("centre")))
    groups = stage(
        bucket_members.join(centres, "key").select("centre", "doc_id").distinct()
    )
    # Window partitions stay small: a document belongs to at most one group per index key.
    by_centre = groups.withColumn(
        "home", F.max("centre").over(Window.partitionBy("doc_id"))
    ).groupBy("centre")
    required = by_centre.agg(
        expr("min(home) < max(home) or min(home) = centre as is_needed")
    ).where("is_needed")
    return groups.join(stage(required), "centre", "left_semi").selectExpr(
        "centre.doc_id as centre", "doc_id"
    )


def _mark_centres_as_probes(groups: DataFrame) -> DataFrame:
    return groups.selectExpr(
        "centre", "doc_id", "doc_id as class", "doc_id = centre as guest"
    )


def _add_minority_probes(groups: DataFrame, stage: Stage) -> DataFrame:
    """Emit all members of multi-cluster groups as build rows, plus probe rows for those outside the largest cluster."""
    by_centre = groups.groupBy("centre", "class").count().groupBy("centre")
    summary = by_centre.agg(
        F.max(struct("count", "class"))["class"].alias("largest"),
        F.count("*").alias("classes"),
    )
    side_expr = (
        "explode(if(class = largest, array(false), array(false, true))) as guest"
    )
    return groups.join(stage(summary.where("classes > 1")), "centre").selectExpr(
        "centre", "doc_id", "class", side_expr
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts.cast(pa.string(), safe=False)))


@dataclass(frozen=True)
class _MinHashSearch:
    """Executor-side logic for computing signatures and verifying candidate pairs."""

    index: SignatureIndex
    shingle_words: int
    threshold: Fraction

    def sketch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Replace each text with its distinct shingle count and MinHash signature."""
        for chunk in iter_chunks(batches):
            words = _split_lowercase_words(chunk["text"])
            hashes = words.hashes()
            shingles = hash_ngrams(hashes, self.shingle_words)
            shingle_sets = []
            for start, count in zip(
                words.offsets, np.diff(words.offsets), strict=False
            ):
                if count < self.shingle_words:
                    shingle_sets.append(
                        hash_ngrams(hashes[start : start + count], count)
                    )
                else:
                    doc_shingles = np.sort(
                        shingles[start : start + count - self.shingle_words + 1]
                    )
                    shingle_sets.append(
                        doc_shingles[
                            np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                        ]
                    )
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            signatures = matrix_to_binary(
                self.index.sign(np.concatenate(shingle_sets), lengths_to_offsets(sizes))
            )
            key_columns = {"doc_id": chunk["doc_id"], "digest": chunk["digest"]}
            yield pa.record_batch(
                key_columns | {"n_shingles": sizes, "signature": signatures}
            )

    def link(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Return a spanning forest of the clusters connected by similar pairs in each candidate group tile."""
        forests = (
            self._spanning_links(tile)
            for tile in iter_groups(batches, ["centre", "tile"])
        )
        return map(
            pa.concat_batches, batch_by_weight(filter(len, forests), len, 1 << 14)
        )

    def _spanning_links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        is_probe = numbers(tile["guest"])
        signatures = binary_to_matrix(tile["signature"], np.uint8)
        clusters, cluster_idx = np.unique(numbers(tile["class"]), return_inverse=True)
        roots = np.arange(len(clusters))
        build_rows = np.flatnonzero(~is_probe)
        shingles, sizes = self._exact_sets(tile["text"])
        offsets = lengths_to_offsets(sizes)
        probe_mask = np.zeros(len(shingles), np.int32)
        build_signatures = signatures[build_rows]
        for row in np.flatnonzero(is_probe):
            candidates = build_rows[
                (build_signatures != signatures[row]).sum(axis=1, dtype=np.uint16)
                <= self.index.radius
            ]
            if len(
                candidates := candidates[
                    roots[cluster_idx[candidates]] != roots[cluster_idx[row]]
                ]
            ):
                probe_shingles = shingles[offsets[row] : offsets[row + 1]]
                probe_mask[probe_shingles] = 1
                is_shared = probe_mask[
                    shingles[ranges(offsets[candidates], sizes[candidates])]
                ]
                probe_mask[probe_shingles] = 0
                intersection = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                union = sizes[row] + sizes[candidates] - intersection
                matches = candidates[
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                ]
                union_sets(
                    roots, np.full(len(matches), cluster_idx[row]), cluster_idx[matches]
                )
        is_merged = roots != np.arange(len(roots))
        return pa.record_batch(
            {"node": clusters[is_merged], "component": clusters[roots[is_merged]]}
        )

    def _exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle sets of non-blank texts and their sizes. Shingles are dictionary-encoded."""
        words = _split_lowercase_words(texts)
        lengths = np.minimum(np.diff(words.offsets), self.shingle_words)
        counts = np.diff(words.offsets) - lengths + 1
        rows = owners(counts)
        shingle_strings = words.joined(
            ranges(ranges(words.offsets[:-1], counts), lengths[rows]), lengths[rows]
        )
        packed_keys = np.sort(
            rows << 32 | numbers(shingle_strings.dictionary_encode().indices)
        )
        distinct_keys = packed_keys[find_equal_runs(packed_keys)[0]]
        return distinct_keys & 0xFFFFFFFF, np.bincount(distinct_keys >> 32)

"""Sum the Kneser-Ney weights of each text's n-grams by joining them with the model's sharded counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from changefold.llm.arrays import mix64, lengths_to_offsets
from changefold.llm.batches import Batches, iter_chunks, numbers
from changefold.llm.ngram_counts import (
    BATCH_RECORDS,
    STORED_DTYPES,
    NUM_VIEWS,
    Occurrences,
    ShardedCounter,
    count_ngrams,
    get_ngram_keys,
    deserialize_occurrences,
    serialize_occurrences,
    filter_arrow_by_kind,
)
from changefold.llm.parcels import batch_by_weight, unpack_bucket, pack, unpack
from changefold.llm.vocabulary import Tokens, hash_ngrams

_TEXT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("language", "i8"), ("digest", "i8"), ("n_words", "i8")]
)
_PARTIAL_SUM_DTYPE = np.dtype([("text", "i4"), ("weight", "f8"), ("held_out", "f8")])
_RESPONSE_SCHEMA = pa.schema(
    {"load": pa.int64(), "texts": pa.binary(), "parcel": pa.binary()}
)
_REQUEST_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("slice", pa.int64()),
        *_RESPONSE_SCHEMA,
        ("rare", pa.binary()),
    ]
)
_TOTALS_SCHEMA = "doc_id long, language long, digest long, n_words long, weight double, held_out double"


class _Weights(NamedTuple):
    """Per-view weights keyed by a slice (``part``) of an n-gram. Missing keys map to a trailing row of zeros."""

    part: slice
    keys: pd.Index
    values: np.ndarray

    @classmethod
    def blank(cls, token_slice: slice, keys: np.ndarray) -> "_Weights":
        return cls(
            token_slice,
            pd.Index(np.ascontiguousarray(keys)),
            np.zeros((len(keys) + 1, NUM_VIEWS), np.float32),
        )


@dataclass(frozen=True)
class PassScorer:
    """Scores the n-grams of one pass. Texts are split into ``slices``, each with its own replica of the shards."""

    shards: ShardedCounter
    slices: int
    discounts: dict[int, np.ndarray]
    """Discounts for each n-gram length, indexed by language, view and count."""
    word_sizes: np.ndarray
    """Total unigram count and unseen-word probability, both indexed by language and view."""

    def sums(self, texts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Return one row per text, with ``weight`` from the full model and ``held_out`` from the other fold's model."""
        replicated_df = counts_df.withColumn(
            "slice", explode(sequence(lit(0), lit(self.slices - 1).cast("long")))
        )
        # Sort so that a retried task produces the same batches.
        sorted_df = texts_df.sortWithinPartitions("doc_id", "lang", "text")
        requests_df = sorted_df.mapInArrow(
            self._send, from_arrow_schema(_REQUEST_SCHEMA)
        )
        cogrouped = requests_df.groupBy("bucket", "slice").cogroup(
            replicated_df.groupBy("bucket", "slice")
        )
        responses_df = cogrouped.applyInArrow(
            lambda requests, shard: self._answers(requests, shard),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )
        return responses_df.groupBy("load").applyInArrow(
            _aggregate_responses, _TOTALS_SCHEMA
        )

    def _send(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit one request row per shard and batch. Each batch's text metadata is routed through a dedicated bucket."""
        request_batches = batch_by_weight(
            map(self._occurrences, iter_chunks(batches)),
            lambda part: len(part[0]) + len(part[1].tags),
            BATCH_RECORDS,
        )
        for batch_id, batch in enumerate(
            request_batches, TaskContext.get().partitionId() << 32
        ):
            texts, parts = zip(*batch, strict=True)
            offsets = lengths_to_offsets(
                [len(chunk_texts) for chunk_texts in texts]
            ).tolist()
            request_rows = serialize_occurrences(
                part._replace(tags=part.tags + 2 * offset)
                for part, offset in zip(parts, offsets, strict=False)
            )
            metadata_row = {
                "bucket": -1 - batch_id,
                "texts": pack(np.concatenate(texts)),
            }
            routing_keys = {
                "slice": int(mix64(np.array([batch_id]))[0]) % self.slices,
                "load": batch_id,
            }
            yield pa.RecordBatch.from_pylist(
                [row | routing_keys for row in (metadata_row, *request_rows)],
                _REQUEST_SCHEMA,
            )

    def _occurrences(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, Occurrences]:
        """Return text metadata and this pass's n-grams, tagged with the row index and fold of their text."""
        tokens = Tokens.of(chunk, self.shards.languages)
        digests = numbers(chunk["digest"])
        fields = [
            numbers(chunk["doc_id"]),
            tokens.language,
            digests,
            np.diff(tokens.offsets) - 2,
        ]
        return np.rec.fromarrays(fields, _TEXT_DTYPE), self.shards.ngrams(
            tokens, 2 * np.arange(len(chunk)) + (digests & 1)
        )

    def _answers(self, requests: pa.Table, shard: pa.Table) -> pa.Table:
        """Compute one shard's per-text partial sums for each batch in a slice."""
        partial_sums = [pack(np.empty(0, _PARTIAL_SUM_DTYPE))] * len(requests)
        if len(requests) and len(shard):
            weight_tables = self._weights(shard)
            partial_sums = [
                pack(_sum_weights_by_text(tokens, tags, weight_tables))
                for tokens, tags in deserialize_occurrences(requests, self.shards.order)
            ]
        return pa.table(
            [requests["load"], requests["texts"], partial_sums], schema=_RESPONSE_SCHEMA
        )

    def _weights(self, shard: pa.Table) -> list[_Weights]:
        """Build a shard's weight tables: unigrams first, then the histories and n-grams of each higher order."""
        unigrams, bigrams = (
            unpack_bucket(filter_arrow_by_kind(shard, kind), STORED_DTYPES[kind])
            for kind in ("words", "pairs")
        )
        weight_tables = [_Weights.blank(slice(-2, -1), get_ngram_keys(unigrams))]
        weight_tables[0].values[:-1] = np.log1p(
            np.divide(*self._word_shares(unigrams["language"], unigrams["counts"]))
        )
        lower_order_probs = list(
            np.add(*self._word_shares(bigrams["language"], bigrams["word_counts"])).T
        )
        higher_orders = list(
            count_ngrams(
                filter_arrow_by_kind(shard, "ngrams"), self.shards.order, shortest=3
            )
        )
        for length, ngrams in enumerate([bigrams, *reversed(higher_orders)], 2):
            suffix_indices = (
                weight_tables[-1].keys.get_indexer(
                    get_ngram_keys(ngrams, slice(1, None))
                )
                if length > 2
                else slice(None)
            )
            history_ids, history_keys = pd.factorize(get_ngram_keys(ngrams, slice(-1)))
            backoff_weights = _Weights.blank(slice(-length, -1), history_keys)
            ngram_weights = _Weights.blank(slice(-length, None), get_ngram_keys(ngrams))
            discount_offsets = ngrams["language"] * self.discounts[length].shape[2]
            for view, counts in enumerate(
                map(np.ascontiguousarray, ngrams["counts"].T)
            ):
                discount = self.discounts[length][:, view].take(
                    discount_offsets + np.minimum(counts, 3)
                )
                total = np.bincount(history_ids, counts)
                discount_mass = np.bincount(history_ids, discount)
                # A history that is missing from a fold backs off entirely to the lower order.
                total, discount_mass = np.where(total, total, 1), np.where(
                    total, discount_mass, 1
                )
                odds = (counts - discount) / discount_mass[history_ids]
                suffix_probs = lower_order_probs[view][suffix_indices]
                backoff = discount_mass / total
                backoff_weights.values[:-1, view], ngram_weights.values[:-1, view] = (
                    np.log(backoff),
                    np.log1p(odds / suffix_probs),
                )
                if length < self.shards.order:
                    lower_order_probs[view] = backoff[history_ids] * (
                        odds + suffix_probs
                    )
            weight_tables += [backoff_weights, ngram_weights]
        return weight_tables

    def _word_shares(
        self, language: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted frequency and unseen-word probability, which sum to a word's unigram probability."""
        total, unseen_prob = self.word_sizes.take(language, axis=1)
        return (
            counts
            - self.discounts[1][
                language[:, None], np.arange(NUM_VIEWS), np.minimum(counts, 3)
            ]
        ) / total, unseen_prob


def _sum_weights_by_text(
    tokens: np.ndarray, tags: np.ndarray, weight_tables: list[_Weights]
) -> np.ndarray:
    columns = np.ascontiguousarray(tokens.T)
    other_fold = 2 - (tags & 1)
    (weight, held_out), lookups = np.zeros((2, len(tags))), []
    for token_slice, keys, values in weight_tables:
        if token_slice.stop is None and token_slice.start < -2:
            # A higher-order n-gram can only be in the model if both its history and its suffix are.
            row_indices = np.full(len(tags), -1)
            candidates = np.flatnonzero((lookups[-1] >= 0) & (lookups[-2] >= 0))
            row_indices[candidates] = keys.get_indexer(
                hash_ngrams(columns[token_slice].take(candidates, axis=1))
            )
        else:
            row_indices = keys.get_indexer(hash_ngrams(columns[token_slice]))
        lookups.append(row_indices)
        flat_indices = row_indices * NUM_VIEWS
        weight += values.take(flat_indices)
        held_out += values.take(flat_indices + other_fold)
    weight = np.bincount(tags >> 1, weight)
    held_out = np.bincount(tags >> 1, held_out)
    nonzero_indices = np.flatnonzero((weight != 0) | (held_out != 0))
    return np.rec.fromarrays(
        [nonzero_indices, weight[nonzero_indices], held_out[nonzero_indices]],
        _PARTIAL_SUM_DTYPE,
    )


def _aggregate_responses(answers: pa.Table) -> pa.Table:
    """Aggregate the partial sums from all shards for one batch and attach them to its text metadata."""
    texts = unpack(answers["texts"].drop_null()[0].as_py(), _TEXT_DTYPE)
    partial_sums = unpack_bucket(answers, _PARTIAL_SUM_DTYPE)
    totals = {
        name: np.bincount(partial_sums["text"], partial_sums[name], len(texts)).astype(
            float
        )
        for name in _PARTIAL_SUM_DTYPE.names[1:]
    }
    return pa.table({name: texts[name] for name in _TEXT_DTYPE.names} | totals)

"""Tokenization for n-gram models. The vocabulary is open: every word is represented by its 64-bit hash."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from changefold.llm.arrays import GOLDEN_GAMMA, mix64, owners
from changefold.llm.batches import Batches, Words, iter_chunks, numbers
from changefold.llm.parcels import coalesce_arrays

START, END, STUTTER = 1, 2, 3

_MOST_RANKS = (1 << 20) - 1
_MAX_SHARDS = 1 << 16
_RANKING_BYTES = 48 << 20


class Tokens(NamedTuple):
    """Tokenized texts, each wrapped in ``START`` and ``END``. Text i is ``values[offsets[i]:offsets[i + 1]]``.

    A word equal to both preceding words is replaced with ``STUTTER``. That token is excluded from training, so the
    model assigns very low probability to degenerate repetition, which an ordinary n-gram model would predict easily.
    """

    values: np.ndarray
    offsets: np.ndarray
    language: np.ndarray
    """The language index of each text."""

    @classmethod
    def of(
        cls, chunk: pa.RecordBatch, languages: tuple[str, ...], training: bool = False
    ) -> "Tokens":
        """Tokenize the ``text`` column. Each row's ``lang`` must be one of ``languages``."""
        words = Words.of(chunk["text"])
        offsets = words.offsets + 2 * np.arange(len(chunk) + 1)
        boundaries = np.repeat(words.offsets, 2)[1:-1]
        values = np.insert(
            words.hashes().view(np.int64), boundaries, np.tile([START, END], len(chunk))
        )
        equals_previous = values[1:] == values[:-1]
        repeat_positions = (
            np.flatnonzero(equals_previous[1:] & equals_previous[:-1]) + 2
        )
        values[repeat_positions] = STUTTER
        if training and len(repeat_positions):
            values = np.delete(values, repeat_positions)
            offsets = offsets - np.searchsorted(repeat_positions, offsets)
        language_ids = pc.index_in(
            chunk["lang"], pa.array(languages, chunk["lang"].type)
        )
        return cls(values, offsets, numbers(language_ids).astype(np.int64))

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each token position. ``positions`` must be in ascending order."""
        return owners(np.diff(np.searchsorted(positions, self.offsets)))

    def keys(self) -> np.ndarray:
        """Return the key of every token, as defined by :func:`hash_tokens`."""
        return self.values + np.repeat(
            hash_tokens(self.language, 0), np.diff(self.offsets)
        )

    def up_to(self, positions: np.ndarray, length: int) -> list[np.ndarray]:
        """Return the token positions of n-grams ending at ``positions``, first to last, left-padded with ``START``."""
        columns = [positions]
        for _ in range(length - 1):
            columns.insert(0, columns[0] - (self.values[columns[0]] != START))
        return columns


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent token ``keys`` by rank, with relative frequencies (``shares``) for the top ranks.

    Rank 0 covers all other tokens. A token's *id* is its rank, which compresses to about two bytes, or its key if it
    is unranked. Ranks come from a bounded sample. They only affect how n-grams are encoded and partitioned, so any
    ranking produces the same model.
    """

    keys: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, texts: DataFrame, languages: tuple[str, ...], text_bytes: int
    ) -> "CommonTokens":
        """Rank tokens by frequency in a sample of the ``text`` and ``lang`` columns."""

        def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
            for key_batch in coalesce_arrays(
                Tokens.of(chunk, languages).keys() for chunk in iter_chunks(batches)
            ):
                yield pa.record_batch(
                    list(np.unique(key_batch, return_counts=True)), ["key", "seen"]
                )

        sample = texts.sample(_RANKING_BYTES / max(text_bytes, _RANKING_BYTES), seed=0)
        counts = (
            sample.mapInArrow(count_tokens, "key long, seen long")
            .groupBy("key")
            .agg(F.sum("seen").alias("seen"))
        )
        ranked = counts.orderBy(desc("seen"), "key").limit(_MOST_RANKS).toArrow()
        keys, frequencies = (
            np.insert(numbers(ranked[name]), 0, 0) for name in ("key", "seen")
        )
        return cls(
            keys,
            (frequencies[:_MAX_SHARDS] / max(frequencies.sum(), 1)).astype(np.float32),
        )

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's rank. If common tokens collide on their low bits, only the most frequent keeps its rank."""
        candidate_ranks = self._by_last_bits.take(keys & (len(self._by_last_bits) - 1))
        return candidate_ranks * (self.keys.take(candidate_ranks) == keys)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the token id for each key."""
        ranks = self.ranks(keys)
        return np.where(ranks, ranks, keys)

    def ranks_and_keys(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and key for each token id."""
        ranks = np.where((tokens > 0) & (tokens < len(self.keys)), tokens, 0)
        return ranks, np.where(ranks, self.keys.take(ranks), tokens)

    @cached_property
    def _by_last_bits(self) -> np.ndarray:
        table = np.zeros(4 << (len(self.keys) - 1).bit_length(), np.int32)
        ranks = np.arange(len(self.keys) - 1, 0, -1)
        table.put(self.keys[ranks] & (len(table) - 1), ranks)
        return table


def hash_tokens(language_ids: np.ndarray, value: int) -> np.ndarray:
    """Return a token's 64-bit key in each given language. Keys are salted so that languages do not share them."""
    return mix64(language_ids + 1).view(np.int64) + value


def assign_passes(keys: np.ndarray, n_passes: int) -> np.ndarray:
    """Distribute token keys evenly across ``n_passes`` passes."""
    return (keys & 0xFFFF) * n_passes >> 16


def hash_ngrams(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute 64-bit n-gram keys from columns of token ids, ordered from first token to last."""
    return reduce(_extend_ngram_keys, columns)


def _extend_ngram_keys(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64) * GOLDEN_GAMMA + tokens.view(np.uint64)).view(
        np.int64
    )

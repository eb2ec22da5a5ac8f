"""Dealing the n-grams of texts to shards, and counting them there.

Every count has three *views*: that of all the training text, and those of each of its two folds alone. One count
thus gives the model and the two that cross-validate it.

An n-gram's *pivot*, the last token of its history, decides its shard. A shard thus has whole histories, and all that
they back off to but single words. A common pivot is spread over several shards by the token before it. Only its pairs
are then needed in all of them, and of these it has one for each word at most.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from changefold.llm.arrays import offsets_of, owners, ranges
from changefold.llm.batches import Batches, in_chunks, numbers
from changefold.llm.parcels import (
    RECORDS_IN_MEMORY,
    bundles,
    in_loads,
    pack,
    parcels,
    relayed,
    unpack,
)
from changefold.llm.vocabulary import (
    END,
    START,
    CommonTokens,
    Tokens,
    key_of,
    token_keys,
    wave_of,
)

VIEWS = 3
# N-grams are tallied by their count, from zero to four and more than that.
TALLIES = 6
LOAD = 2 * RECORDS_IN_MEMORY

_STORED_AT_ONCE = 1 << 14
_ROWS = pa.schema(
    {
        "kind": pa.string(),
        "bucket": pa.int64(),
        "parcel": pa.binary(),
        "rare": pa.binary(),
        "tally": pa.int64(),
    }
)
_SCHEMA = from_arrow_schema(_ROWS)


def _counted(length: int) -> np.dtype:
    return np.dtype(
        [("language", "i8"), ("tokens", "i8", (length,)), ("counts", "i8", VIEWS)]
    )


# What a model stores. A pair also has the counts of its second word.
STORED = {
    "words": _counted(1),
    "pairs": np.dtype([*_counted(2).descr, ("word_counts", "u4", VIEWS)]),
}


def of_kind(rows: DataFrame, *kinds: str) -> DataFrame:
    """The ``counts``, ``tallies``, ``words`` or ``pairs`` among the rows of a step."""
    return rows.where(col("kind").isin(*kinds))


def with_kind(rows: pa.Table, kind: str) -> pa.Table:
    """The same inside a task."""
    return rows.filter(pc.equal(rows["kind"], kind))


class Occurrences(NamedTuple):
    """N-grams as the ``ranks`` of their tokens, with the ``tags`` of their texts. Keys without a rank are ``rare``."""

    shard: np.ndarray
    ranks: np.ndarray
    tags: np.ndarray
    rare_shard: np.ndarray
    rare: np.ndarray


def sent(load: Iterable[Occurrences]) -> Iterator[dict]:
    """A ``bucket``, ``parcel`` and ``rare`` for each shard. Tags are sent as differences, which compress well."""
    shard, ranks, tags, rare_shard, rare = map(np.concatenate, zip(*load, strict=True))
    rare_places = dict(_places_by_shard(rare_shard))
    for bucket, own in _places_by_shard(shard):
        records = _records(
            _occurrence(ranks.shape[1]),
            ranks.take(own, axis=0),
            np.diff(tags[own], prepend=0),
        )
        yield {
            "bucket": bucket,
            "parcel": pack(records),
            "rare": rare[rare_places.get(bucket, [])].tobytes(),
        }


def received(rows: pa.Table, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row that was :func:`sent`, the numbers of its n-grams' tokens, and their tags."""
    for parcel, rare in zip(rows["parcel"], rows["rare"], strict=True):
        records = unpack(parcel.as_py(), _occurrence(order))
        tokens = records["ranks"].astype(np.int64)
        tokens.put(np.flatnonzero(tokens == 0), np.frombuffer(rare.as_py(), np.int64))
        yield tokens, np.cumsum(records["step"])


@dataclass(frozen=True)
class Shards:
    """The steps of counting, for the pivots of one ``wave``, spread over ``count`` shards."""

    count: int
    order: int
    languages: tuple[str, ...]
    common: Broadcast[CommonTokens]
    wave: int = 0
    waves: int = 1

    def ngrams(self, tokens: Tokens, tags: np.ndarray) -> Occurrences:
        """The n-grams that predict the words and ends of some texts, each of which has one of the ``tags``."""
        keys = tokens.keys()
        pivots = np.flatnonzero(
            (wave_of(keys, self.waves) == self.wave) & (tokens.values != END)
        )
        columns = [
            keys.take(places)
            for places in (*tokens.up_to(pivots, max(self.order - 1, 2)), pivots + 1)
        ]
        grams = np.column_stack(columns[-self.order :])
        ranks = self.common.value.ranks(grams)
        shard = self._wrapped(
            _drawn(columns[-2], self.count)
            + _drawn(columns[-3], self._spread(ranks[:, -2]))
        )
        rare = np.flatnonzero(ranks == 0)
        tags = tags.astype(np.int32)[tokens.rows(pivots)]
        return Occurrences(
            shard, ranks, tags, shard[rare // self.order], grams.take(rare)
        )

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """The training ``ngrams`` of ``text``, ``lang`` and ``digest``, tagged with their language and fold."""

        def tagged(chunk: pa.RecordBatch) -> Occurrences:
            tokens = Tokens.of(chunk, self.languages, training=True)
            return self.ngrams(
                tokens, 2 * tokens.language + (numbers(chunk["digest"]) & 1)
            )

        def send(batches: Batches) -> Iterator[pa.RecordBatch]:
            for load in bundles(
                map(tagged, in_chunks(batches)), lambda part: len(part.tags), LOAD
            ):
                yield _rows("ngrams", sent(load))

        return texts.mapInArrow(send, _SCHEMA)

    def tallied(self, occurrences: DataFrame) -> DataFrame:
        """The ``tallies`` of n-grams of three tokens and more, and partial ``counts`` of pairs, by second word."""

        def tally(shard: pa.Table) -> pa.Table:
            *longer, pairs = counted(shard, self.order, shortest=2)
            by_word = _rows(
                "counts", parcels(pairs, pairs["tokens"][:, 1], self.count).to_pylist()
            )
            return pa.Table.from_batches([by_word, *map(self._tallies, longer)])

        return occurrences.groupBy("bucket").applyInArrow(tally, _SCHEMA)

    def words_and_pairs(self, tallied: DataFrame) -> DataFrame:
        """The full counts of ``words`` and ``pairs``, and their ``tallies``.

        A word is looked up where it is the pivot. The end of a text never is, so it is stored as the start.
        """

        def add_up(shard: pa.Table) -> pa.Table:
            pairs = np.empty(0, _counted(2))
            for load in in_loads(
                (unpack(one.as_py(), _counted(2)) for one in shard["parcel"]), LOAD
            ):
                pairs = _merged(np.concatenate([pairs, load]) if len(pairs) else load)
            # Sorted by their second word, pairs compress better.
            pairs = pairs.take(
                np.argsort(
                    pairs["tokens"][:, 1] << 24 | pairs["tokens"][:, 0] & 0xFFFFFF
                )
            )
            words = _suffixes(pairs)
            word_counts = words["counts"].take(
                pd.Index(keys_of(words)).get_indexer(pairs["tokens"][:, 1]), axis=0
            )
            pairs = _records(
                STORED["pairs"],
                pairs["language"],
                pairs["tokens"],
                pairs["counts"],
                word_counts,
            )
            start, end = (
                self.common.value.numbers(token_keys(words["language"], value))
                for value in (START, END)
            )
            words["tokens"][:, 0] = np.where(
                keys_of(words) == end, start, keys_of(words)
            )
            found = [
                _stored("words", words),
                _stored("pairs", pairs),
                self._tallies(words),
                self._tallies(pairs),
            ]
            return pa.Table.from_batches(found)

        counts = relayed(
            of_kind(tallied, "counts").select("bucket", "parcel"),
            _counted(2),
            self.count,
        )
        return counts.groupBy("bucket").applyInArrow(add_up, _SCHEMA)

    def dealt(self, words_and_pairs: DataFrame) -> DataFrame:
        """The stored ``words`` and ``pairs``, addressed to every shard of their first token."""

        def copies(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ranks, keys = self.common.value.ranks_and_keys(records["tokens"][:, 0])
            now = np.flatnonzero(wave_of(keys, self.waves) == self.wave)
            spread = self._spread(ranks[now])
            return self._wrapped(
                ranges(_drawn(keys[now], self.count), spread)
            ), records.take(now[owners(spread)])

        def deal(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for kind, dtype in STORED.items():
                    parts = (
                        copies(unpack(one.as_py(), dtype))
                        for one in with_kind(batch, kind)["parcel"]
                    )
                    for load in bundles(parts, lambda part: len(part[0])):
                        shard, records = map(np.concatenate, zip(*load, strict=True))
                        by_shard = _places_by_shard(shard)
                        yield _rows(
                            kind,
                            (
                                {"bucket": to, "parcel": pack(records.take(own))}
                                for to, own in by_shard
                            ),
                        )

        return of_kind(words_and_pairs, *STORED).mapInArrow(deal, _SCHEMA)

    def _tallies(self, grams: np.ndarray) -> pa.RecordBatch:
        """A tally's ``bucket`` is its cell in an array by length, language, view and count."""
        tables = (grams["tokens"].shape[1] - 1) * len(self.languages) + grams[
            "language"
        ]
        cells = (tables[:, None] * VIEWS + np.arange(VIEWS)) * TALLIES
        seen = np.bincount((cells + np.minimum(grams["counts"], TALLIES - 1)).ravel())
        return _rows(
            "tallies",
            ({"bucket": cell, "tally": seen[cell]} for cell in np.flatnonzero(seen)),
        )

    def _spread(self, ranks: np.ndarray) -> np.ndarray:
        """Over how many consecutive shards each pivot is spread, so that it fills about half of one at most."""
        shares = self.common.value.shares.take(ranks, mode="clip")
        return np.minimum(
            (2 * self.count * self.waves * shares).astype(np.int64) + 1, self.count
        )

    def _wrapped(self, shard: np.ndarray) -> np.ndarray:
        """After the last shard comes the first."""
        return (shard - self.count * (shard >= self.count)).astype(
            np.min_scalar_type(self.count)
        )


def counted(rows: pa.Table, order: int, shortest: int) -> Iterator[np.ndarray]:
    """The counts of a shard's ``ngrams``, and of their ever shorter suffixes. Repeats take no memory."""
    grams = np.empty(0, _counted(order))
    for load in bundles(received(rows, order), lambda part: len(part[1]), LOAD):
        tokens, tags = map(np.concatenate, zip(*load, strict=True))
        which, chosen = _distinct(key_of(tokens.T))
        even, odd = (
            np.bincount(2 * which + (tags & 1), minlength=2 * len(chosen))
            .reshape(-1, 2)
            .T
        )
        counts = np.column_stack([even + odd, even, odd])
        found = _records(
            grams.dtype, tags[chosen] >> 1, tokens.take(chosen, axis=0), counts
        )
        grams = _merged(np.concatenate([grams, found])) if len(grams) else found
    for length in range(order, shortest - 1, -1):
        grams = grams if length == order else _suffixes(grams)
        yield grams


def keys_of(grams: np.ndarray, part: slice = slice(None)) -> np.ndarray:
    """The keys of counted n-grams, or of a part of each."""
    return key_of(grams["tokens"].T[part])


def _drawn(keys: np.ndarray, choices: np.ndarray | int) -> np.ndarray:
    """One of so many choices for each token, by other bits of its key than those that decide its wave."""
    return (keys >> 32 & 0x7FFFFFFF) * choices >> 31


def _places_by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    sizes = np.bincount(shard)
    offsets = offsets_of(sizes)
    return (
        (number, order[offsets[number] : offsets[number + 1]])
        for number in np.flatnonzero(sizes).tolist()
    )


def _rows(kind: str, rows: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row | {"kind": kind} for row in rows], _ROWS)


def _stored(kind: str, records: np.ndarray) -> pa.RecordBatch:
    starts = range(0, len(records), _STORED_AT_ONCE)
    return _rows(
        kind,
        (
            {"parcel": pack(records[start : start + _STORED_AT_ONCE])}
            for start in starts
        ),
    )


def _occurrence(order: int) -> np.dtype:
    return np.dtype([("ranks", "i4", (order,)), ("step", "i4")])


def _records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each key among the different ones, and a place of each of these."""
    which, different = pd.factorize(keys)
    chosen = np.empty(len(different), np.int64)
    chosen[which] = np.arange(len(keys))
    return which, chosen


def _merged(grams: np.ndarray) -> np.ndarray:
    """Each n-gram once, with the sum of its counts."""
    which, chosen = _distinct(keys_of(grams))
    merged = grams.take(chosen)
    merged["counts"] = _sums(which, grams["counts"])
    return merged


def _suffixes(grams: np.ndarray) -> np.ndarray:
    """Below the highest order, an n-gram counts once for each different token before it."""
    which, chosen = _distinct(keys_of(grams, slice(1, None)))
    some = grams.take(chosen)
    dtype = _counted(grams["tokens"].shape[1] - 1)
    return _records(
        dtype,
        some["language"],
        some["tokens"][:, 1:],
        _sums(which, grams["counts"] > 0),
    )


def _sums(groups: np.ndarray, views: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(groups, view) for view in views.T])

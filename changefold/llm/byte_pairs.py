"""Byte-pair encoding that splits words at unmergeable boundaries.

Every merge produces a vocabulary token, so two bytes that are never adjacent in any token cannot be merged. A word
can be split between them, its fragments encoded independently, and the results concatenated. Fragments are shorter
and repeat more often than words, so they are deduplicated within each batch and encoded once.
"""

import heapq
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from changefold.llm.arrays import search_sorted, lengths_to_offsets, ranges
from changefold.llm.batches import Texts, to_binary_array, numbers

_MAX_LENGTH_IN_MATRIX = 48


class Ragged(NamedTuple):
    """A ragged array of token ids, stored contiguously. List i spans offsets i to i + 1."""

    ids: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``."""
        lengths = np.diff(self.offsets)[indices]
        return Ragged(
            self.ids[ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, boundaries: np.ndarray) -> "Ragged":
        """Concatenate the lists between each pair of consecutive boundaries."""
        return Ragged(self.ids, self.offsets[boundaries])


@dataclass(frozen=True)
class MergeTable:
    """Merge rules for a byte-level BPE vocabulary."""

    inner_ids: np.ndarray
    """Token id for each byte value in non-final position."""
    final_ids: np.ndarray
    """Token id for each byte value at the end of a word."""
    pairs: np.ndarray
    """Mergeable token pairs, packed as ``left << 32 | right`` and sorted ascending."""
    ranks: np.ndarray
    """Merge rank of each pair. The lowest rank is merged first."""
    merged_ids: np.ndarray
    """Token id produced by each merge, indexed by rank."""
    joinable: np.ndarray
    """For each pair of bytes, whether they are adjacent in any token."""

    def encode(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word. Words must be non-empty."""
        unique_words = words.dictionary_encode()
        texts = Texts.of(unique_words.dictionary)
        data = texts.data[: texts.offsets[-1]]
        last_bytes = texts.offsets[1:] - 1
        symbols = self.inner_ids[data]
        symbols[last_bytes] = self.final_ids[data[last_bytes]]

        split_points = self.cuts(texts)
        fragments = to_binary_array(
            symbols, split_points * symbols.itemsize
        ).dictionary_encode()
        packed = Texts.of(fragments.dictionary)
        encoded = self._merge(
            Ragged(packed.data.view(symbols.dtype), packed.offsets // symbols.itemsize)
        )
        word_tokens = encoded.take(numbers(fragments.indices)).joined(
            np.searchsorted(split_points, texts.offsets)
        )
        return word_tokens.take(numbers(unique_words.indices))

    def cuts(self, words: Texts) -> np.ndarray:
        """Return the byte offsets that no token can span: word boundaries and unmergeable boundaries within words."""
        size = words.offsets[-1]
        is_boundary = np.append(
            True, ~self.joinable[words.data[:size], words.data[1 : size + 1]]
        )
        is_boundary[words.offsets] = True
        return np.flatnonzero(is_boundary)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``len(self.ranks)`` for pairs that cannot be merged."""
        indices, found = search_sorted(
            self.pairs, (left.astype(np.int64) << 32 | right).ravel()
        )
        return np.where(found, self.ranks[indices], len(self.ranks)).reshape(left.shape)

    def _merge(self, fragments: Ragged) -> Ragged:
        """Merge each fragment's lowest-ranked pair, leftmost on ties, until no mergeable pairs remain.

        Equal-length fragments are processed as a matrix. Each merge shortens them by one, moving them to the next matrix.
        """
        ids = fragments.ids.copy()
        starts = fragments.offsets[:-1]
        lengths = np.diff(fragments.offsets)
        merged_lengths = lengths.copy()
        for row in np.flatnonzero(lengths > _MAX_LENGTH_IN_MATRIX):
            merged = self._merge_long(ids[starts[row] : starts[row] + lengths[row]])
            ids[starts[row] : starts[row] + len(merged)], merged_lengths[row] = (
                merged,
                len(merged),
            )

        max_width = min(lengths.max(initial=0), _MAX_LENGTH_IN_MATRIX)
        rows, symbols, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = ids[starts[new_rows, None] + np.arange(width)]
            new_ranks = np.full(new_symbols.shape, len(self.ranks), np.int32)
            new_ranks[:, :-1] = self._rank(new_symbols[:, :-1], new_symbols[:, 1:])
            rows = np.append(rows, new_rows)
            symbols = np.vstack((symbols, new_symbols))
            ranks = np.vstack((ranks, new_ranks))

            done = ranks.min(axis=1) == len(self.ranks)
            (
                ids[starts[rows[done], None] + np.arange(width)],
                merged_lengths[rows[done]],
            ) = (symbols[done], width)
            rows, (symbols, ranks) = rows[~done], self._merge_once(
                symbols[~done], ranks[~done]
            )
        return Ragged(
            ids[ranges(starts, merged_lengths)], lengths_to_offsets(merged_lengths)
        )

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per row. ``ranks`` holds the rank of each symbol paired with the next."""
        n_rows = symbols.shape[0]
        width = symbols.shape[1] - 1
        all_rows = np.arange(n_rows)
        merge_pos = ranks.argmin(axis=1)
        symbols[all_rows, merge_pos + 1] = self.merged_ids[ranks[all_rows, merge_pos]]
        keep_mask = np.arange(width + 1) != merge_pos[:, None]
        symbols = symbols[keep_mask].reshape(n_rows, width)
        ranks = ranks[keep_mask].reshape(n_rows, width)
        for left in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((left >= 0) & (left < width - 1))
            ranks[rows, left[rows]] = self._rank(
                symbols[rows, left[rows]], symbols[rows, left[rows] + 1]
            )
        return symbols, ranks

    def _merge_long(self, fragment: np.ndarray) -> list[int]:
        """Apply all merges to one fragment in O(n log n), using a heap of pairs and a linked list of symbols."""
        symbols = [*fragment.tolist(), -1]
        end = len(fragment)
        prev_pos = [end, *range(end)]
        next_pos = list(range(1, end + 2))
        heap = []

        def push_if_mergeable(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            index = self.pairs.searchsorted(pair)
            if index < len(self.pairs) and self.pairs[index] == pair:
                heapq.heappush(heap, (int(self.ranks[index]), left, pair))

        for left in range(end):
            push_if_mergeable(left, left + 1)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = int(self.merged_ids[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_if_mergeable(prev_pos[left], left)
                push_if_mergeable(left, next_pos[left])
        return [symbol for symbol in symbols if symbol >= 0]

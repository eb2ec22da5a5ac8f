"""b-bit MinHash signatures and their join keys for a multi-index Hamming join.

Based on Li and König, "b-Bit Minwise Hashing" (WWW 2010), and Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing" (CVPR 2012).
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from changefold.llm.arrays import mix64

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SignatureIndex:
    """A signature layout: ``chunks`` chunks of ``chunk_symbols`` MinHash values, truncated to ``bits`` (at most 8).

    Signatures that differ in at most ``radius`` symbols must have a chunk with at most ``chunk_errors`` differences.
    Each chunk is indexed once per way of masking that many positions, so all such pairs share a join key.
    """

    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1
    bits: int = 8

    @classmethod
    def for_threshold(
        cls, similarity: float, n_symbols: int = 192, z_score: float = 4.4
    ) -> "SignatureIndex":
        """Build an index whose radius is ``z_score`` standard deviations above the expected distance at ``similarity``.

        With the defaults, about one in 100,000 pairs at the threshold exceeds the radius, and far fewer above it.
        """
        radius = n_symbols * (1 - similarity) + z_score * math.sqrt(
            n_symbols * similarity * (1 - similarity)
        )
        n_chunks = int(radius) // 2 + 1
        if n_symbols // n_chunks < 2:
            raise ValueError(f"A similarity of {similarity} is too low to index.")
        return cls(n_chunks, n_symbols // n_chunks)

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a shared join key is guaranteed."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def key_count(self) -> int:
        """The number of join keys per signature."""
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature for each set of shingle hashes delimited by consecutive offsets."""
        permutations = mix64(np.arange(1, self.length + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        hashes = shingles.astype(np.uint32) | np.uint32(1)
        minhashes = np.full((len(offsets) - 1, self.length), 0xFFFFFFFF, np.uint32)
        for signature, (start, end) in zip(minhashes, pairwise(offsets), strict=True):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes[
                        batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end), None
                    ]
                    * permutations
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return (mix64(minhashes) >> np.uint64(64 - self.bits)).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of ``key_count`` 64-bit join keys for each signature."""
        hashes = mix64(signatures + np.arange(1, self.length + 1) * 256).reshape(
            -1, self.chunks, self.chunk_symbols
        )
        chunk_hashes = hashes.sum(axis=2)
        masked_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        return np.hstack(
            [
                chunk_hashes - hashes[:, :, list(positions)].sum(axis=2)
                for positions in masked_positions
            ]
        )

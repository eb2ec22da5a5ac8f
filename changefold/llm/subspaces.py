"""Geometry for the subspace pigeonhole join: quantization, grid partitioning, and per-block range joins."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_QUANTIZATION_SCALE = 32_000
_LEAF_ROWS = 128


@dataclass(frozen=True)
class SubspacePlan:
    """A search plan for pairs of fixed-dimension vectors with a cosine similarity of at least ``threshold``.

    To get its *code*, a vector is normalized, randomly rotated to spread differences over all coordinates, and
    quantized to integers. Distances between codes are exact in floating point, so all tasks agree on them. Codes are
    split into blocks. For any two codes, some block contributes at most its proportional share of the squared distance.
    """

    dimensions: int
    threshold: float
    block_size: int
    grid_bits: int
    """Each block's subspace is partitioned into ``2 ** grid_bits`` cells."""

    @property
    def blocks(self) -> int:
        """The number of blocks. The last block is padded before the rotation."""
        return math.ceil(self.dimensions / self.block_size)

    @property
    def _radius(self) -> float:
        return _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold)

    @property
    def _rounding(self) -> float:
        return math.sqrt(self.blocks * self.block_size) + 1

    @property
    def surely_near(self) -> float:
        """The squared distance between codes below which the vectors are guaranteed to meet the threshold."""
        return max(self._radius - self._rounding, 0) ** 2

    @property
    def surely_far(self) -> float:
        """The squared distance between codes above which the vectors cannot meet the threshold."""
        return (self._radius + self._rounding) ** 2

    @property
    def budget(self) -> float:
        """The squared search radius within one block."""
        return self.surely_far / self.blocks

    def rotation(self) -> np.ndarray:
        """Return a random matrix with orthonormal rows, seeded to be identical in every task."""
        gaussian = np.random.default_rng(0).standard_normal(
            (self.blocks * self.block_size, self.dimensions)
        )
        return np.linalg.qr(gaussian)[0].T

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's cell in a block's grid, followed by the row indices and cell ids of all probes.

        A point probes its own cell and every cell with a higher id within the block's search radius.
        """
        distribution = NormalDist(
            0, _QUANTIZATION_SCALE / math.sqrt(self.blocks * self.block_size)
        )
        rows = np.arange(len(points))
        cell_ids = np.zeros_like(rows)
        probe_cells = np.zeros_like(rows)
        sq_distances = np.zeros(len(rows))
        for axis in range(min(self.block_size, self.grid_bits)):
            n_bins = 1 << len(range(axis, self.grid_bits, self.block_size))
            edges = np.array(
                [
                    -np.inf,
                    *(
                        round(distribution.inv_cdf(i / n_bins))
                        for i in range(1, n_bins)
                    ),
                    np.inf,
                ]
            )
            cell_ids = cell_ids * n_bins + np.searchsorted(edges, points[:, axis]) - 1
            values = points[rows, axis, None]
            bin_sq_distances = (
                sq_distances[:, None]
                + (values - np.clip(values, edges[:-1], edges[1:])) ** 2
            )
            probes, bins = np.nonzero(bin_sq_distances <= self.budget)
            rows = rows[probes]
            probe_cells = probe_cells[probes] * n_bins + bins
            sq_distances = bin_sq_distances[probes, bins]
        should_probe = probe_cells >= cell_ids[rows]
        return cell_ids, rows[should_probe], probe_cells[should_probe]

    def range_join(
        self, probe_side: np.ndarray, build_side: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, build) indices, pairing small groups of build points with the probes in range of any of them.

        The build side is split as in a k-d tree. Probes outside the search radius of a node's bounding box are pruned.
        """
        stack = (
            [(np.arange(len(probe_side)), np.arange(len(build_side)))]
            if len(build_side)
            else []
        )
        while stack:
            probe_ids, build_ids = stack.pop()
            points = build_side[build_ids]
            probes = probe_side[probe_ids]
            low, high = points.min(axis=0), points.max(axis=0)
            deltas = probes - np.clip(probes, low, high)
            probe_ids = probe_ids[np.einsum("ij,ij->i", deltas, deltas) <= self.budget]
            if len(probe_ids) and len(build_ids) > _LEAF_ROWS:
                by_widest_axis = build_ids[np.argsort(points[:, np.argmax(high - low)])]
                stack += [
                    (probe_ids, half) for half in np.array_split(by_widest_axis, 2)
                ]
            elif len(
                probe_ids := probe_ids[
                    squared_distances(points, probe_side[probe_ids]).min(axis=0)
                    <= self.budget
                ]
            ):
                yield probe_ids, build_ids


def quantize_vectors(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Normalize, rotate and quantize vectors to int16 codes. The vectors must be finite and non-zero."""
    return np.rint(l2_normalize(vectors) @ rotation * _QUANTIZATION_SCALE).astype(
        np.int16
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Rescale losslessly by powers of two, so that squaring neither overflows nor underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length."""
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the cosine similarity of two vectors in double precision."""
    left, right = _rescale(left), _rescale(right)
    return left @ right / (math.sqrt(left @ left) * math.sqrt(right @ right))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of two matrices or batches of matrices."""
    distances = -2 * left @ right.swapaxes(-1, -2)
    distances += (left**2).sum(axis=-1)[..., :, None]
    distances += (right**2).sum(axis=-1)[..., None, :]
    return distances

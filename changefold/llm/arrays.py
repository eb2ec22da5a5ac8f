"""NumPy helpers for the work inside one task."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive symbols, which must be well-mixed hashes themselves."""
    hashes, covered = symbols, 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs_from_mask(opens_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin wherever ``opens_run`` is true."""
    starts = np.flatnonzero(opens_run)
    return starts, np.diff(starts, append=len(opens_run))


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which none of the columns changes."""
    opens_run = np.zeros(len(columns[0]), bool)
    opens_run[:1] = True
    for column in columns:
        opens_run[1:] |= column[1:] != column[:-1]
    return runs_from_mask(opens_run)


def search_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted value, a position in the ascending array, and whether the value is there."""
    if not len(ordered):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return places, ordered[places] == wanted


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Unite the sets of all pairs. Before and after, ``roots`` maps each element to the least of its set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above

"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A token sequence is divided into labelled segments. Label 0 is a single token outside any entity. Entities are chosen
from candidate segments of bounded length, scored with segment-level features. The score of a segmentation is the sum of
its segment scores and label transition scores. Every sequence is padded with outside tokens at both ends.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

OUTSIDE = 0


class Candidate(NamedTuple):
    """A range of tokens, with an exclusive end, that may be an entity."""

    start: int
    end: int
    features: Sequence[str]


class Example(NamedTuple):
    """A training sequence: its token count, its candidates, and the gold label of each entity span."""

    tokens: int
    candidates: Sequence[Candidate]
    entities: dict[tuple[int, int], int]


@dataclass(frozen=True)
class SemiMarkovModel:
    """A semi-Markov CRF. ``weights`` has one row per feature and one column per label except ``OUTSIDE``."""

    longest: int
    feature_rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def rows_of(self, candidate: Candidate) -> list[int]:
        """Return the weight row indices of a candidate's features, skipping unknown features."""
        return [
            row
            for row in map(self.feature_rows.get, candidate.features)
            if row is not None
        ]

    def _without_entities(self, *shape: int) -> np.ndarray:
        """Return initial scores, indexed by (start, length - 1, label), that allow only outside tokens."""
        scores = np.full((*shape, self.longest, len(self.transitions)), -np.inf)
        scores[..., 0, OUTSIDE] = 0
        return scores

    def best_entities(
        self, n_tokens: int, candidates: Iterable[Candidate]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, label) for each entity in the best segmentation, using Viterbi decoding."""
        scores = self._without_entities(n_tokens + 1)
        for candidate in candidates:
            label_scores = self.weights.take(self.rows_of(candidate), axis=0).sum(
                axis=0
            )
            scores[candidate.start, candidate.end - candidate.start - 1, 1:] = (
                label_scores
            )

        best = np.full((n_tokens + 1 + self.longest, len(self.transitions)), -np.inf)
        best[0, OUTSIDE], backpointers = 0, np.zeros(best.shape, np.int64)
        for start, emissions in enumerate(scores):
            path_scores = (best[start, :, None] + self.transitions).max(
                axis=0
            ) + emissions
            ends = self._ends(start)
            backpointers[ends][path_scores > best[ends]] = start
            np.maximum(best[ends], path_scores, out=best[ends])

        entities, end, label = [], n_tokens + 1, OUTSIDE
        while end:
            start = int(backpointers[end, label])
            if label != OUTSIDE:
                entities.append((start, end, label))
            end = start
            label = int((best[start] + self.transitions[:, label]).argmax())
        return entities[::-1]

    def _ends(self, start: int) -> slice:
        return slice(start + 1, start + 1 + self.longest)

    def _expectations(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute a batch's segment marginals and expected transition counts with the forward-backward algorithm."""
        batch_size, n_tokens, _, n_labels = scores.shape
        logsumexp = np.logaddexp.reduce
        forward, backward = np.full(
            (2, batch_size, n_tokens + self.longest, n_labels), -np.inf
        )
        forward[:, 0, OUTSIDE] = backward[:, n_tokens, OUTSIDE] = 0
        for start in range(n_tokens):
            incoming = logsumexp(forward[:, start, :, None] + self.transitions, axis=1)
            ends = self._ends(start)
            forward[:, ends] = np.logaddexp(
                forward[:, ends], incoming[:, None] + scores[:, start]
            )
        forward -= forward[:, n_tokens, OUTSIDE, None, None].copy()

        marginals = np.empty_like(scores)
        expected_counts = np.zeros_like(self.transitions)
        for start in reversed(range(n_tokens)):
            suffix_scores = scores[:, start] + backward[:, self._ends(start)]
            outgoing = logsumexp(suffix_scores, axis=1)[:, None]
            prefix_scores = forward[:, start, :, None] + self.transitions
            backward[:, start] = logsumexp(self.transitions + outgoing, axis=2)
            marginals[:, start] = np.exp(
                logsumexp(prefix_scores, axis=1)[:, None] + suffix_scores
            )
            expected_counts += np.exp(prefix_scores + outgoing).sum(axis=0)
        return marginals, expected_counts

    def gradients(self, batch: "Batch") -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients of a batch's conditional log-likelihood."""
        candidate_scores = _sum_by_group(
            batch.owners, self.weights[batch.rows], len(batch.labels)
        )
        scores = self._without_entities(*batch.shape)
        scores[(*batch.places, slice(1, None))] = candidate_scores
        marginals, expected_counts = self._expectations(scores)
        residuals = (
            np.eye(len(self.transitions))[batch.labels] - marginals[batch.places]
        )
        return (
            _sum_by_group(batch.rows, residuals[batch.owners, 1:], len(self.weights)),
            batch.transitions - expected_counts,
        )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


class Batch(NamedTuple):
    """Examples encoded as arrays, padded with outside tokens to a ``shape`` of (examples, tokens)."""

    shape: tuple[int, int]
    places: tuple[np.ndarray, ...]
    """Each candidate's example index, start, and length - 1."""
    labels: np.ndarray
    rows: np.ndarray
    """The concatenated feature indices of all candidates."""
    owners: np.ndarray
    transitions: np.ndarray
    """Label transition counts in the gold segmentations."""

    @classmethod
    def of(cls, model: SemiMarkovModel, examples: Sequence[Example]) -> "Batch":
        """Encode examples as a batch using the model's feature indices."""
        n_tokens = max(example.tokens for example in examples) + 1
        transitions = np.zeros_like(model.transitions)
        records, rows, feature_counts = [], [], []
        for example_index, example in enumerate(examples):
            for candidate in example.candidates:
                start = candidate.start
                end = candidate.end
                feature_rows = model.rows_of(candidate)
                records.append(
                    (
                        example_index,
                        start,
                        end - start - 1,
                        example.entities.get((start, end), OUTSIDE),
                    )
                )
                rows += feature_rows
                feature_counts.append(len(feature_rows))
            gold_path = [OUTSIDE] * n_tokens
            for (start, end), label in sorted(example.entities.items(), reverse=True):
                gold_path[start:end] = [label]
            for transition in pairwise([OUTSIDE, *gold_path]):
                transitions[transition] += 1
        *positions, labels = np.array(records, np.int64).reshape(-1, 4).T
        candidate_ids = np.repeat(np.arange(len(feature_counts)), feature_counts)
        return cls(
            (len(examples), n_tokens),
            tuple(positions),
            labels,
            np.array(rows, np.int64),
            candidate_ids,
            transitions,
        )


def fit(
    examples: Sequence[Example],
    n_labels: int,
    max_length: int,
    epochs: int = 6,
    batch_size: int = 50,
    learning_rate: float = 0.4,
) -> SemiMarkovModel:
    """Maximise the conditional likelihood of pre-shuffled examples with AdaGrad. Features seen once are dropped."""
    feature_counts = Counter(
        name
        for example in examples
        for candidate in example.candidates
        for name in candidate.features
    )
    feature_rows = {
        name: row
        for row, name in enumerate(
            name for name, count in feature_counts.items() if count > 1
        )
    }
    parameters = np.zeros((len(feature_rows), n_labels - 1)), np.zeros(
        (n_labels, n_labels)
    )
    model = SemiMarkovModel(max_length, feature_rows, *parameters)
    batches = [
        Batch.of(model, examples[i : i + batch_size])
        for i in range(0, len(examples), batch_size)
    ]
    accumulators = [np.full_like(parameter, 0.1) for parameter in parameters]
    for batch in batches * epochs:
        for parameter, gradient, accumulator in zip(
            parameters, model.gradients(batch), accumulators, strict=True
        ):
            accumulator += gradient**2
            parameter += learning_rate * gradient / np.sqrt(accumulator)
    return model
